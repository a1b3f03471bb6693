"""Load the source CSV files into a typed Parquet archive and profile the loaded tables.

Each table is a UTF-8 CSV with a camelCase header row, supplied as a single file or a directory of
part files.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.schemas import COLUMN_TYPES, TABLE_SCHEMAS
from lapledger.storage import publish_version

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FILE_NAMES = {table: f"{table}.csv" for table in TABLE_SCHEMAS} | {
    "status_codes": "status.csv"
}

NULL_MARKER = r"\N"

# Strings parsed as null: the archive's own marker and those written by other tools.
NULL_TOKENS = (
    "",
    NULL_MARKER,
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Headers that some versions of the source files use instead of the camelCase column name.
_HEADER_ALIASES = {
    "time_text": "time",
    "sprint_id": "resultId",
    "standing_id": "driverStandingsId",
}


class SourceError(ValueError):
    """Raised when a source file or a required column is missing."""


def load_archive(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load the CSV files in `source_dir` and return the `column_profile` of the stored tables.

    All ten tables atomically replace the previous load in `output_dir`. Afterwards,
    `get_current_build_path` returns the `data_dir` for all downstream jobs.
    """
    with publish_version(spark, output_dir) as build_dir:
        convert_to_parquet(spark, source_dir, build_dir, single_line)
    return column_profile(spark, build_dir)


def convert_to_parquet(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    single_line: Collection[str] = (),
) -> None:
    """Write all ten tables as Parquet to the new directory `output_dir`.

    Raises a single `SourceError` listing every missing file and column.

    Spark cannot split multiline CSV files. A large table should therefore be supplied as multiple
    part files, or be listed in `single_line` if none of its fields contain line breaks.
    """
    # Process tables concurrently so that small tables use the cores left idle by large ones.
    with ThreadPoolExecutor(len(TABLE_SCHEMAS)) as pool:
        read_futures = {
            table: pool.submit(
                read_csv_table,
                spark,
                f"{source_dir}/{file_name}",
                table,
                table not in single_line,
            )
            for table, file_name in FILE_NAMES.items()
        }
        errors = [future.exception() for future in read_futures.values()]
        if source_errors := [
            str(error) for error in errors if isinstance(error, SourceError)
        ]:
            raise SourceError("\n".join(source_errors))
        write_futures = [
            pool.submit(future.result().write.parquet, f"{output_dir}/{table}.parquet")
            for table, future in read_futures.items()
        ]
        for write_future in write_futures:
            write_future.result()


def read_csv_table(
    spark: SparkSession, path: str, table: str, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV table, matching columns by header name and casting them to the declared types.

    Columns may appear in any order, and extra columns are ignored. Values that fail to cast become
    null and the row is kept.
    """
    # Spark applies an explicit CSV schema by position, so read strings and cast them by name.
    # With `enforceSchema` off, a part file whose header differs from the first raises an error.
    try:
        raw_df = spark.read.csv(
            path, **CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise SourceError(f"table {table}: there is no file at {path}") from error

    headers = set(raw_df.columns)
    typed_columns = []
    missing_headers = []
    for column, dtype in COLUMN_TYPES[table].items():
        header = find_header(column, headers)
        if header is None:
            missing_headers.append(column_to_header(column))
            continue
        value = raw_df[header].try_cast(dtype)
        if dtype in ("int", "bigint"):
            # Tools that store nullable integers as floats write 3 as 3.0.
            value = F.coalesce(
                value, F.regexp_replace(raw_df[header], r"\.0+$", "").try_cast(dtype)
            )
        else:
            value = F.when(~raw_df[header].isin(*NULL_TOKENS), value)
        typed_columns.append(value.alias(column))
    if missing_headers:
        raise SourceError(
            f"table {table}: {path} has no column {', '.join(missing_headers)}"
        )
    return raw_df.select(*typed_columns)


def column_to_header(column: str) -> str:
    """Convert a column name to its camelCase CSV header, e.g. `race_id` to `raceId`."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def find_header(column: str, headers: Collection[str]) -> str | None:
    """Return the header matching `column` by camelCase name or alias, or None if not found."""
    candidates = (column_to_header(column), _HEADER_ALIASES.get(column))
    return next((name for name in candidates if name in headers), None)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus character counts for strings.

    Each table is scanned once. Values are partially aggregated before the shuffle, so a column
    dominated by one value is cheap, and a column of unique ids is distributed across all tasks.
    """
    unpivoted_dfs, column_metadata = [], []
    for table, schema in TABLE_SCHEMAS.items():
        table_df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
        value_structs = []
        for column, dtype in COLUMN_TYPES[table].items():
            # Keep integers numeric to avoid casting most values to strings.
            number, text = (
                (F.col(column), None) if "int" in dtype else (None, F.col(column))
            )
            value_structs.append(
                F.struct(
                    F.lit(len(column_metadata)).alias("column_id"),
                    F.lit(number).cast("long").alias("number"),
                    F.lit(text).cast("string").alias("text"),
                )
            )
            column_metadata.append((len(column_metadata), table, column, dtype))
        unpivoted_dfs.append(table_df.select(F.inline(F.array(*value_structs))))

    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_id", "number", "text")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(~has_value, F.col("count"))).alias("n_null"),
            F.count_if(has_value).alias("n_distinct"),
            F.sum(F.col("count") * F.length("text")).alias("n_chars"),
        )
    )
    # Left join from the column metadata so that empty tables still appear in the profile.
    metadata_df = spark.createDataFrame(
        column_metadata, ["column_id", "table_name", "column_name", "kind"]
    )
    return (
        metadata_df.join(counts, "column_id", "left")
        .fillna(0)
        .withColumn("n_chars", F.when(F.col("kind") == "string", F.col("n_chars")))
        .drop("column_id", "kind")
    )
