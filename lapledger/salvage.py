"""Load a malformed CSV download without silently dropping lines.

A permissive load silently turns a truncated line or text in a numeric field into nulls.
Here every line is either stored as a typed row or quarantined unchanged with a reason, and each
of its fields is counted as one of:

- absent: the line ends before the field;
- null: the field contains the null marker;
- valid: the field can be cast to the column's type;
- failed: the field contains anything else.

Spark's CSV reader cannot distinguish the first two and skips blank lines, so the files are read as
text. They are read once with no shuffle: the same tasks write both outputs, and the counts are
collected as observed metrics. Each record must be one line, which also lets Spark split large files.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Mapping
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapledger.loading import NULL_MARKER, SourceError, find_header, column_to_header
from lapledger.schemas import COLUMN_TYPES, REQUIRED_COLUMNS, TABLE_SCHEMAS
from lapledger.storage import get_current_build_path, publish_version, write_text

STORED, QUARANTINED = OUTCOMES = ("stored", "quarantined")
FIELD_STATES = ("absent", "null", "valid", "failed")

_ABSENT, _NULL, _VALID, _FAILED = range(len(FIELD_STATES))
_HEADER_OUTCOME = "header"
_QUARANTINE_SCHEMA = "file string, line string, reason string"
_COUNTS_SCHEMA = """outcome string, column_name string, n_lines bigint, n_absent bigint, n_null bigint,
    n_valid bigint, n_failed bigint"""

# Matches a quoted field, in which quotes are escaped by doubling.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


class QuarantineLimitError(SourceError):
    """Raised when the fraction of quarantined lines exceeds the caller's limit."""


def salvage_csv(
    spark: SparkSession,
    path: str,
    table: str,
    output: str,
    max_quarantined: float = 1.0,
) -> DataFrame:
    """Load the valid rows of a table's CSV file or directory and return the validation counts.

    Columns are matched by header. Unknown columns are ignored, and optional ones may be missing.
    A line is quarantined if it has more fields than the header, or if a required field is not
    valid. All other lines are stored, with absent and failed fields set to null. Repeated header
    lines, such as those in concatenated part files, are neither stored nor quarantined.

    The valid rows, quarantined lines and counts atomically replace those of the previous run.
    Nothing is published if a part file lacks the common header, or if the fraction of quarantined
    lines exceeds `max_quarantined` (0 to 1).
    """
    lines, header = _read_lines(spark, path, table)
    headers = next(csv.reader([header]))
    header_map = {
        column: find_header(column, headers) for column in COLUMN_TYPES[table]
    }
    if missing := [
        column_to_header(column)
        for column in REQUIRED_COLUMNS[table]
        if header_map[column] is None
    ]:
        raise SourceError(f"table {table}: {path} has no column {', '.join(missing)}")
    field_indices = {
        column: headers.index(name)
        for column, name in header_map.items()
        if name is not None
    }

    outcome_col = F.col("outcome")
    observation = Observation()
    count_exprs = [
        F.count_if((outcome_col == outcome) & (_state_column(column) == state)).alias(
            f"{outcome} {column} {name}"
        )
        for outcome, column, (state, name) in product(
            OUTCOMES, field_indices, enumerate(FIELD_STATES)
        )
    ]
    typed_cols = [
        F.when(outcome_col == STORED, F.col(column)).alias(column)
        for column in COLUMN_TYPES[table]
    ]
    raw_cols = [
        F.when(outcome_col != STORED, F.col(name)).alias(name) for name in lines.columns
    ]
    validated = (
        _validate_lines(lines, table, header, len(headers), field_indices)
        .observe(observation, *count_exprs)
        .select("outcome", *typed_cols, *raw_cols, "reason")
    )
    with publish_version(spark, output, "salvage") as build:
        validated.write.partitionBy("outcome").parquet(f"{build}/lines")
        _check_headers(
            spark,
            path,
            table,
            _read_by_outcome(spark, build, _QUARANTINE_SCHEMA, _HEADER_OUTCOME),
        )

        metrics, counts = observation.get, []
        for outcome, column in product(OUTCOMES, field_indices):
            state_counts = {
                f"n_{name}": metrics[f"{outcome} {column} {name}"]
                for name in FIELD_STATES
            }
            total = sum(state_counts.values())
            counts.append(
                {
                    "outcome": outcome,
                    "column_name": column,
                    "n_lines": total,
                    **state_counts,
                }
            )
        n_stored = counts[0]["n_lines"]
        n_quarantined = counts[-1]["n_lines"]
        if n_quarantined > max_quarantined * (n_stored + n_quarantined):
            raise QuarantineLimitError(
                f"table {table}: {n_quarantined} of {n_stored + n_quarantined} lines of {path} are"
                f" unusable; they are in {build}/lines/outcome={QUARANTINED}"
            )
        write_text(spark, f"{build}/counts.json", "\n".join(map(json.dumps, counts)))
    return spark.read.json(f"{build}/counts.json", _COUNTS_SCHEMA)


def read_validation_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest load's line counts per `outcome` and column, broken down by field state."""
    return spark.read.json(
        f"{get_current_build_path(spark, output)}/counts.json", _COUNTS_SCHEMA
    )


def read_valid_rows(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the latest load's valid rows using the schema of `table`."""
    return _read_by_outcome(
        spark, get_current_build_path(spark, output), TABLE_SCHEMAS[table], STORED
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read each quarantined `line` of the latest load, byte for byte, with its `file` and `reason`."""
    return _read_by_outcome(
        spark, get_current_build_path(spark, output), _QUARANTINE_SCHEMA, QUARANTINED
    )


def _read_lines(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, str]:
    """Return every `line` with its source `file`, and the first line of one file as the header."""
    try:
        text = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SourceError(f"table {table}: there is no file at {path}") from error
    header_row = text.filter(F.col("_metadata.file_block_start") == 0).first()
    if header_row is None:
        raise SourceError(f"table {table}: {path} is empty")
    return (
        text.select("_metadata.file_path", "value").toDF("file", "line"),
        header_row.value,
    )


def _validate_lines(
    lines: DataFrame,
    table: str,
    header: str,
    n_fields: int,
    field_indices: Mapping[str, int],
) -> DataFrame:
    """Add each column's parsed value and state, the `outcome` and the quarantine `reason` to `lines`."""
    line = F.col("line")
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    fields = F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))

    raw_fields, states = {}, {}
    values = {
        column: F.lit(None).cast(data_type)
        for column, data_type in COLUMN_TYPES[table].items()
    }
    for column, index in field_indices.items():
        text = F.col(f"{column}_field")
        raw_fields[f"{column}_field"] = _unquote(F.get("fields", index))
        values[column] = F.when(
            text != NULL_MARKER, text.try_cast(COLUMN_TYPES[table][column])
        )
        states[f"{column}_state"] = (
            F.when(text.isNull(), _ABSENT)
            .when(text == NULL_MARKER, _NULL)
            .when(F.col(column).isNotNull(), _VALID)
            .otherwise(_FAILED)
        )

    reasons = [F.when(F.size("fields") > n_fields, "extra fields")]
    for column in REQUIRED_COLUMNS[table]:
        state_messages = F.lit([f"{column} {name}" for name in FIELD_STATES])
        reasons.append(
            F.when(
                _state_column(column) != _VALID, state_messages[_state_column(column)]
            )
        )
    outcome = (
        F.when(line == header, _HEADER_OUTCOME)
        .when(F.col("reason").isNull(), STORED)
        .otherwise(QUARANTINED)
    )
    return (
        lines.withColumn("fields", fields)
        .withColumns(raw_fields)
        .withColumns(values)
        .withColumns(states)
        .withColumn("reason", F.nullif(F.concat_ws(", ", *reasons), F.lit("")))
        .withColumn("outcome", outcome)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def _state_column(column: str) -> Column:
    return F.col(f"{column}_state")


def _check_headers(
    spark: SparkSession, path: str, table: str, headers: DataFrame
) -> None:
    """Raise if a part file lacks the common header, since its column order may differ."""
    # The binaryFile source only lists files when the content column is not selected.
    part_files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    files = part_files.select(F.col("_metadata.file_path").alias("file"))
    if unmatched := files.join(headers, "file", "left_anti").first():
        raise SourceError(
            f"table {table}: {unmatched.file} lacks the header of the other parts"
        )


def _read_by_outcome(
    spark: SparkSession, build: str, schema: str, outcome: str
) -> DataFrame:
    lines = spark.read.schema(f"{schema}, outcome string").parquet(f"{build}/lines")
    return lines.filter(F.col("outcome") == outcome).drop("outcome")
