"""Find duplicate and near-duplicate driver names using a similarity join on character trigrams."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import skew_safe_left_join
from lapledger.results import SPACES
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import ensure_checkpoint_dir

# Maximum set size for two-token join keys. The key count grows quadratically with set size.
_PAIRED_UP_TO = 48

# 64-bit columns holding a bitmap sketch of the tokens that follow a join key.
_SKETCH = ("low_bits", "high_bits")


def driver_name_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairs of similar names, which may be duplicate drivers or be confused in a report.

    Drivers are grouped by normalised name and represented by their lowest id, with the group size
    in `drivers`. A name shared by several drivers yields a single self-match rather than every
    pair. `similarity` is the Jaccard similarity of the two names' character trigrams.
    """
    drivers = spark.read.schema(schemas.DRIVERS_SCHEMA).parquet(
        f"{data_dir}/drivers.parquet"
    )
    ensure_checkpoint_dir(spark)

    padded_name = F.concat(F.lit(" "), "name", F.lit(" "))
    trigrams = F.array_distinct(
        F.regexp_extract_all(padded_name, F.lit("(?s)(?=(...))."))
    )
    names = (
        drivers.withColumn(
            "name", normalise_name(F.concat_ws(" ", "forename", "surname"))
        )
        .groupBy("name")
        .agg(
            F.struct(
                F.min("driver_id").alias("first"), F.count("*").alias("drivers")
            ).alias("id")
        )
        .select("id", trigrams.alias("tokens"))
        .checkpoint()
    )
    duplicate_names = names.filter((F.col("id.drivers") > 1) & (F.size("tokens") > 0))
    return (
        find_similar_sets(names, settings.name_similarity_pct)
        .union(duplicate_names.select("id", "id", F.lit(1.0)))
        .select(
            "id.first", "other_id.first", "id.drivers", "other_id.drivers", "similarity"
        )
        .toDF("driver_id", "other_id", "drivers", "other_drivers", "similarity")
    )


def normalise_name(name: Column) -> Column:
    """Lowercase `name`, strip accents, expand ligatures, and trim and collapse whitespace."""

    # Spark has no built-in Unicode normalisation.
    @F.arrow_udf("string")
    def normalise_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    unaccented = F.regexp_replace(
        normalise_nfkd(F.make_valid_utf8(name)), r"\p{Mn}", ""
    )
    return F.trim(F.regexp_replace(F.lower(unaccented), f"[{SPACES}]+", " "))


def find_similar_sets(
    token_sets: DataFrame, min_pct: int, shard_rows: int = 1_000
) -> DataFrame:
    """Return all row pairs whose `tokens` have a Jaccard `similarity` of `min_pct` percent or more.

    Each row of `token_sets` must have a unique `id` and an array of distinct tokens. The input is
    scanned twice. Each pair is returned once, with `id` < `other_id`. Empty sets never match.
    """
    sorted_sets = _sort_tokens_by_frequency(token_sets)
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    union_size = F.size("tokens") + F.size("other_tokens") - overlap
    return (
        generate_candidate_pairs(sorted_sets, min_pct, shard_rows)
        .join(sorted_sets, "id")
        .join(sorted_sets.toDF("other_id", "other_tokens"), "other_id")
        .filter(
            overlap * (100 + min_pct)
            >= (F.size("tokens") + F.size("other_tokens")) * min_pct
        )
        .select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
            (overlap / union_size).alias("similarity"),
        )
    )


def generate_candidate_pairs(
    sorted_sets: DataFrame, min_pct: int, shard_rows: int
) -> DataFrame:
    """Generate candidate pairs with no false negatives. All sets must use the same token order.

    Three filters remove nearly all dissimilar pairs:

    - Prefix filter (Wang, Li and Feng, 2012): if two sets share k tokens, the first shared token
      precedes the last k - 1 tokens of each, and the second falls in a prefix one token longer.
      Sets are therefore indexed only by token pairs from that prefix. With the rarest tokens first,
      a frequent token is seldom part of a join key, and never the whole key of a small set.
    - Positional filter (Xiao, Wang, Lin and Yu, 2008): drops a pair if too few tokens follow the
      key in either set.
    - Bitmap filter (Sandes, Teodoro and Melo, 2020): drops a pair if the tokens after the key
      differ too much. Each token sets one bit of a sketch, so a bit set on only one side implies a
      token missing from the other.

    Any remaining hot keys are split into shards of about `shard_rows` sets.
    """
    size, key = F.size("tokens"), F.col("key")
    # The smaller set of a pair needs proportionally more overlap. Its size determines the key type.
    index_overlap = F.ceil(size * 2 * min_pct / (100 + min_pct))
    probe_overlap = F.ceil(size * min_pct / 100)
    use_pairs = (index_overlap >= 2) & (size <= _PAIRED_UP_TO)
    index_keys = _build_prefix_keys(
        sorted_sets, index_overlap, singles=~use_pairs, pairs=use_pairs
    )
    probe_keys = _build_prefix_keys(
        sorted_sets, probe_overlap, F.lit(True), pairs=probe_overlap <= _PAIRED_UP_TO
    )

    shard_counts = index_keys.groupBy("key").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    all_keys = index_keys.withColumn("smaller", F.lit(True)).union(
        probe_keys.select("*", F.lit(False))
    )
    with_shards = skew_safe_left_join(
        all_keys, shard_counts.filter(F.col("shards") > 1), ["key"], spread=F.col("id")
    )
    num_shards = F.coalesce("shards", F.lit(1))
    entry = F.struct("size", "id", "reach", *_SKETCH)
    index_side = with_shards.filter(F.col("smaller")).select(
        key, F.pmod(F.xxhash64("id"), num_shards).alias("shard"), entry.alias("small")
    )
    probe_side = with_shards.filter(~F.col("smaller")).select(
        key,
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        entry.alias("large"),
    )
    small, large = F.col("small"), F.col("large")
    scaled_min_overlap = (small.size + large.size) * min_pct
    hamming_distance = sum(
        F.bit_count(small[bits].bitwiseXOR(large[bits])) for bits in _SKETCH
    )
    return (
        index_side.join(probe_side.hint("merge"), ["key", "shard"])
        .filter(
            (small.reach + large.reach - hamming_distance) * (100 + min_pct)
            >= 2 * scaled_min_overlap
        )
        .filter(
            F.least(small.reach, large.reach) * (100 + min_pct) >= scaled_min_overlap
        )
        .filter(F.struct(small.size, small.id) < F.struct(large.size, large.id))
        .select(F.col("small.id"), F.col("large.id").alias("other_id"))
        .distinct()
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending document frequency, dropping empty sets."""
    tokens = token_sets.select("id", F.explode("tokens").alias("token"))
    return (
        skew_safe_left_join(
            tokens, tokens.groupBy("token").count(), ["token"], spread=F.col("id")
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).token.alias(
                "tokens"
            )
        )
        .checkpoint()
    )


def _build_prefix_keys(
    sorted_sets: DataFrame, min_overlap: Column, singles: Column, pairs: Column
) -> DataFrame:
    """Build prefix join keys for sets that must share at least `min_overlap` tokens with a match.

    `reach` is the maximum possible overlap if the tokens in `key` are the first shared tokens. The
    `_SKETCH` columns hold a bitmap of the tokens that follow the key.
    """
    size, position = F.size("tokens"), F.col("place")
    max_unmatched = (size - min_overlap).cast("int")
    # A partner index of -1 denotes a single-token key.
    min_partner_index = F.when(singles & (position <= max_unmatched), -1).otherwise(0)
    max_partner_index = F.when(pairs, position - 1).otherwise(-1)
    bit_indices = F.transform(
        "tokens", lambda token: F.pmod(F.hash(token), 64 * len(_SKETCH))
    )

    def build_sketch_word(word_index: int) -> Column:
        def set_bit(acc: Column, bit_index: Column) -> Column:
            mask = F.call_function(
                "shiftleft",
                (F.shiftright(bit_index, 6) == word_index).cast("long"),
                bit_index,
            )
            return acc.bitwiseOR(mask)

        return F.aggregate(
            F.slice("slots", position + 2, size), F.lit(0).cast("long"), set_bit
        )

    return (
        sorted_sets.withColumn("slots", bit_indices)
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, max_unmatched + 2)).alias(
                "place", "token"
            ),
        )
        .filter(min_partner_index <= max_partner_index)
        .withColumns({bits: build_sketch_word(i) for i, bits in enumerate(_SKETCH)})
        .withColumn(
            "partner", F.explode(F.sequence(min_partner_index, max_partner_index))
        )
        .select(
            F.xxhash64(F.get("tokens", "partner"), "token").alias("key"),
            "id",
            size.alias("size"),
            (size - position + (F.col("partner") >= 0).cast("int")).alias("reach"),
            *_SKETCH,
        )
    )


# Brute-force DuckDB reference query for the default settings. DuckDB strips accents but does not
# decompose ligatures or similar characters, so results match only for names without them.
DRIVER_NAME_MATCHES_SQL = r"""
WITH plain AS (
    SELECT driver_id, trim(regexp_replace(lower(strip_accents(forename || ' ' || surname)),
                                          '[\s\x{0b}\x{85}\pZ]+', ' ', 'g')) AS name
    FROM drivers),
names AS (
    SELECT min(driver_id) AS driver_id, count(*) AS drivers,
           list_distinct([(' ' || name || ' ')[n + 1:n + 3] FOR n IN range(length(name))]) AS grams
    FROM plain WHERE name != '' GROUP BY name)
SELECT a.driver_id, b.driver_id AS other_id, a.drivers, b.drivers AS other_drivers,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM names a JOIN names b ON a.driver_id <= b.driver_id
WHERE similarity >= 0.6 AND (a.driver_id < b.driver_id OR a.drivers > 1)"""
