"""Machine learning jobs: driver similarity, career clustering, and podium and lap time prediction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.careers import RATES, career_rates
from lapledger.pace import collect_laps_per_car
from lapledger.results import race_entries
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import ensure_checkpoint_dir

# Rates range from 0 to 100. Grid level 0 is a single cell covering the full range, and each
# subsequent level halves the cell width.
_HIGHEST_RATE = 100
_WHOLE_SIDE = 128
_FINEST_LEVEL = 12

# Form is the podium rate over this many previous rounds, with a prior of one podium in four starts.
FORM_ROUNDS = 20

# Recent pace is the fastest of this many previous laps, enough to span a safety car period.
PACE_LAPS = 5
# Laps slower than this multiple of recent pace are treated as neutralised.
NEUTRALISED = 1.2
# Pace factors are quantised to this step and capped at this maximum to bound their cardinality.
FACTOR_STEP = 0.0005
MAX_FACTOR = 8
# Feature combinations with fewer training examples fall back to the factor for their `pit_cycle`.
MIN_EXAMPLES = 5


def similar_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the most similar career profiles for each driver with at least `min_entries` starts."""
    careers = career_rates(race_entries(spark, data_dir))
    profiles = careers.filter(F.col("starts") >= settings.min_entries).select(
        "driver_id", *RATES
    )
    return find_nearest_profiles(profiles, settings.top_similar)


def find_nearest_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Return each driver's exact `k` nearest neighbours by Euclidean distance between rates.

    Runs one search per distinct profile on a multi-level grid. The first pass searches the smallest
    enclosing cell with enough drivers to get an upper bound on the search radius. The second searches
    the few cells of about that size within the radius. Cell size adapts to density, so the number
    of comparisons grows linearly rather than quadratically with the number of drivers.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()

    def get_grid_index(rate: Column) -> Column:
        return F.floor(rate * F.pow(2, "level") / _WHOLE_SIDE)

    def encode_cell_id(indices: Iterable[Column]) -> Column:
        """Bit-pack the level and per-rate grid indices into one ID. Finer levels get higher IDs."""
        cell_id = F.col("level").cast("long")
        for index in indices:
            cell_id = F.shiftleft(cell_id, _FINEST_LEVEL) + index
        return cell_id

    # Drivers with identical rates are interchangeable, so keep at most k + 1 per profile.
    profile_window = Window.partitionBy(*RATES).orderBy("driver_id")
    profile_cells = (
        profiles.withColumn("twin", F.row_number().over(profile_window))
        .filter(F.col("twin") <= k + 1)
        .checkpoint()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL))))
        .withColumn(
            "cell", encode_cell_id(get_grid_index(F.col(rate)) for rate in RATES)
        )
    )
    candidates = profile_cells.select(
        "cell", F.struct("driver_id", *RATES).alias("other")
    )
    distance = F.sqrt(sum((F.col(rate) - F.col("other")[rate]) ** 2 for rate in RATES))
    distance_window = Window.partitionBy("driver_id").orderBy(
        "distance", "other.driver_id"
    )

    def find_nearest_in_cells(cells: DataFrame) -> DataFrame:
        return (
            cells.join(candidates, "cell")
            .withColumn("distance", distance)
            .filter(F.col("distance") <= F.col("radius"))
            .withColumn("place", F.row_number().over(distance_window))
            .filter(F.col("place") <= k + 1)
        )

    eligible_cells = (
        profile_cells.groupBy("cell")
        .count()
        .filter((F.col("count") > k) | (F.col("cell") == 0))
    )
    initial_cells = (
        profile_cells.filter(F.col("twin") == 1)
        .join(eligible_cells.checkpoint(), "cell")
        .groupBy("driver_id", *RATES)
        .agg(F.max("cell").alias("cell"), F.lit(float("inf")).alias("radius"))
    )
    # Choose a level at which the search range overlaps at most three cells per dimension.
    radius = F.col("radius")
    level = F.greatest(F.floor(F.log2(_WHOLE_SIDE / radius)), F.lit(0))
    search_cells = (
        find_nearest_in_cells(initial_cells)
        .groupBy("driver_id", *RATES)
        .agg((F.max("distance") + 1e-9).alias("radius"))
        .withColumn("level", F.least(level, F.lit(_FINEST_LEVEL)))
    )
    for rate in RATES:
        low = get_grid_index(F.greatest(F.col(rate) - radius, F.lit(0)))
        high = get_grid_index(F.least(F.col(rate) + radius, F.lit(_HIGHEST_RATE)))
        search_cells = search_cells.withColumn(
            f"{rate}_index", F.explode(F.sequence(low, high))
        )
    search_cells = search_cells.withColumn(
        "cell", encode_cell_id(F.col(f"{rate}_index") for rate in RATES)
    )

    # Checkpoint to force a separate shuffle for the join, so AQE can split skewed partitions.
    neighbour = F.struct("distance", F.col("other.driver_id").alias("similar_id"))
    neighbours_by_profile = (
        find_nearest_in_cells(search_cells)
        .groupBy(*RATES)
        .agg(F.sort_array(F.collect_list(neighbour)).alias("nearest"))
        .checkpoint()
    )
    neighbours_excluding_self = F.filter(
        "nearest", lambda other: other.similar_id != F.col("driver_id")
    )
    return (
        profiles.join(neighbours_by_profile, RATES)
        .select(
            "driver_id",
            F.posexplode(F.slice(neighbours_excluding_self, 1, k)).alias(
                "nearer", "other"
            ),
        )
        .withColumn("place", F.col("nearer") + 1)
        .select("driver_id", "place", "other.similar_id", "other.distance")
    )


def driver_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster drivers with at least `min_entries` starts by their career rates."""
    careers = career_rates(race_entries(spark, data_dir))
    profiles = careers.filter(F.col("starts") >= settings.min_entries).select(
        "driver_id", *RATES
    )
    return career_types(profiles, settings.career_types)


def career_types(profiles: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Fit k-means on the rates and add a `cluster` column, numbered from least to most successful."""
    ensure_checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    if k == 1 or profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    assembled = VectorAssembler(inputCols=RATES, outputCol="features").transform(
        profiles
    )
    model = KMeans(k=k, seed=seed, tol=0.1).fit(assembled)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = F.lit(
        sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    )
    cluster = F.array_position(cluster_order, F.col("prediction")).cast("int") - 1
    return model.transform(assembled).select(
        *profiles.columns, cluster.alias("cluster")
    )


def podium_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict podium probability for recent entries, to identify drivers who beat expectations.

    Trains a logistic regression on `podium_features` for the years before `score_from`.
    """
    ensure_checkpoint_dir(spark)
    examples = podium_features(spark, data_dir).checkpoint()
    output_cols = ["result_id", *CAR_KEY, "year", "podium"]
    feature_cols = [name for name in examples.columns if name not in output_cols]

    train_df = examples.filter(F.col("year") < settings.score_from)
    entry_count, podium_count = train_df.agg(F.count("*"), F.count_if("podium")).first()
    if 0 < podium_count < entry_count:
        assembled = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(train_df.withColumn("label", F.col("podium").cast("double")))
        model = LogisticRegression(regParam=1e-3, tol=1e-3).fit(assembled)
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        # Fall back to a Laplace-smoothed base rate if the training set has fewer than two classes.
        probability = F.lit((podium_count + 1) / (entry_count + 2))
    scoring_df = examples.filter(F.col("year") >= settings.score_from)
    return scoring_df.select(*output_cols, probability.alias("probability"))


def podium_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pre-race features for each entry, excluding same-round outcomes to avoid target leakage."""
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    qualifying = spark.read.schema(schemas.QUALIFYING_SCHEMA).parquet(
        f"{data_dir}/qualifying.parquet"
    )
    entries = race_entries(spark, data_dir)
    is_podium = F.coalesce(F.col("finish") <= 3, F.lit(False))

    def compute_form(key_col: str, output_col: str) -> DataFrame:
        """Compute podium log odds over previous rounds, aggregating to one row per round first."""
        lookback_window = (
            Window.partitionBy(key_col)
            .orderBy("year", "round")
            .rowsBetween(-FORM_ROUNDS, -1)
        )
        podiums = F.zeroifnull(F.sum("hits").over(lookback_window)) + 1
        non_podiums = F.zeroifnull(F.sum("misses").over(lookback_window)) + 3
        return (
            entries.groupBy(key_col, "year", "round")
            .agg(
                F.count_if(is_podium).alias("hits"),
                F.count_if(~is_podium).alias("misses"),
            )
            .select(
                key_col, "year", "round", F.ln(podiums / non_podiums).alias(output_col)
            )
        )

    grid_sizes = results.groupBy("race_id").agg(
        F.greatest(F.max("grid"), F.lit(1.0)).alias("field")
    )
    qualifying_positions = (
        qualifying.filter(F.col("position") > 0)
        .groupBy(*CAR_KEY)
        .agg(F.min("position").alias("qualified"))
    )
    # Impute a missing grid position as the grid size plus one, and a missing qualifying position
    # as the start position.
    start_position = F.when(F.col("grid") > 0, F.col("grid")).otherwise(
        F.col("field") + 1
    )
    return (
        entries.join(
            compute_form("driver_id", "driver_form"), ["driver_id", "year", "round"]
        )
        .join(
            compute_form("constructor_id", "team_form"),
            ["constructor_id", "year", "round"],
        )
        .join(grid_sizes, "race_id")
        .join(qualifying_positions, CAR_KEY, "left")
        .select(
            "result_id",
            *CAR_KEY,
            "year",
            is_podium.alias("podium"),
            F.ln(start_position).alias("log_start"),
            F.ln(F.coalesce("qualified", start_position)).alias("log_qualified"),
            F.ln("field").alias("log_field"),
            (start_position == 1).cast("double").alias("starts_on_pole"),
            (start_position <= 3).cast("double").alias("starts_in_top_three"),
            F.col("grid").isNull().cast("double").alias("has_no_slot"),
            "driver_form",
            "team_form",
        )
    )


def lap_time_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict lap times for recent seasons, to help detect unusually slow laps.

    The prediction is the car's recent pace times a factor fitted on earlier years for each
    combination of `pit_cycle` (pit stop phase) and `disturbance` (disruption on preceding laps).
    Factors are medians, so they are robust to outliers such as an hour-long red-flag lap.
    Falls back to the previous lap time when no factor is available.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    is_train = F.col("year") < settings.score_from
    train_df = build_lap_features(
        lap_times.join(races.filter(is_train), "race_id", "left_semi"), pit_stops
    )
    scoring_df = build_lap_features(
        lap_times.join(races.filter(~is_train), "race_id", "left_semi"), pit_stops
    )

    factor = F.least(
        F.greatest(F.col("actual_ms") / F.col("pace_ms"), F.lit(0)), F.lit(MAX_FACTOR)
    )
    ensure_checkpoint_dir(spark)
    median_factors = (
        train_df.filter(F.col("pace_ms") > 0)
        .groupBy(
            "pit_cycle", "disturbance", F.rint(factor / FACTOR_STEP).alias("steps")
        )
        .count()
        .rollup("pit_cycle", "disturbance")
        .agg(
            (F.percentile("steps", 0.5, F.col("count")) * FACTOR_STEP).alias("factor"),
            F.sum("count").alias("seen"),
        )
        .filter(F.col("seen") >= MIN_EXAMPLES)
        .checkpoint()
    )
    # Safe to broadcast: at most 8 `pit_cycle` and 72 `disturbance` values regardless of input size.
    pit_cycle_factors = median_factors.filter(F.col("disturbance").isNull()).select(
        "pit_cycle", F.col("factor").alias("cycle_factor")
    )
    predicted = F.coalesce(
        F.col("pace_ms") * F.coalesce("factor", "cycle_factor"), "previous_ms"
    )
    return (
        scoring_df.join(
            F.broadcast(median_factors), ["pit_cycle", "disturbance"], "left"
        )
        .join(F.broadcast(pit_cycle_factors), "pit_cycle", "left")
        .select(*LAP_KEY, "previous_ms", "actual_ms", predicted.alias("predicted_ms"))
    )


def build_lap_features(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Build features for each timed lap that directly follows another timed lap.

    Features use only the car's previous laps and its pit stops up to and including the current lap.
    """
    lap, pace = F.col("this.lap"), F.col("pace_ms")
    lags = {n: F.get("laps", F.col("slot") - n) for n in range(1, PACE_LAPS + 1)}
    pit_flags = [F.array_contains("pit_laps", lap - n).cast("int") for n in range(3)]
    slow_flags = {
        n: (lags[n].milliseconds > NEUTRALISED * pace).eqNullSafe(True).cast("int")
        for n in lags
    }
    # Bucket the previous lap's gap to recent pace on a log2 scale, from 0.4% (0) to 100% (8).
    scaled_pace_gap = 256 * (F.try_divide(lags[1].milliseconds, pace) - 1)
    gap_bucket = F.floor(
        F.log2(F.least(F.greatest(scaled_pace_gap, F.lit(1)), F.lit(256)))
    )
    return (
        collect_laps_per_car(
            lap_times.filter(F.col("milliseconds").isNotNull()),
            pit_stops,
            "milliseconds",
        )
        .select("*", F.posexplode("laps").alias("slot", "this"))
        .filter(lags[1].lap == lap.cast("long") - 1)
        .withColumn(
            "pace_ms", F.least(*(prev_lap.milliseconds for prev_lap in lags.values()))
        )
        .select(
            *CAR_KEY,
            lap,
            lags[1].milliseconds.alias("previous_ms"),
            F.col("this.milliseconds").alias("actual_ms"),
            "pace_ms",
            (pit_flags[0] + 2 * pit_flags[1] + 4 * (lap == 2).cast("int")).alias(
                "pit_cycle"
            ),
            (
                pit_flags[2] + 2 * slow_flags[2] + 4 * slow_flags[3] + 8 * gap_bucket
            ).alias("disturbance"),
        )
    )
