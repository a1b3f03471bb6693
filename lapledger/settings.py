"""Configurable drivers, seasons and thresholds for the jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Any

# Recommended Spark configuration. These settings affect performance, not results.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints from earlier iterations of the rating and network jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A report has thousands of expressions and hundreds of stages. These three settings reduce the
    # overhead of plan construction, explain output and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, executors query the driver for each class name during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # 1 MB of lap data is over 100,000 rows, enough to justify a task when cores are idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming jobs accept arbitrarily late data, so they never evict state. RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Each job reads only the ones it needs."""

    # ID of the report's focus driver, and the data source label shown in the report.
    focus: int = 830
    source_label: str = "Race results archive"

    # First year included in season tables and lap metrics.
    start_year: int = 2015

    # Season to split, and the inclusive round ranges to compare.
    split_year: int = 2025
    segments: tuple[tuple[int, int], ...] = ((1, 12), (13, 24))

    # Overtake rankings cover drivers with laps in at least `min_starts` races of a season.
    overtake_year: int = 2023
    min_starts: int = 10

    # Championship year and the contenders to compare, in display order. Labels default to surnames
    # unless one is provided for each contender.
    title_year: int = 2025
    contenders: tuple[int, ...] = (830, 846, 857)
    contender_labels: tuple[str, ...] = ()

    # Grand slams require lap timing data and a race long enough for "led every lap" to be meaningful.
    slam_since: int = 1982
    slam_min_laps: int = 20

    # Lap extract filters: drivers, season and inclusive round range.
    extract_drivers: tuple[int, ...] = (830, 846, 857)
    extract_year: int = 2025
    extract_rounds: tuple[int, int] = (13, 24)

    # Top-N limits for the leaderboards.
    top_lap_leaders: int = 5
    top_comebacks: int = 8
    top_by_volume: int = 10
    top_by_ratio: int = 8
    top_slam_holders: int = 8
    top_winners: int = 30

    # Points by finishing position, starting with first place, used to rescore every era.
    points_table: tuple[int, ...] = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

    # A lap is neutralised if even its fastest car was this many percent off the typical race pace.
    neutralised_pct: int = 20

    # A pit stop is an undercut if the car ahead pits within this many laps after it.
    undercut_laps: int = 5

    # A battle is at least `battle_laps` laps within `battle_ms` milliseconds of the same car.
    battle_laps: int = 3
    battle_ms: int = 1_000

    # Minimum lap counts for medium and long stints, and the minimum support for a frequent stint
    # pattern, as a percentage of a season's cars.
    stint_laps: tuple[int, int] = (10, 20)
    pattern_support_pct: int = 1

    # Tyre wear is measured on laps within this percentage of the car's best lap time.
    wear_margin_pct: int = 7

    # Reliability analysis requires lap timing data to determine how far a retired car got.
    reliability_since: int = 1982

    # Confidence level and number of resamples for the bootstrap interval around a season median.
    interval_pct: int = 95
    redraws: int = 1_000

    # Minimum number of rounds in a season phase.
    phase_rounds: int = 3

    # Minimum trigram similarity for two names to match.
    name_similarity_pct: int = 60

    # Number of entries in the rolling window for recent form.
    form_entries: int = 5

    # Career profiles are compared among drivers with at least `min_entries` entries.
    min_entries: int = 10
    top_similar: int = 5
    career_types: int = 5

    # The prediction models train on the years before this one and score the rest.
    score_from: int = 2025

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.name not in ("source_label", "contender_labels"):
                value = _validate_setting(
                    field.default, getattr(self, field.name), field.name
                )
                object.__setattr__(self, field.name, value)
        labels = self.contender_labels
        if not isinstance(labels, (list, tuple)) or len(labels) not in (
            0,
            len(self.contenders),
        ):
            raise ValueError(
                f"contender_labels must list one label per contender, not {labels!r}"
            )
        object.__setattr__(self, "contender_labels", tuple(map(str, labels)))
        for rounds in (*self.segments, self.extract_rounds):
            if len(rounds) != 2 or rounds[0] > rounds[1]:
                raise ValueError(
                    f"a range of rounds must be (first, last), not {rounds}"
                )
        top_n_fields = [
            field.name for field in fields(self) if field.name.startswith("top_")
        ]
        length_fields = ["form_entries", "undercut_laps", "battle_laps", "phase_rounds"]
        for name in (*top_n_fields, *length_fields, "career_types", "redraws"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("pattern_support_pct", "interval_pct", "name_similarity_pct"):
            if not 1 <= getattr(self, name) <= 100:
                raise ValueError(f"{name} must be from 1 to 100")
        if len(self.stint_laps) != 2 or self.stint_laps[0] > self.stint_laps[1]:
            raise ValueError(
                f"stint_laps must be (medium, long), not {self.stint_laps}"
            )


def _validate_setting(default: Any, value: Any, name: str) -> Any:
    """Validate that `value` matches the type and structure of `default`, converting lists to tuples."""
    if isinstance(default, tuple):
        if not isinstance(value, (list, tuple)) or not value:
            raise ValueError(f"{name} must be a non-empty list, not {value!r}")
        return tuple(_validate_setting(default[0], item, name) for item in value)
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} takes whole numbers, not {value!r}")
    return value


DEFAULT_SETTINGS = Settings()
