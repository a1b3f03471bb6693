"""Schemas for the ten archive tables, and the grouping and join keys used by the jobs."""

RACES_SCHEMA = "race_id bigint, year int, round int, name string, date date"
DRIVERS_SCHEMA = "driver_id bigint, forename string, surname string"
CONSTRUCTORS_SCHEMA = "constructor_id bigint, name string"
STATUS_CODES_SCHEMA = "status_id bigint, status string"
RESULTS_SCHEMA = """result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint,
    status_id bigint, grid int, position int, position_text string, points double, rank int"""
QUALIFYING_SCHEMA = """qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint,
    position int, q1 string, q2 string, q3 string"""
LAP_TIMES_SCHEMA = """race_id bigint, driver_id bigint, lap int, position int, time_text string,
    milliseconds bigint"""
PIT_STOPS_SCHEMA = (
    "race_id bigint, driver_id bigint, stop int, lap int, milliseconds bigint"
)
SPRINTS_SCHEMA = "sprint_id bigint, race_id bigint, driver_id bigint, points double"
STANDINGS_SCHEMA = "standing_id bigint, race_id bigint, driver_id bigint, position int"

TABLE_SCHEMAS = {
    "races": RACES_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "constructors": CONSTRUCTORS_SCHEMA,
    "status_codes": STATUS_CODES_SCHEMA,
    "results": RESULTS_SCHEMA,
    "qualifying": QUALIFYING_SCHEMA,
    "lap_times": LAP_TIMES_SCHEMA,
    "pit_stops": PIT_STOPS_SCHEMA,
    "sprint_results": SPRINTS_SCHEMA,
    "driver_standings": STANDINGS_SCHEMA,
}

# Column name to data type mapping for each table.
COLUMN_TYPES = {
    table: dict(map(str.split, schema.split(",")))
    for table, schema in TABLE_SCHEMAS.items()
}

# Columns that must be populated for a row to be valid, by table.
REQUIRED_COLUMNS = {
    "races": ("race_id", "year", "round", "name", "date"),
    "drivers": ("driver_id", "forename", "surname"),
    "constructors": ("constructor_id", "name"),
    "status_codes": ("status_id", "status"),
    "results": (
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "status_id",
        "points",
    ),
    "qualifying": ("qualify_id", "race_id", "driver_id", "constructor_id"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "pit_stops": ("race_id", "driver_id", "stop", "lap"),
    "sprint_results": ("sprint_id", "race_id", "driver_id", "points"),
    "driver_standings": ("standing_id", "race_id", "driver_id"),
}

# A car is one driver in one race. A team is one constructor's cars in one race.
CAR_KEY = ["race_id", "driver_id"]
LAP_KEY = ["race_id", "driver_id", "lap"]
TEAM_KEY = ["race_id", "constructor_id"]

# A season is a calendar year. Multiple races in a season may share a round number.
DRIVER_SEASON_KEY = ["year", "driver_id"]
TEAM_SEASON_KEY = ["year", "constructor_id"]
