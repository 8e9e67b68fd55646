"""Build the training sets for the pit model.

Each starts from finishers' laps joined to their race results. They differ in the weather they join:
every reading in the session, the session aggregate, or the latest reading as of the end of the lap.
"""

from pyspark.sql import DataFrame

from stintworks.functions.stored_text import parse_integer, parse_iso_seconds, number
from stintworks.operators.as_of import as_of_join
from stintworks.operators.frames import (
    with_pushdown_barrier,
    with_sql_columns,
    literal_frame,
    aggregate_by,
    union_all,
)
from stintworks.operators.joins import fan_out_join, lookup_join
from stintworks.plans.cubes import layer
from stintworks.sources.schemas import ENTRY_KEY, SESSION_KEY
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

TRAINING_TABLES = ("laps", "race_sessions", "weather", "race_results")

# Model input columns, in feature vector order.
FEATURES = (
    *("lap_number", "tyre_life", "track_temp", "rainfall"),
    *("is_soft", "is_medium", "is_hard", "position_delta"),
)
WEATHER_FEATURES = ("track_temp", "rainfall")
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
COMPOUND_FLAGS = {
    f"is_{name.lower()}": f"INT(compound <=> '{name}')" for name in DRY_COMPOUNDS
}

# Position gains are clipped to +/- this value, then min-max scaled to weights from 0.1 to 2.
MAX_GAIN = 10
_WEIGHT_EXPR = "0.1D + 1.9D * (gain - gains.low) / (gains.high - gains.low + 0.000001D)"

MIN_PITTED_ROWS = 5

LAP_RESULT_KEY = ("season", "lap_id", "result_id")
_TIME_BUCKET_SECONDS = 300


def build_rows_per_reading(tables: Tables) -> DataFrame:
    """Build one weighted row for each pair of lap and weather reading in the same session."""
    joined = fan_out_join(
        *_prepare_pairs_and_readings(tables), SESSION_KEY, "weather_id"
    )
    return joined.select(
        *LAP_RESULT_KEY, "weather_id", *FEATURES, "pitted", "sample_weight"
    )


def aggregate_rows_per_reading(tables: Tables) -> DataFrame:
    """Build the pre-aggregated equivalent of `build_rows_per_reading`.

    Identical rows in a session become one row with a `row_count` and their summed weight. Laps
    and readings are aggregated before the join, so each session's output size depends on its
    number of distinct values rather than on its row count.
    """
    lap_results, readings = _prepare_pairs_and_readings(tables)
    lap_features = [feature for feature in FEATURES if feature not in WEATHER_FEATURES]
    lap_counts = aggregate_by(
        with_sql_columns(lap_results, is_weighted="sample_weight IS NOT NULL"),
        [*SESSION_KEY, *lap_features, "pitted", "is_weighted"],
        laps="count(*)",
        weight="sum(sample_weight)",
    )
    reading_counts = aggregate_by(
        readings, [*SESSION_KEY, *WEATHER_FEATURES], readings="count(*)"
    )
    return fan_out_join(
        lap_counts, reading_counts, SESSION_KEY, "track_temp"
    ).selectExpr(
        *FEATURES,
        "pitted",
        "weight * readings AS sample_weight",
        "laps * readings AS row_count",
    )


def build_rows_with_session_weather(tables: Tables) -> DataFrame:
    """Build one weighted row per lap with its session's mean track temperature and max rainfall."""
    weather = layer.session_weather(tables).where("track_temp IS NOT NULL")
    sessions = weather.selectExpr(
        *SESSION_KEY, "track_temp", "DOUBLE(rainfall) AS rainfall"
    )
    return _build_weighted_pairs(tables, sessions).select(
        *LAP_RESULT_KEY, *FEATURES, "pitted", "sample_weight"
    )


def build_rows_with_latest_weather(tables: Tables) -> DataFrame:
    """Join each lap to the latest weather reading as of its end time, to avoid data leakage."""
    seconds_expr = f"{parse_iso_seconds('session_time')} AS seconds"
    laps = as_of_join(
        _laps(tables, seconds_expr),
        _parse_weather_readings(tables, seconds_expr),
        "reading",
        key=SESSION_KEY,
        time="seconds",
        tie_break="weather_id",
        block_width=_TIME_BUCKET_SECONDS,
        row_id=["lap_id"],
    )
    projected = laps.selectExpr(
        *(*ENTRY_KEY, "lap_id"),
        *("reading.weather_id", "tyre_life", "reading.track_temp", "reading.rainfall"),
        *("seconds - reading.seconds AS reading_age_sec", "pitted"),
    )
    return lookup_join(projected, _get_finishers(tables), ENTRY_KEY).select(
        *LAP_RESULT_KEY,
        "weather_id",
        "tyre_life",
        *WEATHER_FEATURES,
        "reading_age_sec",
        "pitted",
    )


def build_readiness_report(tables: Tables) -> DataFrame:
    """Report `build_rows_per_reading` row counts per season and for 'all', without running it."""
    lap_aggregations = {
        "laps": "count(*)",
        "stops": "sum(pitted)",
        "full_laps": "count(lap_number)",
    }
    lap_counts = aggregate_by(_laps(tables), ENTRY_KEY, **lap_aggregations)
    result_counts = aggregate_by(
        _get_finishers(tables),
        ENTRY_KEY,
        results="count(*)",
        full_results="count(gain)",
    )
    reading_counts = aggregate_by(
        _parse_weather_readings(tables),
        SESSION_KEY,
        readings="count(*)",
        full_readings="count(rainfall)",
    )
    count_exprs = {
        "training_rows": "laps * results * readings",
        "pitted_rows": "stops * results * readings",
        "pitted_laps": "stops",
        "unusable_rows": "laps * results * readings - full_laps * full_results * full_readings",
    }
    entry_counts = lookup_join(
        lap_counts.join(result_counts, [*ENTRY_KEY]), reading_counts, SESSION_KEY
    )
    with_all_seasons = union_all(
        [entry_counts, tables["race_sessions"].select("season")]
    )
    rollup_input = union_all(
        [
            with_sql_columns(
                with_all_seasons, store_name="explode(array(STRING(season), 'all'))"
            ),
            literal_frame(
                lap_counts.sparkSession, [{"store_name": "all"}], "store_name string"
            ),
        ]
    )
    total_exprs = {
        name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()
    }
    report = aggregate_by(rollup_input, ["store_name"], **total_exprs)
    return with_sql_columns(report, enough_data=f"pitted_rows >= {MIN_PITTED_ROWS}")


def _laps(tables: Tables, *extra_exprs: str) -> DataFrame:
    laps = tables["laps"].selectExpr(
        *ENTRY_KEY,
        "lap_id",
        *(
            f"{parse_integer(name)} AS {name}"
            for name in ("lap_number", "tyre_life", "lap_position")
        ),
        *(f"{sql} AS {name}" for name, sql in COMPOUND_FLAGS.items()),
        "INT(pit_in_time IS NOT NULL) AS pitted",
        *extra_exprs,
    )
    required_columns = ["tyre_life", "lap_position"]
    return with_pushdown_barrier(laps, *required_columns).dropna(
        subset=required_columns
    )


def _get_finishers(tables: Tables) -> DataFrame:
    gain_expr = f"BIGINT({parse_integer('grid_position')}) - {parse_integer('classified_position')}"
    finish_expr = parse_integer("finish_position")
    results = (
        tables["race_results"]
        .where("finish_status = 'Finished'")
        .selectExpr(
            *ENTRY_KEY, "result_id", f"{finish_expr} AS finish", f"{gain_expr} AS gain"
        )
        .where("finish IS NOT NULL")
    )
    clipped = with_sql_columns(
        results, gain=f"IF(abs(gain) > {MAX_GAIN}, sign(gain) * {MAX_GAIN}, gain)"
    )
    return lookup_join(clipped, tables["race_sessions"], SESSION_KEY, "left_semi")


def _parse_weather_readings(tables: Tables, *extra_exprs: str) -> DataFrame:
    feature_exprs = (f"DOUBLE({number(name)}) AS {name}" for name in WEATHER_FEATURES)
    readings = tables["weather"].selectExpr(
        *SESSION_KEY, "weather_id", *feature_exprs, *extra_exprs
    )
    return with_pushdown_barrier(readings, "track_temp").where("track_temp IS NOT NULL")


def _prepare_pairs_and_readings(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return weighted lap-result pairs for sessions with weather readings, and those readings.

    The readings are materialised so that they are parsed only once.
    """
    readings = written(_parse_weather_readings(tables))
    return (
        _build_weighted_pairs(tables, readings.select(*SESSION_KEY).distinct()),
        readings,
    )


def _build_weighted_pairs(tables: Tables, sessions: DataFrame) -> DataFrame:
    """Join the laps in `sessions` to their race results, weighting rows by positions gained.

    The join is materialised so that computing the min and max gain does not rerun it.
    """
    finishers = lookup_join(_get_finishers(tables), sessions, SESSION_KEY)
    lap_results = written(lookup_join(_laps(tables), finishers, ENTRY_KEY))
    gain_range = lap_results.selectExpr(
        "struct(min(gain) AS low, max(gain) AS high)"
    ).scalar()
    return with_sql_columns(
        lap_results.withColumn("gains", gain_range),
        position_delta="try_subtract(finish, lap_position)",
        sample_weight=_WEIGHT_EXPR,
    )
