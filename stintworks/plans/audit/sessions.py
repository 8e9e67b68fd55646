"""Check that every session has a circuit, results, weather, laps and telemetry for each driver."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintworks.errors import RequestError, StoreError
from stintworks.operators.frames import (
    with_sql_columns,
    literal_frame,
    aggregate_by,
    union_all,
)
from stintworks.operators.joins import lookup_join
from stintworks.session import run_concurrently
from stintworks.sources.files import escape_glob
from stintworks.sources.schemas import (
    CIRCUIT_KEY,
    DRIVER_KEY,
    ENTRY_KEY,
    LAP_KEY,
    SESSION_KEY,
)
from stintworks.sources.store import (
    READ_ERRORS,
    Store,
    Tables,
    get_failure_reason,
    find_stores,
)
from stintworks.sources.workspace import checkpoint_reliably

log = logging.getLogger(__name__)

AUDITED_TABLES = (
    "race_sessions",
    "circuits",
    "race_results",
    "weather",
    "laps",
    "telemetry",
)

# Failures in the order they appear in `audit_status`. Any telemetry failure is listed last.
_FAILURE_CONDITIONS = {
    "Missing Circuit": "NOT circuit_exists",
    "No Results": "result_count = 0",
    "No Teams": "team_count = 0",
    "No Drivers": "driver_count = 0",
    "No Weather": "weather_count = 0",
    "No Laps": "lap_count = 0",
}

_SEASON_COUNTS = {
    "session_count": "count(*)",
    "no_circuit": "count_if(NOT circuit_exists)",
    "no_results": "count_if(result_count = 0)",
    "no_weather": "count_if(weather_count = 0)",
    "no_laps": "count_if(lap_count = 0)",
    "short_telemetry": "count_if(missing_telemetry > 0)",
    "failed_sessions": "count_if(audit_status <> 'OK')",
}

# A sampled lap with a null driver could belong to anyone, so no driver in its session is flagged.
_HAS_UNATTRIBUTED_SAMPLES = "driver_id IS NULL AND has_samples"
_LACKS_SAMPLES = "driver_id IS NOT NULL AND result_count > 0 AND NOT has_samples"


class SessionAudit(NamedTuple):
    """The status of every audited session, and whether all are 'OK'."""

    sessions: DataFrame
    all_passed: bool


class StoresAudit(NamedTuple):
    """Audit summaries per store and season, and the failure reason for each unreadable store."""

    seasons: DataFrame
    unreadable: dict[str, str]


def telemetry_failure_sql(missing_count: str, drivers: str) -> str:
    """Return SQL for the telemetry failure message of a session that has results.

    The expression is null if no driver is missing telemetry.
    """
    return f"""CASE WHEN {missing_count} = {drivers} THEN 'No Telemetry' WHEN {missing_count} > 0
        THEN concat('Missing Telemetry (', {missing_count}, '/', {drivers}, ' drivers)') END"""


def compute_session_statuses(tables: Tables) -> DataFrame:
    """Return each session with its counts and `audit_status`: 'OK' or 'FAIL (<failures>)'."""
    count_dfs = [
        aggregate_by(
            _summarise_session_drivers(tables),
            SESSION_KEY,
            missing_telemetry=f"IF(bool_or({_HAS_UNATTRIBUTED_SAMPLES}), 0, count_if({_LACKS_SAMPLES}))",
            driver_count="count_if(driver_id IS NOT NULL AND result_count > 0)",
            result_count="sum(result_count)",
            lap_count="sum(lap_count)",
        ),
        aggregate_by(
            tables["race_results"], SESSION_KEY, team_count="count(DISTINCT team_id)"
        ),
        aggregate_by(tables["weather"], SESSION_KEY, weather_count="count(*)"),
    ]
    circuits = tables["circuits"].selectExpr(*CIRCUIT_KEY, "true AS circuit_exists")
    sessions = lookup_join(tables["race_sessions"], circuits, CIRCUIT_KEY, "left")
    for count_df in count_dfs:
        sessions = sessions.join(count_df, [*SESSION_KEY], "left")
    count_columns = (
        "result_count team_count driver_count weather_count lap_count missing_telemetry"
    )
    session_counts = sessions.selectExpr(
        *SESSION_KEY,
        *(
            "event_name",
            "session_name",
            "coalesce(circuit_exists, false) AS circuit_exists",
        ),
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns.split()),
    )
    failure_exprs = [
        f"IF({condition}, '{message}', NULL)"
        for message, condition in _FAILURE_CONDITIONS.items()
    ]
    telemetry_failure = telemetry_failure_sql("missing_telemetry", "driver_count")
    failure_exprs.append(f"IF(result_count > 0, {telemetry_failure}, NULL)")
    with_failures = with_sql_columns(
        session_counts, faults=f"concat_ws(', ', {', '.join(failure_exprs)})"
    )
    status_expr = "IF(faults = '', 'OK', 'FAIL (' || faults || ')')"
    return with_sql_columns(with_failures, audit_status=status_expr).drop("faults")


def find_missing_telemetry(tables: Tables) -> DataFrame:
    """Find drivers with a result but no lap telemetry in an existing session."""
    flagged = _summarise_session_drivers(tables).where(
        f"({_LACKS_SAMPLES}) OR ({_HAS_UNATTRIBUTED_SAMPLES})"
    )
    candidates = checkpoint_reliably(
        lookup_join(flagged, tables["race_sessions"], SESSION_KEY, "left_semi")
    )
    confirmed = lookup_join(
        candidates,
        candidates.where(_HAS_UNATTRIBUTED_SAMPLES).select(*SESSION_KEY),
        SESSION_KEY,
        "left_anti",
    )
    driver_names = tables["drivers"].select(*DRIVER_KEY, "driver_name", "abbrevation")
    enriched = lookup_join(confirmed, driver_names, DRIVER_KEY, "left")
    return enriched.select(*ENTRY_KEY, "driver_name", "abbrevation", "lap_count")


def summarise_season_statuses(statuses: DataFrame) -> DataFrame:
    """Return each season's session counts by failure type, and whether all sessions passed."""
    all_passed_expr = "bool_and(audit_status = 'OK')"
    return aggregate_by(
        statuses, ["season"], **_SEASON_COUNTS, all_passed=all_passed_expr
    )


def audit_store(
    spark: SparkSession, location: str, season: int | None = None
) -> SessionAudit:
    """Audit a store or one of its seasons. Raises `StoreError` if a table cannot be opened."""
    store = Store(spark, location, inspect=True)
    tables = store.open_all(AUDITED_TABLES)
    if season is not None:
        tables = {
            name: df.where(f"season = {int(season)}") for name, df in tables.items()
        }
    statuses = checkpoint_reliably(compute_session_statuses(tables))
    failed, total = statuses.selectExpr(
        "count_if(audit_status <> 'OK')", "count(*)"
    ).first()
    if season is not None and not total:
        raise RequestError(f"{store} has no session of season {season}")
    if failed:
        log.warning("%d of %d sessions of %s failed the audit", failed, total, store)
    else:
        log.info("All %d sessions of %s passed the audit", total, store)
    return SessionAudit(statuses, all_passed=failed == 0)


def audit_stores(spark: SparkSession, folder: str) -> StoresAudit:
    """Audit every season in `folder`, which is either a store or holds one store per subfolder.

    An unreadable store is reported and the others are still audited.
    """
    root = Store(spark, folder, inspect=True)
    candidates = (
        [root] if _is_store(root) else find_stores(spark, f"{escape_glob(folder)}/*")
    )
    stores = [store for store in candidates if _is_store(store)]
    if not stores:
        raise StoreError(f"No season store found in {folder}")
    unreadable: dict[str, str] = {}

    def audit_seasons(store: Store) -> list[DataFrame]:
        try:
            seasons = summarise_season_statuses(
                compute_session_statuses(store.open_all(AUDITED_TABLES))
            )
            return [checkpoint_reliably(seasons.withColumn("store", lit(store.root)))]
        except READ_ERRORS as error:
            if len(season_stores := store.by_season()) > 1:
                return [
                    summary
                    for season_store in season_stores
                    for summary in audit_seasons(season_store)
                ]
            unreadable[str(store)] = get_failure_reason(error)
            log.warning("Could not audit %s: %s", store, unreadable[str(store)])
            return []

    summaries = [
        summary
        for results in run_concurrently(spark, audit_seasons, stores)
        for summary in results
    ]
    if not summaries:
        count_fields = ", ".join(f"{name} bigint" for name in _SEASON_COUNTS)
        schema = f"season int, {count_fields}, all_passed boolean, store string"
        summaries = [literal_frame(spark, [], schema)]
    return StoresAudit(union_all(summaries), unreadable)


def _is_store(store: Store) -> bool:
    return any(table in store for table in AUDITED_TABLES)


def _summarise_session_drivers(tables: Tables) -> DataFrame:
    """Compute `result_count`, `lap_count` and `has_samples` per session and driver."""
    sampled_laps = (
        tables["telemetry"]
        .select(*LAP_KEY)
        .distinct()
        .selectExpr("*", "true AS sampled")
    )
    laps = (
        tables["laps"]
        .select(*ENTRY_KEY, "lap_id")
        .join(sampled_laps, [*LAP_KEY], "left")
    )
    results = tables["race_results"].select(*ENTRY_KEY, "result_id")
    return aggregate_by(
        union_all([laps, results]),
        ENTRY_KEY,
        result_count="count(result_id)",
        lap_count="count(lap_id)",
        has_samples="count(sampled) > 0",
    )
