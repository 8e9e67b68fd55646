"""Load sessions on request by season, event and session number."""

import logging

from pyspark.sql import DataFrame, Row

from stintworks.operators.frames import with_sql_columns, literal_frame, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.plans.load import loader
from stintworks.sources.partitions import read_or_empty
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

log = logging.getLogger(__name__)

# A request identifies its event by 'round' (the round number as a string) or by 'name'.
REQUEST_COLUMNS = "season int, event_kind string, event_ref string, session_number int"
EVENT_REFERENCES = """stack(2, 'round', STRING(round_number), 'name', event_name)
    AS (event_kind, event_ref)"""

_REQUEST = ["season", "event_kind", "event_ref", "session_number"]
_COUNTED_TABLES = {
    "result_count": "race_results",
    "weather_count": "weather",
    "lap_count": "laps",
    "sample_count": "telemetry",
}


def request_session(
    feed: Tables,
    root: str,
    season: int,
    event: int | str,
    session_number: int,
    *,
    with_telemetry: bool = False,
) -> Row:
    """Add one session of an event identified by round number or name; see `process_requests`."""
    event_kind = "round" if isinstance(event, int) else "name"
    request = dict(zip(_REQUEST, (season, event_kind, str(event), session_number)))
    requests = literal_frame(
        feed["feed_sessions"].sparkSession, [request], REQUEST_COLUMNS
    )
    return process_requests(feed, root, requests, with_telemetry=with_telemetry).first()


def process_requests(
    feed: Tables, root: str, requests: DataFrame, *, with_telemetry: bool = False
) -> DataFrame:
    """Load each requested session's latest successful fetch; return one row per distinct request.

    The `outcome` is 'not_found', 'fetch_failed', 'present' or 'added'. Failed requests are
    reported without blocking the others. Pre-season testing cannot be requested.
    """
    feed_sessions = feed["feed_sessions"]
    candidates = feed_sessions.where("round_number > 0").selectExpr(
        "*", EVENT_REFERENCES
    )
    latest_fetches = aggregate_by(
        candidates,
        _REQUEST,
        feed_id="max(nvl2(fetch_error, NULL, feed_id))",
        fetches="count(*)",
    )
    stored_sessions = read_or_empty(
        feed_sessions.select("feed_id", "season"), f"{root}/race_sessions"
    )
    stored_ids = stored_sessions.selectExpr("feed_id", "true AS present")
    outcome_expr = """CASE WHEN fetches IS NULL THEN 'not_found' WHEN feed_id IS NULL THEN 'fetch_failed'
        WHEN present THEN 'present' ELSE 'added' END AS outcome"""
    resolved_requests = (
        requests.select(*_REQUEST).distinct().join(latest_fetches, _REQUEST, "left")
    )
    outcomes = written(
        lookup_join(resolved_requests, stored_ids, ["feed_id"], "left").selectExpr(
            *_REQUEST, "feed_id", outcome_expr
        )
    )
    for reason, count in (
        outcomes.where("feed_id IS NULL").groupBy("outcome").count().collect()
    ):
        log.warning("Could not serve %d request(s): %s", count, reason)

    # Include sessions already present, to complete any partially written by an interrupted run.
    requested_sessions = feed_sessions.join(outcomes, "feed_id", "left_semi")
    loader.extend_stores(feed, root, requested_sessions, with_telemetry=with_telemetry)
    count_exprs = {
        name: f"count_if(table_name = '{table}')"
        for name, table in _COUNTED_TABLES.items()
    }
    counts_by_fetch = aggregate_by(
        loader.read_row_lineage(feed_sessions.sparkSession, root),
        ["feed_id"],
        **count_exprs,
    )
    with_counts = lookup_join(outcomes, counts_by_fetch, ["feed_id"], "left")
    zero_filled = with_sql_columns(
        with_counts, **{name: f"coalesce({name}, 0)" for name in count_exprs}
    )
    return zero_filled.select(*outcomes.columns, *count_exprs)
