"""Identify the records that the loader rejects, with the reason for each."""

import logging

from pyspark.sql import DataFrame

from stintworks.operators.frames import union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.load import facts
from stintworks.plans.load.dimensions import session_key_columns
from stintworks.plans.load.schedule import filter_successful_fetches
from stintworks.sources.store import Tables

log = logging.getLogger(__name__)

# Sentinel season for orphan rows, whose session is missing from the feed.
NO_SEASON = 0


def find_session_rejects(
    sessions: DataFrame, feed_laps: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return reject records for failed fetches and for the other sessions' invalid entries and laps."""
    fetched_sessions = filter_successful_fetches(sessions)
    failed_fetches = sessions.where("fetch_error IS NOT NULL").selectExpr(
        "*", "'fetch_failed' AS reason"
    )
    entry_rejects = find_entry_rejects(
        facts.validate_entries(fetched_sessions, drivers)
    )
    session_keys = fetched_sessions.select(*session_key_columns(fetched_sessions))
    lap_rejects = find_lap_rejects(
        facts.validate_distinct_laps(feed_laps, session_keys, drivers)
    )
    return union_all(
        [_to_reject_records(failed_fetches, "session", "0"), entry_rejects, lap_rejects]
    )


def find_entry_rejects(validated_entries: DataFrame) -> DataFrame:
    """Return reject records for entries with an unknown driver or no team."""
    return _to_reject_records(
        facts.filter_rejected(validated_entries), "entry", "list_position"
    )


def find_lap_rejects(distinct_laps: DataFrame) -> DataFrame:
    """Return reject records for laps with an unknown driver."""
    return _to_reject_records(facts.filter_rejected(distinct_laps), "lap", "row_id")


def find_orphan_rows(feed: Tables) -> DataFrame:
    """Return reject records for laps and samples whose session is missing from the feed."""
    sources = {
        "lap": ("feed_laps", "row_id"),
        "sample": ("feed_telemetry", "sample_id"),
    }
    reject_exprs = (f"{NO_SEASON} AS season", "'no_session' AS reason")
    candidates = union_all(
        _to_reject_records(feed[table].selectExpr("*", *reject_exprs), kind, id_column)
        for kind, (table, id_column) in sources.items()
    )
    orphans = lookup_join(
        candidates, feed["feed_sessions"].select("feed_id"), ["feed_id"], "left_anti"
    )
    return orphans.select(*candidates.columns).distinct()


def log_reject_counts(rejects: DataFrame) -> None:
    """Log the number of rejected records by item kind and reason."""
    for kind, reason, count in sorted(
        rejects.groupBy("item_kind", "reason").count().collect()
    ):
        log.warning("Left out %d item(s) of kind %s: %s", count, kind, reason)


def _to_reject_records(df: DataFrame, kind: str, item_ref: str) -> DataFrame:
    return df.selectExpr(
        "season",
        f"'{kind}' AS item_kind",
        "feed_id",
        f"BIGINT({item_ref}) AS item_ref",
        "reason",
    )
