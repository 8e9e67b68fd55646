"""Streaming jobs on the raw feed.

Duplicates can arrive arbitrarily late, so laps and samples are deduplicated against the rows stored
for their session. Session lookups only see the sessions that existed when the job started.
"""

from collections import ChainMap

from pyspark.sql import DataFrame

from stintworks.functions.feed_values import (
    parse_car_number,
    truncate_to_int,
    nan_to_null,
)
from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.operators.matching import first_non_null
from stintworks.plans.audit.sessions import telemetry_failure_sql
from stintworks.plans.load import loader
from stintworks.plans.load.dimensions import explode_result_entries
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.store import Store
from stintworks.sources.workspace import written
from stintworks.streaming.live_table import (
    AVAILABLE_NOW,
    DeduplicatedLog,
    LiveTable,
    TriggerConfig,
    upsert_aggregates,
    append_exactly_once,
)

DRIVER_DETAILS = (
    "full_name",
    "broadcast_name",
    "country_code",
    "first_name",
    "last_name",
)

_ENTRY_ORDER = ("season", "feed_id", "list_position")


def load_telemetry(
    feed: Store,
    destination: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    schedule: Schedule = ALL_RACES,
) -> LiveTable:
    """Append the samples of loaded sessions exactly once to the season stores under `destination`.

    Any missing non-telemetry data for these sessions is loaded first, so that samples link to their
    laps. The output matches the batch loader's, and the job can extend stores the loader created.
    """
    spark = feed.spark
    fallback_tables = (
        {} if "feed_laps" in feed else loader.empty_feed_table(spark, "feed_laps")
    )
    selected_sessions = schedule.wanted(feed["feed_sessions"])
    loader.extend_stores(
        ChainMap(fallback_tables, feed),
        destination,
        selected_sessions,
        with_telemetry=False,
    )
    loaded_sessions = written(
        schedule.loaded(selected_sessions).select("feed_id", "season")
    )
    query = trigger.start(
        trigger.stream(feed, "feed_telemetry"),
        lambda batch_df, _: loader.add_samples(batch_df, destination, loaded_sessions),
        f"{destination}/telemetry",
    )
    return LiveTable([query], lambda: Store(spark, destination)["telemetry"])


def link_samples_to_laps(
    feed: Store, destination: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> LiveTable:
    """Maintain each lap's sample count and top speed, whether the lap or its samples arrive first.

    Neither stream is buffered. Both update one running aggregate per session, car and lap number,
    which holds the sample metrics and attributes them to the lap with the lowest `row_id` so far.
    """
    lap_key = ["feed_id", "driver_number", "lap_number"]
    lap_number_expr = f"{truncate_to_int('lap_number')} AS lap_number"
    laps = trigger.stream(feed, "feed_laps").selectExpr(
        "row_id",
        "feed_id",
        f"{parse_car_number('driver_number')} AS driver_number",
        lap_number_expr,
    )
    samples = trigger.stream(feed, "feed_telemetry").selectExpr(
        "sample_id",
        "feed_id",
        "abbreviation",
        lap_number_expr,
        f"{nan_to_null('speed')} AS speed",
    )
    first_car_expr = first_non_null("driver_number", "list_position")
    entries = explode_result_entries(feed["feed_sessions"])
    car_lookup = written(
        aggregate_by(entries, ["feed_id", "abbreviation"], car=first_car_expr)
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        aggregated = aggregate_by(
            batch_df,
            [*lap_key, "abbreviation"],
            row_id="min(row_id)",
            sample_count="count(sample_id)",
            top_speed="max(speed)",
        )
        with_car = lookup_join(
            aggregated, car_lookup, ["feed_id", "abbreviation"], "left"
        )
        return with_sql_columns(
            with_car, driver_number="coalesce(driver_number, car)"
        ).dropna(subset=lap_key)

    merge_aggs = {
        "row_id": "min(row_id)",
        "sample_count": "sum(sample_count)",
        "top_speed": "max(top_speed)",
    }
    sample_log = DeduplicatedLog(f"{destination}/_linked_samples", "sample_id")

    def deduplicate_samples(batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate samples only, since duplicate laps do not affect the aggregates."""
        new_samples = sample_log.append(
            batch_df.where("sample_id IS NOT NULL"), batch_id
        )
        return new_samples.unionByName(batch_df.where("row_id IS NOT NULL"))

    table = KeyedTable(f"{destination}/matches", lap_key, merge_aggs)
    matches = upsert_aggregates(
        union_all([laps, samples]),
        table,
        trigger,
        aggregate_batch,
        new_rows=deduplicate_samples,
    )
    unique_laps = append_exactly_once(
        laps, DeduplicatedLog(f"{destination}/laps", "row_id"), trigger
    )

    def read() -> DataFrame:
        joined = unique_laps.read().join(
            matches.read().select(*merge_aggs), "row_id", "left"
        )
        return with_sql_columns(joined, sample_count="coalesce(sample_count, 0)").drop(
            "driver_number"
        )

    return LiveTable([*matches.queries, *unique_laps.queries], read)


def upsert_drivers(
    feed: Store,
    destination: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    schedule: Schedule = ALL_RACES,
) -> LiveTable:
    """Upsert one row per abbreviation, taking the earliest non-null value of each driver detail.

    Each value is stored with its entry's sort key, so an earlier entry that arrives late replaces it.
    """

    def build_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        sort_key = ", ".join(_ENTRY_ORDER)
        detail_exprs = {
            f"{detail}_entry": f"IF({detail} IS NULL, NULL, struct({sort_key}, {detail}))"
            for detail in DRIVER_DETAILS
        }
        summary_exprs = {
            "first_season": "season",
            "last_season": "season",
            "entry_count": "1L",
        }
        return with_sql_columns(batch_df, **detail_exprs, **summary_exprs).select(
            "abbreviation", *detail_exprs, *summary_exprs
        )

    detail_aggs = {
        f"{detail}_entry": f"min({detail}_entry)" for detail in DRIVER_DETAILS
    }
    summary_aggs = {
        "first_season": "min(first_season)",
        "last_season": "max(last_season)",
        "entry_count": "sum(entry_count)",
    }
    table = KeyedTable(
        f"{destination}/drivers",
        ["abbreviation"],
        combine=detail_aggs | summary_aggs,
        derived={detail: f"{detail}_entry.{detail}" for detail in DRIVER_DETAILS},
    )
    entries = explode_result_entries(
        schedule.loaded(trigger.stream(feed, "feed_sessions"))
    )
    driver_entries = entries.select("abbreviation", *_ENTRY_ORDER, *DRIVER_DETAILS)
    live_table = upsert_aggregates(
        driver_entries.where("abbreviation <> ''"),
        table,
        trigger,
        build_partial_aggregates,
    )
    return live_table.shown_as(
        lambda df: df.select("abbreviation", *DRIVER_DETAILS, *summary_aggs)
    )


def monitor_completeness(
    feed: Store,
    destination: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    schedule: Schedule = ALL_RACES,
) -> LiveTable:
    """Track how many listed drivers have no telemetry yet in each loaded session.

    The table is seeded with every session at startup, so sessions without samples also appear.
    """
    session_drivers = schedule.loaded(feed["feed_sessions"]).selectExpr(
        "feed_id",
        "coalesce(array_size(entries), 0) > 0 AS has_results",
        "coalesce(array_distinct(array_compact(entries.abbreviation)), array()) AS listed",
    )
    initial_statuses = session_drivers.selectExpr(
        *("feed_id", "has_results", "BIGINT(size(listed)) AS driver_count"),
        *("0L AS sample_count", "slice(listed, 1, 0) AS heard"),
        "CAST(NULL AS TIMESTAMP_NTZ) AS latest_sample",
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        per_driver = aggregate_by(
            batch_df,
            ["feed_id", "abbreviation"],
            sample_count="count(*)",
            latest_sample="max(sample_date)",
        )
        return with_sql_columns(
            lookup_join(per_driver, session_drivers, ["feed_id"]),
            driver_count="BIGINT(size(listed))",
            heard="array_intersect(listed, array(abbreviation))",
        )

    table = _build_status_table(f"{destination}/statuses")
    samples = trigger.stream(feed, "feed_telemetry").select(
        "sample_id", "feed_id", "abbreviation", "sample_date"
    )
    sample_log = DeduplicatedLog(f"{destination}/_counted_samples", "sample_id")
    live_table = upsert_aggregates(
        samples,
        table,
        trigger,
        aggregate_batch,
        new_rows=sample_log.append,
        at_start=initial_statuses,
    )
    return live_table.shown_as(
        lambda df: df.select(
            *("feed_id", "driver_count", "missing_drivers"),
            *("sample_count", "latest_sample", "feed_status"),
        )
    )


def _build_status_table(folder: str) -> KeyedTable:
    """Build the per-session feed status table. `heard` holds the listed drivers with telemetry."""
    missing_count_expr = "driver_count - size(heard)"
    return KeyedTable(
        folder,
        ["feed_id"],
        combine={
            "has_results": "bool_or(has_results)",
            "driver_count": "max(driver_count)",
            "heard": "array_distinct(flatten(collect_set(heard)))",
            "sample_count": "sum(sample_count)",
            "latest_sample": "max(latest_sample)",
        },
        derived={
            "missing_drivers": missing_count_expr,
            "feed_status": f"""IF(has_results,
                coalesce({telemetry_failure_sql(missing_count_expr, "driver_count")}, 'OK'), 'No Results')""",
        },
    )
