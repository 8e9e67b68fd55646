"""Tests that streaming output is independent of arrival order, batch size, restarts and replays."""

import os
import random
import shutil
from collections import ChainMap
from pathlib import Path

import pytest

from stintworks.functions.sql import truncate_to_int, nan_to_null
from stintworks.operators.frames import aggregate_by
from stintworks.plans.cubes.cube import build_cube_report
from stintworks.plans.load.loader import load_stores
from stintworks.plans.pit.model import (
    predict_advice,
    default_model_folder,
    load_or_fit_model,
)
from stintworks.sources.store import Store
from stintworks.streaming import feed, pit_advice, queries, sql, stores
from stintworks.streaming.live_table import TriggerConfig
from tests.builders import make_entry, make_race, read_rows, write_file
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

RACE_STATES = f"""
SELECT DISTINCT row_id, feed_id, {truncate_to_int("l.lap_number")} AS lap_number,
    {truncate_to_int("l.tyre_life")} AS tyre_life, compound,
    coalesce(list_avg([{nan_to_null("r.track_temp")} FOR r IN readings]), 35) AS track_temp,
    IF(list_bool_or([r.rainfall FOR r IN readings]), 1, 0) AS rainfall
FROM feed_laps l LEFT JOIN feed_sessions USING (feed_id)
WHERE {truncate_to_int("l.lap_number")} IS NOT NULL AND {truncate_to_int("l.tyre_life")} IS NOT NULL
"""


class LandingSimulator:
    """Simulate a landing zone by copying the source tables.

    Each of `streamed_tables` starts empty and is delivered as three files in random row order.
    """

    def __init__(self, source: str, folder: Path, streamed_tables: list[str]):
        self.folder = folder
        self._rows = {table: read_rows(source, table) for table in streamed_tables}
        shutil.copytree(
            source,
            folder,
            ignore=lambda *_: [f"{name}.parquet" for name in streamed_tables],
        )
        for table, rows in self._rows.items():
            random.Random(table).shuffle(rows)
            (folder / table).mkdir()

    def deliver(self, *parts: int) -> None:
        for table, rows in self._rows.items():
            for part in parts:
                staging_path = self.folder / table / "_incoming"
                write_file(staging_path, table, rows[part::3])
                # Late arrivals can have an mtime years older than earlier ones, like copied files.
                os.utime(staging_path, (0, 10**9 + part * 10**8))
                staging_path.rename(staging_path.with_name(f"{part}.parquet"))


def delete_last_commit(destination: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in destination.glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def run_incrementally(
    spark, start_stream, landing: LandingSimulator, destination: Path
):
    def process_available():
        return start_stream(
            Store(spark, landing.folder), str(destination), ONE_FILE_PER_BATCH
        ).wait()

    process_available().collect()
    landing.deliver(2, 0)
    process_available()
    delete_last_commit(destination)
    landing.deliver(1)
    return process_available()


@pytest.mark.parametrize(
    "start, streamed, expected",
    [
        (
            feed.link_samples_to_laps,
            ["feed_laps", "feed_telemetry"],
            sql.LAPS_WITH_SAMPLES,
        ),
        (feed.upsert_drivers, ["feed_sessions"], sql.CURRENT_DRIVERS),
        (feed.monitor_completeness, ["feed_telemetry"], sql.FEED_STATUSES),
        (stores.maintain_standings, ["race_results"], sql.STANDINGS),
        (stores.maintain_style_profiles, ["telemetry"], sql.STYLE_PROFILES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_output_matches_batch_query(
    spark, awkward_data, tmp_path, start, streamed, expected
):
    landing = LandingSimulator(awkward_data, tmp_path / "landing", streamed)
    result_df = run_incrementally(spark, start, landing, tmp_path / "live")
    columns = run_sql(awkward_data, expected).column_names
    assert_matches_sql(result_df.select(*columns), awkward_data, expected)


def test_telemetry_stream_completes_partial_batch_load(spark, awkward_data, tmp_path):
    full_store = Store(spark, awkward_data)
    live_dir = tmp_path / "live"
    partial_tables = ChainMap(
        {"feed_telemetry": full_store["feed_telemetry"].where("sample_id % 4 = 0")},
        full_store,
    )
    load_stores(partial_tables, str(live_dir))
    load_stores(full_store, f"{tmp_path}/batch")

    landing = LandingSimulator(awkward_data, tmp_path / "landing", ["feed_telemetry"])
    streamed_df = run_incrementally(spark, feed.load_telemetry, landing, live_dir)
    assert_same_rows(
        streamed_df.toArrow(), Store(spark, tmp_path / "batch")["telemetry"].toArrow()
    )
    assert not build_cube_report(
        Store(spark, live_dir), "telemetry", "Driver", "speed"
    ).isEmpty()


def test_stored_statuses_include_sessions_without_telemetry(
    spark, make_store, tmp_path
):
    store = make_store(
        feed_sessions=[make_race(n, entries=[make_entry("7", "AAA")]) for n in (1, 2)],
        feed_telemetry=[{"sample_id": 1, "feed_id": 1, "abbreviation": "AAA"}],
    )
    result_df = queries.stream_feed_completeness(spark, store.root, str(tmp_path))
    versions_df = spark.read.parquet(f"{tmp_path}/statuses")
    stored_df = aggregate_by(
        versions_df, ["feed_id"], status="max_by(feed_status, table_version)"
    )
    expected = [(1, "OK"), (2, "No Telemetry")]
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(result_df, "feed_id", "feed_status")
        == expected
    )


def test_streaming_advice_matches_batch_advice(spark, awkward_data, tmp_path):
    store = Store(spark, awkward_data)
    model = load_or_fit_model(store, default_model_folder(store))
    landing = LandingSimulator(awkward_data, tmp_path / "landing", ["feed_laps"])

    def start_stream(source, destination, trigger):
        return pit_advice.advise_on_laps(source, model, destination, trigger)

    advice_df = run_incrementally(spark, start_stream, landing, tmp_path / "live")
    states_df = advice_df.drop("pit_probability", "advice")
    assert_matches_sql(states_df, awkward_data, RACE_STATES)
    batch_df = predict_advice(
        model, states_df.selectExpr("*", "0 AS position_delta")
    ).drop("position_delta")
    assert collect_sorted_rows(advice_df) == collect_sorted_rows(batch_df)
    assert collect_sorted_rows(advice_df) == collect_sorted_rows(
        queries.stream_pit_advice(spark, awkward_data)
    )


def test_starting_stream_preserves_session_config(spark, make_store):
    original_conf = spark.conf.getAll
    queries.stream_load_telemetry(spark, make_store().root)
    assert spark.conf.getAll == original_conf


def test_advice_stream_is_empty_without_model(spark, make_store):
    store = make_store(
        feed_laps=[{"row_id": 1, "feed_id": 1, "lap_number": 1.0, "tyre_life": 1.0}]
    )
    assert queries.stream_pit_advice(spark, store.root).isEmpty()


def test_running_stream_updates_table_as_files_arrive(spark, awkward_data, tmp_path):
    landing = LandingSimulator(awkward_data, tmp_path / "landing", ["feed_sessions"])
    live_table = feed.upsert_drivers(
        Store(spark, landing.folder), f"{tmp_path}/live", TriggerConfig("1 second")
    )
    try:
        assert live_table.read().isEmpty()
        landing.deliver(0, 1, 2)
        live_table.queries[0].processAllAvailable()
        assert_matches_sql(live_table.read(), awkward_data, sql.CURRENT_DRIVERS)
    finally:
        live_table.stop()
