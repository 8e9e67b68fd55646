"""Tests for loading season stores: full and incremental loads, reruns, resets and recovery."""

from pathlib import Path

import pytest

from stintworks.errors import RequestError, StoreError
from stintworks.plans.audit.rows import broken_links
from stintworks.plans.cubes.layer import session_weather
from stintworks.plans.load import loader, queries
from stintworks.plans.load.requests import request_session
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.plans.load.tables import LOADED_TABLES
from stintworks.plans.load.writers import QUARANTINE, SeasonWriter, SessionWriter
from stintworks.sources.schemas import FEED_TABLES
from stintworks.sources.store import Store
from tests.builders import make_entry, make_race
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import SimulatedCrash, crash_on_call


@pytest.fixture
def feed(make_store):
    """Build a feed where car 9 has a lap in race 1 but is only on the entry list for race 2."""
    return make_store(
        feed_sessions=[
            make_race(
                1,
                venue="Ring",
                entries=[make_entry("7", "AAA")],
                readings=[{"rainfall": True}],
            ),
            make_race(
                2,
                venue="Ring",
                entries=[make_entry("9", "BBB"), make_entry("07", "AAA")],
            ),
            make_race(3, season=2025, entries=[make_entry("1", "CCC")]),
            make_race(4, session_number=4, entries=[make_entry("7", "AAA")]),
            make_race(5, fetch_error="timed out"),
        ],
        feed_laps=[
            {
                "row_id": row_id,
                "feed_id": feed_id,
                "driver_number": car_number,
                "lap_number": 1.0,
            }
            for row_id, feed_id, car_number in [
                (1, 1, "7"),
                (2, 1, "9"),
                (3, 2, "9"),
                (4, 99, "7"),
            ]
        ],
        feed_telemetry=[
            {
                "sample_id": n,
                "feed_id": 1 + n // 3,
                "abbreviation": "BBB",
                "lap_number": 1.0,
            }
            for n in range(6)
        ],
    )


def count_rows_by_season(spark, root, table: str) -> dict[int, int]:
    counts_df = loader.count_stored_rows(spark, str(root)).where(
        f"table_name = '{table}'"
    )
    return dict(collect_sorted_rows(counts_df, "season", "row_count"))


def list_data_files(root: Path) -> set[Path]:
    return set(root.rglob("*.parquet"))


def test_interrupted_load_resumes_and_completed_load_is_skipped(spark, feed, tmp_path):
    with crash_on_call(SeasonWriter, "write", "telemetry"), pytest.raises(
        SimulatedCrash
    ):
        loader.load_stores(feed, str(tmp_path))
    with pytest.raises(StoreError, match="Finish loading"):
        loader.add_session(feed, str(tmp_path), 4)

    assert loader.load_stores(feed, str(tmp_path)) == [2024, 2025]
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(store["laps"], "lap_id", "session_id", "driver_id") == [
        (1, 1, 1),
        (2, 2, 2),
    ]
    assert (
        collect_sorted_rows(store["telemetry"], "lap_id") == [(None,)] * 3 + [(2,)] * 3
    )
    assert collect_sorted_rows(store["weather"], "rainfall") == [(True,)]
    assert collect_sorted_rows(session_weather(store), "rainfall") == [(1.0,)]
    assert broken_links(store).where("broken_links > 0").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{QUARANTINE}"), "feed_id", "reason"
    ) == [
        (1, "unknown_driver"),
        (5, "fetch_failed"),
        (99, "no_session"),
    ]

    files = list_data_files(tmp_path)
    assert loader.load_stores(feed, str(tmp_path), with_telemetry=False) == []
    assert list_data_files(tmp_path) == files


def test_uncommitted_files_are_ignored(spark, feed, tmp_path):
    uncommitted_path = (
        "race_sessions/_temporary/0/task_202401010000_0001_m_000000/season=2024"
    )
    spark.range(9).toDF("session_id").write.parquet(f"{tmp_path}/{uncommitted_path}")
    loader.add_session(feed, str(tmp_path), 1)
    assert count_rows_by_season(spark, tmp_path, "race_sessions") == {2024: 1}


def test_externally_written_season_partition_is_preserved(spark, feed, tmp_path):
    spark.range(9).toDF("session_id").write.parquet(
        f"{tmp_path}/race_sessions/season=2024"
    )
    assert loader.load_stores(feed, str(tmp_path)) == [2025]
    assert count_rows_by_season(spark, tmp_path, "race_sessions") == {2024: 9, 2025: 1}


def test_reset_overwrites_only_selected_season(spark, feed, tmp_path):
    loader.load_stores(feed, str(tmp_path), sample_step=2)
    assert count_rows_by_season(spark, tmp_path, "telemetry") == {2024: 4, 2025: 0}
    other_season_files = {
        path for path in list_data_files(tmp_path) if "season=2025" in str(path)
    }

    qualifying = Schedule([2024], session_number=4)
    loader.load_stores(
        feed, str(tmp_path), qualifying, with_telemetry=False, reset=True
    )
    assert count_rows_by_season(spark, tmp_path, "race_sessions") == {2024: 1, 2025: 1}
    assert count_rows_by_season(spark, tmp_path, "telemetry") == {2024: 0, 2025: 0}
    assert other_season_files <= list_data_files(tmp_path)


def test_adding_sessions_out_of_order_is_resumable_and_idempotent(
    spark, feed, tmp_path
):
    root = str(tmp_path)
    loader.add_session(feed, root, 2)
    with crash_on_call(SessionWriter, "write", "laps"), pytest.raises(SimulatedCrash):
        loader.add_session(feed, root, 1)
    loader.add_session(feed, root, 1)
    files = list_data_files(tmp_path)
    loader.add_session(feed, root, 1)

    store = Store(spark, root)
    assert list_data_files(tmp_path) == files
    assert collect_sorted_rows(store["drivers"], "driver_id", "driver_number") == [
        (1, 9),
        (2, 7),
    ]
    # Car 9 was already in the store when race 1 was added, so its lap in that race is kept.
    laps = collect_sorted_rows(store["laps"], "lap_id", "session_id", "driver_id")
    assert laps == [(1, 1, 1), (2, 2, 2), (3, 2, 1)]
    assert count_rows_by_season(spark, root, "circuits") == {2024: 1}
    with pytest.raises(RequestError, match="42"):
        loader.add_session(feed, root, 42)


def test_request_session_accepts_round_number_or_event_name(
    spark, make_store, tmp_path, caplog
):
    qualifying = {
        "event_name": "Ring GP",
        "session_number": 4,
        "entries": [make_entry("7", "AAA")],
    }
    feed = make_store(
        feed_sessions=[
            make_race(1, **qualifying),
            make_race(2, **qualifying),
            make_race(3, fetch_error="lost"),
        ],
        feed_telemetry=[{"sample_id": 1, "feed_id": 2}],
    )

    def submit_request(event, session_number, **options):
        return request_session(
            feed, str(tmp_path), 2024, event, session_number, **options
        )[4:]

    assert submit_request("Ring GP", 4) == (2, "added", 1, 0, 0, 0)
    assert submit_request(1, 4, with_telemetry=True) == (2, "present", 1, 0, 0, 1)
    files = list_data_files(tmp_path)
    assert submit_request(1, 5) == (None, "fetch_failed", 0, 0, 0, 0)
    assert submit_request("ring gp", 4) == (None, "not_found", 0, 0, 0, 0)
    assert (
        list_data_files(tmp_path) == files
        and "Could not serve 1 request(s)" in caplog.text
    )


def test_incremental_load_matches_full_load(spark, awkward_data, tmp_path):
    feed = Store(spark, awkward_data)
    latest_ids = [
        row[0]
        for row in collect_sorted_rows(
            ALL_RACES.loaded(feed["feed_sessions"]), "feed_id"
        )[-9:]
    ]
    initial_feed = {
        name: feed[name].where(f"feed_id NOT IN {tuple(latest_ids)}")
        for name in FEED_TABLES
    }
    loader.load_stores(feed, f"{tmp_path}/whole")
    loader.load_stores(initial_feed, f"{tmp_path}/grown")
    loader.add_sessions(feed, f"{tmp_path}/grown", latest_ids)

    full = Store(spark, tmp_path / "whole")
    incremental = Store(spark, tmp_path / "grown")
    for table in LOADED_TABLES:
        assert_same_rows(incremental[table].toArrow(), full[table].toArrow())


def test_downsampling_with_step_one_keeps_all_samples(spark, feed):
    assert queries.load_telemetry_thinned(spark, feed.root, step=1).count() == 6
    with pytest.raises(RequestError):
        queries.load_telemetry_thinned(spark, feed.root, step=0)


def test_skipped_laps_are_logged(spark, feed, caplog):
    queries.load_laps(spark, feed.root)
    assert "Left out 1 item(s) of kind lap: unknown_driver" in caplog.text
