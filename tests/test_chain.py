"""End-to-end tests for the pipeline from raw feed to published warehouse."""

import pytest

from stintworks.errors import StoreError
from stintworks.plans.chain.queries import feed_to_standings
from stintworks.plans.load.loader import add_sessions, load_stores
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.plans.merge.reports import summarise_sessions
from stintworks.plans.merge.warehouse import merge_stores
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.schemas import FEED_TABLES
from stintworks.sources.store import Store
from tests.builders import make_entry, make_race
from tests.compare import collect_sorted_rows
from tests.faults import SimulatedCrash, corrupt_file, crash_on_call


def test_merges_separately_loaded_stores_when_some_lack_telemetry(
    spark, make_store, tmp_path
):
    seasons = (2023, 2024, 2025)
    feed = make_store(
        feed_sessions=[make_race(season, season=season) for season in seasons],
        feed_telemetry=[{"sample_id": 1, "feed_id": 2024, "speed": 301.5}],
    )
    for season in seasons:
        load_stores(feed, f"{tmp_path}/{season}", Schedule([season]))
    warehouse = merge_stores(spark, f"{tmp_path}/*", f"{tmp_path}/merged")
    assert warehouse.latest.refusals == []
    assert collect_sorted_rows(Store(spark, warehouse.root)["telemetry"], "speed") == [
        (301.5,)
    ]
    assert collect_sorted_rows(warehouse.table("race_sessions"), "session_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_pipeline_resumes_from_first_incomplete_stage(spark, make_store, tmp_path):
    renamed_entry = make_entry(
        "8", "AAA", full_name="New Name", points=2.0, finish_position=4.0
    )
    feed = make_store(
        feed_sessions=[
            make_race(1, season=2025, entries=[renamed_entry]),
            make_race(
                2, entries=[make_entry("7", "AAA", points=7.5, finish_position=3.9)]
            ),
        ]
    )
    with crash_on_call(ProgressTracker, "finish", "publish"), pytest.raises(
        SimulatedCrash
    ):
        feed_to_standings(spark, feed.root, str(tmp_path))
    committed_files = {
        *tmp_path.glob("stores/**/*.parquet"),
        *tmp_path.glob("warehouse/**/*.parquet"),
    }

    standings_df = feed_to_standings(spark, feed.root, str(tmp_path))
    assert collect_sorted_rows(standings_df) == [("Driver AAA", None, 2, 9.0, 1)]
    assert committed_files and all(path.exists() for path in committed_files)
    statuses = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit"), "audit_status"
    )
    assert statuses == [("FAIL (No Weather, No Laps, No Telemetry)",)] * 2


def test_incremental_merge_matches_full_merge(spark, awkward_data, tmp_path):
    feed = Store(spark, awkward_data)
    stores_path = f"{tmp_path}/stores"
    races = collect_sorted_rows(
        ALL_RACES.loaded(feed["feed_sessions"]), "season", "feed_id"
    )
    latest_ids = tuple(feed_id for _, feed_id in races[-3:])
    initial_feed = {
        name: feed[name].where(f"feed_id NOT IN {latest_ids}") for name in FEED_TABLES
    }
    load_stores(initial_feed, stores_path)
    merge_stores(spark, stores_path, f"{tmp_path}/grown")
    add_sessions(feed, stores_path, latest_ids)

    incremental, full = (
        merge_stores(spark, stores_path, f"{tmp_path}/{target}")
        for target in ("grown", "whole")
    )
    assert incremental.table("race_sessions").where("merge_batch = 2").count() == 3
    summaries = (
        summarise_sessions(w).drop("merged_session_id", "merge_run")
        for w in (incremental, full)
    )
    assert collect_sorted_rows(next(summaries)) == collect_sorted_rows(next(summaries))
    assert incremental.merge([Store(spark, stores_path)]) is None


def test_pipeline_does_not_publish_while_a_table_is_rejected(
    spark, make_store, tmp_path
):
    feed = make_store(
        feed_sessions=[make_race(1, entries=[make_entry("7", "AAA", points=3.0)])]
    )
    load_stores(feed, f"{tmp_path}/stores")
    results_file = next(tmp_path.glob("stores/race_results/*/*.parquet"))
    original_bytes = results_file.read_bytes()
    corrupt_file(results_file)
    with pytest.raises(StoreError, match="race_results"):
        feed_to_standings(spark, feed.root, str(tmp_path))
    assert not (tmp_path / "published").exists()
    results_file.write_bytes(original_bytes)
    assert feed_to_standings(spark, feed.root, str(tmp_path)).first().points_scored == 3
