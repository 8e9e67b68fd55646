"""Tests for reading and publishing stores, keyed tables and job progress tracking."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest

from stintworks.errors import RequestError, StintworksError, StoreError
from stintworks.operators.frames import literal_frame
from stintworks.plans.cubes import queries as cubes
from stintworks.plans.insights.queries import surveyed_corner_speeds
from stintworks.plans.pit.queries import pit_training_latest_weather
from stintworks.plans.publish.export import publish_catalog, publish_folders
from stintworks.plans.publish.typed import publish_typed
from stintworks.session import default_setting
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.partitions import write_partitioned
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.schemas import MARKER_KINDS, STORE_TABLES
from stintworks.sources.store import Store, find_stores
from stintworks.sources.workspace import new_scratch_folder, get_shared_folder
from tests.compare import assert_same_rows, collect_sorted_rows

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_missing_store_or_table_raises_store_error(spark, tmp_path):
    with pytest.raises(StoreError, match="no store"):
        Store(spark, tmp_path / "nowhere")
    with pytest.raises(StoreError, match="no table laps"):
        Store(spark, tmp_path)["laps"]


def test_find_stores_sorts_results_and_skips_excluded_path(spark, tmp_path):
    for name in ("2020", "2018", "merged", "2019"):
        (tmp_path / name).mkdir()
    (tmp_path / "notes.txt").touch()
    stores = find_stores(spark, f"{tmp_path}/*", exclude=f"{tmp_path}/merged/")
    assert [Path(store.root).name for store in stores] == ["2018", "2019", "2020"]


def test_database_export_with_short_names_maps_to_declared_schema(spark, tmp_path):
    exported_tables = {
        "sessions": "'7' AS id, '2024-03-02T15:00:00' AS date, '1' AS circuit_id",
        "results": "'1' AS id, '3' AS position, 'Finished' AS status, '57' AS laps",
        **dict.fromkeys(MARKER_KINDS, "'1' AS id, '1' AS circuit_id, '4' AS number"),
    }
    for table, select_list in exported_tables.items():
        spark.sql(f"SELECT {select_list}").write.parquet(f"{tmp_path}/{table}")
    store = Store(spark, tmp_path)
    sessions = collect_sorted_rows(
        store["race_sessions"], "season", "session_id", "year(session_date)"
    )
    assert sessions == [(0, 7, 2024)]
    assert collect_sorted_rows(
        store["race_results"], "finish_position", "laps_completed"
    ) == [("3", "57")]
    assert (
        collect_sorted_rows(store["track_markers"], "marker_id", "marker_number")
        == [(1, 4)] * 3
    )


def test_export_writes_string_columns_and_round_trips(spark, awkward_data, tmp_path):
    original = Store(spark, awkward_data)
    published = publish_folders(original, str(tmp_path))
    reopened = Store(spark, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == set(STORE_TABLES)
    for table in STORE_TABLES:
        assert {data_type for _, data_type in published[table].dtypes} == {"string"}
        assert_same_rows(reopened[table].toArrow(), original[table].toArrow())


@pytest.fixture(scope="module")
def typed_copy(spark, awkward_data, tmp_path_factory) -> str:
    return publish_typed(
        Store(spark, awkward_data), str(tmp_path_factory.mktemp("typed"))
    ).root


@pytest.mark.parametrize(
    "job",
    [
        cubes.fact_race_results,
        cubes.fact_laps,
        cubes.fact_telemetry,
        cubes.session_weather,
        pit_training_latest_weather,
        surveyed_corner_speeds,
    ],
)
def test_typed_copy_returns_same_results(spark, awkward_data, typed_copy, job):
    assert_same_rows(
        job(spark, typed_copy).toArrow(), job(spark, awkward_data).toArrow()
    )


def test_typed_copy_is_read_without_parsing(spark, typed_copy):
    plan = (
        cubes.fact_laps(spark, typed_copy)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "RLIKE" not in plan


def test_republish_overwrites_tables_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "keep.txt").touch()
    for rainfall in ("true", "false"):
        tables = {"weather": spark.range(1).selectExpr(f"{rainfall} AS rainfall")}
        published = publish_folders(tables, str(tmp_path))
        publish_catalog(tables, "republished")
    assert (
        collect_sorted_rows(published["weather"])
        == collect_sorted_rows(spark.table("republished.weather"))
        == [("0",)]
    )
    assert (tmp_path / "keep.txt").exists()
    with pytest.raises(RequestError):
        publish_catalog(tables, "not`a name")


def test_step_reruns_only_after_failure_or_input_change(spark, tmp_path):
    tracker = ProgressTracker(spark, str(tmp_path))
    action = Mock(side_effect=[OSError, 1, 2, 3])
    with pytest.raises(OSError):
        tracker.run_once("step", action, "first")
    for version in ("first", "first", "second"):
        tracker.run_once("step", action, version)
    assert action.call_count == 3


def test_truncated_progress_record_is_treated_as_unfinished(spark, tmp_path):
    tracker = ProgressTracker(spark, str(tmp_path))
    tracker.finish("rewritten")
    for step in ("new", "rewritten"):
        # Simulate the partial file left by a killed writer.
        (tmp_path / f"{step}.json").write_text('{"half": ')
        assert tracker.outcome(step) is None


def test_upserts_accumulate_across_snapshots_and_are_idempotent(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path),
        ["key"],
        {"n": "sum(n)"},
        derived={"twice": "2 * n"},
        snapshot_every=3,
    )
    for version, key in [
        (0, "a"),
        (1, None),
        (1, None),
        (2, "a"),
        (3, "b"),
        (4, None),
        (4, None),
    ]:
        table.upsert(
            literal_frame(spark, [{"key": key, "n": 1}], "key string, n bigint"),
            version,
        )
    stored_rows = collect_sorted_rows(table.read(spark), "key", "n", "twice")
    assert stored_rows == [(None, 2, 4), ("a", 2, 4), ("b", 1, 2)]
    assert spark.read.parquet(f"{tmp_path}/table_version=4").count() == 1


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(StintworksError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_partitioned_write_avoids_sort_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_SETTING)
    df = session.range(0, 20_000, numPartitions=1).selectExpr(
        "id", "INT(id % 10) AS season"
    )
    write_partitioned(df, f"{tmp_path}/laps", "season")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = session._jsparkSession.sharedState().statusStore()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert session.conf.get(MAX_WRITERS_SETTING, None) is None
    assert collect_sorted_rows(
        session.read.parquet(f"{tmp_path}/laps")
    ) == collect_sorted_rows(df)


def test_default_setting_lasts_until_last_context_exits_and_respects_session_config(
    spark, configure
):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_setting(spark, config_key, 5):
            stack.enter_context(default_setting(spark, config_key, 5))
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None

    configure({config_key: "7"})
    with default_setting(spark, config_key, 5):
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key) == "7"
