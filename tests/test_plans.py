"""Query plan regression tests for performance issues that would only show up at scale."""

import re
from unittest.mock import patch

import pytest

from stintworks.plans.audit import queries as audit
from stintworks.plans.cubes import queries as cubes
from stintworks.plans.cubes.cube import build_cube_report
from stintworks.plans.cubes.slicing import Slice
from stintworks.plans.insights import queries as insights
from stintworks.plans.load import queries as load
from stintworks.plans.merge.batch import Batch
from stintworks.plans.merge.ids import compute_id_spans
from stintworks.plans.merge.sources import Sources
from stintworks.plans.merge.spec import RACING_SCHEMA
from stintworks.plans.merge.tables import TableMerger
from stintworks.plans.merge.warehouse import Warehouse
from stintworks.plans.mining import queries as mining
from stintworks.plans.pit import queries as pit
from stintworks.plans.styles import queries as styles
from stintworks.plans.styles.profiles import build_style_profiles
from stintworks.sources.store import Store
from stintworks.sources.workspace import written
from tests.compare import assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_telemetry_query_prunes_columns_and_aggregates_before_join(spark, sample_data):
    plan = explain_plan(cubes.cube_throttle_by_driver(spark, sample_data))
    assert "ReadSchema: struct<season:int,lap_id:bigint,throttle:string>" in plan
    assert "In(session_name, [Race,Sprint])" in plan
    assert "TakeOrderedAndProject" in plan
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    first_join_index = next(
        index for index, node in enumerate(nodes) if node.endswith("Join")
    )
    assert "HashAggregate" in nodes[:first_join_index]


def test_merge_does_not_shuffle_telemetry_or_laps(spark, sample_data):
    sources = Sources(RACING_SCHEMA, {0: Store(spark, sample_data)}, {})
    batch = Batch().followed_by(sources, compute_id_spans(sources.tables))
    merger = TableMerger(RACING_SCHEMA, sources.tables, batch.id_plans)
    assert "Exchange" not in explain_plan(merger.merged("telemetry"))
    assert "hashpartitioning" not in explain_plan(merger.merged("laps"))


def count_shuffles(column: str, df) -> int:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", explain_plan(df), re.MULTILINE
    )
    return sum(column in columns for columns in exchange_inputs)


def test_year_slice_prunes_warehouse_season_partitions(spark, sample_data, tmp_path):
    store = Store(spark, sample_data)
    year_slice = Slice("Year", (2024,))
    Warehouse(spark, tmp_path).merge([store])
    for build_report in (
        lambda tables: build_cube_report(
            tables, "telemetry", "Session", "speed", where=year_slice
        ),
        lambda tables: build_style_profiles(tables, ["session_name"], where=year_slice),
    ):
        report_df = build_report(Store(spark, tmp_path))
        scan_match = re.search(
            r"/telemetry\]\nPartitionFilters: (.*)", explain_plan(report_df)
        )
        assert "2024" in scan_match[1] and "2019" not in re.sub(
            r"#\d+", "", scan_match[1]
        )
        assert_same_rows(report_df.toArrow(), build_report(store).toArrow())


def test_lap_aggregates_are_not_reshuffled_for_lap_join(spark, sample_data, configure):
    configure(NO_BROADCASTS)
    plan = explain_plan(cubes.cube_throttle_by_driver(spark, sample_data))
    assert len(re.findall(r"hashpartitioning\(season#\d+, lap_id", plan)) == 2


def test_load_shuffles_full_telemetry_rows_once(spark, sample_data, configure):
    configure(NO_BROADCASTS)
    assert count_shuffles("sample_id", load.load_telemetry(spark, sample_data)) == 1


def test_training_query_scans_laps_and_weather_once(spark, sample_data, configure):
    configure(NO_BROADCASTS)
    with patch("stintworks.plans.pit.training.written", wraps=written) as write_spy:
        training_df = pit.pit_training_rows(spark, sample_data)
    plans = "".join(
        map(
            explain_plan,
            [training_df, *(call.args[0] for call in write_spy.call_args_list)],
        )
    )
    assert plans.count("/laps.parquet") == plans.count("/weather.parquet") == 1


def test_schedule_filters_are_pushed_down_to_scan(spark, sample_data):
    plan = explain_plan(load.load_weather(spark, sample_data))
    assert "EqualTo(session_number,5)" in plan and "IsNull(fetch_error)" in plan
    assert "entries" not in plan


@pytest.mark.parametrize(
    "job",
    [
        audit.audit_repeated_loads,
        insights.surveyed_corner_speeds,
        styles.style_profiles_for_team_at_circuits,
    ],
)
def test_filters_do_not_reparse_strings(spark, sample_data, job):
    conditions = re.findall(
        "^Condition :.*", explain_plan(job(spark, sample_data)), re.MULTILINE
    )
    assert conditions and not any("RLIKE" in condition for condition in conditions)


@pytest.mark.parametrize(
    "job",
    [
        load.load_laps,
        load.load_telemetry,
        load.load_telemetry_thinned,
        mining.lap_baskets,
        mining.frequent_lap_itemsets,
        pit.pit_training_rows,
        pit.pit_training_latest_weather,
        insights.surveyed_corner_speeds,
    ],
)
def test_large_jobs_need_no_broadcasts_cross_joins_or_python_udfs(
    spark, awkward_data, configure, job
):
    configure(NO_BROADCASTS)
    plan = explain_plan(job(spark, awkward_data))
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas", plan)
