"""Tests for audit statuses, pass/fail results and handling of unreadable stores."""

from pathlib import Path

import pytest

from stintworks.errors import RequestError, StoreError
from stintworks.plans.audit.queries import approx_telemetry_coverage
from stintworks.plans.audit.repair import repair_store
from stintworks.plans.audit.rows import broken_links
from stintworks.plans.audit.sessions import (
    AUDITED_TABLES,
    audit_store,
    audit_stores,
    compute_session_statuses,
)
from stintworks.sources.store import Store
from tests.builders import write_tables
from tests.compare import collect_sorted_rows, run_sql
from tests.faults import corrupt_column, corrupt_file

COMPLETE = {
    "circuits": [{}],
    "race_sessions": [{"circuit_id": 1}],
    "race_results": [
        {"session_id": 1, "driver_id": driver, "team_id": 1} for driver in (1, 2)
    ],
    "weather": [{"session_id": 1}],
    "laps": [{"session_id": 1, "driver_id": driver} for driver in (1, 2, None)],
    "telemetry": [{"lap_id": 1}, {"lap_id": 2}],
}


@pytest.mark.parametrize(
    "change, status",
    [
        ({}, "OK"),
        ({"telemetry": [{"lap_id": 1}]}, "FAIL (Missing Telemetry (1/2 drivers))"),
        ({"telemetry": [{"lap_id": 3}]}, "OK"),
        ({"telemetry": [{"lap_id": 1, "season": 2018}]}, "FAIL (No Telemetry)"),
        ({"circuits": [], "weather": []}, "FAIL (Missing Circuit, No Weather)"),
        (
            {"race_results": [], "laps": []},
            "FAIL (No Results, No Teams, No Drivers, No Laps)",
        ),
    ],
)
def test_audit_status_lists_failed_checks_in_order(make_store, change, status):
    assert collect_sorted_rows(
        compute_session_statuses(make_store(**COMPLETE | change)), "audit_status"
    ) == [(status,)]


def test_store_passes_only_if_all_audited_sessions_pass(spark, make_store):
    store = make_store(
        **COMPLETE | {"race_sessions": [{"circuit_id": 1}, {"season": 2025}]}
    )
    assert not audit_store(spark, store.root).all_passed
    assert audit_store(spark, store.root, season=2024).all_passed


def test_unreadable_store_does_not_block_other_audits(spark, tmp_path):
    for name in "abc":
        write_tables(tmp_path / name, **COMPLETE)
    corrupt_file(tmp_path / "a/weather.parquet")
    corrupt_column(tmp_path / "c/laps.parquet", "driver_id")
    with pytest.raises(StoreError, match="Cannot open table weather"):
        audit_store(spark, f"{tmp_path}/a")

    audit = audit_stores(spark, str(tmp_path))
    assert sorted(Path(store).name for store in audit.unreadable) == ["a", "c"]
    assert collect_sorted_rows(audit.seasons, "right(store, 1)", "all_passed") == [
        ("b", True)
    ]


def test_corrupt_season_partition_does_not_affect_other_seasons(
    spark, make_store, tmp_path
):
    store = make_store(**COMPLETE)
    for table in AUDITED_TABLES:
        for season in (2023, 2024) if table == "weather" else (2023, 2024, 2025):
            store[table].drop("season").write.parquet(
                f"{tmp_path}/{table}/season={season}"
            )
    corrupt_file(next(tmp_path.glob("laps/season=2023/*.parquet")))

    audit = audit_stores(spark, str(tmp_path))
    assert ["season 2023" in store for store in audit.unreadable] == [True]
    assert collect_sorted_rows(audit.seasons, "season", "no_weather") == [
        (2024, 0),
        (2025, 1),
    ]


def test_audit_raises_when_directory_has_no_stores(spark, tmp_path):
    (tmp_path / "photos").mkdir()
    with pytest.raises(StoreError, match="No season store"):
        audit_stores(spark, str(tmp_path))


def test_estimated_coverage_is_within_five_percent(spark, any_data):
    exact = run_sql(
        any_data,
        """SELECT season, count(*), count(*) - count(lap_id),
            (SELECT count(*) FROM laps WHERE laps.season = t.season), count(DISTINCT lap_id)
        FROM telemetry t GROUP BY season ORDER BY season""",
    )
    estimates = collect_sorted_rows(approx_telemetry_coverage(spark, any_data))
    for (*counts, estimated_laps), (*exact_counts, exact_laps) in zip(
        estimates, zip(*exact.to_pydict().values()), strict=True
    ):
        assert counts == exact_counts
        assert abs(estimated_laps - exact_laps) <= max(2, 0.05 * exact_laps)


def test_audit_rejects_unknown_season(spark, make_store):
    with pytest.raises(RequestError, match="1999"):
        audit_store(spark, make_store(**COMPLETE).root, season=1999)


def test_repair_preserves_rows_and_foreign_keys_and_is_idempotent(
    spark, sample_data, tmp_path
):
    store = Store(spark, sample_data)
    assert not repair_store(store, f"{tmp_path}/once").isEmpty()
    repaired = Store(spark, tmp_path / "once")
    for table in ("race_sessions", "race_results", "weather", "laps", "telemetry"):
        quarantined_df = spark.read.parquet(f"{tmp_path}/once/quarantine/{table}")
        assert set(repaired[table].columns) == set(store[table].columns)
        assert repaired[table].count() + quarantined_df.count() == store[table].count()
    columns = ("table_name", "column_name", "season", "missing_parents")
    assert collect_sorted_rows(broken_links(repaired), *columns) == collect_sorted_rows(
        broken_links(store), *columns
    )
    assert repair_store(repaired, f"{tmp_path}/twice").isEmpty()
    with pytest.raises(RequestError, match="in place"):
        repair_store(repaired, repaired.root)
