"""Tests for merging stores: ID assignment, foreign keys, rejections, output formats and recovery."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stintworks.errors import RequestError, StoreError
from stintworks.plans.audit.rows import broken_links
from stintworks.plans.cubes.cube import build_cube_report
from stintworks.plans.merge import queries, spec
from stintworks.plans.merge.ids import keep_free_ids
from stintworks.plans.merge.spec import RACING_SCHEMA, SOURCE, TableSpec
from stintworks.plans.merge.warehouse import Warehouse, merge_stores
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.schemas import ID_COLUMNS, FOREIGN_KEYS
from stintworks.sources.store import Store
from tests import brute_force
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import SimulatedCrash, corrupt_column, corrupt_file, crash_on_call
from tests.work_done import capture_stage_metrics

PARENT_CHILD_SPECS = [
    TableSpec("parent", "id"),
    TableSpec("child", "id", {"parent_id": "parent"}),
]


def read_rows_by_id(data_dir: str, table: str) -> dict:
    return {
        (row["season"], row[ID_COLUMNS[table]]): row
        for row in read_rows(data_dir, table)
    }


def resolve_canonical_rows(data_dir: str, table: str) -> dict:
    natural_keys = {
        key: brute_force.get_natural_keys(table, row)
        for key, row in read_rows_by_id(data_dir, table).items()
    }
    return brute_force.resolve_duplicates(natural_keys)


def write_store(store_dir: Path, **tables: dict) -> None:
    store_dir.mkdir(exist_ok=True)
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), store_dir / f"{name}.parquet")


def write_parent_child_store(root: Path, name: str, row_id: int = 1) -> None:
    write_store(
        root / name,
        parent={"id": [row_id], "name": [f"parent {name}"]},
        child={
            "id": [row_id, 5],
            "parent_id": [row_id, 2],
            "val": [name, f"orphan {name}"],
        },
    )


def map_children_to_parents(warehouse: Warehouse) -> dict:
    parent_names = dict(collect_sorted_rows(warehouse.table("parent"), "id", "name"))
    children = collect_sorted_rows(warehouse.table("child"), "val", "parent_id")
    return {
        child: parent_names[parent_id]
        for child, parent_id in children
        if parent_id in parent_names
    }


@pytest.mark.parametrize("seed", range(4))
def test_free_ids_are_kept_and_collisions_are_renumbered_above_max(spark, seed):
    rng = random.Random(seed)
    source_ids = {
        (source, old_id)
        for source, size in enumerate((1, 2, 4, 8, 16, 32))
        for old_id in rng.sample(
            [*range(-3, 8 * size), 10**6], rng.randint(1, 7 * size)
        )
    }
    df = spark.createDataFrame(sorted(source_ids), f"{SOURCE} bigint, old_id bigint")
    new_ids = {
        (source, old): new
        for source, old, new in collect_sorted_rows(keep_free_ids(df))
    }
    assert new_ids == brute_force.assign_unique_ids(source_ids)


def test_id_map_matches_brute_force(spark, any_data):
    expected = []
    for table in ("circuits", "teams", "drivers", "race_sessions", "laps"):
        canonical_keys = resolve_canonical_rows(any_data, table)
        new_ids = brute_force.assign_unique_ids(set(canonical_keys.values()))
        for row_key, canonical_key in canonical_keys.items():
            canonical_outcome = (
                "kept" if new_ids[canonical_key] == row_key[1] else "renumbered"
            )
            outcome = canonical_outcome if canonical_key == row_key else "matched"
            expected.append((table, *row_key, new_ids[canonical_key], outcome))
    assert collect_sorted_rows(queries.merge_id_map(spark, any_data)) == sorted(
        expected
    )


def test_merged_results_reference_their_canonical_parents(spark, awkward_data):
    parents = {
        table: (
            read_rows_by_id(awkward_data, table),
            resolve_canonical_rows(awkward_data, table),
        )
        for table in ("drivers", "teams", "race_sessions", "circuits")
    }

    def get_parent_values(
        table: str, season: int, row_id: int | None, *columns: str
    ) -> list:
        rows, canonical_keys = parents[table]
        return [
            rows.get(canonical_keys.get((season, row_id)), {}).get(column)
            for column in columns
        ]

    expected = {}
    for (season, result_id), row in read_rows_by_id(
        awkward_data, "race_results"
    ).items():
        event_name, circuit_id = get_parent_values(
            "race_sessions", season, row["session_id"], "event_name", "circuit_id"
        )
        expected[season, result_id] = (
            *get_parent_values(
                "drivers", season, row["driver_id"], "driver_name", "driver_number"
            ),
            *get_parent_values("teams", season, row["team_id"], "team_name", "color"),
            event_name,
            *get_parent_values(
                "circuits", season, circuit_id, "circuit_name", "rotation"
            ),
            row["points"],
        )
    merged = collect_sorted_rows(queries.merge_results(spark, awkward_data))
    assert {row[:2]: row[3:] for row in merged} == expected
    assert len({row[2] for row in merged}) == len(merged) == len(expected)
    assert all(
        old_id == new_id
        for season, old_id, new_id, *_ in merged
        if season == merged[0][0]
    )


def test_merged_telemetry_preserves_lap_and_session_references(spark, awkward_data):
    samples = read_rows_by_id(awkward_data, "telemetry")
    laps = read_rows_by_id(awkward_data, "laps")
    sessions = read_rows_by_id(awkward_data, "race_sessions")
    merged = queries.merge_telemetry(spark, awkward_data).collect()
    lap_pairs, session_pairs = set(), set()
    for row in merged:
        lap_id = samples[row.season, row.telemetry_id]["lap_id"]
        lap = laps.get((row.season, lap_id), {})
        session = sessions.get((row.season, lap.get("session_id")), {})
        assert row.link_state == (
            "linked" if lap else "none" if lap_id is None else "broken"
        )
        assert row.lap_number == lap.get("lap_number")
        assert row.event_name == session.get("event_name")
        assert (row.merged_session_id is not None) == bool(session)
        if lap:
            lap_pairs.add(((row.season, lap_id), row.merged_lap_id))
        else:
            assert row.merged_lap_id == lap_id
        if session:
            session_pairs.add(
                ((row.season, session["session_id"]), row.merged_session_id)
            )

    assert (
        len({row.merged_telemetry_id for row in merged}) == len(merged) == len(samples)
    )
    for pairs in (lap_pairs, session_pairs):
        assert (
            len({old for old, _ in pairs})
            == len({new for _, new in pairs})
            == len(pairs)
        )


def test_merge_requires_only_declared_primary_and_foreign_keys(spark, awkward_data):
    tables = {
        name: read_rows_by_id(awkward_data, name)
        for name in ("race_sessions", "weather", "laps")
    }
    new_ids = {
        name: brute_force.assign_unique_ids(rows) for name, rows in tables.items()
    }
    merged = collect_sorted_rows(queries.merge_any_schema(spark, awkward_data))
    assert len(merged) == sum(map(len, tables.values()))
    for table, season, old_id, new_id, old_parent_id, new_parent_id in merged:
        assert new_id == new_ids[table][season, old_id]
        assert new_parent_id == new_ids["race_sessions"].get((season, old_parent_id))


@pytest.mark.parametrize("options", [{}, {"all_text": True, "keep_free_ids": True}])
def test_resumed_upsert_matches_single_merge(spark, awkward_data, tmp_path, options):
    store = Store(spark, awkward_data)
    Warehouse(spark, tmp_path, **options).merge([store], before_season=2024)
    existing_drivers = collect_sorted_rows(
        Warehouse(spark, tmp_path).table("drivers"), "driver_id", "driver_name"
    )
    with crash_on_call(ProgressTracker, "finish", "2/laps-written"), pytest.raises(
        SimulatedCrash
    ):
        Warehouse(spark, tmp_path).merge([store])
    finished_files = set(tmp_path.glob("weather/**/*.parquet"))

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.merge([store]).number == 2
    assert warehouse.merge([store]) is None
    assert set(tmp_path.glob("weather/**/*.parquet")) == finished_files
    assert set(existing_drivers) <= set(
        collect_sorted_rows(warehouse.table("drivers"), "driver_id", "driver_name")
    )
    warehouse.verify_ids()
    for child, foreign_keys in FOREIGN_KEYS.items():
        for foreign_key, parent in foreign_keys.items():
            parents = collect_sorted_rows(
                warehouse.table(parent), foreign_key, "source_season", "source_id"
            )
            source_keys = {row[0]: row[1:] for row in parents}
            canonical_keys = resolve_canonical_rows(awkward_data, parent)
            children = collect_sorted_rows(
                warehouse.table(child),
                "source_season",
                f"source_{foreign_key}",
                foreign_key,
            )
            for season, old_id, new_id in children:
                assert source_keys.get(new_id) == canonical_keys.get((season, old_id))

    request = ("telemetry", "Year", "speed", "sum")
    warehouse_report = build_cube_report(Store(spark, tmp_path), *request)
    assert_same_rows(
        warehouse_report.toArrow(), build_cube_report(store, *request).toArrow()
    )


@pytest.mark.parametrize("row_id", [1, -7, 2**62])
@pytest.mark.parametrize("keep_free", [False, True])
def test_children_keep_their_parent_and_orphans_stay_unmatched(
    spark, tmp_path, keep_free, row_id
):
    for name in "abc":
        write_parent_child_store(tmp_path, name, row_id)
    warehouse = merge_stores(
        spark,
        f"{tmp_path}/*",
        f"{tmp_path}/merged",
        schema=PARENT_CHILD_SPECS,
        keep_free_ids=keep_free,
    )
    warehouse.verify_ids()
    assert warehouse.table("child").count() == 6
    assert map_children_to_parents(warehouse) == {
        name: f"parent {name}" for name in "abc"
    }


def test_remaps_self_referencing_foreign_keys(spark, tmp_path):
    for name in "ab":
        write_store(
            tmp_path / name,
            staff={"id": [1, 2], "boss": [None, 1], "team": [name, name]},
        )
    schema = [TableSpec("staff", "id", {"boss": "staff"})]
    staff_df = merge_stores(
        spark, f"{tmp_path}/?", f"{tmp_path}/merged", schema=schema
    ).table("staff")
    assert collect_sorted_rows(staff_df, "id", "boss") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 3),
    ]


def test_corrupt_table_is_skipped_entirely_until_repaired(spark, tmp_path, caplog):
    for name in "abcd":
        write_parent_child_store(tmp_path, name)
    original_files = {path: path.read_bytes() for path in tmp_path.glob("*/*.parquet")}
    corrupt_file(tmp_path / "b/child.parquet")
    corrupt_column(tmp_path / "c/parent.parquet", "name")
    warehouse = merge_stores(
        spark, f"{tmp_path}/*", f"{tmp_path}/merged", schema=PARENT_CHILD_SPECS
    )

    rejected_tables = [
        (Path(rejection.store).name, rejection.table)
        for rejection in warehouse.refusals
    ]
    assert rejected_tables == [("b", "child"), ("c", "child"), ("c", "parent")]
    assert "Left out table parent" in caplog.text
    assert map_children_to_parents(warehouse) == {"a": "parent a", "d": "parent d"}
    assert warehouse.table("child").count() == 4

    for path, content in original_files.items():
        path.write_bytes(content)
    for _ in range(2):
        warehouse = merge_stores(
            spark, f"{tmp_path}/*", f"{tmp_path}/merged", schema=PARENT_CHILD_SPECS
        )
        assert (warehouse.refusals, warehouse.latest.number) == ([], 2)
        assert map_children_to_parents(warehouse) == {
            name: f"parent {name}" for name in "abcd"
        }
        assert warehouse.table("child").count() == 8


def test_corruption_after_crash_does_not_duplicate_rows(spark, tmp_path):
    write_parent_child_store(tmp_path, "a")
    merge = partial(
        merge_stores,
        spark,
        f"{tmp_path}/a",
        f"{tmp_path}/merged",
        schema=PARENT_CHILD_SPECS,
    )
    with crash_on_call(ProgressTracker, "finish", "1"), pytest.raises(SimulatedCrash):
        merge()
    corrupt_file(tmp_path / "a/parent.parquet")
    assert merge().table("child").isEmpty()
    write_parent_child_store(tmp_path, "a")
    warehouse = merge()
    assert (warehouse.table("parent").count(), map_children_to_parents(warehouse)) == (
        1,
        {"a": "parent a"},
    )


def test_single_store_is_backfilled_after_repair(spark, awkward_data, tmp_path):
    store_dir = shutil.copytree(awkward_data, tmp_path / "store")
    corrupt_file(store_dir / "drivers.parquet")
    warehouse = merge_stores(spark, str(store_dir), f"{tmp_path}/merged")
    assert {rejection.table for rejection in warehouse.refusals} == {
        *("drivers", "race_results", "laps", "telemetry")
    }
    shutil.copy(f"{awkward_data}/drivers.parquet", store_dir)
    assert merge_stores(spark, str(store_dir), warehouse.root).refusals == []
    request = ("telemetry", "Year", "speed", "sum")
    warehouse_report, source_report = (
        build_cube_report(Store(spark, path), *request)
        for path in (warehouse.root, store_dir)
    )
    assert_same_rows(warehouse_report.toArrow(), source_report.toArrow())


@pytest.mark.parametrize(
    "keep_free, first, later",
    [
        (False, [1, 2], [3]),
        (False, [5, 9], [-4, 7, 12]),
        (False, [1, 2**63 - 1], [-(2**63), 2**40]),
        (True, [5, 9], [1, 7, 10]),
    ],
)
def test_incremental_merge_inserts_each_new_row_once_regardless_of_id(
    spark, tmp_path, keep_free, first, later
):
    def write_and_merge(ids: list[int]) -> Warehouse:
        for name in "ab":
            labels = [f"{name}{n}" for n in ids]
            write_store(
                tmp_path / name,
                parent={"id": ids, "name": labels},
                child={"id": ids, "parent_id": [ids[0], *ids[:-1]], "val": labels},
            )
        return merge_stores(
            spark,
            f"{tmp_path}/?",
            f"{tmp_path}/merged",
            schema=PARENT_CHILD_SPECS,
            keep_free_ids=keep_free,
        )

    existing_rows = collect_sorted_rows(write_and_merge(first).table("child"))
    ids = first + later
    warehouse = write_and_merge(ids)
    warehouse.verify_ids()
    assert (
        collect_sorted_rows(warehouse.table("child").where("merge_batch = 1"))
        == existing_rows
    )
    assert warehouse.table("child").count() == 2 * len(ids)
    assert map_children_to_parents(warehouse) == {
        f"{name}{child_id}": f"{name}{parent_id}"
        for name in "ab"
        for child_id, parent_id in zip(ids, [ids[0], *ids])
    }
    assert write_and_merge(ids).latest.number == 2


def test_late_row_detection_shuffles_small_fraction_of_stored_rows(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    ids = range(-20_000, 20_000)
    late_ids = {-65, -64, -1, 0, 63, 64}
    warehouse = Warehouse(spark, tmp_path / "warehouse", PARENT_CHILD_SPECS[:1])
    write_store(
        tmp_path / "store", parent={"id": [n for n in ids if n not in late_ids]}
    )
    warehouse.merge([Store(spark, tmp_path / "store")])
    write_store(tmp_path / "store", parent={"id": list(ids)})
    with capture_stage_metrics(spark) as metrics:
        warehouse.merge([Store(spark, tmp_path / "store")])
    stored_rows = collect_sorted_rows(
        warehouse.table("parent"), "source_id", "merge_batch"
    )
    assert sorted(stored_rows) == [(n, 2 if n in late_ids else 1) for n in ids]
    assert metrics["shuffled_rows"] < len(ids) / 10


def test_late_rows_are_counted_without_extra_table_scan(spark, tmp_path):
    ids, late_ids = range(20_000), {1, 64, 19_998}
    warehouse = Warehouse(spark, tmp_path / "warehouse", PARENT_CHILD_SPECS[:1])
    write_store(
        tmp_path / "store", parent={"id": [n for n in ids if n not in late_ids]}
    )
    warehouse.merge([Store(spark, tmp_path / "store")])
    write_store(tmp_path / "store", parent={"id": list(ids)})
    with capture_stage_metrics(spark) as metrics:
        batch = warehouse.merge([Store(spark, tmp_path / "store")])
    assert [(span.rows, span.low, span.high) for span in batch.added] == [
        (3, 1, 19_998)
    ]
    # Four scans: the checksum, the source and target ID bitmasks, and copying the late rows.
    assert metrics["read_rows"] < 4.1 * len(ids)
    with capture_stage_metrics(spark) as metrics:
        assert warehouse.merge([Store(spark, tmp_path / "store")]) is None
    assert metrics["read_rows"] == len(ids)


def test_late_row_counts_handle_duplicate_and_deleted_rows(spark, tmp_path):
    initial_ids = dict.fromkeys(range(2020, 2025), [1, 5, 9])
    updated_ids = {
        2020: [1, 3, 5, 9],
        2021: [1, 3, 3, 3, 5, 9],
        2022: [1, 3, 5, 5, 9, None],
        2023: [1, 3, 3, 9],
        2024: [1, 9],
    }
    warehouse = Warehouse(spark, tmp_path / "warehouse", PARENT_CHILD_SPECS[:1])
    for ids_by_season in (initial_ids, updated_ids):
        rows = [(n, season) for season, ids in ids_by_season.items() for n in ids]
        write_store(tmp_path / "store", parent=dict(zip(("id", "season"), zip(*rows))))
        batch = warehouse.merge([Store(spark, tmp_path / "store")])
    expected = {2020: 1, 2021: 3, 2022: 1, 2023: 2}
    assert {entry["season"]: entry["rows"] for entry in batch.rows_read} == expected
    inserted_df = warehouse.table("parent").where("merge_batch = 2")
    assert collect_sorted_rows(inserted_df, "source_season", "source_id") == [
        (season, 3) for season, count in expected.items() for _ in range(count)
    ]


def test_late_ids_are_matched_within_scope_and_null_scope_never_matches(
    spark, tmp_path
):
    schema = [TableSpec("marks", "id", id_scope=["kind"])]
    warehouse = Warehouse(spark, tmp_path / "warehouse", schema)
    for ids, kinds in (([1, 2], [None, "a"]), ([1, 2, 2], [None, "a", "b"])):
        write_store(tmp_path / "store", marks={"id": ids, "kind": kinds})
        batch = warehouse.merge([Store(spark, tmp_path / "store")])
    inserted_rows = collect_sorted_rows(
        warehouse.table("marks").where("merge_batch = 2"), "source_id", "kind"
    )
    assert inserted_rows == [(1, None), (2, "b")]
    assert [span.rows for span in batch.added] == [2]


def test_max_bigint_broken_foreign_key_stays_broken_without_blocking_merges(
    spark, make_store, tmp_path
):
    seasons = (2023, 2024, 2025)
    store = make_store(
        laps=[{"season": season, "lap_id": 1} for season in seasons],
        telemetry=[
            {"season": season, "telemetry_id": n, "lap_id": lap_id}
            for season in seasons
            for n, lap_id in enumerate([1, None, 7, 2**63 - 1])
        ],
    )
    merged_df = queries.merge_telemetry(spark, store.root)
    link_states = collect_sorted_rows(merged_df, "season", "telemetry_id", "link_state")
    assert [row[2] for row in link_states] == ["linked", "none", "broken", "broken"] * 3
    queries.merge_into_existing(spark, store.root, str(tmp_path))
    audit_df = broken_links(Store(spark, tmp_path)).where("table_name = 'telemetry'")
    assert collect_sorted_rows(audit_df, "row_count", "null_links", "broken_links") == [
        (12, 3, 6)
    ]


def test_detects_duplicate_store_at_different_path(spark, tmp_path):
    write_parent_child_store(tmp_path, "a")
    root = merge_stores(
        spark, f"{tmp_path}/a", f"{tmp_path}/merged", schema=PARENT_CHILD_SPECS
    ).root
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    for pattern, expected_rejections in (("b", 0), ("?", 1)):
        warehouse = merge_stores(
            spark, f"{tmp_path}/{pattern}", root, schema=PARENT_CHILD_SPECS
        )
        assert (warehouse.table("child").count(), len(warehouse.refusals)) == (
            2,
            expected_rejections,
        )


def test_appends_tables_without_id_and_logs_undeclared_tables(spark, tmp_path, caplog):
    schema = [PARENT_CHILD_SPECS[0], TableSpec("notes", links={"parent_id": "parent"})]
    for tags in (["x"], ["x", "x", "y"], ["x", "x", "y"]):
        for name in "ab":
            write_parent_child_store(tmp_path, name)
            write_store(
                tmp_path / name, notes={"tag": tags, "parent_id": [1] * len(tags)}
            )
        warehouse = merge_stores(
            spark, f"{tmp_path}/?", f"{tmp_path}/merged", schema=schema
        )
        notes_df = warehouse.table("notes")
        assert collect_sorted_rows(notes_df, "parent_id", "tag") == [
            (n, tag) for n in (1, 2) for tag in tags
        ]
    assert "that the schema leaves out: ['child']" in caplog.text


def test_corrupt_season_partition_does_not_block_other_seasons(spark, tmp_path):
    teams_df = spark.range(3).selectExpr(
        "1L AS team_id", "INT(2018 + id) AS season", "STRING(id) AS team_name"
    )
    teams_df.write.partitionBy("season").parquet(f"{tmp_path}/stores/teams")
    corrupt_file(next(tmp_path.glob("stores/teams/season=2018/*.parquet")))
    warehouse = Warehouse(
        spark, tmp_path / "merged", spec.subset_schema(RACING_SCHEMA, "teams")
    )
    batch = warehouse.merge([Store(spark, tmp_path / "stores")])
    assert "season 2018" in batch.refusals[0].store
    assert collect_sorted_rows(warehouse.table("teams"), "source_season") == [
        (2019,),
        (2020,),
    ]


def test_detects_unreadable_file_without_rescanning_other_tables(spark, tmp_path):
    ids = list(range(10_000))
    write_store(tmp_path / "store", parent={"id": ids})
    write_store(tmp_path / "store/child", a={"id": [1], "parent_id": [1]})
    corrupt_file(tmp_path / "store/child/b.parquet")
    warehouse = Warehouse(spark, tmp_path / "merged", PARENT_CHILD_SPECS)
    with capture_stage_metrics(spark) as metrics:
        warehouse.merge([Store(spark, tmp_path / "store")])
    [rejection] = warehouse.refusals
    assert rejection.table == "child" and "b.parquet" in rejection.reason
    assert (warehouse.table("parent").count(), warehouse.table("child").count()) == (
        len(ids),
        0,
    )
    # One scan to compute the ID range and one to copy the rows.
    assert metrics["read_rows"] == 2 * len(ids)


def test_incremental_merge_scans_unchanged_table_once_and_does_not_rewrite_it(
    spark, tmp_path
):
    ids = list(range(2_000))
    schema = [TableSpec("parent", "id", match_on=["name"]), PARENT_CHILD_SPECS[1]]
    store_dir = tmp_path / "store"
    warehouse = Warehouse(spark, tmp_path / "merged", schema)
    write_store(store_dir, parent={"id": ids, "name": [f"parent {n % 2}" for n in ids]})
    warehouse.merge([Store(spark, store_dir)])
    with capture_stage_metrics(spark) as metrics:
        assert warehouse.merge([Store(spark, store_dir)]) is None
    assert metrics["read_rows"] == len(ids)

    parent_files = set(tmp_path.glob("merged/parent/*.parquet"))
    write_store(
        store_dir,
        child={"id": [1, 2, 3], "parent_id": [7, None, -1], "val": list("abc")},
    )
    batch = warehouse.merge([Store(spark, store_dir)])
    assert set(tmp_path.glob("merged/parent/*.parquet")) == parent_files
    assert map_children_to_parents(warehouse) == {"a": "parent 1"}
    assert collect_sorted_rows(warehouse.changes(batch)) == [
        ("child", 0, 3, 0, 0),
        ("parent", 2, 2, 0, 0),
    ]


def test_detects_new_season_in_single_id_scan(spark, tmp_path):
    ids = list(range(10_000))
    write_store(
        tmp_path / "store", parent={"id": ids, "season": [2022, 2024, *[2023] * 9_998]}
    )
    warehouse = Warehouse(spark, tmp_path / "merged", PARENT_CHILD_SPECS[:1])
    warehouse.merge([Store(spark, tmp_path / "store")], before_season=2024)
    with capture_stage_metrics(spark) as metrics:
        batch = warehouse.merge([Store(spark, tmp_path / "store")])
    assert batch.rows_read == [{"table_name": "parent", "season": 2024, "rows": 1}]
    assert metrics["read_rows"] <= 2 * len(ids)


@pytest.mark.parametrize("keep_free", [False, True])
def test_new_child_rows_are_deduplicated_via_unchanged_parent_table(
    spark, tmp_path, keep_free
):
    schema = [
        TableSpec("parent", "id", match_on=["name"]),
        TableSpec("child", "id", {"parent_id": "parent"}, ["struct(parent_id, val)"]),
    ]
    warehouse = Warehouse(spark, tmp_path / "merged", schema, keep_free_ids=keep_free)
    write_store(tmp_path / "store", parent={"id": [1, 2, 3], "name": ["x", "x", None]})
    children = {"id": [1, 2, 3, 4], "parent_id": [1, 2, 3, None], "val": list("aabc")}
    for size in (1, 4):
        write_store(
            tmp_path / "store",
            child={name: values[:size] for name, values in children.items()},
        )
        warehouse.merge([Store(spark, tmp_path / "store")])
    assert collect_sorted_rows(warehouse.table("child"), "val") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert map_children_to_parents(warehouse) == {"a": "x", "b": None}


def test_incremental_merge_keeps_duplicates_and_skips_null_id_or_season(
    spark, tmp_path
):
    initial_rows = [(1, 2023), (5, 2023), (5, 2023)]
    new_rows = [
        (3, 2023),
        (3, 2023),
        (9, 2023),
        (None, 2023),
        (2, None),
        (None, 2024),
        (1, 2025),
    ]
    warehouse = Warehouse(spark, tmp_path / "merged", PARENT_CHILD_SPECS[:1])
    for rows in (initial_rows, initial_rows + new_rows):
        write_store(tmp_path / "store", parent=dict(zip(("id", "season"), zip(*rows))))
        batch = warehouse.merge([Store(spark, tmp_path / "store")])
    assert [span[1:5] for span in batch.added] == [(2023, 3, 3, 9), (2025, 1, 1, 1)]
    inserted_rows = collect_sorted_rows(
        warehouse.table("parent").where("merge_batch = 2"), "source_id"
    )
    assert inserted_rows == [(1,), (3,), (3,), (9,)]
    assert warehouse.merge([Store(spark, tmp_path / "store")]) is None


def test_first_source_defines_target_schema(spark, tmp_path):
    write_store(tmp_path / "a", parent={"id": [1], "name": ["a"], "size": [1.5]})
    write_store(tmp_path / "b", parent={"name": [7], "id": ["1"]})
    write_store(tmp_path / "c", parent={"id": [1], "name": ["c"], "colour": ["red"]})
    write_store(tmp_path / "d", parent={"id": [1], "size": ["large"]})
    warehouse = merge_stores(
        spark, f"{tmp_path}/*", f"{tmp_path}/merged", schema=PARENT_CHILD_SPECS[:1]
    )
    merged = collect_sorted_rows(warehouse.table("parent"), "id", "name", "size")
    assert merged == [(1, "a", 1.5), (2, "7", None)]
    assert [rejection.reason for rejection in warehouse.refusals] == [
        "has the extra column(s) colour",
        "has size as string, not as double",
    ]


def test_supports_text_and_catalog_output_formats(spark, tmp_path):
    write_parent_child_store(tmp_path, "a")
    for output_format in ("text", "catalog"):
        destination = f"{tmp_path}/{output_format}"
        merge_stores(
            spark,
            f"{tmp_path}/a",
            destination,
            output_format,
            schema=PARENT_CHILD_SPECS,
            database="kin",
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/text/parent"), "id") == [
        ("1",)
    ]
    assert spark.table("kin.child").count() == 2


def test_rejects_destination_that_is_not_a_warehouse(spark, tmp_path):
    write_parent_child_store(tmp_path, "a")
    (tmp_path / "theirs/parent").mkdir(parents=True)
    with pytest.raises(StoreError, match="not a warehouse"):
        merge_stores(
            spark, f"{tmp_path}/a", f"{tmp_path}/theirs", schema=PARENT_CHILD_SPECS
        )


def test_rejects_invalid_merge_requests(spark, tmp_path):
    with pytest.raises(StoreError, match="No store matches"):
        merge_stores(spark, f"{tmp_path}/*", f"{tmp_path}/merged")
    with pytest.raises(RequestError, match="format"):
        merge_stores(spark, f"{tmp_path}/*", f"{tmp_path}/merged", "csv")
    with pytest.raises(RequestError, match="parent"):
        Warehouse(spark, tmp_path, PARENT_CHILD_SPECS[1:])
