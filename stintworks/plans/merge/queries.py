"""Predefined merge jobs for a folder of multi-season store data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.components import label_components_by_keys
from stintworks.operators.frames import (
    with_sql_columns,
    literal_frame,
    aggregate_by,
    union_all,
)
from stintworks.operators.joins import lookup_join
from stintworks.operators.matching import merge_duplicates
from stintworks.plans.merge import spec
from stintworks.plans.merge.ids import LOWEST_ID
from stintworks.plans.merge.spec import (
    RACING_SCHEMA,
    SOURCE,
    Schema,
    TableSpec,
    with_season_as_source,
)
from stintworks.plans.merge.tables import ORDER, TableMerger, match_rows
from stintworks.plans.merge.warehouse import Warehouse, merge_stores
from stintworks.session import run_concurrently
from stintworks.sources.files import escape_glob
from stintworks.sources.schemas import CIRCUIT_KEY, LATEST_SEASON
from stintworks.sources.store import Store
from stintworks.sources.workspace import save_table, new_scratch_folder


def _deduplicate(
    df: DataFrame, table: TableSpec, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    matched = match_rows(with_season_as_source(df), table)
    return merge_duplicates(
        matched, ORDER, columns, source_rows="count(*)", **agg_exprs
    )


def _merge(
    spark: SparkSession,
    folder: str,
    destination: str | None,
    schema: Schema,
    **options: bool,
) -> Warehouse:
    destination = destination or new_scratch_folder(spark, "warehouse")
    return merge_stores(
        spark, escape_glob(folder), destination, schema=schema, **options
    )


def merge_seasons(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Merge all seasons into a warehouse and count rows read, added and matched per table and season."""
    warehouse = _merge(spark, folder, destination, RACING_SCHEMA)
    read_counts = literal_frame(
        spark, warehouse.latest.rows_read, "table_name string, season int, rows bigint"
    )
    added_rows = union_all(
        warehouse.table(table.name)
        .where(f"merge_batch = {warehouse.latest.number}")
        .selectExpr(f"'{table.name}' AS table_name", "source_season AS season")
        for table in RACING_SCHEMA
    )
    return aggregate_by(
        union_all([read_counts, added_rows]),
        ["table_name", "season"],
        rows_read="sum(rows)",
        rows_added="count_if(rows IS NULL)",
        rows_matched="sum(rows) - count_if(rows IS NULL)",
    )


def merge_into_existing(
    spark: SparkSession,
    folder: str,
    destination: str | None = None,
    season: int = LATEST_SEASON,
) -> DataFrame:
    """Merge the seasons before `season`, upsert the rest, and return the upsert's changes."""
    store = Store(spark, folder)
    warehouse = Warehouse(spark, destination or new_scratch_folder(spark, "warehouse"))
    warehouse.merge([store], before_season=season)
    return warehouse.changes(warehouse.merge([store]))


def merge_circuits_and_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate circuits and teams by name across seasons, merging into the earliest row."""
    store = Store(spark, folder)
    members = union_all(
        _deduplicate(store[table.name], table, store[table.name].columns).selectExpr(
            f"'{table.name}' AS table_name",
            f"{name_column} AS member_name",
            "season AS kept_season",
            f"{table.id_column} AS kept_id",
            value_column,
            "source_rows",
        )
        for table, name_column, value_column in (
            (spec.CIRCUITS, "circuit_name", "rotation"),
            (spec.TEAMS, "team_name", "color"),
        )
    )
    return members.selectExpr("* EXCEPT (source_rows)", "source_rows")


def merge_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate drivers by abbreviation, falling back to name and number, and fill nulls."""
    columns = [
        *("season", "driver_id", "driver_name", "driver_number", "abbrevation"),
        *("broadcast_name", "country", "first_name", "last_name"),
    ]
    drivers = Store(spark, folder)["drivers"]
    return _deduplicate(drivers, spec.DRIVERS, columns, last_season="max(season)")


def merge_track_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate markers across seasons by kind, circuit name, number and letter."""
    store = Store(spark, folder)
    circuit_names = store["circuits"].select(*CIRCUIT_KEY, "circuit_name")
    markers = lookup_join(store["track_markers"], circuit_names, CIRCUIT_KEY, "left")
    match_key = "IF(circuit_name IS NULL, NULL, struct(marker_kind, circuit_name, marker_number, letter))"
    columns = [
        *(
            "marker_kind",
            "season",
            "marker_id",
            "circuit_name",
            "marker_number",
            "letter",
        ),
        *("x", "y", "angle", "distance"),
    ]
    return _deduplicate(
        markers, replace(spec.TRACK_MARKERS, match_on=[match_key]), columns
    )


def merge_id_map(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write the old-to-new id map for all parent rows, preserving ids that do not collide."""
    store = Store(spark, folder)
    parents = ("circuits", "teams", "drivers", "race_sessions", "laps")
    tables = {name: with_season_as_source(store[name]) for name in parents}
    merger = TableMerger(spec.subset_schema(RACING_SCHEMA, *parents), tables)
    id_map = union_all(
        ids.selectExpr(
            f"'{name}' AS table_name",
            f"INT({SOURCE}) AS season",
            "old_id",
            "new_id",
            "outcome",
        )
        for name, ids in zip(parents, run_concurrently(spark, merger.id_map, parents))
    )
    return save_table(id_map, "id_map", destination)


def merge_results(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Merge results and their parent tables, and return them joined on the remapped foreign keys."""
    table_names = ("circuits", "drivers", "teams", "race_sessions", "race_results")
    warehouse = _merge(
        spark, folder, destination, spec.subset_schema(RACING_SCHEMA, *table_names)
    )
    results = warehouse.table("race_results")
    for parent, join_key, *columns in (
        ("drivers", "driver_id", "driver_name", "driver_number"),
        ("teams", "team_id", "team_name", "color"),
        ("race_sessions", "session_id", "event_name", "circuit_id"),
        ("circuits", "circuit_id", "circuit_name", "rotation"),
    ):
        results = lookup_join(
            results,
            warehouse.table(parent).select(join_key, *columns),
            [join_key],
            "left",
        )
    return results.selectExpr(
        *(
            "source_season AS season",
            "source_id AS result_id",
            "result_id AS merged_result_id",
        ),
        *("driver_name", "driver_number", "team_name", "color"),
        *("event_name", "circuit_name", "rotation", "points"),
    )


def merge_telemetry(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Merge sessions, laps and samples, and return each sample with its merged lap and session.

    A sample whose lap does not exist is returned with its source lap id.
    """
    schema = spec.subset_schema(RACING_SCHEMA, "race_sessions", "laps", "telemetry")
    warehouse = _merge(spark, folder, destination, schema)
    warehouse.verify_ids()
    sessions = warehouse.table("race_sessions").selectExpr(
        "session_id", "session_id AS merged_session_id", "event_name"
    )
    laps = warehouse.table("laps").selectExpr(
        "lap_id", "session_id", "lap_number", "true AS found"
    )
    laps = lookup_join(laps, sessions, ["session_id"], "left")
    return lookup_join(
        warehouse.table("telemetry"), laps, ["lap_id"], "left"
    ).selectExpr(
        "source_season AS season",
        "source_id AS telemetry_id",
        "telemetry_id AS merged_telemetry_id",
        "IF(found, lap_id, source_lap_id) AS merged_lap_id",
        "merged_session_id",
        """CASE WHEN found THEN 'linked' WHEN source_lap_id IS NULL THEN 'none' ELSE 'broken' END
            AS link_state""",
        *("lap_number", "event_name", "speed"),
    )


def merge_any_schema(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Merge tables using only their declared ids and foreign keys, renumbering only collisions.

    Returns every merged row with its old and new id and its old and new session foreign key.
    The new foreign key is returned as null if it is dangling.
    """
    session_fk = {"session_id": "race_sessions"}
    schema = [
        TableSpec("race_sessions", "session_id"),
        TableSpec("weather", "weather_id", session_fk),
        TableSpec("laps", "lap_id", session_fk),
    ]
    warehouse = _merge(spark, folder, destination, schema, keep_free_ids=True)
    valid_session_id = f"IF(session_id < {LOWEST_ID}L, NULL, session_id)"
    parent_ids = [
        "source_session_id AS old_parent_id",
        f"{valid_session_id} AS new_parent_id",
    ]
    return union_all(
        warehouse.table(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "source_season AS season",
            "source_id AS old_id",
            f"{table.id_column} AS new_id",
            *(parent_ids if table.links else []),
        )
        for table in schema
    )


def find_identity_groups(drivers: DataFrame) -> DataFrame:
    """Label each driver row with its connected component, matching on either natural key."""
    members = with_sql_columns(drivers, member="struct(season, driver_id)")
    labelled = label_components_by_keys(
        members, "first_member", "member", spec.DRIVERS.match_on
    )
    groups = aggregate_by(
        labelled,
        ["first_member"],
        group_rows="count(*)",
        name_count="count(DISTINCT nullif(driver_name, ''))",
        abbreviation_count="count(DISTINCT nullif(abbrevation, ''))",
    )
    return lookup_join(labelled, groups, ["first_member"]).selectExpr(
        *("season", "driver_id"),
        *(
            "first_member.season AS group_season",
            "first_member.driver_id AS group_driver_id",
        ),
        *("group_rows", "name_count", "abbreviation_count"),
    )


def driver_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group transitively matched drivers to review identities that a merge may split or conflate."""
    return find_identity_groups(Store(spark, folder)["drivers"])
