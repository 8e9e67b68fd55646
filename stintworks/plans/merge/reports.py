"""Warehouse summary reports, built by joining tables on their foreign keys."""

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.merge.spec import TableSpec
from stintworks.plans.merge.warehouse import Warehouse

_FACT_COUNTS = ("result_count", "weather_count", "lap_count", "sample_count")


def summarise_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each session with its source, merge batch, circuit, drivers and fact counts.

    Facts with no matching session are counted in one additional row per season.
    """
    tables = warehouse.tables()
    sample_counts = aggregate_by(
        tables["telemetry"], ["source_season", "lap_id"], sample_count="count(*)"
    )
    facts = union_all(
        [
            tables["race_results"].selectExpr(
                "source_season", "session_id", "1L AS result_count"
            ),
            tables["weather"].selectExpr(
                "source_season", "session_id", "1L AS weather_count"
            ),
            tables["laps"].selectExpr("source_season", "session_id", "1L AS lap_count"),
            sample_counts.join(
                tables["laps"].select("lap_id", "session_id"), "lap_id", "left"
            ),
            tables["race_sessions"].selectExpr(
                "source_season", "session_id", "session_id found"
            ),
        ]
    )
    agg_exprs = {name: f"coalesce(sum({name}), 0)" for name in _FACT_COUNTS}
    counts_by_key = aggregate_by(
        facts, ["source_season", "session_id"], found="max(found)", **agg_exprs
    )
    fact_counts = aggregate_by(counts_by_key, ["source_season", "found"], **agg_exprs)

    driver_names = tables["drivers"].select("driver_id", "driver_name")
    entrants = lookup_join(tables["race_results"], driver_names, ["driver_id"])
    line_ups = aggregate_by(
        entrants, ["session_id"], names="sort_array(collect_set(driver_name))"
    )
    circuits = tables["circuits"].select("circuit_id", "circuit_name", "rotation")
    with_circuits = lookup_join(
        tables["race_sessions"].drop("source_season"), circuits, ["circuit_id"], "left"
    )
    sessions = with_sql_columns(
        with_circuits.join(line_ups, "session_id", "left"), found="session_id"
    )
    return fact_counts.join(sessions, "found", "left").selectExpr(
        *(
            "source_season AS season",
            "source_id AS session_id",
            "found AS merged_session_id",
        ),
        *("merge_batch AS merge_run", "circuit_name", "rotation"),
        "IF(found IS NULL, NULL, coalesce(names, array())) AS driver_names",
        *_FACT_COUNTS,
    )


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Count rows, and rows whose foreign keys all resolve, per `table_name`, `season` and `merge_run`."""
    df = union_all(
        _with_foreign_key_check(warehouse, table) for table in warehouse.schema
    )
    group_keys = ["table_name", "season", "merge_run"]
    return aggregate_by(
        df, group_keys, row_count="count(*)", linked_rows="count_if(linked)"
    )


def _with_foreign_key_check(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    df = warehouse.table(table.name).selectExpr(
        *(
            f"'{table.name}' AS table_name",
            "source_season AS season",
            "merge_batch AS merge_run",
        ),
        *("true AS linked", *table.links),
    )
    id_columns = {parent.name: parent.id_column for parent in warehouse.schema}
    for foreign_key, parent in table.links.items():
        parent_ids = warehouse.table(parent).selectExpr(
            f"{id_columns[parent]} AS {foreign_key}", "true AS found"
        )
        df = with_sql_columns(
            lookup_join(df, parent_ids, [foreign_key], "left"),
            linked="linked AND found",
        ).drop("found")
    return df.drop(*table.links)
