"""Row-level data quality checks: broken foreign keys, duplicate loads and unparseable values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.functions.stored_text import parse_integer
from stintworks.operators.frames import with_pushdown_barrier, aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.cubes.layer import COLUMN_PARSERS
from stintworks.sources.schemas import ID_COLUMNS, FOREIGN_KEYS
from stintworks.sources.store import Tables

# Natural keys: within a season, rows that match on these expressions are duplicates.
DUPLICATE_KEYS = {
    "race_sessions": ("event_name", "session_name", "session_date"),
    "race_results": ("session_id", "driver_id"),
    "laps": ("session_id", "driver_id", parse_integer("lap_number")),
    "telemetry": ("lap_id", "sample_date"),
}


def broken_links(tables: Tables) -> DataFrame:
    """Count rows with a null key or no parent in the same season, per foreign key and season."""
    key_counts = union_all(
        _count_foreign_key_values(tables, child, foreign_key, parent)
        for child, foreign_keys in FOREIGN_KEYS.items()
        for foreign_key, parent in foreign_keys.items()
    )
    return aggregate_by(
        key_counts,
        ["table_name", "column_name", "season"],
        row_count="sum(children)",
        null_links="sum(IF(is_null, children, 0))",
        broken_links="sum(IF(is_broken, children, 0))",
        missing_parents="count_if(is_broken)",
    )


def find_duplicate_loads(tables: Tables) -> DataFrame:
    """Find rows that duplicate a row with a lower id, ignoring rows with a null in their key."""
    return union_all(
        find_duplicates(name, tables[name], key_exprs)
        for name, key_exprs in DUPLICATE_KEYS.items()
    )


def profile_unparseable_values(tables: Tables) -> DataFrame:
    """Count null, unparseable and parseable values per season and column.

    Also reports the most frequent unparseable value.
    """
    outcome_counts = union_all(
        _count_parse_outcomes(name, tables[name]) for name in COLUMN_PARSERS
    )
    return aggregate_by(
        outcome_counts,
        ["table_name", "season", "column_name"],
        null_count="sum(IF(is_null, uses, 0))",
        unreadable_count="sum(IF(misfit IS NULL, 0, uses))",
        readable_count="sum(IF(is_null OR misfit IS NOT NULL, 0, uses))",
        commonest_unreadable="min_by(misfit, IF(misfit IS NULL, NULL, struct(-uses, misfit)))",
    )


def _count_foreign_key_values(
    tables: Tables, child: str, foreign_key: str, parent: str
) -> DataFrame:
    """Count child rows per foreign key value, so only distinct values are joined to the parent."""
    join_keys = ["season", foreign_key]
    parents = tables[parent].selectExpr(
        "season", f"{ID_COLUMNS[parent]} AS {foreign_key}", "1 AS found"
    )
    key_counts = aggregate_by(tables[child], join_keys, children="count(*)").join(
        parents, join_keys, "left"
    )
    return key_counts.selectExpr(
        *(
            f"'{child}' AS table_name",
            f"'{foreign_key}' AS column_name",
            "season",
            "children",
        ),
        f"{foreign_key} IS NULL AS is_null",
        f"{foreign_key} IS NOT NULL AND found IS NULL AS is_broken",
    )


def find_duplicates(name: str, df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
    """Find rows in one table that match a lower-id row of the same season on `key_exprs`."""
    key_columns = {f"part{index}": expr for index, expr in enumerate(key_exprs)}
    group_keys = ["season", *key_columns]
    keyed = df.selectExpr(
        "season",
        f"{ID_COLUMNS[name]} AS id",
        *(f"{expr} AS {alias}" for alias, expr in key_columns.items()),
    )
    keyed = with_pushdown_barrier(keyed, group_keys[-1])
    groups = aggregate_by(
        keyed, group_keys, original_id="min(id)", group_rows="count(*)"
    )
    group_members = lookup_join(keyed, groups.where("group_rows > 1"), group_keys)
    return group_members.where("id > original_id").selectExpr(
        f"'{name}' AS table_name",
        "season",
        "id AS repeat_id",
        "original_id",
        "group_rows",
    )


def _count_parse_outcomes(name: str, df: DataFrame) -> DataFrame:
    """Count nulls, parseable values and each unparseable value (`misfit`) per season and column."""
    parsers = COLUMN_PARSERS[name]
    checked = df.selectExpr(
        "season",
        *(f"{column} IS NULL AS {column}_null" for column in parsers),
        *(
            f"IF({parse(c)} IS NULL, STRING({c}), NULL) AS {c}_misfit"
            for c, parse in parsers.items()
        ),
    )
    stack_args = ", ".join(
        f"{index}, {c}_null, {c}_misfit" for index, c in enumerate(parsers)
    )
    stack_expr = f"stack({len(parsers)}, {stack_args}) AS (position, is_null, misfit)"
    unpivoted = checked.selectExpr("season", stack_expr)
    return aggregate_by(unpivoted, unpivoted.columns, uses="count(*)").selectExpr(
        f"'{name}' AS table_name",
        f"array{tuple(parsers)}[position] AS column_name",
        "*",
    )
