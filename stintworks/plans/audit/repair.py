"""Write a copy of a store without the duplicate rows created by repeated loads."""

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.operators.frames import with_sql_columns, union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.audit.rows import DUPLICATE_KEYS, find_duplicates
from stintworks.session import run_concurrently
from stintworks.sources.files import HadoopFiles
from stintworks.sources.partitions import write_partitioned
from stintworks.sources.schemas import ID_COLUMNS
from stintworks.sources.store import QUARANTINE_FOLDER, Store
from stintworks.sources.workspace import save_table

# Tables to repair, mapped to their parent tables and grouped by dependency level.
_TABLE_LEVELS = (
    {"race_sessions": None},
    dict.fromkeys(("race_results", "weather", "laps"), "race_sessions"),
    {"telemetry": "laps"},
)
_DEDUP_KEYS = DUPLICATE_KEYS | {"weather": ("session_id", "session_time")}


def repair_store(store: Store, destination: str) -> DataFrame:
    """Write a deduplicated copy of the store to `destination` and return the change log.

    The row with the lowest id in each duplicate group survives. Children of a removed session or
    lap are repointed to the survivor, and may then turn out to be duplicates as well.
    Removed rows go to `quarantine/<table>`. Ids, the other tables and the source store are
    unchanged.

    Each change records the `table_name`, `season`, `row_id`, `outcome` ('removed' or 'repointed'),
    `kept_id` (the survivor's id) and the `parent_id` after repointing.
    """
    if HadoopFiles(store.spark).qualified(destination) == store.root:
        raise RequestError(
            "A store cannot be repaired in place; name another destination"
        )
    quarantine_path = f"{destination}/{QUARANTINE_FOLDER}"
    changes: dict[str, DataFrame] = {}

    def save_changes(name: str, parent: str | None) -> DataFrame:
        table_changes = _compute_changes(store[name], name, parent, changes.get(parent))
        return save_table(table_changes, name, f"{quarantine_path}/changes")

    for level in _TABLE_LEVELS:
        level_changes = run_concurrently(
            store.spark, lambda pair: save_changes(*pair), level.items()
        )
        changes |= dict(zip(level, level_changes))
    parents = {
        name: parent for level in _TABLE_LEVELS for name, parent in level.items()
    }

    def write_table(name: str) -> None:
        df = store[name]
        if name in changes:
            df, removed = _apply_changes(df, changes[name], name, parents[name])
            write_partitioned(
                removed, f"{quarantine_path}/{name}", "season", "overwrite"
            )
        write_partitioned(df, f"{destination}/{name}", "season", "overwrite")

    run_concurrently(
        store.spark, write_table, [name for name in store if name in store]
    )
    return union_all(changes.values())


def _compute_changes(
    df: DataFrame, name: str, parent: str | None, parent_changes: DataFrame | None
) -> DataFrame:
    foreign_key = ID_COLUMNS[parent] if parent else "BIGINT(NULL)"
    if parent:
        removed_parents = parent_changes.where("outcome = 'removed'")
        parent_id_mapping = removed_parents.selectExpr(
            "season", f"row_id AS {foreign_key}", "kept_id AS heir"
        )
        joined = lookup_join(df, parent_id_mapping, ["season", foreign_key], "left")
        df = with_sql_columns(joined, **{foreign_key: f"coalesce(heir, {foreign_key})"})
    else:
        df = with_sql_columns(df, heir="BIGINT(NULL)")
    duplicates = find_duplicates(name, df, _DEDUP_KEYS[name]).withColumnRenamed(
        "repeat_id", "row_id"
    )
    ids = df.selectExpr(
        "season", f"{ID_COLUMNS[name]} AS row_id", f"{foreign_key} AS parent_id", "heir"
    )
    flagged = ids.join(duplicates, ["season", "row_id"], "left")
    return flagged.where("original_id IS NOT NULL OR heir IS NOT NULL").selectExpr(
        *(f"'{name}' AS table_name", "season", "row_id"),
        "IF(original_id IS NULL, 'repointed', 'removed') AS outcome",
        *("coalesce(original_id, row_id) AS kept_id", "parent_id"),
    )


def _apply_changes(
    df: DataFrame, changes: DataFrame, name: str, parent: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the surviving rows with updated foreign keys, and the removed rows as stored."""
    join_keys = ["season", ID_COLUMNS[name]]
    flagged = df.join(
        changes.withColumnRenamed("row_id", ID_COLUMNS[name]), join_keys, "left"
    )
    survivors = flagged.where("outcome IS DISTINCT FROM 'removed'")
    if parent:
        survivors = with_sql_columns(
            survivors,
            **{ID_COLUMNS[parent]: f"coalesce(parent_id, {ID_COLUMNS[parent]})"},
        )
    removed = flagged.where("outcome = 'removed'")
    return survivors.select(*df.columns), removed.select(*df.columns, "kept_id")
