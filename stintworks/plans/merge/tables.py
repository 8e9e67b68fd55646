"""Merge unioned source tables: deduplicate by natural key, assign ids and remap foreign keys."""

from collections.abc import Callable, Collection, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns, union_all
from stintworks.operators.joins import lookup_join
from stintworks.operators.matching import (
    SURVIVOR_COL,
    merge_duplicates,
    match_to_survivors,
)
from stintworks.plans.merge.ids import IdPlan, dangling_id_sql, keep_free_ids
from stintworks.plans.merge.spec import (
    SOURCE,
    STORED_SOURCE,
    Schema,
    TableSpec,
    validate_schema,
)
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

ORDER = "_order"


def match_rows(df: DataFrame, table: TableSpec, only_if: str = "true") -> DataFrame:
    """Add `ORDER` and `SURVIVOR_COL`, the `ORDER` of each row's survivor (itself if unmatched)."""
    keys = [f"IF({only_if}, {key}, NULL)" for key in table.match_on]
    return match_to_survivors(with_sql_columns(df, **{ORDER: table.order}), ORDER, keys)


class _IdAssignment(NamedTuple):
    matched_rows: DataFrame | None
    id_map: DataFrame


class TableMerger:
    """Merge `tables` across the sources identified by their `SOURCE` column.

    With `id_plans`, ids are assigned by each table's plan. Otherwise, rows keep their ids unless
    they conflict. In both cases, foreign keys are resolved within the child row's own source.
    `get_previous_id_map` returns a table's id map from earlier merges, if any, so that new rows can
    reference existing parents. For `skipped_tables`, which gain no rows, new facts need only that.

    Ids are assigned lazily per table. Tables can be requested from multiple threads concurrently.
    """

    def __init__(
        self,
        schema: Schema,
        tables: Tables,
        id_plans: Mapping[str, IdPlan] | None = None,
        get_previous_id_map: Callable[
            [TableSpec], DataFrame | None
        ] = lambda table: None,
        skipped_tables: Collection[str] = (),
    ):
        validate_schema(schema)
        self._specs = {table.name: table for table in schema}
        self._tables = tables
        self._plans = id_plans or {}
        self._earlier_ids = get_previous_id_map
        self._settled = skipped_tables
        self._locks = {name: Lock() for name in self._specs}
        self._identities: dict[str, _IdAssignment] = {}

    def id_map(self, name: str) -> DataFrame:
        """Return `SOURCE`, `old_id`, `new_id` and `outcome` (matched, kept, renumbered) per row."""
        return self._identities_of(name).id_map

    def merged(self, name: str) -> DataFrame:
        """Return the merged table. Duplicates only fill null values in their surviving row."""
        table = self._specs[name]
        columns = self._tables[name].columns
        if table.match_on:
            df = merge_duplicates(
                self._identities_of(name).matched_rows, ORDER, columns
            )
        else:
            df = self._repointed(table)
        if self._is_shifted(table) and table.id_column:
            df = with_sql_columns(
                df, **{table.id_column: self._plans[name].shifted(table.id_column)}
            )
        elif table.id_column:
            mapped_df = _with_new_id(df, table.id_column, table, self.id_map(name))
            df = with_sql_columns(mapped_df, **{table.id_column: "_new_id"})
        return df.select(*columns).drop(SOURCE)

    def _is_shifted(self, table: TableSpec) -> bool:
        return (
            table.name in self._plans and self._plans[table.name].counted_from is None
        )

    def _identities_of(self, name: str) -> _IdAssignment:
        with self._locks[name]:
            if name not in self._identities:
                self._identities[name] = self._identify(self._specs[name])
            return self._identities[name]

    def _identify(self, table: TableSpec) -> _IdAssignment:
        """Assign ids, materializing results so Spark knows their size before shuffling children."""
        id_exprs = [SOURCE, *table.id_scope, f"{table.id_column} AS old_id"]
        if table.match_on:
            matched_df = written(
                match_rows(self._repointed(table), table, only_if="_links_hold")
            )
            old_ids = matched_df.selectExpr(
                f"{SURVIVOR_COL}.{SOURCE}",
                f"{SURVIVOR_COL}.{table.id_column} AS old_id",
                f"struct({', '.join(id_exprs)}, {SURVIVOR_COL} <> {ORDER} AS joined) AS claimant",
            )
            ids = self._numbered(old_ids, table).selectExpr("claimant.*", "new_id")
        else:
            matched_df = None
            old_ids = self._tables[table.name].selectExpr(*id_exprs)
            ids = with_sql_columns(self._numbered(old_ids, table), joined="false")
        outcome = "IF(joined, 'matched', IF(new_id = old_id, 'kept', 'renumbered'))"
        ids = with_sql_columns(ids, outcome=outcome).drop("joined")
        return _IdAssignment(
            matched_df, ids if self._is_shifted(table) else written(ids)
        )

    def _numbered(self, old_ids: DataFrame, table: TableSpec) -> DataFrame:
        """Add the `new_id` assigned to each (`SOURCE`, `old_id`) pair."""
        if self._is_shifted(table):
            return self._plans[table.name].numbered(old_ids)
        keys = [SOURCE, "old_id"]
        unique_ids = (
            old_ids if old_ids.columns == keys else old_ids.select(*keys).distinct()
        )
        if table.name in self._plans:
            ids = self._plans[table.name].numbered(unique_ids)
        elif table.match_on or (previous := self._earlier_ids(table)) is None:
            ids = keep_free_ids(unique_ids)
        else:
            ids = keep_free_ids(
                unique_ids.unionByName(_find_conflicting_ids(previous, unique_ids))
            )
            ids = ids.where(f"{SOURCE} <> {STORED_SOURCE}L")
        return ids if old_ids.columns == keys else lookup_join(old_ids, ids, keys)

    def _repointed(self, table: TableSpec) -> DataFrame:
        """Remap foreign keys. For natural-key tables, `_links_hold` is true if none is dangling."""
        df = with_sql_columns(self._tables[table.name], _links_hold="true")
        for fk, parent_name in table.links.items():
            parent = self._specs[parent_name]
            if self._is_shifted(parent) and not parent.match_on and not table.match_on:
                mapped_df = with_sql_columns(
                    df, _new_id=self._plans[parent_name].shifted(fk)
                )
            elif parent_name in self._settled and not table.match_on:
                mapped_df = _with_new_id(df, fk, parent, self._earlier_ids(parent))
            else:
                id_maps = [self.id_map(parent_name), self._earlier_ids(parent)]
                known_ids = union_all(ids for ids in id_maps if ids is not None)
                mapped_df = _with_new_id(df, fk, parent, known_ids)
            df = with_sql_columns(
                mapped_df,
                _links_hold=f"_links_hold AND ({fk} IS NULL OR _new_id IS NOT NULL)",
                **{fk: f"coalesce(_new_id, {dangling_id_sql(fk)})"},
            ).drop("_new_id")
        return df


def _with_new_id(
    df: DataFrame, column: str, id_table: TableSpec, id_map: DataFrame
) -> DataFrame:
    scope_cols = [SOURCE, *id_table.id_scope]
    ids = id_map.selectExpr(*scope_cols, f"old_id AS {column}", "new_id AS _new_id")
    return lookup_join(df, ids, [*scope_cols, column], "left")


def _find_conflicting_ids(
    previous_id_map: DataFrame, incoming_ids: DataFrame
) -> DataFrame:
    """Return the only stored ids that affect assignment: conflicting ids and the maximum id."""
    stored_ids = previous_id_map.selectExpr("new_id AS old_id")
    max_id_df = stored_ids.selectExpr("max(old_id) AS old_id").dropna()
    reserved_ids = (
        stored_ids.join(incoming_ids, "old_id", "left_semi").union(max_id_df).distinct()
    )
    return with_sql_columns(reserved_ids, **{SOURCE: f"{STORED_SOURCE}L"})
