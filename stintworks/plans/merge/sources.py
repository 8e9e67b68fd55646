"""Union tables from multiple stores for a merge, rejecting unreadable or incompatible ones."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from stintworks.errors import StoreError
from stintworks.operators.frames import with_sql_columns, union_all
from stintworks.plans.merge.spec import (
    SOURCE,
    SOURCE_FROM_LINEAGE,
    Schema,
    TableSpec,
    find_descendants,
)
from stintworks.session import run_concurrently
from stintworks.sources.store import (
    READ_ERRORS,
    Store,
    get_failure_reason,
    to_string_expr,
)

# Lossless type conversions, excluding casts to string.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)

Columns = Mapping[str, str]
# Reads some or all of a table and raises if that data is corrupt.
Probe = Callable[[DataFrame, TableSpec], None]


class RejectedTable(NamedTuple):
    """A table from one store that is excluded entirely from the current merge."""

    store: str
    table: str
    reason: str


class Sources:
    """Source `tables` unioned across numbered `stores`, with `SOURCE` and lineage columns.

    Each table's schema comes from `columns`, or else from the first store that has the table.
    Columns are matched by name and missing ones are null. Only rows matching the SQL condition
    `row_filter` are included.

    A store's table is rejected if it is unreadable or has an extra column or an incompatible type;
    seasons in separate folders are rejected individually. Tables that depend on a rejected table
    are deferred so their foreign keys can be resolved once it is repaired. If given, `probe` runs
    on every table first to detect corruption that reading the schema does not reveal.
    """

    def __init__(
        self,
        schema: Schema,
        stores: Mapping[int, Store],
        columns: Mapping[str, Columns],
        row_filter: str = "true",
        probe: Probe | None = None,
    ):
        self.stores = stores
        self.columns = dict(columns)
        self._wanted = row_filter
        self._probe = probe
        self._failures: list[tuple[RejectedTable, str]] = []
        table_parts = run_concurrently(
            next(iter(stores.values())).spark, self._open, schema
        )
        self.tables = {
            table.name: union_all(parts)
            for table, parts in zip(schema, table_parts)
            if parts
        }

        reasons = {
            (store, table): reason for (store, table, reason), _ in self._failures
        }
        for (store, table, _), is_affected in sorted(self._failures):
            for child in find_descendants(schema, table) & self.tables.keys():
                self.tables[child] = self.tables[child].where(f"NOT ({is_affected})")
                reasons.setdefault((store, child), f"waits for table {table}")
        self.refusals = sorted(
            RejectedTable(*key, reason) for key, reason in reasons.items()
        )

    def _open(self, table: TableSpec) -> list[DataFrame]:
        stores = sorted(self.stores.items())
        return [
            part
            for store_number, store in stores
            for part in self._parts(table, store_number, store)
        ]

    def _parts(
        self, table: TableSpec, store_number: int, store: Store
    ) -> list[DataFrame]:
        try:
            if store.season is not None and not store[table.name].inputFiles():
                return []
            return [_with_lineage(self._fitted(store, table), table, store_number)]
        except READ_ERRORS as error:
            if table.name in store and len(seasons := store.by_season()) > 1:
                return [
                    part
                    for season in seasons
                    for part in self._parts(table, store_number, season)
                ]
            in_season = (
                "true" if store.season is None else f"source_season = {store.season}"
            )
            rejection = RejectedTable(str(store), table.name, get_failure_reason(error))
            self._failures.append(
                (rejection, f"source_store = {store_number} AND {in_season}")
            )
            return []

    def _fitted(self, store: Store, table: TableSpec) -> DataFrame:
        rows = store[table.name].where(self._wanted)
        if table.id_column and table.id_column not in rows.columns:
            raise StoreError(f"lacks its id column {table.id_column}")
        rows = _cast_id_columns(rows, table.id_and_links)
        if self._probe:
            self._probe(rows, table)
        source_columns = dict(rows.dtypes) | dict.fromkeys(table.id_and_links, "bigint")
        return _align_schema(rows, self.columns.setdefault(table.name, source_columns))


def probe_full_scan(rows: DataFrame, table: TableSpec) -> None:
    """Detect any corruption by reading every value."""
    rows.write.format("noop").mode("append").save()


def probe_footers(rows: DataFrame, table: TableSpec) -> None:
    """Detect truncated or overwritten files.

    Filtering for null ids opens every file, but can usually be answered from footer statistics.
    """
    column = f"`{table.id_column or rows.columns[0]}`"
    probe_full_scan(rows.select(column).where(f"{column} IS NULL"), table)


def _with_lineage(rows: DataFrame, table: TableSpec, store_number: int) -> DataFrame:
    """Add `SOURCE`, `source_store`, `source_season`, `source_id` and each `source_<foreign_key>`."""
    lineage_exprs = {
        "source_store": str(store_number),
        "source_id": table.id_column or "xxhash64(*)",
        **{f"source_{foreign_key}": foreign_key for foreign_key in table.links},
    }
    with_lineage = with_sql_columns(
        rows.withColumnRenamed("season", "source_season"), **lineage_exprs
    )
    return with_sql_columns(with_lineage, **{SOURCE: SOURCE_FROM_LINEAGE})


def _cast_id_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the id columns present in `rows` to bigint, as required for string-typed stores."""
    return with_sql_columns(
        rows, **{name: f"BIGINT({name})" for name in columns if name in rows.columns}
    )


def _align_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    source_types = dict(rows.dtypes)
    if extra_columns := [name for name in source_types if name not in columns]:
        raise StoreError(f"has the extra column(s) {', '.join(extra_columns)}")
    cast_exprs = {
        name: _cast_sql(name, source_types.get(name), target_type)
        for name, target_type in columns.items()
    }
    return rows.selectExpr(*(f"{sql} AS `{name}`" for name, sql in cast_exprs.items()))


def _cast_sql(column: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == target_type:
        return f"`{column}`"
    if target_type == "string":
        return to_string_expr(column, source_type)
    if any(
        source_type in chain and target_type in chain[chain.index(source_type) :]
        for chain in _TYPE_WIDENING_CHAINS
    ):
        return f"CAST(`{column}` AS {target_type})"
    raise StoreError(f"has {column} as {source_type}, not as {target_type}")
