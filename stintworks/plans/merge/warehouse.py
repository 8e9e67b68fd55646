"""Incrementally merge stores into a warehouse directory, one batch at a time.

Tables with a natural key are rewritten by every batch that may change them. The others are
append-only, partitioned as `merge_batch=<n>/source_season=<year>`, so existing facts never move.
A warehouse has no `season` column, since its ids are global; it can be opened as a regular `Store`.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import RequestError, StoreError
from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.merge import spec
from stintworks.plans.merge.batch import Batch
from stintworks.plans.merge.sources import (
    Probe,
    RejectedTable,
    Sources,
    probe_footers,
    probe_full_scan,
)
from stintworks.plans.merge.spec import (
    RACING_SCHEMA,
    SOURCE,
    STORED_SOURCE,
    Schema,
    TableSpec,
)
from stintworks.plans.merge.tables import TableMerger
from stintworks.plans.merge.unseen import find_new_rows
from stintworks.plans.publish.export import cast_to_strings, publish_catalog
from stintworks.session import run_concurrently
from stintworks.sources.files import HadoopFiles
from stintworks.sources.partitions import write_partitioned
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.schemas import STORE_TABLES
from stintworks.sources.store import READ_ERRORS, Store, Tables, find_stores

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "text", "catalog")


class Warehouse:
    """The warehouse at `root`. `all_text` and `keep_free_ids` only apply to a new warehouse.

    `refusals` lists the tables rejected by the last merge, which was complete only if it is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema = RACING_SCHEMA,
        *,
        all_text: bool = False,
        keep_free_ids: bool = False,
    ):
        spec.validate_schema(schema)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.schema = schema
        self._specs = {table.name: table for table in schema}
        self._progress = ProgressTracker(spark, f"{self.root}/_merges")
        self.latest = Batch(all_text=all_text, keep_free_ids=keep_free_ids)
        while record := self._progress.outcome(str(self.latest.number + 1)):
            self.latest = Batch.from_record(record)
        self.refusals = self.latest.refusals

    def merge(
        self, stores: Sequence[Store], before_season: int | None = None
    ) -> Batch | None:
        """Merge new rows from `stores` and return the batch, or None if there are no new rows.

        This covers new stores, new seasons, rows added to a known season and previously rejected
        tables. Each row is ingested once, so later updates to it are ignored. After an
        interruption, the same call resumes the batch and skips the completed tables.
        """
        if not stores:
            raise StoreError("There is no store to merge")
        self._progress.run_once("claimed", self._require_no_tables)
        for store in stores:
            if undeclared := sorted(store.table_names() - self._specs.keys()):
                log.warning(
                    "Tables of %s that the schema leaves out: %s", store, undeclared
                )
        predicate = (
            "true" if before_season is None else f"season < {int(before_season)}"
        )
        try:
            return self._merge_what_opens(stores, predicate)
        except READ_ERRORS:
            validated_sources = self._sources(stores, predicate, probe_full_scan)
            if not validated_sources.refusals:
                raise
            return self._run_batch(validated_sources)

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest committed batch, with its source column types."""
        df = self._read(self._specs[name], f"{self.root}/{name}")
        if self._specs[name].match_on:
            return df
        return df.where(f"merge_batch <= {self.latest.number}")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._specs}

    def verify_ids(self) -> None:
        """Raise `StoreError` if any table contains duplicate ids."""
        if not any(table.id_column for table in self.schema):
            return
        duplicates = union_all(
            aggregate_by(
                self.table(table.name),
                [table.id_column, *table.id_scope],
                uses="count(*)",
            )
            .where("uses > 1")
            .selectExpr(f"'{table.name}' AS table_name", f"{table.id_column} AS id")
            for table in self.schema
            if table.id_column
        )
        example = (
            aggregate_by(duplicates, [], example="min(struct(table_name, id))")
            .first()
            .example
        )
        if example:
            raise StoreError(
                f"Id {example.id} occurs twice in {self.root}/{example.table_name}"
            )

    def changes(self, batch: Batch | None) -> DataFrame:
        """Return `rows_before`, `rows_after`, `rows_matched` and `rows_filled` for each table.

        `batch` must be the result of the most recent `merge` call.
        """
        return union_all(self._table_changes(table, batch) for table in self.schema)

    def _require_no_tables(self) -> None:
        files = HadoopFiles(self.spark)
        if existing := [
            name for name in self._specs if files.exists(f"{self.root}/{name}")
        ]:
            raise StoreError(
                f"{self.root} is not a warehouse, but already holds {existing[0]}"
            )

    def _merge_what_opens(
        self, stores: Sequence[Store], predicate: str
    ) -> Batch | None:
        """Merge, retrying without unreadable inputs. Footer checks find them without a full scan."""
        sources = self._sources(stores, predicate)
        try:
            return self._run_batch(sources)
        except READ_ERRORS:
            validated_sources = self._sources(stores, predicate, probe_footers)
            if len(validated_sources.refusals) == len(sources.refusals):
                raise
            return self._run_batch(validated_sources)

    def _sources(
        self, stores: Sequence[Store], predicate: str, probe: Probe | None = None
    ) -> Sources:
        """Open and number the stores. A moved or copied store keeps its original number."""
        numbers = {root: number for number, root in enumerate(self.latest.stores)}
        by_root = {store.root: store for store in stores}

        def open_sources() -> Sources:
            counter = count(len(self.latest.stores))
            by_number = {
                numbers[r] if r in numbers else next(counter): s
                for r, s in by_root.items()
            }
            return Sources(
                self.schema, by_number, self.latest.columns, predicate, probe
            )

        sources, rejected_copies = open_sources(), []
        new_numbers = [
            number for number in sources.stores if number >= len(self.latest.stores)
        ]
        originals = {
            n: original
            for n in new_numbers
            if (original := self._twin_of(sources, n)) is not None
        }
        for number, original in originals.items():
            root = sources.stores[number].root
            if original in map(numbers.get, by_root):
                rejected_copies.append(
                    RejectedTable(
                        root, "*", f"is a copy of {self.latest.stores[original]}"
                    )
                )
                del by_root[root]
            else:
                numbers[root] = original
        sources = open_sources() if originals else sources
        sources.refusals += rejected_copies
        return sources

    def _twin_of(self, sources: Sources, store_number: int) -> int | None:
        """Find a known store whose merged facts all appear in this one with equal ids and values."""
        rejected = {rejection.table for rejection in sources.refusals}
        facts = [
            t
            for t in self.schema
            if not t.match_on and t.name in {*sources.tables} - rejected
        ]

        def contains_merged_rows(table: TableSpec, known_store: int) -> bool:
            incoming_df = sources.tables[table.name].where(
                f"source_store = {store_number}"
            )
            incoming_df = incoming_df.drop(SOURCE, "source_store")
            stored_df = self._merged_rows(table).where(f"source_store = {known_store}")
            return (
                stored_df.select(*incoming_df.columns).subtract(incoming_df).isEmpty()
            )

        ingested = {
            (s.table, spec.decode_source(s.source).store) for s in self.latest.merged
        }
        for known_store in range(len(self.latest.stores)):
            comparable = [
                table for table in facts if (table.name, known_store) in ingested
            ]
            if comparable and all(
                contains_merged_rows(table, known_store) for table in comparable
            ):
                return known_store
        return None

    def _run_batch(self, sources: Sources) -> Batch | None:
        schema = spec.subset_schema(self.schema, *sources.tables)
        increment = find_new_rows(
            schema, sources.tables, self.latest.merged, self._merged_rows
        )
        self.refusals = sources.refusals
        for store, table, reason in self.refusals:
            log.warning("Left out table %s of %s: %s", table, store, reason)
        is_retry = HadoopFiles(self.spark).exists(
            f"{self.root}/_merges/{self.latest.number + 1}"
        )
        if self.latest.number and not increment.spans and not is_retry:
            log.info("%s holds every readable row of these stores already", self.root)
            return None

        batch = self.latest.followed_by(sources, increment.spans)
        # An interrupted run may have written rows no longer in the sources, so include every table.
        skipped_tables = (
            set() if is_retry else _find_skippable_tables(schema, increment.unchanged)
        )
        with_stored_rows = partial(
            self._with_stored_rows, increment.rows, skipped_tables
        )
        inputs = run_concurrently(self.spark, with_stored_rows, schema)
        tables = {table.name: df for table, df in zip(schema, inputs)}
        merger = TableMerger(
            schema, tables, batch.id_plans, self._earlier_ids, skipped_tables
        )
        steps = []
        for table in self.schema:
            if table.name in skipped_tables:
                continue
            step = f"{batch.number}/{table.name}"
            write = (
                partial(self._write, merger)
                if table.name in tables
                else self._write_nothing
            )
            steps.append((f"{step}-written", partial(write, batch, table)))
            if table.match_on and table.name in tables:
                steps.append(
                    (
                        f"{step}-mapped",
                        partial(self._write_id_map, merger, batch, table),
                    )
                )
        run_concurrently(
            self.spark,
            lambda step: self._progress.run_once(*step, batch.digest()),
            steps,
        )
        self._progress.finish(str(batch.number), batch.record())
        self.latest = batch
        return batch

    def _merged_rows(self, table: TableSpec) -> DataFrame:
        """Return merged rows with their source keys, or just the id map for a natural-key table."""
        df = self.table(table.name)
        if table.match_on:
            lineage = [
                *table.id_scope,
                "source_store",
                "source_season",
                "source_id",
                "merge_batch",
            ]
            template_df = df.selectExpr(*lineage, f"{table.id_column} AS merged_id")
            id_maps = self.spark.read.schema(template_df.schema).parquet(
                self._id_map_folder(table)
            )
            df = id_maps.where(f"merge_batch <= {self.latest.number}")
        else:
            id_exprs = {"merged_id": table.id_column, table.id_column: "source_id"}
            fk_exprs = {fk: f"source_{fk}" for fk in self._specs[table.name].links}
            df = with_sql_columns(
                df, **fk_exprs, **(id_exprs if table.id_column else {})
            )
        return with_sql_columns(df, **{SOURCE: spec.SOURCE_FROM_LINEAGE})

    def _earlier_ids(self, table: TableSpec) -> DataFrame | None:
        if table.name not in self.latest.columns:
            return None
        id_exprs = ["source_id AS old_id", "merged_id AS new_id"]
        return self._merged_rows(table).selectExpr(SOURCE, *table.id_scope, *id_exprs)

    def _with_stored_rows(
        self, new_rows: Tables, skipped_tables: Collection[str], table: TableSpec
    ) -> DataFrame:
        """Union the incoming rows with the stored rows they may match, which take precedence."""
        batch_number = self.latest.number + 1
        incoming_df = with_sql_columns(
            new_rows[table.name], merge_batch=str(batch_number)
        )
        if not table.match_on or table.name not in self.latest.columns:
            return incoming_df
        stored_df = (
            self.table(table.name)
            if table.name in skipped_tables
            else self._copy(batch_number, table)
        )
        return union_all(
            [incoming_df, with_sql_columns(stored_df, **{SOURCE: f"{STORED_SOURCE}L"})]
        )

    def _copy(self, batch_number: int, table: TableSpec) -> DataFrame:
        """Snapshot a table before it is overwritten, as input for the batch and any retries."""
        path = self._copy_folder(batch_number, table)
        self._progress.run_once(
            f"{batch_number}/{table.name}-copied",
            lambda: self._stored_form(self.table(table.name)).write.parquet(
                path, "overwrite"
            ),
        )
        return self._read(table, path)

    def _write(self, merger: TableMerger, batch: Batch, table: TableSpec) -> None:
        df = self._stored_form(merger.merged(table.name))
        path = f"{self.root}/{table.name}"
        if table.match_on:
            df.write.parquet(path, "overwrite")
        else:
            path += f"/merge_batch={batch.number}"
            write_partitioned(
                df.drop("merge_batch"), path, "source_season", "overwrite"
            )

    def _write_nothing(self, batch: Batch, table: TableSpec) -> None:
        """Roll back what an interrupted run of this batch wrote to a table that is now rejected."""
        files = HadoopFiles(self.spark)
        path = f"{self.root}/{table.name}"
        if not table.match_on:
            stale_paths = [f"{path}/merge_batch={batch.number}"]
        else:
            stale_paths = [f"{self._id_map_folder(table)}/merge_batch={batch.number}"]
            if table.name not in self.latest.columns:
                stale_paths.append(path)
            elif self._progress.outcome(f"{batch.number}/{table.name}-copied"):
                snapshot_df = self.spark.read.parquet(
                    self._copy_folder(batch.number, table)
                )
                snapshot_df.write.parquet(path, "overwrite")
        empty_df = self.spark.range(0).selectExpr(
            "id AS source_id", "0 AS source_season"
        )
        for stale_path in filter(files.exists, stale_paths):
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(stale_path, "overwrite", partitionBy="source_season")

    def _write_id_map(
        self, merger: TableMerger, batch: Batch, table: TableSpec
    ) -> None:
        """Write the batch's id map, since the table does not retain the ids of merged duplicates."""
        incoming_ids = merger.id_map(table.name).where(f"{SOURCE} <> {STORED_SOURCE}L")
        id_exprs = ["old_id AS source_id", "new_id AS merged_id"]
        lineage_df = with_sql_columns(incoming_ids, **spec.LINEAGE_FROM_SOURCE)
        lineage_df.selectExpr(
            *spec.LINEAGE_FROM_SOURCE, *table.id_scope, *id_exprs
        ).write.parquet(
            f"{self._id_map_folder(table)}/merge_batch={batch.number}", "overwrite"
        )

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return cast_to_strings(df) if self.latest.all_text else df

    def _read(self, table: TableSpec, path: str) -> DataFrame:
        source_keys = [
            "source_id",
            *(f"source_{fk}" for fk in self._specs[table.name].links),
        ]
        columns = {
            **self.latest.columns.get(table.name, STORE_TABLES.get(table.name, {})),
            **dict.fromkeys([*table.id_and_links, *source_keys], "bigint"),
            **dict.fromkeys(["source_store", "source_season", "merge_batch"], "int"),
        }
        columns.pop("season", None)
        stored_types = (
            dict.fromkeys(columns, "string") if self.latest.all_text else columns
        )
        ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in stored_types.items())
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        paths = [path] if table.name in self.latest.columns else []
        return self.spark.read.schema(ddl).parquet(*paths).selectExpr(*cast_exprs)

    def _id_map_folder(self, table: TableSpec) -> str:
        return f"{self.root}/_merges/ids/{table.name}"

    def _copy_folder(self, batch_number: int, table: TableSpec) -> str:
        return f"{self.root}/_merges/{batch_number}/{table.name}-before"

    def _table_changes(self, table: TableSpec, batch: Batch | None) -> DataFrame:
        df, is_filled = self.table(table.name), "false"
        is_new = f"merge_batch = {batch.number}" if batch else "false"
        if batch and self._progress.outcome(f"{batch.number}/{table.name}-copied"):
            keys = [table.id_column, *table.id_scope]
            fill_checks = (
                f"(old.`{col}` IS NULL AND `{col}` IS NOT NULL)" for col in df.columns
            )
            is_filled = f"old IS NOT NULL AND ({' OR '.join(fill_checks)})"
            snapshot_df = self._read(table, self._copy_folder(batch.number, table))
            df = lookup_join(
                df, snapshot_df.selectExpr(*keys, "struct(*) AS old"), keys, "left"
            )
        rows_read = (
            sum(s.rows for s in batch.added if s.table == table.name) if batch else 0
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"count_if(NOT {is_new}) AS rows_before",
            "count(*) AS rows_after",
            f"{rows_read}L - count_if({is_new}) AS rows_matched",
            f"count_if({is_filled}) AS rows_filled",
        )


def _find_skippable_tables(schema: Schema, unchanged: Collection[str]) -> set[str]:
    """Return the tables with `unchanged` sources that a batch does not need to rewrite.

    Stored rows must be matched again if filling a null may have completed another natural key, or
    if one of their parent tables is rewritten.
    """
    skippable = set(unchanged)
    for table in schema:
        parents_change = not skippable.issuperset(table.links.values())
        if len(table.match_on) > 1 or (table.match_on and parents_change):
            skippable.discard(table.name)
    return skippable


def merge_stores(
    spark: SparkSession,
    pattern: str,
    destination: str,
    output_format: str = "parquet",
    *,
    schema: Schema = RACING_SCHEMA,
    keep_free_ids: bool = False,
    database: str = "racing",
) -> Warehouse:
    """Merge the stores that match `pattern`, in sorted order, into the warehouse at `destination`.

    The 'parquet' format preserves the source types, 'text' writes every column as a string, and
    'catalog' also publishes the tables under their names in `database`.
    """
    if output_format not in OUTPUT_FORMATS:
        raise RequestError(
            f"Unknown format {output_format!r}; choose from {OUTPUT_FORMATS}"
        )
    stores = find_stores(spark, pattern, exclude=destination)
    if not stores:
        raise StoreError(f"No store matches {pattern}")
    warehouse = Warehouse(
        spark,
        destination,
        schema,
        all_text=output_format == "text",
        keep_free_ids=keep_free_ids,
    )
    warehouse.merge(stores)
    if output_format == "catalog":
        publish_catalog(warehouse.tables(), database)
    return warehouse
