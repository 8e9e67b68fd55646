"""Trigger configuration and sinks shared by all streaming jobs.

The streaming queries are stateless. All state lives in the tables that a job writes, and every
micro-batch can be safely replayed after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stintworks.operators.frames import with_sql_columns
from stintworks.sources.files import HadoopFiles
from stintworks.sources.keyed_table import KeyedTable
from stintworks.sources.partitions import read_or_empty, write_partitioned
from stintworks.sources.store import Store

Transform = Callable[[DataFrame], DataFrame]

# Each log partition covers blocks of 64 consecutive feed ids, with at most 1,024 partitions.
_LOG_PARTITION_EXPR = "INT(pmod(shiftright(feed_id, 6), 1024))"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings. Without an `interval`, a job stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 * 2**30

    def stream(self, store: Store, table: str) -> DataFrame:
        """Read a store table as a stream with the configured micro-batch size limit."""
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxFileAge": "100000d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        else:
            options["maxBytesPerTrigger"] = str(self.bytes_per_batch)
        return store.stream(table, options)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        folder: str,
    ) -> StreamingQuery:
        """Start a `foreachBatch` query with its checkpoint stored alongside the output `folder`."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        parent, _, name = folder.rpartition("/")
        writer = stream_df.writeStream.foreachBatch(write_batch).trigger(
            **trigger_options
        )
        return writer.option("checkpointLocation", f"{parent}/_streams/{name}").start()


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class LiveTable:
    """A handle to running streaming queries, with `read` returning their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate, then return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def shown_as(self, transform: Transform) -> "LiveTable":
        """Return a `LiveTable` over the same queries that applies `transform` on read."""
        return LiveTable(self.queries, lambda: transform(self.read()))


@dataclass(frozen=True)
class DeduplicatedLog:
    """An append-only table of feed rows, deduplicated on `row_id` however late duplicates arrive.

    Duplicates share a `feed_id`, so a batch is only checked against the partitions of its feed ids.
    """

    folder: str
    row_id: str

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows not already stored. A replayed batch returns the same rows."""
        tagged = with_sql_columns(
            batch_df, landed_in=f"{batch_id}L", fetches=_LOG_PARTITION_EXPR
        )
        partitions, min_feed_id, max_feed_id = tagged.selectExpr(
            "collect_set(fetches)", "min(feed_id)", "max(feed_id)"
        ).first()

        def read_log() -> DataFrame:
            paths = (f"{self.folder}/fetches={partition}" for partition in partitions)
            reader = batch_df.sparkSession.read.schema(tagged.drop("fetches").schema)
            log_df = reader.parquet(
                *filter(HadoopFiles(batch_df.sparkSession).exists, paths)
            )
            return log_df.where(col("feed_id").between(min_feed_id, max_feed_id))

        new_rows = tagged.dropDuplicates([self.row_id]).join(
            read_log(), self.row_id, "left_anti"
        )
        write_partitioned(new_rows, self.folder, "fetches")
        return read_log().where(f"landed_in = {batch_id}").select(*batch_df.columns)


def append_exactly_once(
    stream_df: DataFrame, log: DeduplicatedLog, trigger: TriggerConfig
) -> LiveTable:
    """Append a stream of feed rows to a table, writing each row exactly once."""
    query = trigger.start(stream_df, log.append, log.folder)
    return LiveTable(
        [query], lambda: read_or_empty(stream_df, log.folder).select(*stream_df.columns)
    )


def upsert_aggregates(
    stream_df: DataFrame,
    table: KeyedTable,
    trigger: TriggerConfig,
    aggregate_batch: Transform,
    *,
    new_rows: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
    at_start: DataFrame | None = None,
) -> LiveTable:
    """Aggregate the `new_rows` of each micro-batch and upsert the result into a keyed table.

    The aggregates are computed by the same code as in a batch job. `at_start` is upserted on every
    job start, so it must be a no-op for existing rows. Spark does not prune columns for a
    micro-batch, so `stream_df` should contain only the required columns.
    """
    spark = stream_df.sparkSession
    # Micro-batches write even versions starting at 2; odd versions are reserved for startup upserts.
    if at_start is not None:
        table.upsert(at_start, max(table.versions(spark), default=0) | 1)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_batch(new_rows(batch_df, batch_id)), 2 * batch_id + 2)

    def read() -> DataFrame:
        if table.versions(spark):
            return table.read(spark)
        return table.combined(
            aggregate_batch(spark.createDataFrame([], stream_df.schema))
        )

    return LiveTable([trigger.start(stream_df, upsert_batch, table.folder)], read)
