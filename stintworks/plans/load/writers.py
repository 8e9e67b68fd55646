"""Season store writers that either overwrite whole seasons or append to existing ones.

Each table is a directory partitioned by season: `<root>/<table>/season=<year>`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.sources.files import HadoopFiles
from stintworks.sources.partitions import (
    read_or_empty,
    write_empty_partition,
    write_partitioned,
)
from stintworks.sources.schemas import MARKER_KINDS
from stintworks.sources.store import QUARANTINE_FOLDER

QUARANTINE = f"{QUARANTINE_FOLDER}/rejects"

# Natural keys used to detect rows that already exist within a season.
_NATURAL_KEYS = {
    "circuits": ["circuit_name"],
    "drivers": ["driver_number"],
    "teams": ["team_name"],
    "race_sessions": ["feed_id"],
    **dict.fromkeys(
        [*MARKER_KINDS, "race_results", "weather"], ["feed_id", "list_position"]
    ),
    "laps": ["feed_id", "row_id"],
    "telemetry": ["feed_id", "telemetry_id"],
    QUARANTINE: ["feed_id", "item_kind", "item_ref"],
}


class SeasonWriter:
    """Writes whole seasons, overwriting their existing partitions."""

    def __init__(self, spark: SparkSession, root: str, seasons: Sequence[int]):
        self._files = HadoopFiles(spark)
        self._root = root
        self.seasons = list(seasons)

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `feed_id` may belong to this load."""
        return df

    def unseen(self, table: str, df: DataFrame) -> DataFrame:
        """Return the rows that still need to be written."""
        return df

    def after_stored_ids(self, table: str, df: DataFrame, id_column: str) -> DataFrame:
        """Offset one-based ids so they follow any existing ids that the write retains."""
        return df

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` and return the table's resulting contents for this writer's seasons."""
        table_path = f"{self._root}/{table}"
        if not self._files.has_data(table_path):
            return self._append(table, df)
        partitions = [f"{table_path}/season={season}" for season in self.seasons]
        previous_files = {
            partition: self._files.data_names(partition) for partition in partitions
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("season").parquet(table_path)
        # Dynamic partition overwrite skips seasons with no incoming rows, so clear them explicitly.
        for partition, file_names in previous_files.items():
            if file_names and file_names == self._files.data_names(partition):
                write_empty_partition(df.drop("season"), partition)
        return self._stored(table, like=df)

    def _append(self, table: str, df: DataFrame) -> DataFrame:
        write_partitioned(df, f"{self._root}/{table}", "season")
        return self._stored(table, like=df)

    def _stored(self, table: str, like: DataFrame) -> DataFrame:
        existing = read_or_empty(like, f"{self._root}/{table}")
        return existing.where(col("season").isin(self.seasons))


class SessionWriter(SeasonWriter):
    """Appends new rows from the given fetches, with ids continuing from the existing ones.

    Each table is checked for existing rows independently, so an interrupted append is safe to retry.
    """

    def __init__(self, root: str, sessions: DataFrame):
        scope_exprs = ("collect_set(season)", "min(feed_id)", "max(feed_id)")
        seasons, min_feed_id, max_feed_id = sessions.selectExpr(*scope_exprs).first()
        super().__init__(sessions.sparkSession, root, sorted(seasons))
        self._may_be_added = col("feed_id").between(min_feed_id, max_feed_id)

    def in_scope(self, df: DataFrame) -> DataFrame:
        return df.where(self._may_be_added)

    def unseen(self, table: str, df: DataFrame) -> DataFrame:
        join_keys = ["season", *_NATURAL_KEYS[table]]
        existing = self._stored(table, like=df.select(*join_keys))
        if "feed_id" in join_keys:
            existing = self.in_scope(existing)
        return lookup_join(df, existing, join_keys, "left_anti")

    def after_stored_ids(self, table: str, df: DataFrame, id_column: str) -> DataFrame:
        existing_ids = self._stored(table, like=df.select("season", id_column))
        max_ids = aggregate_by(existing_ids, ["season"], top_id=f"max({id_column})")
        offset_exprs = {id_column: f"{id_column} + coalesce(top_id, 0)"}
        return with_sql_columns(
            lookup_join(df, max_ids, ["season"], "left"), **offset_exprs
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        return self._append(table, df)
