"""A versioned Parquet table of running totals with upsert support."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import StoreError
from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.sources.files import HadoopFiles, escape_glob

_VERSION_COLUMN = "table_version"
_RECENT_VERSIONS_FILE = "_recent_versions.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of `table_version=<n>` partitions, exposing the latest row per `key`.

    Incoming rows are merged with the stored row for their key using the SQL aggregates in
    `combine`. The `derived` columns are then computed from the merged row.

    An upsert writes only changed rows, except that every `snapshot_every`-th version is a full
    snapshot; older partitions are then never read again and may be expired. A version is committed
    once its write completes and depends only on earlier versions, so an interrupted upsert can be
    retried safely.
    """

    folder: str
    key: Sequence[str]
    combine: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    snapshot_every: int = 16

    def versions(self, spark: SparkSession) -> list[int]:
        """Return recent committed versions in order. Lists partitions only if there is no manifest."""
        files = HadoopFiles(spark)
        if (
            recent := files.read_record(f"{self.folder}/{_RECENT_VERSIONS_FILE}")
        ) is None:
            folders = files.matching(f"{escape_glob(self.folder)}/{_VERSION_COLUMN}=*")
            recent = sorted(int(folder.rpartition("=")[2]) for folder in folders)
        return [v for v in recent if files.exists(f"{self._folder_of(v)}/_SUCCESS")]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        versions = self.versions(spark)
        if not versions:
            raise StoreError(f"Nothing has been written to {self.folder} yet")
        return self._read(spark, versions).drop(_VERSION_COLUMN)

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` by key and add the derived columns, without reading stored rows."""
        return with_sql_columns(
            aggregate_by(df, self.key, **self.combine), **self.derived
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Merge `df` with the state from earlier versions and write the result as `version`."""
        spark = df.sparkSession
        committed = self.versions(spark)
        base_versions = self._since_snapshot([v for v in committed if v < version])
        recent = [*base_versions, version, *(v for v in committed if v > version)]
        HadoopFiles(spark).write_record(
            f"{self.folder}/{_RECENT_VERSIONS_FILE}", recent
        )
        if not base_versions:
            self._write(version, df)
        elif version % self.snapshot_every == 0:
            self._write(version, df, self._read(spark, base_versions))
        else:
            # Materialize the updates: if Spark knows they are small, it need not shuffle stored rows.
            updates = aggregate_by(df, self.key, **self.combine).persist()
            try:
                updates.count()
                self._write(
                    version, updates, self._read(spark, base_versions, keys_of=updates)
                )
            finally:
                updates.unpersist()

    def _write(self, version: int, *dfs: DataFrame) -> None:
        self.combined(union_all(dfs)).write.mode("overwrite").parquet(
            self._folder_of(version)
        )

    def _read(
        self,
        spark: SparkSession,
        versions: Sequence[int],
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        active_versions = self._since_snapshot(versions)
        history = spark.read.option("basePath", self.folder).parquet(
            *map(self._folder_of, active_versions)
        )
        if keys_of is not None:
            key_expr = f"struct({', '.join(self.key)}) AS _key"
            matched_df = history.selectExpr("*", key_expr).join(
                keys_of.selectExpr(key_expr), "_key", "left_semi"
            )
            history = matched_df.drop("_key")
        if len(active_versions) == 1:
            return history
        return aggregate_by(
            history, self.key, row=f"max_by(struct(*), {_VERSION_COLUMN})"
        ).select("row.*")

    def _since_snapshot(self, versions: Sequence[int]) -> list[int]:
        snapshots = [
            version for version in versions if version % self.snapshot_every == 0
        ]
        return [version for version in versions if version >= max(snapshots, default=0)]

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/{_VERSION_COLUMN}={version}"
