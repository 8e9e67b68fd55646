"""Read the tables of a store in any supported layout.

A store is a folder with one entry per table, either `<table>.parquet` or a folder `<table>`.
It may hold one season, a union of seasons, a merged warehouse or an all-string export. Every
table is conformed to its declared schema, so jobs do not depend on the layout.
The exception is that columns stored as numbers or booleans keep their types, since casting them to
strings and reparsing them would dominate the runtime of many jobs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintworks.errors import StoreError
from stintworks.operators.frames import union_all
from stintworks.session import run_concurrently
from stintworks.sources.files import HadoopFiles, escape_glob
from stintworks.sources.schemas import (
    FEED_TABLES,
    LABEL_COLUMNS,
    MARKER_KINDS,
    SHORT_COLUMN_NAMES,
    SHORT_TABLE_NAMES,
    STORE_TABLES,
    to_ddl,
)

Tables = Mapping[str, DataFrame]

# Errors raised when files are missing, corrupt or in the wrong format.
READ_ERRORS = (StoreError, PySparkException, Py4JJavaError)

# A store without a season column has globally unique ids, so it is treated as a single season.
ALL_SEASONS = 0

# Subfolder for rows rejected from a store's tables.
QUARANTINE_FOLDER = "quarantine"

_VALUE_TYPES = ("boolean", "int", "bigint", "float", "double")
_DECLARED_SCHEMAS = {
    **STORE_TABLES,
    **FEED_TABLES,
    **dict.fromkeys(MARKER_KINDS, STORE_TABLES["track_markers"]),
}


def to_string_expr(column: str, data_type: str) -> str:
    """Build a SQL cast to string. Booleans become 1 or 0, which parse as booleans or numbers."""
    expr = f"CAST(`{column}` AS INT)" if data_type == "boolean" else f"`{column}`"
    return f"CAST({expr} AS STRING)"


def get_failure_reason(error: Exception) -> str:
    """Return the first line of a read error, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]


class Store(Tables):
    """A lazily loaded mapping of the tables under `root`.

    The landed feed and `<table>.parquet` are read with their declared schemas, saving a Spark job
    per table. Store table schemas are inferred instead for table folders or when `inspect` is set.
    With `season`, only that season's partitions are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        inspect: bool = False,
        season: int | None = None,
    ):
        self.spark = spark
        self._files = HadoopFiles(spark)
        self.root = self._files.qualified(str(root))
        self.season = season
        self._inspect = inspect
        self._opened: dict[str, DataFrame] = {}
        if not self._files.exists(self.root):
            raise StoreError(f"There is no store at {self.root}")

    def __str__(self) -> str:
        return (
            self.root if self.season is None else f"{self.root} (season {self.season})"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(STORE_TABLES)

    def __len__(self) -> int:
        return len(STORE_TABLES)

    def __contains__(self, table: object) -> bool:
        candidates = [table, *MARKER_KINDS] if table == "track_markers" else [table]
        return any(self.location(candidate) for candidate in candidates)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            try:
                self._opened[table] = self._open(table)
            except (PySparkException, Py4JJavaError) as error:
                reason = get_failure_reason(error)
                raise StoreError(
                    f"Cannot open table {table} of {self}: {reason}"
                ) from error
        return self._opened[table]

    def open_all(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Open several tables concurrently."""
        return dict(zip(tables, run_concurrently(self.spark, self.__getitem__, tables)))

    def table_names(self) -> set[str]:
        """Return the canonical names of the stored tables, excluding the feed and quarantine."""
        canonical_names = {short: full for full, short in SHORT_TABLE_NAMES.items()}
        canonical_names |= dict.fromkeys(MARKER_KINDS, "track_markers")
        names = {
            name.removesuffix(".parquet") for name in self._files.data_names(self.root)
        }
        return {canonical_names.get(name, name) for name in names} - {
            *FEED_TABLES,
            QUARANTINE_FOLDER,
        }

    def location(self, table: str) -> str | None:
        """Return the path of a table's file or folder, or None if it does not exist."""
        names = dict.fromkeys([table, SHORT_TABLE_NAMES.get(table, table)])
        paths = (
            f"{self.root}/{name}{suffix}"
            for name in names
            for suffix in (".parquet", "")
        )
        return next(filter(self._files.exists, paths), None)

    def stream(self, table: str, options: Mapping[str, str]) -> DataFrame:
        """Return a streaming DataFrame that reads a table's files as they arrive."""
        path = self._required_location(table)
        use_declared_schema = self._is_trusted(table, path) or not self._files.has_data(
            path
        )
        schema = (
            to_ddl(_DECLARED_SCHEMAS[table])
            if use_declared_schema
            else self.spark.read.parquet(path).schema
        )
        if not self._files.is_folder(path):
            # The streaming file source accepts a single file only as a glob pattern.
            folder, _, name = path.rpartition("/")
            path = f"{escape_glob(folder)}/{{{name}}}"
        df = self.spark.readStream.schema(schema).options(**options).parquet(path)
        return df if use_declared_schema else self._conform(df, table)

    def by_season(self) -> list[Store]:
        """Return one store per season if partitioned by season, to isolate corrupt data."""
        seasons = (
            sorted(list_seasons(self.spark, self.root)) if self.season is None else []
        )
        return [Store(self.spark, self.root, season=season) for season in seasons] or [
            self
        ]

    def _open(self, table: str) -> DataFrame:
        if table == "track_markers" and not self.location(table) and table in self:
            return union_all(
                self[marker_table].withColumn("marker_kind", lit(kind))
                for marker_table, kind in MARKER_KINDS.items()
            )
        path = self._required_location(table)
        if self._is_trusted(table, path):
            return self.spark.read.schema(to_ddl(_DECLARED_SCHEMAS[table])).parquet(
                path
            )
        return self._conform(self._read(table, path), table)

    def _required_location(self, table: str) -> str:
        path = self.location(table)
        if path is None:
            raise StoreError(f"There is no table {table} in {self}")
        return path

    def _is_trusted(self, table: str, path: str) -> bool:
        is_standard_file = table in STORE_TABLES and path.endswith(f"/{table}.parquet")
        return table in FEED_TABLES or (is_standard_file and not self._inspect)

    def _read(self, table: str, table_path: str) -> DataFrame:
        path = (
            table_path if self.season is None else f"{table_path}/season={self.season}"
        )
        if table in _DECLARED_SCHEMAS and not self._files.exists(path):
            # A table has no partition for a season with no rows.
            return self.spark.read.schema(to_ddl(_DECLARED_SCHEMAS[table])).parquet()
        return self.spark.read.parquet(path)

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        """Rename and cast columns to the declared schema, passing undeclared columns through."""
        declared_types = _DECLARED_SCHEMAS.get(table, {})
        stored_types = dict(df.dtypes)
        canonical_names = {
            "id": next(iter(declared_types), "id"),
            **SHORT_COLUMN_NAMES.get(table, {}),
        }
        renames = {
            short: full
            for short, full in canonical_names.items()
            if full not in stored_types
        }
        select_exprs = []
        for column, stored_type in stored_types.items():
            name = renames.get(column, column)
            target_type = declared_types.get(name, stored_type)
            is_typed_value = stored_type in _VALUE_TYPES and name not in LABEL_COLUMNS
            if target_type == stored_type or (
                target_type == "string" and is_typed_value
            ):
                expr = f"`{column}`"
            elif target_type == "string":
                expr = to_string_expr(column, stored_type)
            else:
                expr = f"TRY_CAST(`{column}` AS {target_type})"
            select_exprs.append(f"{expr} AS `{name}`")
        if "season" not in stored_types:
            select_exprs.insert(
                1, f"{ALL_SEASONS if self.season is None else self.season} AS season"
            )
        return df.selectExpr(*select_exprs)


def list_seasons(spark: SparkSession, root: str) -> set[int]:
    """Return the seasons that have a partition in any table under `root`."""
    folders = HadoopFiles(spark).matching(f"{escape_glob(root)}/*/season=[1-9]*")
    return {int(folder.rpartition("=")[2]) for folder in folders}


def find_stores(
    spark: SparkSession, pattern: str, exclude: str | None = None
) -> list[Store]:
    """Return a store for each folder matching a glob pattern except `exclude`, sorted by path."""
    files = HadoopFiles(spark)
    excluded_path = files.qualified(exclude) if exclude else None
    return [
        Store(spark, path, inspect=True)
        for path in files.matching(pattern)
        if path != excluded_path and files.is_folder(path)
    ]
