"""Predefined publishing jobs that read their output back to check for data loss."""

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.frames import aggregate_by, union_all
from stintworks.plans.audit.rows import profile_unparseable_values
from stintworks.plans.publish.export import publish_catalog, publish_folders
from stintworks.plans.publish.typed import publish_typed
from stintworks.sources.store import Store
from stintworks.sources.workspace import checkpoint_reliably, new_scratch_folder

# Types with a canonical string representation, which makes their published length worth checking.
_LENGTH_STAT_TYPES = ("string", "int", "bigint")


def publish_table_folders(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Publish a store as all-string Parquet folders.

    Returns each column's row, null and empty-string counts and its total string length.
    """
    store = Store(spark, folder)
    published = publish_folders(
        store, destination or new_scratch_folder(spark, "published")
    )
    return union_all(
        _compute_column_stats(name, df, dict(store[name].dtypes))
        for name, df in published.items()
    )


def publish_catalog_tables(
    spark: SparkSession,
    folder: str,
    database: str = "stintworks_store",
    location: str | None = None,
) -> DataFrame:
    """Publish a store as catalog tables and return row counts and ID ranges per table and season.

    A missing database is created at `location` if given, or at the catalog's default location.
    """
    published = publish_catalog(Store(spark, folder), database, location)
    ids = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "INT(season) AS season",
            f"BIGINT({df.columns[0]}) AS id",
            f"{len(df.columns)} AS width",
        )
        for name, df in published.items()
    )
    stats = aggregate_by(
        ids,
        ["table_name", "season"],
        row_count="count(*)",
        lowest_id="min(id)",
        highest_id="max(id)",
        column_count="max(width)",
    )
    # Checkpoint now, because the next publish overwrites the tables.
    return checkpoint_reliably(stats)


def publish_typed_store(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Publish a typed copy of a store and count its parsed values per table, season and column."""
    typed_store = publish_typed(
        Store(spark, folder), destination or new_scratch_folder(spark, "typed")
    )
    return profile_unparseable_values(typed_store).select(
        "table_name", "season", "column_name", "readable_count"
    )


def _compute_column_stats(
    name: str, df: DataFrame, original_types: dict[str, str]
) -> DataFrame:
    stat_exprs = []
    for column in df.columns:
        include_length = original_types[column] in _LENGTH_STAT_TYPES
        length_expr = (
            f"coalesce(sum(length(`{column}`)), 0)"
            if include_length
            else "BIGINT(NULL)"
        )
        stat_exprs.append(
            f"""struct('{column}' AS column_name, count(*) AS row_count,
                count(*) - count(`{column}`) AS null_count,
                count_if(`{column}` = '') AS empty_count, {length_expr} AS total_chars)"""
        )
    stats = df.selectExpr(f"array({', '.join(stat_exprs)}) AS figures")
    return stats.selectExpr(f"'{name}' AS table_name", "inline(figures)")
