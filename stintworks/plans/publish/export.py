"""Export tables with string columns so that malformed values cannot break downstream readers."""

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.session import run_concurrently
from stintworks.sources.store import Tables, to_string_expr


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to a string losslessly. Nulls and strings are unchanged."""
    return df.selectExpr(
        *(
            f"{to_string_expr(name, data_type)} AS `{name}`"
            for name, data_type in df.dtypes
        )
    )


def publish_folders(tables: Tables, destination: str) -> dict[str, DataFrame]:
    """Write each table to `<destination>/<table>`, overwriting any previous export.

    Returns the published tables. Nothing else under `destination` is modified.
    """
    spark = next(iter(tables.values())).sparkSession

    def publish_table(name: str) -> DataFrame:
        cast_to_strings(tables[name]).write.mode("overwrite").parquet(
            f"{destination}/{name}"
        )
        return spark.read.parquet(f"{destination}/{name}")

    return dict(zip(tables, run_concurrently(spark, publish_table, tables)))


def publish_catalog(
    tables: Tables, database: str, location: str | None = None
) -> dict[str, DataFrame]:
    """Create or overwrite each table as `<database>.<table>` and return the published tables.

    The database is created if it does not exist, at `location` if one is given.
    """
    if not (database.isascii() and database.isidentifier()):
        raise RequestError(f"{database!r} cannot be the name of a database")
    spark = next(iter(tables.values())).sparkSession
    create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        create_sql += f" LOCATION '{escaped_location}'"
    spark.sql(create_sql)
    database_uri = spark.catalog.getDatabase(database).locationUri

    def publish_table(name: str) -> DataFrame:
        qualified_name = f"`{database}`.`{name}`"
        # An explicit path also allows overwriting a table that an in-memory catalog no longer lists.
        cast_to_strings(tables[name]).write.saveAsTable(
            qualified_name,
            format="parquet",
            mode="overwrite",
            path=f"{database_uri}/{name}",
        )
        return spark.table(qualified_name)

    return dict(zip(tables, run_concurrently(spark, publish_table, tables)))
