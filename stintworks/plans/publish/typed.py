"""Publish a typed copy of a store so that heavy analysis does not reparse string columns."""

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns
from stintworks.plans.cubes.layer import COLUMN_PARSERS
from stintworks.session import run_concurrently
from stintworks.sources.store import Store, Tables

# Some jobs parse these as fractional numbers and others as integers, so no single type fits both.
_UNPARSED_COLUMNS = ("distance",)


def parse_columns(table: str, df: DataFrame) -> DataFrame:
    """Parse columns into the types used for analysis. Unparseable values become null."""
    parsers = COLUMN_PARSERS.get(table, {}).items()
    return with_sql_columns(
        df,
        **{
            name: parse(name)
            for name, parse in parsers
            if name not in _UNPARSED_COLUMNS
        },
    )


def publish_typed(tables: Tables, destination: str) -> Store:
    """Write each typed table to `<destination>/<table>`. Cube and model results are unchanged."""
    spark = next(iter(tables.values())).sparkSession

    def publish_table(name: str) -> None:
        parse_columns(name, tables[name]).write.mode("overwrite").parquet(
            f"{destination}/{name}"
        )

    run_concurrently(spark, publish_table, tables)
    return Store(spark, destination)
