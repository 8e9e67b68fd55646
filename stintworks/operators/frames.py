"""Helpers for building DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by(rows: DataFrame, by: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group on the `by` columns and compute the named SQL aggregates."""
    columns = (expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    return rows.groupBy(*by).agg(*columns)


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using the named SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown on the expensive `columns`.

    Spark pushes a filter, or a join's null check, below a projection by inlining the projection's
    expressions, so they are evaluated repeatedly. It does not do this for a generator's output.
    """
    other_cols = (f"`{column}`" for column in rows.columns if column not in columns)
    return rows.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as parameters or counts, without starting Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
