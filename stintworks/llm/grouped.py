"""Helpers for applying an Arrow function to many bounded-size Spark groups."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def apply_per_group(
    group_cols: Sequence[str],
    func: Callable[..., pa.Table],
    schema: StructType | str,
    *dfs: DataFrame
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by `group_cols` and apply `func` to each group."""
    # Fresh attribute IDs avoid self-join ambiguity with a derived DataFrame. Shuffles are still reused.
    first, *rest = (df.toDF(*df.columns).groupBy(*group_cols) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: func(left, right), schema
        )
    return first.applyInArrow(lambda group: func(group), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session.

    Repartitioning with an explicit count stops AQE from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
