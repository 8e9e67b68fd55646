"""Compare index bucket members pairwise in bounded-size tiles and find connected components.

A large bucket is split into blocks, and each pair of blocks forms a tile. A tile emits only a
spanning forest of its matches, so candidate pairs are never materialised as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stintworks.operators.components import contract_to_stars
from stintworks.operators.joins import lookup_join

TILE_KEY = ["low_block", "high_block"]

_PAIRS_PER_STRIP = 2**18


def with_bucket_sizes(df: DataFrame, bucket_key: list[str]) -> DataFrame:
    """Add the `size` of each row's bucket and drop singleton buckets."""
    sizes_df = df.groupBy(*bucket_key).agg(count("*").alias("size")).where("size > 1")
    return lookup_join(df, sizes_df, bucket_key)


def assign_tiles(df: DataFrame, block_size: int) -> DataFrame:
    """Hash each `node` to a `block`, given its bucket `size`, and copy it to that block's tiles."""
    num_blocks = ceil(col("size") / block_size)
    replicated_df = df.withColumn(
        "block", pmod(xxhash64("node"), num_blocks)
    ).withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
    tile_coords = [least("block", "other"), greatest("block", "other")]
    return replicated_df.withColumns(dict(zip(TILE_KEY, tile_coords))).drop(
        "size", "other"
    )


def iter_pair_strips(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, pair mask) strips that cover each pair in a tile once."""
    block_ids = tile["block"].to_numpy()
    low, high = (tile[column][0].as_py() for column in TILE_KEY)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    rows_per_strip = max(1, _PAIRS_PER_STRIP // max(len(right), 1))
    for start in range(0, len(left), rows_per_strip):
        rows = left[start : start + rows_per_strip]
        if low == high:
            yield rows, right[start:], ~np.tri(
                len(rows), len(right) - start, dtype=bool
            )
        else:
            yield rows, right, np.ones((len(rows), len(right)), bool)


class UnionFind:
    """A vectorised disjoint-set forest over the row indices of one tile."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `first_id` among nodes connected by (node, root) edges."""
    oriented_edges_df = edges_df.where("node != root").select(
        greatest("node", "root").alias("high"), least("node", "root").alias("low")
    )
    stars_df = contract_to_stars(oriented_edges_df.distinct()).toDF("node", "root")
    members_df = stars_df.union(stars_df.select("root", "root").distinct())
    min_ids_df = (
        members_df.join(nodes_df, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("reached"))
    )
    labelled_df = nodes_df.join(
        lookup_join(members_df, min_ids_df, ["root"]), "node", "left"
    )
    return labelled_df.select(
        *nodes_df.columns, coalesce("reached", "first_id").alias("component_id")
    )
