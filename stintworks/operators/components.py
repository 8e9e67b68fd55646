"""Find connected components of rows linked by shared keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import checkpoint_reliably


def with_min_order_per_key(df: DataFrame, name: str, order: str, key: str) -> DataFrame:
    """Add `name`: the minimum `order` among rows with the same `key`, or null for a null key."""
    keyed_df = with_sql_columns(df, _key=key)
    min_order_df = aggregate_by(keyed_df, ["_key"], **{name: f"min({order})"})
    return lookup_join(keyed_df, min_order_df, ["_key"], "left").drop("_key")


def label_components_by_keys(
    df: DataFrame, name: str, order: str, keys: Sequence[str]
) -> DataFrame:
    """Add `name`: the minimum `order` among all rows reachable through equal non-null keys.

    Rows that share a key are never joined pairwise. Each key is represented by its earliest row, so
    the graph only has an edge where a row connects two representatives.
    """
    annotated_df = df
    representative_cols = [f"_anchor{i}" for i in range(len(keys))]
    for representative_col, key in zip(representative_cols, keys):
        annotated_df = with_min_order_per_key(
            annotated_df, representative_col, order, key
        )
    annotated_df = checkpoint_reliably(
        with_sql_columns(
            annotated_df, _node=f"least({order}, {', '.join(representative_cols)})"
        )
    )
    edges_df = annotated_df.selectExpr(
        f"explode(array({', '.join(representative_cols)})) AS high", "_node AS low"
    )
    roots_df = contract_to_stars(edges_df.where("high > low").distinct()).toDF(
        "_node", "_root"
    )
    joined_df = lookup_join(annotated_df, roots_df, ["_node"], "left")
    return with_sql_columns(joined_df, **{name: "coalesce(_root, _node)"}).select(
        *df.columns, name
    )


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire (high, low) edges until every node points directly to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The number of iterations is
    logarithmic in the path length.
    """
    edges_df = checkpoint_reliably(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_reliably(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = aggregate_by(
        edges_df, ["high"], lowest="min(low)"
    ).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges_df, min_neighbour_df, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        edges_df, aggregate_by(edges_df, ["high"], lowest="min(low)"), ["high"]
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags_df = aggregate_by(
        endpoints_df, ["node"], tangled="bool_or(points_down) AND count(*) > 1"
    )
    return node_flags_df.where("tangled").isEmpty()
