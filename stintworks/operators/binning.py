"""Discretise numeric columns into bins of roughly equal weight."""

from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.operators.running import with_running_aggregate
from stintworks.sources.workspace import written

Edges = Mapping[str, Sequence[float]]


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], weight: str, bins: int, few_values: int
) -> Edges:
    """Return ascending bin edges for each column with more than `few_values` distinct values.

    Each column gets at most `bins` bins. Edges are exact weighted quantiles of all rows, moved to
    the midpoint between adjacent values. Weights must be positive, and null values are ignored.
    """
    stack_args = ", ".join(f"'{column}', DOUBLE(`{column}`)" for column in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (name, value)", f"{weight} AS mass"
    )
    value_weights_df = written(
        aggregate_by(unpivoted_df.dropna(), ["name", "value"], mass="sum(mass)")
    )
    totals_df = aggregate_by(
        value_weights_df, ["name"], total="sum(mass)", variety="count(*)"
    )
    high_cardinality_df = lookup_join(
        value_weights_df, totals_df.where(f"variety > {few_values}"), ["name"]
    )
    cumulative_df = with_running_aggregate(
        high_cardinality_df,
        "so_far",
        "sum",
        "mass",
        group=["name"],
        order=["value"],
        blocks=["floor(value)"],
    )
    binned_df = with_sql_columns(
        cumulative_df,
        bin=f"least(floor((so_far - mass / 2) * {bins} / total), {bins - 1})",
    )
    bin_ranges = aggregate_by(
        binned_df, ["name", "bin"], low="min(value)", high="max(value)"
    ).collect()
    return {
        name: [
            (lower_bin.high + upper_bin.low) / 2
            for lower_bin, upper_bin in pairwise(column_bins)
        ]
        for name, column_bins in groupby(sorted(bin_ranges), lambda row: row.name)
    }


def bin_number(column: str, edges: Sequence[float]) -> str:
    """Return SQL for the bin index: the number of edges below the column's value."""
    return " + ".join(f"INT(`{column}` > {edge!r}D)" for edge in edges) or "0"
