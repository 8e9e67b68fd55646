"""Skew-resistant joins for data where one key accounts for a large share of the rows.

A side is only ever broadcast if its size is bounded or has been checked, by Spark or by a count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.sources.workspace import written

MATCHES_PER_CHUNK = 64
MAX_BROADCAST_ROWS = 1_000_000
LOOKUP_SALTS = 32
BITMAP_FILTER_WORDS = 2**19

_ID_BLOCK_BITS = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_keys` so that Spark can split hot keys across tasks.

    Adaptive query execution splits a skewed partition only if both sides come straight from a
    shuffle and nothing downstream relies on their partitioning. A side that was just aggregated or
    joined on the same keys would prevent that. Adding a computed copy of a key column to the join
    keys forces a separate partitioning without changing the result.
    """
    key_copy = expr(f"greatest({join_keys[-1]}, {join_keys[-1]})")
    left = df.withColumn("_route", key_copy)
    right = lookup_df.withColumn("_route", key_copy)
    return left.join(right, [*join_keys, "_route"], how).drop("_route")


def size_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_column: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join like `lookup_join`, but without relying on adaptive execution, e.g. in streaming jobs.

    `lookup_df` should have only a few fixed-width columns. It is materialised once and counted.
    If it is too large to broadcast, `df` is salted by `id_column` and `lookup_df` is replicated
    for every salt.
    """
    lookup_df = written(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), [*join_keys], how)
    salted = with_sql_columns(df, _salt=f"pmod(hash({id_column}), {LOOKUP_SALTS})")
    replicated = with_sql_columns(
        lookup_df, _salt=f"explode(sequence(0, {LOOKUP_SALTS - 1}))"
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bitmap_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key_expr: str,
    num_words: int = BITMAP_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key_expr` may occur in `lookup_df` and rows that can skip a join.

    `df` is not shuffled. The lookup keys are hashed into a bitmap of at most `num_words` 64-bit
    words, which is broadcast. The fuller the bitmap, the more false positives in the first result.
    """
    word_index = f"pmod(shiftright(xxhash64({key_expr}), 6), {num_words})"
    bit_mask = f"shiftleft(1L, INT(xxhash64({key_expr}) & 63))"
    bitmap = aggregate_by(
        with_sql_columns(lookup_df, _word=word_index),
        ["_word"],
        _bits=f"bit_or({bit_mask})",
    )
    joined = with_sql_columns(df, _word=word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = expr(f"coalesce(_bits, 0L) & {bit_mask} <> 0")
    return joined.where(is_set).drop(*bitmap.columns), joined.where(~is_set).drop(
        *bitmap.columns
    )


def deduplicate_and_enrich(
    df: DataFrame,
    id_column: str,
    join_keys: Sequence[str],
    enrich_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate by `id_column` and enrich on `join_keys`, shuffling the wide rows only once.

    `enrich_keys` joins the distinct keys to their reference data and may filter some out. The
    join back to `df` and the deduplication then share one partitioning. Keys are salted by id
    block, which splits hot keys without replicating rows.
    """
    key_fields = ", ".join(
        [*join_keys, f"shiftright({id_column}, {_ID_BLOCK_BITS}) AS block"]
    )
    salted = with_sql_columns(df, _salted_key=f"struct({key_fields})")
    enriched_keys = enrich_keys(salted.select("_salted_key", *join_keys).distinct())
    joined = salted.drop(*join_keys).join(enriched_keys, "_salted_key")
    return joined.dropDuplicates(["_salted_key", id_column]).drop("_salted_key")


def id_range_predicate(df: DataFrame, season_column: str, id_column: str) -> Column:
    """Build a pushdown predicate that covers the ids in `df` with one range per season."""
    bounds = aggregate_by(
        df, [season_column], low=f"min({id_column})", high=f"max({id_column})"
    ).collect()
    in_range = lit(False)
    for season, min_id, max_id in bounds:
        in_range |= (col(season_column) == season) & col(id_column).between(
            min_id, max_id
        )
    return col(season_column).isin([row[season_column] for row in bounds]) & in_range


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    right_id_column: str,
    chunk_size: int = MATCHES_PER_CHUNK,
) -> DataFrame:
    """Inner join two DataFrames where each `left` row matches many `right` rows.

    Spark sizes tasks by their input, so it cannot anticipate the fan-out of a small key.
    Each key's `right` rows are therefore salted into chunks of about `chunk_size`, and its `left`
    rows are replicated per chunk, which keeps a task's output proportional to its input.
    """
    chunk_counts = aggregate_by(
        right, join_keys, _chunks=f"CAST(ceil(count(*) / {chunk_size}) AS INT)"
    )
    salted = lookup_join(right, chunk_counts, join_keys).selectExpr(
        *right.columns, f"pmod(hash({right_id_column}), _chunks) AS _chunk"
    )
    replicated = lookup_join(left, chunk_counts, join_keys).selectExpr(
        *left.columns, "explode(sequence(0, _chunks - 1)) AS _chunk"
    )
    return lookup_join(replicated, salted, [*join_keys, "_chunk"]).drop("_chunk")
