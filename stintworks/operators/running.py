"""Row numbers and running aggregates over groups that are too large for one task.

A plain window sends a whole group to one task. This module uses a hierarchical prefix scan over
nested blocks instead. Each block is scanned independently, the block totals are scanned one level
up, and the aggregate of the preceding blocks is joined back to each block. Blocks depend only on
row values, so a recomputed task gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.operators.frames import with_sql_columns, aggregate_by

# A block spans 32,768 ids. Each higher-level block spans 131,072 blocks of the level below.
_BLOCK_BITS, _LEVEL_BITS = 15, 17

# SQL that combines the aggregate of the preceding blocks with the running value within a block.
_CARRY_EXPRESSIONS = {
    "sum": "coalesce(_running + _carried, _running, _carried)",
    "max": "greatest(_running, _carried)",
}


def id_blocks(df: DataFrame, id_column: str) -> list[str]:
    """Return block expressions for ordering by `id_column`, with enough levels for its range."""
    min_id, max_id = df.selectExpr(f"min({id_column})", f"max({id_column})").first()
    span_bits = 0 if min_id is None else (max_id - min_id).bit_length()
    shifts = reversed(range(_BLOCK_BITS, span_bits, _LEVEL_BITS))
    return [f"shiftright(BIGINT({id_column}), {bits})" for bits in shifts]


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: str,
    value_expr: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[str],
) -> DataFrame:
    """Add the running `sum` or `max` of `value_expr` per group, including the current row.

    `blocks` are SQL expressions from coarse to fine. Sorting by them must agree with `order`,
    which must be unique within a group. Nulls group together.
    """
    # Structs are never null, so null keys survive the joins and Spark adds no null checks
    # that would prevent shuffle reuse across levels.
    level_exprs = [", ".join(group), *blocks] if group else blocks
    levels = {
        f"_level{depth}": f"struct({expr})" for depth, expr in enumerate(level_exprs)
    }
    scanned = _prefix_scan(
        with_sql_columns(rows, _value=value_expr, **levels),
        agg_func,
        [*levels],
        len(blocks),
        order,
    )
    return scanned.selectExpr(
        *(f"`{column}`" for column in rows.columns), f"_running AS {name}"
    )


def with_row_numbers(
    rows: DataFrame,
    name: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[str],
) -> DataFrame:
    """Add 1-based row numbers per group; see `with_running_aggregate` for the arguments."""
    return with_running_aggregate(
        rows, name, "sum", "1L", group=group, order=order, blocks=blocks
    )


def _prefix_scan(
    rows: DataFrame,
    agg_func: str,
    partition_keys: list[str],
    levels_above: int,
    order: Sequence[str],
    frame_end: str = "CURRENT ROW",
) -> DataFrame:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    frame = (
        f"ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )
    scanned = with_sql_columns(
        rows, _running=f"{agg_func}(_value) OVER ({partition_clause} {frame})"
    )
    if not levels_above:
        return scanned
    totals = aggregate_by(rows, partition_keys, _value=f"{agg_func}(_value)")
    prefixes = _prefix_scan(
        totals,
        agg_func,
        partition_keys[:-1],
        levels_above - 1,
        partition_keys[-1:],
        "1 PRECEDING",
    )
    carry = prefixes.where("_running IS NOT NULL").selectExpr(
        *partition_keys, "_running AS _carried"
    )
    return with_sql_columns(
        scanned.join(carry, partition_keys, "left"),
        _running=_CARRY_EXPRESSIONS[agg_func],
    ).drop("_carried")
