"""Join each row to the latest event at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.operators.frames import (
    with_pushdown_barrier,
    with_sql_columns,
    aggregate_by,
    union_all,
)
from stintworks.operators.joins import lookup_join
from stintworks.operators.running import with_running_aggregate
from stintworks.sources.workspace import written

ROWS_PER_CHUNK = 2**15


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    name: str,
    *,
    key: Sequence[str],
    time: str,
    tie_break: str,
    block_width: float,
    row_id: Sequence[str] = (),
    chunk_size: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add the struct `name`: the latest event with the same `key` at or before the row's `time`.

    Ties on time go to the highest `tie_break`. Rows with a null time or no matching event get null.
    To avoid a range join, one shuffle sorts rows and events together into time blocks of
    `block_width`, each seeded with the latest preceding event. A skewed block is split into chunks
    of about `chunk_size` rows by hashing `time` and the `row_id` columns.
    """
    time_key = [*key, time]
    block_key = [*key, "_block"]
    payload_cols = [
        column for column in events.columns if column not in (*time_key, tie_break)
    ]
    event_struct = f"struct({', '.join([time, tie_break, *payload_cols])})"
    valid_events_df = with_pushdown_barrier(events, time).dropna(subset=time_key)
    deduplicated_events_df = written(
        aggregate_by(valid_events_df, time_key, _event=f"max({event_struct})")
    )
    combined_df = with_sql_columns(
        union_all([rows, deduplicated_events_df]),
        _block=f"floor({time} / {block_width})",
    )

    # A block's events are replicated to every chunk, so the chunk size is at least the event count.
    num_chunks_expr = (
        f"INT(ceil(count_if(_event IS NULL) / greatest(count(_event), {chunk_size})))"
    )
    blocks_df = written(
        aggregate_by(
            combined_df, block_key, _last="max(_event)", _chunks=num_chunks_expr
        )
    )
    seeded_df = union_all([combined_df, _get_carry_in_events(blocks_df, key)])
    salted_df = _salt_skewed_blocks(
        seeded_df, blocks_df.where("_chunks > 1"), block_key, [time, *row_id]
    )

    window_spec = (
        f"PARTITION BY {', '.join(block_key)}, _chunk ORDER BY {time} NULLS FIRST"
    )
    joined_df = with_sql_columns(
        salted_df, **{name: f"max(_event) OVER ({window_spec})"}
    ).where("_event IS NULL")
    return joined_df.select(*time_key, *rows.drop(*time_key).columns, name)


def _get_carry_in_events(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest `_event` from earlier blocks for each block that has rows."""
    boundaries_df = with_sql_columns(blocks, _ends="explode(array(false, true))")
    required_df = boundaries_df.where(
        "IF(_ends, _last IS NOT NULL, _chunks > 0)"
    ).selectExpr(*key, "_block", "_ends", "IF(_ends, _last, NULL) AS _last")
    order = ["_block", "_ends"]
    latest_df = with_running_aggregate(
        required_df, "_event", "max", "_last", group=key, order=order, blocks=[]
    )
    return latest_df.where("NOT _ends AND _event IS NOT NULL").select(
        *key, "_block", "_event"
    )


def _salt_skewed_blocks(
    df: DataFrame,
    skewed_blocks_df: DataFrame,
    block_key: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add `_chunk`. In a skewed block, hash each row to one chunk and replicate events to all."""
    if skewed_blocks_df.isEmpty():
        return with_sql_columns(df, _chunk="0")
    # A struct join key is null-safe, so rows with a null key or time still match their block.
    join_key = f"struct({', '.join(block_key)})"
    # Materialise the chunk counts so Spark knows the table is small before shuffling any rows.
    chunk_counts_df = written(
        skewed_blocks_df.selectExpr(f"{join_key} AS _slot", "_chunks")
    )
    joined_df = lookup_join(
        with_sql_columns(df, _slot=join_key), chunk_counts_df, ["_slot"], "left"
    ).fillna({"_chunks": 1})
    hashed_chunk = f"array(pmod(hash({', '.join(salt_cols)}), _chunks))"
    all_chunks = "sequence(0, _chunks - 1)"
    return with_sql_columns(
        joined_df, _chunk=f"explode(IF(_event IS NULL, {hashed_chunk}, {all_chunks}))"
    )
