"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stintworks.errors import RequestError
from stintworks.llm.columns import bind_once, passthrough_struct
from stintworks.llm.repeats import salt_duplicate_keys
from stintworks.operators.running import with_row_numbers

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF
# A key jumps about ln(num_shards) times. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
# Slots are numbered hierarchically: at most about 2**16 rows per block and 2**16 blocks per group.
_BLOCK_BITS, _MIN_PREFIX_BITS = 16, 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards` - 1, matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise RequestError("The number of shards must lie between 1 and 2**31 - 1")

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            scale = float(2**31) / (shiftrightunsigned(state, 33) + 1)
            return _make_jump_state(
                state, acc["next"], ((acc["next"] + 1) * scale).cast("long")
            )

        next_acc = bind_once(_next_state(acc["state"]), advance)
        return when(acc["next"] < num_shards, next_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        jump_limit_error = raise_error(f"A key needs more than {_MAX_JUMPS} jumps")
        return when(acc["next"] < num_shards, jump_limit_error).otherwise(
            acc["shard"].cast("int")
        )

    zero = lit(0).cast("long")
    steps = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(
        steps, _make_jump_state(key.cast("long"), zero, zero), jump, finish
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Equal keys share a shard, as do null keys."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by the salted hash of `row_id` and numbered in blocks, so no task processes a
    whole shard even with heavily skewed keys or ids. Duplicate rows each get a slot, empty input
    gives empty output, and existing `shard` or `slot` columns are replaced.
    """
    sharded_df = df.select(
        passthrough_struct(df, "shard", "slot"),
        shard_for_key(key, num_shards).alias("shard"),
        col(row_id).alias("row_id"),
    )
    sort_hash = xxhash64(lit("slot"), "row_id", "salt")
    salted_df = salt_duplicate_keys(sharded_df, "row_id").withColumn("draw", sort_hash)
    prefix_bits = max(_MIN_PREFIX_BITS, df.count().bit_length() - _BLOCK_BITS)
    prefix_lengths = reversed(range(prefix_bits, 0, -_BLOCK_BITS))
    numbered_df = with_row_numbers(
        salted_df,
        "number",
        group=["shard"],
        order=["draw", "row_id", "salt"],
        blocks=[f"shiftright(draw, {64 - bits})" for bits in prefix_lengths],
    )
    return numbered_df.select("carried.*", "shard", (col("number") - 1).alias("slot"))


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when growing to `new_num_shards`, with their new `shard`."""
    if new_num_shards < num_shards:
        raise RequestError("Shards can only be appended")
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).where(
        col("shard") >= num_shards
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _make_jump_state(state: Column, shard: Column, next_shard: Column) -> Column:
    return struct(state.alias("state"), shard.alias("shard"), next_shard.alias("next"))


def _next_state(state: Column) -> Column:
    """Compute `state * multiplier + 1` modulo 2**64, in 32-bit halves to avoid ANSI overflow."""
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    high = shiftright(state, 32)
    factor_high, factor_low = divmod(_MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    result_low = low * factor_low + 1
    cross_terms = (low * factor_high).bitwiseAND(_LOW_32_BITS_MASK) + (
        high * factor_low
    ).bitwiseAND(_LOW_32_BITS_MASK)
    result_high = shiftleft(cross_terms + shiftright(result_low, 32), 32)
    return result_high.bitwiseOR(result_low.bitwiseAND(_LOW_32_BITS_MASK))
