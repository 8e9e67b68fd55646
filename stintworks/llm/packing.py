"""Pack examples into training sequences under three constraints, using vector bin packing.

Each chunk consumes tokens, one segment and loss tokens. A sequence is filled greedily: among the
chunks that fit, pick the one whose demand vector has the largest dot product with the remaining
capacity (Panigrahy, Talwar, Uyeda and Wieder, 2011). This pairs prompt-heavy with answer-heavy
examples and long with short ones. Chunks are packed in random pools, each of which is a small task.

    chunks = split_examples(tokenize_conversations(turns, vocabulary), limits)
    sequences = build_sequences(pack_pieces(chunks, limits, key=["conv_id", "part"]), limits)
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    replace,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from stintworks.errors import RequestError
from stintworks.llm.columns import bind_once, passthrough_struct
from stintworks.llm.grouped import apply_per_group, get_shuffle_partitions
from stintworks.llm.tokens import ID_BYTES, concat_ids, serialise_ids, token_count
from stintworks.operators.running import with_row_numbers
from stintworks.sources.workspace import written

POOL_SIZE = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise RequestError("Every limit must be at least 1")


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per chunk, splitting only the examples that exceed the sequence limits.

    Each chunk has its `start` offset in the example, `length`, `loss_tokens`, `ids`, `loss_mask`
    and `example_tokens` (the full example length). Other columns and all tokens are preserved.
    """
    total_tokens = token_count(col("ids"))
    mask = col("loss_mask")

    def count_loss_tokens(loss_mask: Column, length: Column) -> Column:
        return coalesce(F.length(replace(loss_mask.cast("string"), lit("0"))), length)

    def build_chunk(ids: Column, example_mask: Column, start: Column) -> Column:
        length = least(col("step"), col("total") - start)
        chunk_mask = substring(example_mask, start + 1, length)
        return struct(
            start.cast("long").alias("start"),
            length.cast("long").alias("length"),
            count_loss_tokens(chunk_mask, length).cast("long").alias("loss_tokens"),
            col("total").cast("long").alias("example_tokens"),
            substring(ids, start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            chunk_mask.cast("string").alias("loss_mask"),
        )

    within_loss_limit = count_loss_tokens(mask, total_tokens) <= limits.loss_tokens
    safe_chunk_size = min(limits.tokens, limits.loss_tokens)
    sized_df = examples.select(
        passthrough_struct(
            examples,
            "start",
            "length",
            "loss_tokens",
            "example_tokens",
            "ids",
            "loss_mask",
        ),
        "ids",
        mask.cast("binary").alias("flags"),
        total_tokens.alias("total"),
        when(within_loss_limit, limits.tokens).otherwise(safe_chunk_size).alias("step"),
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), "step")

    def build_chunks(example: Column) -> Column:
        return transform(
            starts, lambda start: build_chunk(example["ids"], example["flags"], start)
        )

    # Reading a binary column copies it, so read it once per example rather than once per chunk.
    chunks = explode(bind_once(struct("ids", "flags"), build_chunks)).alias("piece")
    return sized_df.select("carried", chunks).select("carried.*", "piece.*")


def pack_pieces(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    key: Sequence[str] = ("doc_id",),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each chunk from `split_examples` a `sequence_id` and a contiguous, 0-based `offset`.

    `key` identifies an example. Duplicates, including those with null keys, are all packed and
    distinguished by a 0-based `copy` index. Existing columns with these three names are overwritten,
    and empty input gives empty output. Only chunk sizes are shuffled to the pools, and the result
    is independent of the input partitioning.
    """
    materialised_df = written(
        chunks.select(
            passthrough_struct(chunks, "copy", "sequence_id", "offset"),
            struct(*key, "start").alias("piece"),
            "length",
            "loss_tokens",
            monotonically_increasing_id().alias("row"),
        )
    )
    is_oversized = (col("length") > limits.tokens) | (
        col("loss_tokens") > limits.loss_tokens
    )
    chunk_count, oversized_count = materialised_df.agg(
        count("*"), count_if(is_oversized)
    ).first()
    if oversized_count:
        raise RequestError(
            f"{oversized_count} piece(s) fit no sequence; cut them to the same limits"
        )
    pools = max(1, math.ceil(chunk_count / pool_size))

    sizes_df = materialised_df.drop("carried")
    partition_id_expr = "shiftright(row, 33)"
    numbered_df = with_row_numbers(
        sizes_df, "nth", group=["piece"], order=["row"], blocks=[partition_id_expr]
    )
    hashed_df = numbered_df.selectExpr(
        "row",
        "length",
        "loss_tokens",
        "nth - 1 AS copy",
        "xxhash64(piece, nth) AS draw",
    )
    pooled_df = hashed_df.withColumn("pool", pmod("draw", lit(pools)))
    assignments_df = apply_per_group(
        ["pool"],
        partial(_pack_pool, capacity=np.array(astuple(limits)), pools=pools),
        "row long, copy long, sequence_id long, offset long",
        pooled_df.repartition(min(pools, get_shuffle_partitions(chunks)), "pool"),
    )
    return materialised_df.join(assignments_df, "row").select(
        "carried.*", "sequence_id", "offset", "copy"
    )


def build_sequences(
    packed_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per `sequence_id` with its `ids`, `loss_mask` and `segment_lengths`.

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    mask = coalesce("loss_mask", repeat(lit("1"), col("length").cast("int"))).alias(
        "mask"
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids", mask)))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").cast("int").alias("filled")
    )
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(
        limits.tokens
    )
    padding = lit(serialise_ids([pad_id]))
    return sequences_df.select(
        "sequence_id",
        rpad(concat_ids(col("pieces.ids")), padded_length * ID_BYTES, padding).alias(
            "ids"
        ),
        rpad(array_join("pieces.mask", ""), padded_length, "0").alias("loss_mask"),
        col("pieces.length").alias("segment_lengths"),
    )


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each item (column of `demands`) and its offset along the first resource.

    Resources are weighted by their overall demand across all items. Ties go to the earlier item.
    """
    normalised_demands = demands / capacity[:, None]
    weights = normalised_demands.mean(axis=1) / capacity.astype(float) ** 2
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        while len(candidates):
            candidate_demands = demands.take(candidates, axis=1)
            best = np.argmax(weights * remaining @ candidate_demands)
            bins[candidates[best]], offsets[candidates[best]] = (
                bin_id,
                capacity[0] - remaining[0],
            )
            remaining -= candidate_demands[:, best]
            fits = (candidate_demands <= remaining[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
        bin_id += 1
    return bins, offsets


def _pack_pool(pool: pa.Table, capacity: np.ndarray, pools: int) -> pa.Table:
    pool, pool_id = pool.sort_by("draw"), pool["pool"][0].as_py()
    lengths = pool["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    bins, offsets = dot_product_packing(demands, capacity)
    # The longest chunks are packed first, so shuffle the bins to avoid biasing the training order.
    permutation = np.random.default_rng(pool_id).permutation(bins.max() + 1)
    return pa.table(
        {
            "row": pool["row"],
            "copy": pool["copy"],
            "sequence_id": permutation[bins] * pools + pool_id,
            "offset": offsets,
        }
    )
