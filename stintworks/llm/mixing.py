"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size in the mixture divided by its actual size. Each
document's copy count is drawn from a Poisson distribution with that mean. The draw comes from a
hash of its id, so sampling needs no coordination and is deterministic across reruns and retries.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    isnull,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from stintworks.errors import RequestError
from stintworks.llm.columns import passthrough_struct, document_size
from stintworks.llm.grouped import get_shuffle_partitions
from stintworks.llm.repeats import COPIES_PER_BLOCK, replicate_rows, salt_duplicate_keys
from stintworks.operators.joins import size_aware_lookup_join
from stintworks.sources.workspace import written

# Maps a source's name and size to its weight. Weights need not sum to one.
Weights = Callable[[Column, Column], Column]

PARTITION_BYTES = 128 * 2**20


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Use explicit weights. The None key matches null sources, and unlisted sources get zero."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise RequestError(
            "Weights must be finite and not negative, and one must be positive"
        )
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = create_map(
        *(lit(item) for pair in named_weights.items() for item in pair)
    )

    def get_weight(source: Column, _: Column) -> Column:
        source_weight = coalesce(
            try_element_at(weight_map.cast("map<string,double>"), source), lit(0.0)
        )
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            source_weight
        )

    return get_weight


def tempered_weights(exponent: float) -> Weights:
    """Weight sources by size ** `exponent`: 1 keeps the original proportions and 0 is uniform."""
    return lambda _, size: F.pow(size, float(exponent))


def compute_sampling_rates(
    documents: DataFrame, weights: Weights, epochs: float = 1.0
) -> DataFrame:
    """Return the `size` in bytes, target `share` and sampling `rate` of each `source`.

    The target mixture size is `epochs` times the corpus size. Shares are normalised over the
    sources present; if all of them have zero weight, every rate is zero.
    """
    if not 0 < epochs < math.inf:
        raise RequestError("The number of epochs must be positive")
    sizes = documents.groupBy("source").agg(F.sum(document_size()).alias("size"))
    sources = written(sizes.withColumn("weight", weights(col("source"), col("size"))))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `uniform`, a value in [0, 1).

    Terms are computed in log space to avoid underflow for large means. The sum is truncated at ten
    standard deviations above the mean, where the tail probability is below double precision.
    """

    def make_state(count: Column, log_term: Column, previous_cdf: Column) -> Column:
        cdf = previous_cdf + exp(log_term)
        return struct(
            count.alias("count"), log_term.alias("log_term"), cdf.alias("total")
        )

    def add_term(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_term"] + log(mean / count), acc["total"]
        )
        return when(acc["total"] > uniform, acc).otherwise(next_state)

    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 20).cast("int"))
    return aggregate(counts, make_state(lit(0), -mean, lit(0.0)), add_term)["count"]


def mix_sources(
    documents: DataFrame, weights: Weights, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle documents so each source's expected share of bytes matches `weights`.

    Returns one row per copy with a zero-based `copy` index, globally sorted by `shuffle_key`.
    Existing columns with those names are replaced. A null `source` is treated as its own source, a
    null `text` counts as one byte, and empty input gives empty output. Rows with a duplicate or
    null `doc_id`, including exact duplicates, are sampled independently, so the weights still hold.
    """
    rates = compute_sampling_rates(documents, weights, epochs)
    max_rate, mixture_bytes = rates.selectExpr("max(rate)", "sum(rate * size)").first()
    source_key = xxhash64("source", isnull("source")).alias("source_key")
    packed = documents.select(
        passthrough_struct(documents, "copy", "shuffle_key"), source_key, "doc_id"
    )
    salted = salt_duplicate_keys(packed, "doc_id").withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "salt")
    )
    with_rates = size_aware_lookup_join(
        salted, rates.select(source_key, "rate"), ["source_key"], "draw"
    )
    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    with_counts = with_rates.select(
        "carried",
        "draw",
        explode(array(poisson_quantile(uniform, col("rate")))).alias("copies"),
    )
    replicated = replicate_rows(with_counts, spread=(max_rate or 0) > COPIES_PER_BLOCK)
    shuffle_key = shiftrightunsigned(xxhash64("draw", "copy"), 1).alias("shuffle_key")
    return _sort_by_shuffle_key(
        replicated.select("carried.*", "copy", shuffle_key), mixture_bytes or 0
    )


def _sort_by_shuffle_key(df: DataFrame, total_bytes: float) -> DataFrame:
    """Sort globally. Keys are uniform, so range partitioning needs no sampling pass."""
    n_partitions = max(
        get_shuffle_partitions(df), math.ceil(total_bytes / PARTITION_BYTES)
    )
    partition_id = shiftright(shiftright("shuffle_key", 31) * n_partitions, 32).cast(
        "int"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
