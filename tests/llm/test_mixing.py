import math
from collections import Counter
from itertools import accumulate, count, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from stintworks.errors import RequestError
from stintworks.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    tempered_weights,
)
from tests.llm.corpus import make_df


def make_corpus(spark, source_sizes: dict, text="123456789"):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [(doc_id, text, source) for doc_id, source in enumerate(sources)]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = list(product((1e-9, 0.1, 0.37, 0.9, 0.999999), (0.01, 1.0, 7.5, 3000.0)))
    df = make_df(spark, [*cases, (0.99, 0.0)], u=pa.float64(), mean=pa.float64())
    actual = [
        row[0] for row in df.select(poisson_quantile(col("u"), col("mean"))).collect()
    ]
    assert actual == [*(reference_quantile(*case) for case in cases), 0]


def test_sampling_rate_is_target_size_over_current_size(spark):
    rates_df = compute_sampling_rates(
        make_corpus(spark, {"web": 9, "books": 1}), tempered_weights(0.5), epochs=2
    )
    assert {row.source: row[1:] for row in rates_df.collect()} == {
        "web": pytest.approx((90, 0.75, 150 / 90)),
        "books": pytest.approx((10, 0.25, 5)),
    }


def test_mixture_matches_weights_with_deterministic_global_shuffle(spark):
    df = make_corpus(spark, {"web": 9000, "books": 1000, None: 500, "spam": 1500})
    weights = fixed_weights({"web": 2, "books": 1, None: 1, "absent": 5})
    mixed = mix_sources(df, weights).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 6000, "books": 3000, None: 3000}, rel=0.06
    )

    copy_counts = Counter(row.doc_id for row in mixed if row.source == "books")
    assert 1000 - len(copy_counts) == pytest.approx(1000 * math.exp(-3), abs=20)
    assert {(r.doc_id, r.copy) for r in mixed if r.source == "books"} == {
        (doc_id, copy)
        for doc_id, num_copies in copy_counts.items()
        for copy in range(num_copies)
    }
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(row.source == "web" for row in mixed[:1000]) == pytest.approx(
        500, abs=60
    )
    assert mix_sources(df.repartition(3), weights).collect() == mixed
    assert mix_sources(df, weights, seed=1).collect() != mixed


def test_tiny_source_is_upsampled_thousands_of_times(spark):
    df = make_corpus(spark, {"web": 9999, "rare": 1}, text=None)
    copy_indices = [
        row.copy for row in mix_sources(df, fixed_weights({"rare": 1})).collect()
    ]
    assert sorted(copy_indices) == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(10_000, rel=0.04)


@pytest.mark.parametrize("hot_id", [7, None])
def test_weights_and_shuffle_are_unaffected_by_hot_key(spark, hot_id):
    doc_id = when(col("source") == "books", lit(hot_id)).otherwise(col("doc_id"))
    df = make_corpus(spark, {"books": 4000, "web": 4000}).withColumn("doc_id", doc_id)
    mixed = mix_sources(df, fixed_weights({"books": 1, "web": 3})).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx({"books": 2000, "web": 6000}, rel=0.08)
    assert sum(row.source == "books" for row in mixed[:1000]) == pytest.approx(
        250, abs=60
    )


def test_mixture_is_empty_when_no_source_has_weight(spark):
    assert mix_sources(
        make_corpus(spark, {"web": 5}), fixed_weights({None: 1})
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [{}, {"web": 0}, {"web": -1, "books": 2}, {"web": math.nan}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(RequestError):
        fixed_weights(weights)
