import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import arrow_udf, col, lit

from stintworks.errors import RequestError
from stintworks.llm import queries
from stintworks.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    make_documents,
    make_df,
    generate_prose,
    read_stored_rows,
)
from tests.work_done import capture_stage_metrics


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 4]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: dict, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_components(fingerprints, edges)


def test_fingerprint_matches_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a b c d e",
        "A  B\tC\nD",
        generate_prose(1, 70_000),
    ]
    actual = make_documents(spark, texts).select(fingerprint(col("text"))).collect()
    assert [row[0] % 2**64 for row in actual] == [*map(reference_simhash, texts)]


@pytest.mark.parametrize("distance, max_list", [(4, 4096), (4, 24), (7, 24)])
def test_grouping_matches_brute_force_regardless_of_bucket_splitting(
    spark, distance, max_list
):
    rng, fingerprints = random.Random(0), [0, 0, 0b1111, 2**64 - 1]
    for mutated_bytes in [*combinations(range(8), 4), *combinations(range(8), 5)]:
        base = rng.getrandbits(64)
        fingerprints += [
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes),
        ]
    for _ in range(40):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        )
    fingerprints += [0xABCDEF << 40 | rng.getrandbits(20) for _ in range(120)]
    rng.shuffle(fingerprints)

    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = make_df(
        spark, signed_rows, doc_id=pa.int64(), fingerprint=pa.int64()
    )
    components_df = group_fingerprints(fingerprints_df, distance, max_list).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == brute_force_groups(
        dict(enumerate(fingerprints)), distance
    )


def test_texts_are_fingerprinted_in_small_batches(spark):
    @arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(800, numPartitions=1).selectExpr(
        "id", "rpad(id, 10000, 'x') AS text"
    )
    sizes_df = texts_df.select(
        col("id").alias("doc_id"), get_batch_bytes("text").alias("fingerprint")
    )
    batch_sizes = [row.fingerprint for row in group_fingerprints(sizes_df).collect()]
    assert len(batch_sizes) == 800 and max(batch_sizes) < 2 * 2**20


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_prose(2, 3000)
    other_text = generate_prose(3, 300)
    texts = [
        text,
        text.upper(),
        f"{text} more",
        other_text,
        other_text,
        None,
        "",
        generate_prose(4, 50),
    ]
    documents_df = make_documents(spark, texts, [7, 3, 5, 9, 9, 2, 1, None]).withColumn(
        "leads", lit("x")
    )
    assert drop_near_duplicates(documents_df).orderBy("doc_id").collect() == [
        (None, generate_prose(4, 50), "x"),
        (1, "", "x"),
        (3, text.upper(), "x"),
        (9, other_text, "x"),
    ]


def test_unique_documents_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [generate_prose(seed, 3000) for seed in range(100)]
    with capture_stage_metrics(spark) as metrics:
        deduplicated = drop_near_duplicates(
            make_documents(spark, [*texts, texts[0].upper()])
        ).collect()
    assert sorted(deduplicated) == list(enumerate(texts))
    assert metrics["shuffled_bytes"] < sum(map(len, texts)) / 5


def test_deduplication_keeps_one_document_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d, text_e = (
        generate_prose(seed, 200) for seed in range(5)
    )
    input_rows = [
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (2, text_c),
        (None, text_c),
        (None, text_d),
    ]
    input_rows += [(None, text_e), (None, text_e), (None, text_e.upper())]
    ids, texts = zip(*input_rows)
    documents_df = make_documents(spark, texts, ids)
    deduplicated = drop_near_duplicates(documents_df).collect()
    expected = [(1, text_a), (2, text_b), (2, text_c), (None, text_d), (None, text_e)]
    assert Counter((row.doc_id, row.text.lower()) for row in deduplicated) == Counter(
        expected
    )
    assert Counter(
        drop_near_duplicates(documents_df.repartition(3)).collect()
    ) == Counter(deduplicated)


def test_rejects_max_distance_too_large_to_guarantee_a_matching_byte(spark):
    with pytest.raises(RequestError):
        drop_near_duplicates(make_documents(spark, []), max_distance=8)


def test_near_duplicate_query_matches_brute_force(spark, sample_data):
    rows = read_stored_rows(sample_data, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    groups = brute_force_groups(fingerprints)
    expected = {
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    actual = queries.near_duplicate_documents(spark, sample_data).collect()
    assert set(map(tuple, actual)) == expected
