import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stintworks.errors import RequestError
from stintworks.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import make_documents, make_df


def reference_jump_hash(key: int, num_buckets: int) -> int:
    bucket, jump = -1, 0
    while jump < num_buckets:
        key = (key * 2862933555777941757 + 1) % 2**64
        bucket = jump
        jump = int((jump + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    bucket_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    df = make_df(spark, zip(keys), key=pa.int64())
    for key, *shards in df.select(
        "key", *(jump_hash(col("key"), n) for n in bucket_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in bucket_counts]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    df = spark.range(20_000).toDF("doc_id")
    assignments = df.select(
        "doc_id", shard_for_key("doc_id", 8), shard_for_key("doc_id", 10)
    ).collect()
    moved = {
        (doc_id, new_shard)
        for doc_id, old_shard, new_shard in assignments
        if old_shard != new_shard
    }
    assert {new_shard for _, new_shard in moved} == {8, 9}
    assert len(moved) == pytest.approx(4000, rel=0.06)
    assert set(map(tuple, find_rows_to_reshard(df, 8, 10).collect())) == moved


def test_slots_are_contiguous_with_hot_key_nulls_and_duplicate_rows(spark):
    texts = ["hot"] * 300 + [str(n) for n in range(600)] + [None, None, "7"]
    documents_df = make_documents(spark, texts, [*range(900), None, None, 307])
    sharded_rows = assign_shards(documents_df, 4, key="text").collect()
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert sorted((r.shard, r.slot) for r in sharded_rows) == [
        (shard, slot) for shard in range(4) for slot in range(shard_sizes[shard])
    ]
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(set(texts))
    assert Counter(
        assign_shards(documents_df.repartition(5), 4, key="text").collect()
    ) == Counter(sharded_rows)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ["x"] * 50), 3), str(tmp_path / "out")
    )
    slots = [
        row.slot for row in spark.read.parquet(str(tmp_path / "out/shard=1")).collect()
    ]
    assert slots and slots == list(range(len(slots)))


def test_rejects_invalid_shard_counts(spark):
    with pytest.raises(RequestError):
        shard_for_key("doc_id", 0)
    with pytest.raises(RequestError):
        find_rows_to_reshard(make_documents(spark, []), 8, 7)
