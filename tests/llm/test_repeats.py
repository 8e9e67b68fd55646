from collections import Counter

from pyspark.sql.functions import create_map, lit, spark_partition_id

from stintworks.llm.repeats import salt_duplicate_keys
from tests.llm.corpus import make_documents, get_executed_plan


def test_duplicate_keys_get_distinct_salts_regardless_of_partitioning(spark):
    texts = ["same"] * 20_000 + ["other", "unnamed", "unnamed", None, "alone"]
    ids = [1] * 20_001 + [None, None, None, 2]
    df = make_documents(spark, texts, ids)
    salted_rows = (
        salt_duplicate_keys(df, "doc_id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in salted_rows) == Counter(zip(ids, texts))
    assert len({row.salt for row in salted_rows}) == len(texts)
    assert [row.doc_id for row in salted_rows if row.salt is None] == [2]
    assert max(Counter(row.task for row in salted_rows).values()) < len(texts) / 2
    repartitioned_rows = salt_duplicate_keys(df.repartition(5), "doc_id").collect()
    assert set(map(tuple, repartitioned_rows)) == {row[:3] for row in salted_rows}


def test_preserves_columns_of_any_name_and_type(spark):
    extra_columns = {
        name: create_map(lit("a"), lit(1)) for name in ("key", "count", "copy", "draw")
    }
    salted_df = salt_duplicate_keys(
        make_documents(spark, ["x", "x"], [1, 1]).withColumns(extra_columns), "doc_id"
    )
    assert [row[:-1] for row in salted_df.collect()] == [(1, "x", *[{"a": 1}] * 4)] * 2


def test_rows_with_unique_keys_are_not_shuffled(spark):
    assert "Exchange" not in get_executed_plan(
        salt_duplicate_keys(make_documents(spark, ["x", "x"]), "doc_id")
    )
