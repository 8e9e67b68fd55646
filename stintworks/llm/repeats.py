"""Replicate rows and salt duplicate keys without holding all copies in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from stintworks.llm.grouped import get_shuffle_partitions
from stintworks.sources.workspace import written

COPIES_PER_BLOCK = 1024


def replicate_rows(df: DataFrame, spread: bool = True) -> DataFrame:
    """Replicate each row `copies` times, adding a 0-based `copy` index.

    If `spread` is set, blocks of copies are repartitioned by the row hash `draw` and block start.
    """
    block_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_BLOCK))
    blocks_df = df.where("copies > 0").withColumn("first", explode(block_starts))
    if spread:
        blocks_df = blocks_df.repartition(
            get_shuffle_partitions(blocks_df), "draw", "first"
        )
    block_end = least(col("first") + COPIES_PER_BLOCK, col("copies")) - 1
    return blocks_df.withColumn("copy", explode(sequence("first", block_end)))


def salt_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Add a `salt` column that is distinct across rows sharing a `key`, and null for unique keys.

    Null keys are treated as equal. Hashing key and salt therefore distributes rows evenly despite
    skew, and equals the hash of the key alone for unique keys. Salts depend on row contents rather
    than order, so they are deterministic across task retries: identical rows are counted, then
    replicated with a copy index. If all keys are unique, only the key column is read.
    """
    column_aliases = [f"column{index}" for index in range(len(df.columns))]
    keyed_df = df.select("*", struct(key)).toDF(*column_aliases, "key")
    duplicate_keys_df = written(
        keyed_df.groupBy("key").count().where("count > 1").select("key")
    )
    null_salt = lit(None).cast("long").alias("salt")
    if duplicate_keys_df.isEmpty():
        return df.select("*", null_salt)
    unique_df = keyed_df.join(duplicate_keys_df, "key", "left_anti").select(
        *column_aliases, null_salt
    )
    counts_df = (
        keyed_df.join(duplicate_keys_df, "key", "left_semi")
        .groupBy(*column_aliases)
        .agg(count("*").alias("copies"))
    )
    replicated_df = replicate_rows(
        counts_df.withColumn("draw", xxhash64(struct(*column_aliases).cast("string")))
    )
    salted_df = replicated_df.select(*column_aliases, xxhash64("draw", "copy"))
    return unique_df.union(salted_df).toDF(*df.columns, "salt")
