"""Read and write Parquet tables partitioned by a single column."""

import secrets

from pyspark.sql import DataFrame

from stintworks.session import MAX_OPEN_FILES, default_setting
from stintworks.sources.files import HadoopFiles


def write_partitioned(
    df: DataFrame, folder: str, partition_col: str, mode: str = "append"
) -> None:
    """Append to or overwrite a table partitioned by the integer column `partition_col`."""
    # Writes with the same attempt id share a staging directory, so a write that follows a killed
    # job would also commit that job's leftover files.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    writer = df.write.mode(mode).options(
        partitionOverwriteMode="static", **attempt_options
    )
    spark = df.sparkSession
    # Without concurrent file writers, each task would first sort all its rows and spill to disk.
    with default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        writer.partitionBy(partition_col).parquet(folder)
    if not HadoopFiles(spark).has_data(folder):
        # Readers need at least one file to infer the schema.
        write_empty_partition(df.drop(partition_col), f"{folder}/{partition_col}=0")


def write_empty_partition(template_df: DataFrame, partition_path: str) -> None:
    """Overwrite a partition with a single zero-row file that has the schema of `template_df`."""
    template_df.limit(0).write.mode("overwrite").parquet(partition_path)


def read_or_empty(template_df: DataFrame, folder: str) -> DataFrame:
    """Read `folder` with the schema of `template_df`, returning no rows if it does not exist."""
    spark = template_df.sparkSession
    return spark.read.schema(template_df.schema).parquet(
        *filter(HadoopFiles(spark).exists, [folder])
    )
