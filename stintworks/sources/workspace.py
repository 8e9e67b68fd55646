"""Materialize intermediate data on shared storage so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import StintworksError
from stintworks.session import is_local
from stintworks.sources.files import HadoopFiles

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_folder and not is_local(spark):
            raise StintworksError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="stintworks-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder, to be deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/stintworks/{prefix}-{uuid.uuid4().hex}"
    HadoopFiles(spark).make_temporary_folder(folder)
    return folder


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table to truncate its lineage.

    Unlike a checkpoint, this gives downstream jobs size statistics and column pruning.
    """
    return save_table(df, "rows")


def save_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write Parquet to `<root>/<name>` and read it back. `root` defaults to a scratch folder."""
    spark = df.sparkSession
    folder = f"{root or new_scratch_folder(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
