"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results are not stored on executor-local disks, so they survive executor loss.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from studyloom.session import is_local
from studyloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="studyloom-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return get_shared_folder(spark).create_temporary(prefix)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage so several downstream steps can reuse it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back so the optimizer sees its actual size.

    Use this instead of ``checkpoint_dataframe`` in loops: a checkpoint retains its plan's size
    estimate, which is squared by every self-join.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, prefix) / "rows").path
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
