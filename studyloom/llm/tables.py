"""Readers for the corpus tables, and the training/held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.joins import estimate_size_bytes

_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Spark cannot split a row group, so a single small file is repartitioned for parallelism.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size_bytes = estimate_size_bytes(docs)
    n_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK)
    if n_tasks > 1 and size_bytes <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(n_tasks)
    return docs


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table (``doc_id``, ``quality``), excluding held-out rows."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def is_held_out() -> Column:
    """Flag a third of documents as held out, by ``doc_id`` checksum. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
