"""SentencePiece encoding with sampled segmentations, and decoding.

Training on varied segmentations of the same text makes a model robust to spelling variation.
Sampling is deterministic given the row key and seed, so reruns, task retries and repartitioning
produce the same token ids. Use a different seed for each epoch.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import make_chunked_udf
from studyloom.llm.columns import sanitized_text, with_struct_fields
from studyloom.llm.piece_lattice import PieceModel


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    ``alpha=0`` samples uniformly, and a large ``alpha`` gives the most likely segmentation. Null
    and empty texts yield no ids, and long texts are not truncated. Rows with the same text and
    ``key_col`` value (including null) get the same ids. An existing ``ids`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return broadcast_model.value.sample(texts, seeds.to_numpy(), alpha)

    sample_udf = make_chunked_udf(docs.sparkSession, sample_batch, "array<int>")
    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(key_col).cast("string"))
    return with_struct_fields(
        docs, F.struct(sample_udf(sanitized_text(), row_seed).alias("ids"))
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Sampled ids round-trip to the exact original text.

    Null or empty ``ids`` decode to an empty string, and an out-of-vocabulary id raises an error.
    An existing ``decoded`` column is overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_chunked_udf(
        df.sparkSession, lambda ids: broadcast_model.value.decode(ids), "string"
    )
    ids = F.coalesce("ids", F.array()).cast("array<int>")
    return with_struct_fields(df, F.struct(decode_udf(ids).alias("decoded")))
