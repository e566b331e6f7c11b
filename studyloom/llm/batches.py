"""Run NumPy and Arrow code over texts inside Spark tasks, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import studyloom
from studyloom.session import apply_defaults
from studyloom.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * CHUNK_BYTES)}


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on Python workers and limit the Arrow batch size."""
    apply_defaults(spark, _ARROW_DEFAULTS)
    _distribute_library(spark.sparkContext)


@cache
def _distribute_library(context: SparkContext) -> None:
    package_dir = Path(studyloom.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "code")
    filename = "studyloom-tasks.zip"
    folder.write_bytes(filename, buffer.getvalue())
    context.addPyFile((folder / filename).path)


def make_chunked_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length.

    Chunks are sized by the first argument, which must be a non-null string or array column.
    """
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield func(*chunk.columns)

    return lambda *args: chunked_udf(F.struct(*args))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so the first column holds about ``CHUNK_BYTES``, or one oversized value."""
    for batch in batches:
        for start, end in iter_block_ranges(_get_offsets(batch.column(0)), CHUNK_BYTES):
            yield batch.slice(start, end - start)


def iter_block_ranges(
    offsets: np.ndarray, block_size: int
) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose start offsets fall in the same block."""
    start_indices = np.flatnonzero(np.diff(offsets[:-1] // block_size, prepend=-1))
    return pairwise([*start_indices.tolist(), len(offsets) - 1])


def _get_offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` boundary offsets."""
    offsets = _get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from the bytes of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list(texts: pa.Array) -> list:
    """Convert to a Python list, several times faster than ``to_pylist`` for short texts."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, word indices and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class BatchMemoizer:
    """Cache a function's results for short texts, computing cache misses in a single batch.

    When full, it evicts the newest quarter of entries, since frequent texts tend to appear early.
    """

    _LONGEST_TEXT = 64

    def __init__(self, func: Callable[[list[str]], Iterable], capacity: int = 600_000):
        self._function = func
        self._capacity = capacity
        self._known: dict = {}

    def __call__(self, texts: list[str]) -> list:
        values = list(map(self._known.get, texts))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        computed = self._function([texts[index] for index in miss_indices])
        for index, value in zip(miss_indices, computed, strict=True):
            values[index] = value
            if len(texts[index]) <= self._LONGEST_TEXT:
                self._known[texts[index]] = value
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return values
