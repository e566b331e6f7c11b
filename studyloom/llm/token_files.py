"""Read and write binary token id files with Elias-Fano encoded document boundaries.

A folder holds shard files and a Parquet ``manifest`` that lists them in order. The shard layout is:

1. the concatenated token ids of its documents, little-endian, 16-bit if the vocabulary fits and
   32-bit otherwise, so that a trainer can memory-map the file directly;
2. each document's start offset and the final end offset, Elias-Fano encoded;
3. the document ids relative to the first, Elias-Fano encoded; null ids sort last and are omitted;
4. a fixed-size footer.

Each task attempt writes its own files, and only the attempt that Spark commits is recorded in the
manifest. A lost executor can therefore leave orphaned files, but they are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_block_ranges,
    split_batches,
    map_batches,
    lengths_to_offsets,
    unflatten,
)
from studyloom.llm.columns import sanitized_text
from studyloom.llm.elias_fano import EliasFano
from studyloom.llm.tokenizer import ID_TYPE, SegmentTokenizer
from studyloom.operators.ordering import add_running_total
from studyloom.session import shuffle_partitions
from studyloom.sources.folders import Folder

_MAGIC = b"TOKENEF1"
# First document id, byte lengths of both encoded sequences, bytes per token id, and magic bytes.
_FOOTER = struct.Struct("<qIIB8s")
_MANIFEST_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, index_bytes long"
)


class _ShardChunk(NamedTuple):
    """Consecutive documents that belong to the same ``part`` of a task's output."""

    part: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Write each row's token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    A null or empty text is stored as just ``end_id``. A shard holds the documents that start within
    its range of ``shard_tokens`` tokens, so documents are never split. Null ids sort last. Rows
    with the same id are ordered by text hash, and duplicates are kept. Other columns are ignored.
    An empty input produces an empty manifest. The write fails if the folder already has a manifest.

    Tasks write through Arrow, so the folder must be on HDFS, S3, GCS or a shared mount.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(SegmentTokenizer.from_file(tokenizer_path))
    folder_uri = folder.create().uri

    def write_shards(batches: Batches) -> Batches:
        for task, group in groupby(
            split_batches(batches), lambda chunk: chunk["task"][0].as_py()
        ):
            id_type = np.dtype(
                "<u2" if max(tokenizer.value.n_ids - 1, end_id) < 2**16 else "<u4"
            )
            shard_chunks = _iter_shard_chunks(
                group, tokenizer.value, end_id, shard_tokens
            )
            for part, part_chunks in groupby(shard_chunks, attrgetter("part")):
                name = f"tokens-{task:06}-{part:04}-{uuid.uuid4().hex[:12]}.bin"
                sizes = _write_shard(f"{folder_uri}/{name}", part_chunks, id_type)
                entry = {
                    "task": np.int32(task),
                    "part": np.int32(part),
                    "file": name,
                    **sizes,
                }
                yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select(sanitized_text().alias("text"), F.col("doc_id").cast("long"))
        # Salt with the input partition id so that exact duplicates can span range partitions.
        .withColumn("task", F.spark_partition_id())
        .repartitionByRange(shuffle_partitions(spark), *sort_keys, "task")
        .sortWithinPartitions(*sort_keys)
        .withColumn("task", F.spark_partition_id())
    )
    map_batches(sorted_df, write_shards, _MANIFEST_SCHEMA).write.parquet(
        (folder / "manifest").path
    )
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Return one row per shard with its ``file``, sizes and global ``start`` token offset."""
    shards = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").path
    )
    with_folder = shards.withColumn("folder", F.lit(folder.uri))
    with_end = add_running_total(
        with_folder, ["folder"], ["task", "part"], "n_tokens", "end"
    )
    return with_end.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end")


def read_token_files(folder: Folder) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenShard(f"{entry['folder']}/{entry['file']}") as shard:
                yield from shard.documents(entry["start"])

    shards = read_manifest(folder).repartition(shuffle_partitions(folder.spark))
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access shard reader. ``shard[n]`` reads only the n-th document's token ids."""

    def __init__(self, uri: str):
        file_system, path = _resolve(uri)
        self._file = file_system.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = self._file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError(f"{uri} is not a complete token file")
        self._first_doc_id, n_boundary_bytes, n_doc_id_bytes, id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        n_index_bytes = n_boundary_bytes + n_doc_id_bytes
        index = self._file.read_at(n_index_bytes, footer_offset - n_index_bytes)
        self._boundaries = EliasFano.from_bytes(index[:n_boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[n_boundary_bytes:])
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self._ids(*self._boundaries.take([doc_index, doc_index + 1]).tolist())

    def documents(self, start: int = 0) -> Batches:
        """Yield all documents in order, as batches with the ``read_token_files`` schema."""
        boundaries = self._boundaries.take(np.arange(len(self) + 1)).astype(np.int64)
        relative_ids = self._doc_ids.take(np.arange(self._doc_ids.size)).view(np.int64)
        null_ids = pa.nulls(len(self) - len(relative_ids), pa.int64())
        doc_ids = pa.concat_arrays(
            [pa.array(relative_ids + self._first_doc_id), null_ids]
        )
        for first, end in iter_block_ranges(boundaries, CHUNK_BYTES):
            offsets = boundaries[first : end + 1]
            ids = self._ids(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first:end],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten(ids, offsets - offsets[0]),
                }
            )

    def _ids(self, start: int, end: int) -> np.ndarray:
        size = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * size, start * size), self._id_type
        )


def _iter_shard_chunks(
    batches: Batches, tokenizer: SegmentTokenizer, end_id: int, shard_tokens: int
) -> Iterator[_ShardChunk]:
    base_offset = 0
    for chunk in batches:
        ids, offsets = tokenizer.encode(chunk["text"], end_id)
        for first, end in iter_block_ranges(base_offset + offsets, shard_tokens):
            bounds = offsets[first : end + 1]
            part = int(base_offset + bounds[0]) // shard_tokens
            yield _ShardChunk(
                part,
                chunk["doc_id"][first:end],
                np.diff(bounds),
                ids[bounds[0] : bounds[-1]],
            )
        base_offset += len(ids)


def _write_shard(
    uri: str, chunks: Iterable[_ShardChunk], id_type: np.dtype
) -> dict[str, int]:
    file_system, path = _resolve(uri)
    lengths, doc_ids = [], []
    with file_system.open_output_stream(path, compression=None) as file:
        for chunk in chunks:
            file.write(chunk.ids.astype(id_type).tobytes())
            lengths.append(chunk.lengths)
            doc_ids.append(np.array(chunk.doc_ids.drop_null()))
        boundaries, doc_ids = lengths_to_offsets(
            np.concatenate(lengths)
        ), np.concatenate(doc_ids)
        first_doc_id = doc_ids[0] if len(doc_ids) else 0
        sequences = boundaries, (doc_ids - first_doc_id).view(np.uint64)
        index = [EliasFano.encode(sequence).to_bytes() for sequence in sequences]
        index.append(
            _FOOTER.pack(first_doc_id, *map(len, index), id_type.itemsize, _MAGIC)
        )
        n_bytes = file.write(b"".join(index))
    return {
        "n_documents": len(boundaries) - 1,
        "n_tokens": boundaries[-1],
        "index_bytes": n_bytes,
    }


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, mapping Hadoop's ``s3a://`` scheme to ``s3://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
