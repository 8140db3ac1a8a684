"""Read and write a corpus's token ids as compact binary files sorted by document id.

A directory contains ``part-*.tokens`` files, one per document range, and a Parquet ``manifest/``.
Each file is a sequence of self-contained segments of a few megabytes. A segment consists of:

* ``TOK1``, the document count, the body's CRC-32 (4 bytes each) and the body's size (8 bytes);
* per document, its id (8 bytes), an id validity flag (1 byte) and its token count (4 bytes);
* the token ids of all its documents, encoded with :mod:`~tillbook.llm.patched_blocks`.

Each task attempt writes its own file. The manifest is written last and lists only segments from
successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.errors import TillbookError
from tillbook.llm.columns import DOCUMENT_KEY, document_key_columns, sanitized_text
from tillbook.llm.patched_blocks import PERCENTILE, decode_blocks, encode_blocks
from tillbook.llm.runtime import prepare_workers, releasing_shuffles
from tillbook.llm.tokens import ID_TYPE, make_text_encoder
from tillbook.operators.ranking import sum_preceding_weight
from tillbook.sources import files
from tillbook.sources.scratch import materialize, own_scratch

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# One row per segment. ``start`` is the segment's global token offset.
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in (
            "part",
            "offset",
            "size",
            "start",
            "n_tokens",
            "first_id",
            "last_id",
        )
    ]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = PERCENTILE,
) -> None:
    """Write each document's token ids, then ``end_id``, to a new directory by ascending ``doc_id``.

    The directory must be accessible to both Spark and PyArrow. Null or empty text produces only
    ``end_id``, and text is never truncated. Null document ids sort first. Rows with duplicate ids
    are all written, ordered by text hash. Empty input produces a directory that reads back as an
    empty DataFrame. Other columns are ignored.
    """
    spark = docs.sparkSession
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    if files.exists(spark, f"{path}/manifest"):
        raise TillbookError(f"{path} already holds token files")
    uri = files.as_uri(spark, path)
    encode = make_text_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            batch.append_column("ids", encode(batch["text"])) for batch in batches
        )
        if (first_batch := next(tokenized, None)) is not None:
            entries = _write_part(
                itertools.chain([first_batch], tokenized), uri, percentile
            )
            yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    texts = docs.select(*document_key_columns(), sanitized_text().alias("text"))
    sorted_df = texts.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    files.make_folder(spark, path)
    with own_scratch(spark), releasing_shuffles(spark):
        manifest = materialize(
            sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        start = col("start") + sum_preceding_weight(
            manifest, col("part"), col("n_tokens")
        )
        manifest.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the documents stored at ``path``.

    ``start`` is the document's global token offset. If the inclusive ``id_range`` is given, only
    the segments and blocks containing those documents are decoded. A corrupt segment fails the
    job.
    """
    uri = files.as_uri(spark, path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = arrow_fs.FileSystem.from_uri(uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with file_system.open_input_file(f"{directory}/{entry['file']}") as file:
                segment = file.read_at(entry["size"], entry["offset"])
            if not _is_valid_segment(segment):
                raise TillbookError(
                    f"{entry['file']} is damaged after byte {entry['offset']}"
                )
            yield _decode_segment(segment, entry["start"], id_range)

    prepare_workers(spark)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )
    if id_range:
        min_id, max_id = id_range
        manifest = manifest.where(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )
    # Repartition for parallelism: the manifest is so small that Spark would decode in one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = manifest.repartition(num_partitions, "start")
    return repartitioned.mapInArrow(
        read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str, percentile: float
) -> list[dict]:
    """Write this task's part file, one segment per batch, and return its manifest entries."""
    file_system, directory = arrow_fs.FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
    entries, offset, start = [], 0, 0
    with file_system.open_output_stream(f"{directory}/{file_name}") as file:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), ID_TYPE)
            size = file.write(_encode_segment(batch, ids, percentile))
            first_id, last_id = pc.min_max(batch["doc_id"]).as_py().values()
            values = (
                file_name,
                partition_id,
                offset,
                size,
                start,
                len(ids),
                first_id,
                last_id,
            )
            entries.append(dict(zip(_MANIFEST_SCHEMA.names, values)))
            offset, start = offset + size, start + len(ids)
    return entries


def _encode_segment(batch: pa.RecordBatch, ids: np.ndarray, percentile: float) -> bytes:
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_pylist()
    documents["has_id"] = batch["doc_id"].is_valid().to_pylist()
    documents["n_tokens"] = (
        pc.binary_length(batch["ids"]).to_numpy() // ID_TYPE.itemsize
    )
    body = documents.tobytes() + encode_blocks(ids, percentile)
    return _HEADER.pack(_MAGIC, len(batch), zlib.crc32(body), len(body)) + body


def _is_valid_segment(segment: bytes) -> bool:
    if len(segment) < _HEADER.size:
        return False
    magic, _, checksum, size = _HEADER.unpack_from(segment)
    body = memoryview(segment)[_HEADER.size :]
    return (magic, checksum, size) == (_MAGIC, zlib.crc32(body), len(body))


def _decode_segment(
    segment: bytes, start: int, id_range: tuple[int, int] | None
) -> pa.RecordBatch:
    _, doc_count, _, _ = _HEADER.unpack_from(segment)
    documents = np.frombuffer(segment, _DOCUMENT_DTYPE, doc_count, _HEADER.size)
    blocks = memoryview(segment)[_HEADER.size + documents.nbytes :]
    offsets = np.append(0, documents["n_tokens"].cumsum(dtype=np.int64))
    if id_range:
        null_count = doc_count - documents["has_id"].sum()
        first = null_count + documents["doc_id"][null_count:].searchsorted(
            id_range[0], "left"
        )
        stop = null_count + documents["doc_id"][null_count:].searchsorted(
            id_range[1], "right"
        )
        documents = documents[first:stop]
        offsets = offsets[first : max(first, stop) + 1]

    ids = decode_blocks(blocks, int(offsets[0]), int(offsets[-1])).astype(
        ID_TYPE, copy=False
    )
    byte_offsets = ((offsets - offsets[0]) * ID_TYPE.itemsize).astype(np.int32)
    id_buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(documents), id_buffers),
        }
    )
