"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library.

Each text's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
which NumPy reads without copying.

Most words in a corpus repeat, and the library would normalize, split and merge each occurrence.
To avoid that, texts are split into chunks at known token boundaries, and only chunks missing from
the worker's cache are sent to the tokenizer. The result is identical to encoding the full text.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillbook.errors import TillbookError
from tillbook.llm.columns import sanitized_text
from tillbook.llm.runtime import prepare_workers

ID_TYPE = np.dtype("<u4")

# Per-worker cache capacity, maximum cached chunk length and reset factor. Once cache misses exceed
# that multiple of the capacity, the cache is considered stale and is cleared.
_REMEMBERED_CHUNKS = 500_000
_LONGEST_REMEMBERED = 32
_RENEWAL_FACTOR = 4

# The tokenizer's results are large, so limit the batch size to bound memory use.
_CHUNKS_PER_CALL = 512

# Preprocessing pipelines that are safe to chunk: byte-level splitting and lowercased words.
_CHUNKABLE_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

# In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])

# Byte-pair rules for chunk boundaries: the first splits before the pair, the others within it.
_BOUNDARY_BYTE_PAIRS = (
    (b" \n", _VISIBLE_BYTES),
    (b"\n", _VISIBLE_BYTES),
    (string.ascii_letters.encode(), b'!"#$%&()*,.:;?'),
)

# Lookup tables from a byte to a bitmask of the rules it matches as a pair's first or second byte.
_OPENS, _CLOSES = (
    bytes(
        sum((byte in members) << bit for bit, members in enumerate(side))
        for byte in range(256)
    )
    for side in zip(*_BOUNDARY_BYTE_PAIRS)
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise TillbookError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, special_as_text: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the full text's token ids followed by ``end_id``.

    Null text is treated as empty. Special token strings in the text are encoded as special tokens
    unless ``special_as_text`` is set.
    """
    encode = make_text_encoder(
        docs.sparkSession, tokenizer_file, end_id, special_as_text
    )
    return docs.withColumn("ids", arrow_udf(encode, "binary")(sanitized_text()))


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int, special_as_text: bool = False
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that Spark tasks can call to encode texts as token ids.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end_bytes = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def encode(texts: pa.Array) -> pa.Array:
        ids = _get_worker_encoder(definition.value, special_as_text).encode(texts)
        return pc.binary_join_element_wise(ids, end_bytes, b"")

    prepare_workers(spark)
    return encode


class ChunkEncoder:
    """Tokenizer wrapper that caches ids per chunk. Unsupported tokenizers receive unsplit texts."""

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cuttable = _is_cuttable(json.loads(definition))
        self._known: dict[str, bytes] = {}
        self._encoded = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        starts = self._chunk_starts(
            np.frombuffer(data or b"", np.uint8)[: bounds[-1]], bounds
        )
        chunk_buffers = [None, pa.py_buffer(starts), data]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(starts) - 1, chunk_buffers
        )
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        distinct_ids = pa.array(self._ids(distinct_chunks), pa.binary())

        _, id_offsets, ids = distinct_ids.take(dict_encoded.indices).buffers()
        text_offsets = np.frombuffer(id_offsets, np.int32)[starts.searchsorted(bounds)]
        id_buffers = [None, pa.py_buffer(text_offsets), ids]
        return pa.Array.from_buffers(pa.binary(), len(texts), id_buffers)

    def _chunk_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        if self._is_cuttable and len(data) > 1:
            before_pair, within_pair = _find_chunk_boundaries(data.tobytes())
            is_start[:-2] = before_pair
            is_start[1:-1] |= within_pair
            # Ignore byte pairs that span two adjacent texts.
            is_start[bounds - 1] = False
        is_start[: bounds[0]] = False
        is_start[bounds] = True
        return np.flatnonzero(is_start)

    def _ids(self, chunks: list[str]) -> list[bytes]:
        if self._encoded > _RENEWAL_FACTOR * _REMEMBERED_CHUNKS:
            self._known, self._encoded = {}, 0
        token_ids = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        self._encoded += len(cache_misses)
        for offset in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[offset : offset + _CHUNKS_PER_CALL]
            batch = [chunks[index] for index in indices]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            for index, chunk, encoding in zip(indices, batch, encodings):
                token_ids[index] = array("I", encoding.ids).tobytes()
                if (
                    len(self._known) < _REMEMBERED_CHUNKS
                    and len(chunk) <= _LONGEST_REMEMBERED
                ):
                    self._known[chunk] = token_ids[index]
        return token_ids


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, special_as_text: bool) -> ChunkEncoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(definition, special_as_text)


def _find_chunk_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks marking whether a chunk starts at each byte pair's first or second byte.

    A chunk starts at the last space or line feed before a visible character, after such a line
    feed, and at punctuation that follows a letter.
    """
    left, right = (
        np.frombuffer(data.translate(table), np.uint8) for table in (_OPENS, _CLOSES)
    )
    matched_rules = left[:-1] & right[1:]
    return (matched_rules & 1).view(bool), matched_rules > 1


def _is_cuttable(definition: dict) -> bool:
    """Return whether splitting at :func:`_find_chunk_boundaries` is safe for this tokenizer."""
    steps = [
        *_get_pipeline_steps(definition["normalizer"]),
        *_get_pipeline_steps(definition["pre_tokenizer"]),
    ]
    if steps not in _CHUNKABLE_PIPELINES or definition["model"].get("dropout"):
        return False
    for token in definition["added_tokens"]:
        content = token["content"].encode()
        _, within_pair = _find_chunk_boundaries(content)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if within_pair.any() or is_context_sensitive or content.split() != [content]:
            return False
    return True


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    if component["type"] == "Sequence":
        children = component.get("normalizers") or component.get("pretokenizers") or []
        return [step for child in children for step in _get_pipeline_steps(child)]
    return [
        {name: value for name, value in component.items() if name != "trim_offsets"}
    ]
