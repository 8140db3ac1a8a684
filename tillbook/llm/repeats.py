"""Deduplicate exact substrings across a corpus using a distributed suffix array.

The goal is that of Lee et al., "Deduplicating training data makes language models better", ACL
2022. The suffix array is never built on a single machine:

1. Texts are split into spans (see :mod:`~tillbook.llm.stretches`). Only spans with a non-unique
   anchor can contain a duplicate window, so bytes are extracted only for these candidates.
2. Identical spans are deduplicated before the shuffle, keeping the earliest, so that a passage is
   sorted once however many documents contain it.
3. The suffixes in each anchor's bucket are sorted by :mod:`~tillbook.llm.suffix_sort` to find the
   first occurrence of each window. A bucket with too many spans for one task is split using longer
   anchors, up to the full window length.
4. All other windows in the candidate spans from step 1 are duplicates.

Hashes are used only for partitioning. Windows are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillbook.llm.columns import (
    DOCUMENT_KEY,
    bind_once,
    document_key_columns,
    text_bytes,
    unwrap_columns,
    wrap_columns,
)
from tillbook.llm.runtime import prepare_workers, releasing_shuffles
from tillbook.llm.stretches import split_into_stretches
from tillbook.llm.suffix_sort import SuffixSorter, concat_aranges
from tillbook.operators.key_filter import sparse_lookup_join
from tillbook.operators.rows import union_all
from tillbook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_result,
)

# Buckets with more distinct spans than this are split to bound per-task memory.
SPANS_PER_SORT = 2048

_SPAN_SCHEMA = "anchor long, bytes binary, doc_id long, text_hash long, start long"
_WINDOW_RUN_SCHEMA = "doc_id long, text_hash long, start long, count long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, stretches_per_sort: int = SPANS_PER_SORT
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Matches may overlap, never cross documents, and are evaluated against the original input. Adds
    ``removed``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and
    ``kept_bytes``, the remaining bytes. A range may end inside a character; ``kept_text`` is the
    remaining text with such partial characters replaced by U+FFFD.

    Null text is treated as empty, and long texts are never truncated. Null ids sort first. Rows
    with the same id are ordered by text hash; if that also matches, they are treated as one
    document and get the same result. Empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """
    if min_bytes < 1 or stretches_per_sort < 1:
        raise ValueError("min_bytes and stretches_per_sort must be positive")
    spark = docs.sparkSession
    texts = docs.select(*document_key_columns(), text_bytes().alias("bytes"))
    anchor_lengths = sorted(
        {max(min_bytes * percent // 100, 1) for percent in (32, 80, 100)}
    )

    def find_duplicate_ranges() -> DataFrame:
        candidates = materialize_result(
            spark, lambda: _find_candidate_spans(texts, min_bytes, anchor_lengths[0])
        )
        spans = _extract_span_bytes(texts, candidates, min_bytes)
        buckets = _bucket_spans(
            spans, min_bytes, anchor_lengths[1:], stretches_per_sort
        )
        first_occurrences = _find_first_occurrences(
            buckets, min_bytes, stretches_per_sort
        )
        return _compute_removal_ranges(candidates, first_occurrences, min_bytes)

    prepare_workers(spark)
    with releasing_shuffles(spark):
        ranges = materialize_result(spark, find_duplicate_ranges)
    joined = sparse_lookup_join(
        docs.select(*document_key_columns(), wrap_columns()),
        ranges,
        DOCUMENT_KEY,
        "left",
    )
    removed = coalesce("removed", array())
    data = coalesce(col("row")["text"], lit("")).cast("binary")
    deduplicated = joined.select(
        "row",
        removed.alias("removed"),
        _remove_byte_ranges(data, removed).alias("rest"),
    )
    kept_bytes = col("rest")
    kept_text = make_valid_utf8(kept_bytes.cast("string"))
    return unwrap_columns(
        deduplicated,
        {"removed": col("removed"), "kept_bytes": kept_bytes, "kept_text": kept_text},
    )


def _find_candidate_spans(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Collect each document's spans that may contain a duplicate window into ``stretches``."""

    def locate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = split_into_stretches(
                batch["bytes"].to_pylist(), window_size, anchor_length
            )
            columns = {name: batch[name].take(spans.owners) for name in DOCUMENT_KEY}
            range_columns = {"start": spans.starts, "count": spans.counts}
            yield pa.record_batch(
                columns
                | range_columns
                | {"anchor": spans.anchors, "echo": spans.echoes}
            )

    all_spans = materialize(
        texts.mapInArrow(
            locate_spans, f"{_WINDOW_RUN_SCHEMA}, anchor long, echo boolean"
        )
    )
    is_repeated = ((F.count("*") > 1) | bool_or("echo")).alias("recurs")
    repeated_anchors = materialize(
        all_spans.groupBy("anchor").agg(is_repeated).where("recurs").select("anchor")
    )
    span_set = collect_set(struct("anchor", "start", "count")).alias("stretches")
    return (
        sparse_lookup_join(all_spans, repeated_anchors, ["anchor"], "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(span_set)
    )


def _extract_span_bytes(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            content = substr(data, span["start"] + 1, span["count"] + window_size - 1)
            start = span["start"].alias("start")
            return struct(span["anchor"].alias("anchor"), content.alias("bytes"), start)

        return transform("stretches", extract_span)

    candidate_texts = sparse_lookup_join(texts, candidates, DOCUMENT_KEY)
    return candidate_texts.select(
        *DOCUMENT_KEY, inline(bind_once(col("bytes"), extract_spans))
    )


def _bucket_spans(
    spans: DataFrame, window_size: int, anchor_lengths: list[int], max_spans: int
) -> DataFrame:
    """Keep the earliest copy of each span, in anchor buckets of at most about ``max_spans``."""
    earliest = F.min(struct(*DOCUMENT_KEY, "start")).alias("earliest")
    aggregated = spans.groupBy("anchor", "bytes").agg(earliest)
    distinct_spans = materialize(aggregated.select("anchor", "bytes", "earliest.*"))
    if not anchor_lengths:
        return distinct_spans
    bucket_sizes = distinct_spans.groupBy("anchor").count()
    hot_anchors, hot_anchor_count = materialize_counted(
        bucket_sizes.where(col("count") > max_spans).select("anchor")
    )
    if not hot_anchor_count:
        return distinct_spans

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, max_spans):
            contents = batch["bytes"].to_pylist()
            subspans = split_into_stretches(contents, window_size, anchor_lengths[0])
            locations = zip(
                subspans.owners.tolist(),
                subspans.starts.tolist(),
                subspans.counts.tolist(),
            )
            parts = [
                contents[index][start : start + count + window_size - 1]
                for index, start, count in locations
            ]
            columns = {
                "anchor": subspans.anchors,
                "bytes": pa.array(parts, pa.binary()),
            }
            columns |= {
                name: batch[name].take(subspans.owners) for name in DOCUMENT_KEY
            }
            columns["start"] = (
                batch["start"].to_numpy()[subspans.owners] + subspans.starts
            )
            yield pa.record_batch(columns)

    resplit = sparse_lookup_join(
        distinct_spans, hot_anchors, ["anchor"], "semi"
    ).mapInArrow(split_spans, _SPAN_SCHEMA)
    within_limit = sparse_lookup_join(distinct_spans, hot_anchors, ["anchor"], "anti")
    return union_all(
        [
            within_limit,
            _bucket_spans(resplit, window_size, anchor_lengths[1:], max_spans),
        ]
    )


def _find_first_occurrences(
    buckets: DataFrame, window_size: int, batch_size: int
) -> DataFrame:
    """Return the runs of windows with no earlier occurrence, as ``start`` and ``count``."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(_slice_batches(batches, batch_size)):
            yield _sort_suffixes(batch, window_size)

    sorted_spans = buckets.repartition("anchor").sortWithinPartitions(
        "anchor", *DOCUMENT_KEY, "start"
    )
    return sorted_spans.mapInArrow(sort_partition, _WINDOW_RUN_SCHEMA)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            yield batch.slice(offset, batch_size)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        if last_anchor_start := anchors.searchsorted(anchors[-1]):
            yield combined.slice(0, last_anchor_start)
        pending = [combined.slice(last_anchor_start)]
    yield from pending


def _sort_suffixes(spans: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    contents = spans["bytes"].to_pylist()
    sizes = np.array([len(content) for content in contents])
    window_counts = sizes - window_size + 1
    span_indices = np.repeat(np.arange(len(sizes)), window_counts)
    offsets = concat_aranges(window_counts)
    _, bucket_ids = np.unique(spans["anchor"].to_numpy(), return_inverse=True)
    sorter = SuffixSorter(np.frombuffer(b"".join(contents), np.uint8), window_size)
    order, is_repeat = sorter.sort(
        (sizes.cumsum() - sizes)[span_indices] + offsets, bucket_ids[span_indices]
    )

    is_first = np.empty(len(order), bool)
    is_first[order] = ~is_repeat
    continues_run = is_first & np.append(False, is_first[:-1]) & (offsets > 0)
    run_starts = np.flatnonzero(is_first & ~continues_run)
    run_ends = np.flatnonzero(is_first & ~np.append(continues_run[1:], False))
    columns = {
        name: spans[name].take(span_indices[run_starts]) for name in DOCUMENT_KEY
    }
    doc_offsets = (
        spans["start"].to_numpy()[span_indices[run_starts]] + offsets[run_starts]
    )
    return pa.record_batch(
        columns | {"start": doc_offsets, "count": run_ends - run_starts + 1}
    )


def _compute_removal_ranges(
    candidates: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return the maximal byte ranges to remove from each affected document, as ``removed``.

    First occurrences lie within candidate spans, so runs of duplicate windows start and end at the
    offsets that appear an odd number of times among the boundaries of both.
    """
    boundary = explode(array("start", col("start") + col("count"))).alias("place")
    range_dfs = [
        candidates.select(*DOCUMENT_KEY, inline("stretches")),
        first_occurrences,
    ]
    all_bounds = union_all(df.select(*DOCUMENT_KEY, boundary) for df in range_dfs)
    odd_count_bounds = (
        all_bounds.groupBy(*DOCUMENT_KEY, "place").count().where("count % 2 = 1")
    )
    doc_bounds = odd_count_bounds.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("place")).alias("turns")
    )

    def merge_ranges(bounds: Column) -> Column:
        # Merge adjacent or overlapping ranges by dropping the end of one and the start of the next.
        def borders_gap(bound: Column, index: Column) -> Column:
            gap = when(index % 2 == 0, bound - get(bounds, index - 1))
            return coalesce(
                gap.otherwise(get(bounds, index + 1) - bound) > 0, lit(True)
            )

        return F.filter(bounds, borders_gap)

    def pair_bounds(bounds: Column) -> Column:
        def build_range(index: Column) -> Column:
            return struct(bounds[index].alias("start"), bounds[index + 1].alias("end"))

        return transform(sequence(lit(0), size(bounds) - 1, lit(2)), build_range)

    byte_bounds = transform(
        "turns", lambda offset, index: offset + index % 2 * (window_size - 1)
    )
    return doc_bounds.select(
        *DOCUMENT_KEY,
        bind_once(bind_once(byte_bounds, merge_ranges), pair_bounds).alias("removed"),
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return ``data`` with the given byte ranges removed."""

    def concat_gaps(content: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(ranges, index - 1)["end"], lit(0))
            end = coalesce(get(ranges, index)["start"], octet_length(content))
            return substr(content, start + 1, end - start).cast("string")

        # Only string arrays can be joined in a single step. The casts do not alter the bytes.
        gaps = transform(sequence(lit(0), size(ranges)), extract_gap)
        return array_join(gaps, "").cast("binary")

    return bind_once(data, concat_gaps)
