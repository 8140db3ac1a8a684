"""Read CSV files of any size into numbered records.

Tasks open their assigned files by name, which avoids listing folders and shuffling file contents.
A file too large for one task is first split into byte ranges aligned to record boundaries. The same
expression parses both whole files and ranges, so the resulting records do not depend on file size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    decode,
    explode,
    first,
    get,
    last,
    lead,
    lit,
    octet_length,
    posexplode,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from tillbook.functions import csv_text
from tillbook.sources.scratch import materialize

# Spark caps a value at 2 GB. Records above this limit fail the job rather than being truncated.
MAX_RECORD_BYTES = 1024 * 1024 * 1024

_READ_AHEAD_BYTES = 64 * 1024
_BATCH_BYTES = 4 * 1024 * 1024

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 * 1024 * 1024
_OPENING_BYTES = 64 * 1024

HeaderPredicate = Callable[[Column], Column]


def read_records(
    files: DataFrame,
    folder_uri: str,
    block_bytes: int,
    header_predicate: HeaderPredicate,
) -> DataFrame:
    """Read CSV records as ``file_id``, ``record_no``, ``record`` and the file's ``n_records``.

    ``files`` must have the columns ``file_id``, ``stored_as`` (the file name) and ``size_bytes``.
    Record 0 is the header. Data records are returned only if it satisfies ``header_predicate``.
    """
    size = col("size_bytes")
    non_empty_df = files.select("file_id", "stored_as", "size_bytes").where(size > 0)
    [(cost_bytes, max_size)] = (
        non_empty_df.agg(F.sum(size + _OPENING_BYTES), F.max(size)).fillna(0).collect()
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(cost_bytes / _TASK_BYTES), min(cores, cost_bytes // _BATCH_BYTES), 1
    )

    def read_ranges(ranges: DataFrame) -> DataFrame:
        return _with_lines(
            ranges.repartition(num_tasks, "file_id", "start"), folder_uri
        )

    whole_file_range = {"start": lit(0).cast("long"), "end": size}
    ranges = non_empty_df.where(size <= block_bytes).withColumns(whole_file_range)
    if max_size > block_bytes:
        aligned_df = _build_aligned_ranges(
            non_empty_df.where(size > block_bytes), block_bytes, read_ranges
        )
        counted_df = _with_record_counts(
            _split_into_records(read_ranges(aligned_df)), header_predicate
        )
        ranges = ranges.unionByName(counted_df, allowMissingColumns=True)
    else:
        ranges = ranges.withColumns(
            dict.fromkeys(["before", "n_records", "accepted"], lit(None))
        )
    return _explode_numbered_records(
        _split_into_records(read_ranges(ranges)), header_predicate
    )


def _explode_numbered_records(
    ranges: DataFrame, header_predicate: HeaderPredicate
) -> DataFrame:
    """Explode each range into one row per record.

    A range without counts from :func:`_with_record_counts` is treated as a whole file.
    """
    records = col("records")
    # Compute these before exploding, or every output row would carry the entire array.
    counted_df = ranges.withColumns(
        {
            "before": zeroifnull("before").cast("long"),
            "n_records": coalesce("n_records", F.size(records)).cast("long"),
            "accepted": coalesce(
                "accepted", header_predicate(_get_first_record(records))
            ),
        }
    )
    output_records = when(col("accepted"), records).otherwise(F.slice(records, 1, 1))
    return counted_df.select(
        "*", posexplode(output_records).alias("place", "record")
    ).select(
        "file_id",
        (col("before") + col("place")).alias("record_no"),
        csv_text.strip_carriage_return(col("record")).alias("record"),
        "n_records",
    )


def _split_into_records(ranges: DataFrame) -> DataFrame:
    records = csv_text.split_records(col("lines").cast("string"))
    return ranges.withColumn("records", records).drop("lines")


def _get_first_record(records: Column) -> Column:
    return csv_text.strip_carriage_return(get(records, 0))


def _with_lines(ranges: DataFrame, folder_uri: str) -> DataFrame:
    """Add the ``lines`` that start within each byte range, and align ``start`` to the first one."""
    max_bytes = MAX_RECORD_BYTES
    read_ahead = _READ_AHEAD_BYTES
    batch_bytes = _BATCH_BYTES

    def find_line_start(file: pa.NativeFile, offset: int) -> int:
        while 0 < offset < file.size():
            chunk = file.read_at(read_ahead, offset - 1)
            if b"\n" in chunk:
                return offset + chunk.index(b"\n")
            offset += read_ahead
        return min(offset, file.size())

    def read_lines(file: pa.NativeFile, row: dict) -> dict:
        start = find_line_start(file, row["start"])
        end = find_line_start(file, row["end"])
        if end - start > max_bytes:
            raise ValueError(
                f"{row['stored_as']} has a record of about {end - start} bytes"
            )
        lines = file.read_at(end - start, start)
        return {
            "start": start,
            "lines": lines if start else lines.removeprefix(b"\xef\xbb\xbf"),
        }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = arrow_fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            schema = batch.schema.append(pa.field("lines", pa.binary()))
            rows = []
            buffered_bytes = 0
            for row_number, row in enumerate(batch.to_pylist(), 1):
                with file_system.open_input_file(
                    f"{folder}/{row['stored_as']}"
                ) as file:
                    rows.append(row | read_lines(file, row))
                buffered_bytes += len(rows[-1]["lines"])
                if buffered_bytes >= batch_bytes or row_number == len(batch):
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0

    return ranges.mapInArrow(
        read_partition, StructType([*ranges.schema, StructField("lines", BinaryType())])
    )


def _build_aligned_ranges(
    files: DataFrame, block_bytes: int, read_ranges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split each file into byte ranges at the first record boundary in each block.

    A block may start inside a quoted field, so it is scanned with both initial quote states.
    Each block preserves the state, toggles it or resets it to a known value. The state at the start
    of a block is the most recent known value with all subsequent toggles applied.
    """
    offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(block_bytes)))
    blocks = files.withColumn("start", offsets).withColumn(
        "end", col("start") + block_bytes
    )
    # ISO-8859-1 maps each byte to one character, so string lengths equal byte offsets.
    text = decode("lines", "ISO-8859-1")
    non_empty_df = read_ranges(blocks).where(octet_length("lines") > 0)
    quote_states = non_empty_df.select(
        *files.columns,
        "start",
        csv_text.ends_inside_quotes(text, starts_inside=False).alias("from_outside"),
        csv_text.ends_inside_quotes(text, starts_inside=True).alias("from_inside"),
        csv_text.closes_quotes(text).alias("closes"),
        csv_text.length_of_open_record(text).alias("open_length"),
    )

    ordered_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    known_state = when(from_outside == from_inside, from_outside.cast("int") + flips)
    starts_in_quotes = (
        zeroifnull(last(known_state, ignorenulls=True).over(preceding_window)) + flips
    ) % 2 == 1
    # Treat an unterminated quote as a literal character.
    closing_block_start = when(col("closes"), col("start"))
    last_closing_start = F.max(closing_block_start).over(Window.partitionBy("file_id"))
    starts_mid_record = starts_in_quotes & (col("start") <= last_closing_start)
    boundary = col("start") + when(starts_mid_record, col("open_length")).otherwise(0)

    flip_counts = quote_states.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(preceding_window)
    )
    boundaries = (
        flip_counts.select(*files.columns, boundary.alias("start")).dropna().distinct()
    )
    return boundaries.withColumn(
        "end", coalesce(lead("start").over(ordered_window), "size_bytes")
    )


def _with_record_counts(
    ranges: DataFrame, header_predicate: HeaderPredicate
) -> DataFrame:
    """Add each range's record offset (``before``) and its file's ``n_records`` and ``accepted``.

    Empty ranges are dropped. If a file's header is rejected, only its first range is kept.
    """
    records = col("records")
    range_stats = {
        "count": F.size(records),
        "passes": header_predicate(_get_first_record(records)),
    }
    non_empty_df = materialize(ranges.withColumns(range_stats).drop("records")).where(
        "count > 0"
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("start")
    counted_df = non_empty_df.withColumns(
        {
            "before": F.sum("count").over(ordered_window) - col("count"),
            "n_records": F.sum("count").over(file_window),
            "accepted": first("passes").over(ordered_window),
        }
    )
    return counted_df.where("accepted OR before = 0").drop(*range_stats)
