"""Test that token ids match `tokenizers` and round-trip through packing and binary files."""

import itertools
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.plain import BYTES, WORDS
from tests.support import in_order, collect_sorted_rows, settings
from tillbook.errors import TillbookError
from tillbook.llm import packing
from tillbook.llm.patched_blocks import decode_blocks, encode_blocks
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import ID_TYPE, ChunkEncoder, get_tokenizer_path


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


def generate_edge_case_texts():
    rng = random.Random(9)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x00.,!\"#%&()*:;?'<|>=-_aZ19éΣİß",
        *"\u0085\u00a0\u1680\u2003\u2028\u3000\ufeff\u0301\u0338中가\U0001f600",
        *["'s", "'ll", "'T", "word", " The", "<|endoftext|>", "<|startoftext|>"],
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_chunked_encoding_matches_full_text_encoding(
    name, special_as_text, monkeypatch
):
    monkeypatch.setattr("tillbook.llm.tokens._REMEMBERED_CHUNKS", 500)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]

    encoder = ChunkEncoder(tokenizer_json, special_as_text)
    text_array = pa.array(texts)
    batches = [
        encoder.encode(text_array[start : start + 500])
        for start in range(0, len(texts), 500)
    ]
    assert [
        unpack_token_ids(ids) for batch in batches for ids in batch.to_pylist()
    ] == expected
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(config)
    text = "One, two.\nThree"
    [ids] = ChunkEncoder(modified_json).encode(pa.array([text])).to_pylist()
    assert unpack_token_ids(ids) == Tokenizer.from_str(modified_json).encode(text).ids


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(4), 20
    packer = packing.SumOfSquaresPacker(capacity)
    gaps = {}

    def compute_cost(sequence, length):
        updated_gaps = {**gaps, sequence: gaps.get(sequence, capacity) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for _ in range(400):
        length = rng.choice([3, 7, 7, 11, 12, 20, rng.randint(1, 20)])
        candidates = [sequence for sequence, gap in gaps.items() if gap >= length] or [
            len(gaps)
        ]
        sequence, offset = packer.place(length)
        assert sequence in candidates and offset == capacity - gaps.get(
            sequence, capacity
        )
        assert compute_cost(sequence, length) == min(
            compute_cost(candidate, length) for candidate in candidates
        )
        gaps[sequence] = capacity - offset - length


def test_packed_sequences_preserve_all_document_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_GROUP", 150)
    rows = [(n, generate_prose(n, n % 70)) for n in range(400)] + make_edge_case_rows()
    rows += [(500 + count, " a" * count) for count in (126, 127, 128, 255, 256)]
    docs_df = create_documents_df(spark, rows, clashing=True)
    packed_df = packing.pack_documents(
        docs_df, get_tokenizer_path(BYTES), end_id=0, capacity=128
    )
    chunks = packed_df.collect()

    expected = [
        (doc_id, chunk_index, start, len(ids), ids)
        for doc_id, text in rows
        for chunk_index, start, ids in plain.split_into_chunks(
            plain.token_ids(BYTES, text, 0), 128
        )
    ]
    sequences = {
        row[0]: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][row.offset :][: row.length])
        for row in chunks
    ]
    assert in_order(actual) == in_order(expected)
    assert max(map(len, sequences.values())) <= 128
    assert sum(map(len, sequences.values())) == sum(row.length for row in chunks)
    assert len(sequences) < 1.02 * sum(row.length for row in chunks) / 128

    repartitioned_df = docs_df.repartition(3)
    plan_df = packing.pack_documents(
        repartitioned_df, get_tokenizer_path(BYTES), 0, 128, keep_ids=False
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(packed_df.drop("ids"))


def test_packs_any_dataframe_with_length_column(spark):
    ids_df = spark.range(4)
    df = with_conflicting_columns(ids_df).withColumn("length", ids_df.id + 1)
    packed_df = packing.pack_chunks(df, capacity=5, groups=1, key=["id"])
    assert collect_sorted_rows(packed_df.select("sequence_id", "offset")) == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 3),
    ]
    assert_extra_columns_preserved(
        packed_df, replaced=["length", "sequence_id", "offset"]
    )


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
def test_block_encoding_round_trips_full_and_partial_ranges(count, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.repeat(rng.integers(0, 33, count // 100 + 1), 100)[:count]
    for values in (
        rng.integers(0, 1 << bit_widths),
        np.full(count, 2**32 - 1),
        np.arange(count) ** 2,
    ):
        encoded = encode_blocks(values.astype(np.uint32), percentile)
        assert np.array_equal(decode_blocks(encoded), values)
        for start, stop in np.sort(rng.integers(0, count + 1, (20, 2))).tolist():
            assert np.array_equal(
                decode_blocks(encoded, start, stop), values[start:stop]
            )


def test_outliers_do_not_increase_block_bit_width():
    values = np.random.default_rng(0).integers(70_000, 70_016, 25_600).astype(np.uint32)
    values[::50] = 2**31
    assert len(encode_blocks(values)) < 0.2 * len(encode_blocks(values, percentile=100))


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    rows = [(n * 3, generate_prose(n, n)) for n in range(200)] + make_edge_case_rows()
    random.Random(0).shuffle(rows)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "4k",
    }
    output_dir = str(tmp_path / "token files")
    with settings(spark, small_batch_conf):
        write_token_files(
            create_documents_df(spark, rows, clashing=True),
            output_dir,
            get_tokenizer_path(WORDS),
            2,
        )
    segment_count = spark.read.parquet(f"{output_dir}/manifest").count()
    assert segment_count > len(list(tmp_path.rglob("*.tokens"))) > 1
    # Simulate an orphaned partial file left by a lost executor.
    Path(output_dir, "part-000000-abandoned.tokens").write_bytes(b"TOK1")

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, plain.token_ids(WORDS, text, 2)) for doc_id, text in rows]
    assert in_order(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == in_order(expected)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    end_offsets = list(
        itertools.accumulate(len(unpack_token_ids(row.ids)) for row in stored_rows)
    )
    assert [(row.start, row.start + row.n_tokens) for row in stored_rows] == list(
        zip([0, *end_offsets], end_offsets)
    )

    filtered_rows = (
        read_token_files(spark, output_dir, (-5, 100)).orderBy("start").collect()
    )
    assert filtered_rows == [row for row in stored_rows[2:] if row.doc_id <= 100]


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, generate_prose(1))])
    write_token_files(docs_df, str(tmp_path), get_tokenizer_path(WORDS), 2)
    with pytest.raises(TillbookError, match="already holds"):
        write_token_files(docs_df, str(tmp_path), get_tokenizer_path(WORDS), 2)

    # Deliberately corrupt the end of the file.
    [token_file] = tmp_path.glob("*.tokens")
    token_file.write_bytes(token_file.read_bytes()[:-9] + b"corrupted")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(BYTES), 0
        ).collect()
        == []
    )
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), get_tokenizer_path(WORDS), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
