"""Test that the built-in queries cover every sample row and produce correct checksums."""

import hashlib
import itertools
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from tests.llm import plain
from tests.support import in_order, read_table_rows
from tillbook.llm import queries
from tillbook.sources.tables import get_table_path

EXPECTED_TYPES = {
    "near_duplicates": "bigint bigint bigint boolean bigint",
    "repeated_passages": "bigint bigint bigint bigint string",
    "source_mixture": "bigint string string int bigint double boolean",
    "ring_shards": "bigint bigint bigint string int bigint int",
    "personal_data": "bigint bigint bigint bigint bigint string string",
    "leaked_secrets": "bigint bigint bigint bigint string string",
    "quality_verdicts": "bigint bigint bigint bigint bigint bigint boolean boolean double",
    "nearest_embeddings": "bigint int bigint double",
    "packing_plan": "bigint int bigint bigint bigint bigint bigint",
    "token_export": "bigint bigint bigint bigint",
}


@pytest.fixture(scope="module")
def report(spark, sample_data):
    """Return a lookup of sorted rows by query name. The queries are small, so run concurrently."""

    def run_query(name):
        result_df = getattr(queries, name)(spark, sample_data)
        assert [data_type for _, data_type in result_df.dtypes] == EXPECTED_TYPES[
            name
        ].split()
        return sorted(result_df.collect(), key=lambda row: row[:2])

    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in EXPECTED_TYPES}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(sample_data):
    return sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_data, "documents")
    )


def ids_checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_ring_shards(report, texts):
    rows = report("ring_shards")
    encoded = [(doc_id, text.encode()) for doc_id, text in texts]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert [row[:3] for row in rows] == expected
    plain.assert_shards_balanced_and_contiguous(rows, 24)


@pytest.mark.parametrize(
    "name, kinds, order",
    [
        ("personal_data", plain.PII_PATTERNS, lambda span: 0),
        ("leaked_secrets", plain.SECRET_PATTERNS, lambda span: span[1]),
    ],
)
def test_span_reports(report, texts, name, kinds, order):
    assert any(row.spans for row in report(name))
    for row, (doc_id, text) in zip(report(name), texts, strict=True):
        spans = sorted(plain.spans(kinds, text), key=order)
        counts = [sum(span[0] == kind for span in spans) for kind, _, _ in kinds]
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_near_duplicates(report, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(sample_data, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATES_SQL).fetchall()
    assert report("near_duplicates") == in_order(expected)


def test_quality_verdicts(report, texts):
    signals = [(doc_id, plain.compute_quality_signals(text)) for doc_id, text in texts]
    expected = [(doc_id, *counts[:5], counts[-1]) for doc_id, counts in signals]
    assert [row[:7] for row in report("quality_verdicts")] == expected


def test_nearest_embeddings(report, sample_data):
    rows = sorted(
        read_table_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    embeddings = np.array([row["embedding"] for row in rows])
    expected = {
        (query_id, *neighbor)
        for query_id in range(0, len(embeddings), 20)
        for neighbor in plain.brute_force_top_k(embeddings, query_id, 20).items()
    }
    actual = {
        (row.query_id, row.vec_id, row.score) for row in report("nearest_embeddings")
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_packing_plan(report, texts):
    expected = [
        (doc_id, chunk_index, start, len(ids), ids_checksum(ids))
        for doc_id, text in texts
        for chunk_index, start, ids in plain.split_into_chunks(
            plain.token_ids(plain.BYTES, text, 0), 2048
        )
    ]
    rows = report("packing_plan")
    assert [row[:5] for row in rows] == expected
    assert (
        len({row.sequence_id for row in rows})
        < 1.005 * sum(row.length for row in rows) / 2048
    )


def test_token_export(report, texts):
    token_ids = [plain.token_ids(plain.WORDS, text, 2) for _, text in texts]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = zip(
        dict(texts), offsets, map(len, token_ids), map(ids_checksum, token_ids)
    )
    assert report("token_export") == list(expected)


def test_repeated_passages(report, texts):
    expected = plain.brute_force_remove_repeats(dict(texts).values(), 100)
    for row, (doc_id, text), (removed_spans, kept_bytes) in zip(
        report("repeated_passages"), texts, expected, strict=True
    ):
        size = len(text.encode())
        assert row == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_source_mixture(report, texts):
    rows = report("source_mixture")
    token_counts = [(doc_id, len(text.encode().split())) for doc_id, text in texts]
    assert [(row.doc_id, row.n_tokens) for row in rows] == token_counts
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(0.6 * sum(row.n_tokens for row in rows))
