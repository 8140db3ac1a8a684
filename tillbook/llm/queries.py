"""Predefined queries that run corpus operators on a data directory, called as (spark, data_dir).

Each query applies one operator to a full table and reports on every row. Large or sensitive
outputs, such as token ids or secrets, are reported as digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from tillbook.llm.columns import document_key_columns, text_bytes
from tillbook.llm.mixing import MixtureSpec, draw_mixture
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.neighbours import find_nearest_neighbours
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import RECOGNIZERS, find_pii
from tillbook.llm.quality import score_quality
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secret_scan import BASE_KINDS, find_secrets
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.llm.topics import with_topics
from tillbook.sources.scratch import materialize, new_scratch_location
from tillbook.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def ring_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    Identical texts share a hash ring position, so they are co-located unless their shard fills up.
    ``size`` is the text length in bytes plus 8 for the id. ``grown_shard`` is null because
    assignment depends on shard load, so a document's shard on a larger ring cannot be computed
    independently.
    """
    size = (octet_length(text_bytes()).cast("long") + 8).alias("size")
    checksum = crc32(text_bytes()).alias("text_crc32")
    metadata_df = materialize(
        read_documents(spark, data_dir).select(*document_key_columns(), size, checksum)
    )
    balance_metric = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(metadata_df, shards, key=["text_hash"])
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and the match count for each base kind."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]
    return _build_span_report(find_pii(read_documents(spark, data_dir)), base_kinds)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, similarity=0.8
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda place: words[place:place + 3])) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept, count(*) AS group_size
FROM reachable r GROUP BY 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main signals, filter flags and probability of being good."""
    scored_df = score_quality(read_documents(spark, data_dir), columns=["doc_id"])
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *signal_columns, "base_failed", "kept", "quality")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"), k)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and the match count for each base kind."""
    return _build_span_report(find_secrets(read_documents(spark, data_dir)), BASE_KINDS)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2048 tokens."""
    tokenizer_file = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = read_documents(spark, data_dir)
    return pack_documents(docs, tokenizer_file, end_id=0, capacity=2048, keep_ids=False)


def token_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back and return a summary per document.

    If ``target`` is omitted, the files are temporary and last until the application ends.
    """
    output_path = target or new_scratch_location(spark)
    tokenizer_file = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_path, tokenizer_file, end_id=2
    )
    exported_df = read_token_files(spark, output_path)
    return exported_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, and a digest of the remaining text."""
    span_lengths = transform("removed", lambda span: span["end"] - span["start"])
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs, min_bytes).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, fraction: float = 0.6
) -> DataFrame:
    """Report each document's sampling probability and draw, balancing source, language and topic."""
    docs = with_topics(
        read_documents(spark, data_dir), columns=["doc_id", "source", "lang"]
    )
    return draw_mixture(docs, MixtureSpec(fraction))


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_digest = sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256)
    return spans_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        base_digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
