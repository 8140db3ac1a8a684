"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Outputs are materialized as Parquet, so executor loss never triggers recomputing an earlier stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm.mixing import mix_documents
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import filter_quality
from tillbook.llm.queries import read_documents
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.tokens import get_tokenizer_path
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.scratch import materialize, own_scratch, new_scratch_location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and very short texts.

    Long texts are not truncated, and duplicate rows are kept or dropped together. The quality
    threshold is inclusive. Empty input returns an empty DataFrame. Other columns are preserved,
    regardless of their names or null values.
    """
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest id per cluster.

    Long texts are not truncated. Duplicate rows collapse to one, ties on id are broken by text
    hash, and null ids sort last. Rows whose text is null or has no words are all kept. Empty input
    returns an empty DataFrame. Other columns are preserved, regardless of their names or null values.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``. No rows are dropped.

    Long texts are scanned in full; null and empty texts are unchanged. Overlapping secrets share
    one placeholder, and duplicate rows are redacted identically. Empty input returns an empty
    DataFrame. Other columns are preserved, regardless of their names or null values.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to a 60% token budget, rebalancing sources, languages and topics.

    A null source or language is its own category. Documents are weighted by their full word count,
    which is zero for null or empty text. Sampling hashes the id and text, including nulls, so
    duplicate rows are kept or dropped together. Empty input returns an empty DataFrame. Other
    columns are preserved, regardless of their names or null values.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence.

    Null or empty text yields one chunk containing only the end token; long texts are not truncated.
    Duplicate rows and rows with null ids each get their own positions, and chunks of equal length
    are ordered by hash. Empty input returns an empty DataFrame. Other columns are ignored,
    regardless of their names or null values.
    """
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", blank_out_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    If ``target`` is set, each stage's output is checkpointed there, and an interrupted run resumes
    after the last completed stage. An empty corpus returns an empty DataFrame. Extra document
    columns, regardless of name, pass through unchanged in every stage except the last.
    """
    output_dir = target or new_scratch_location(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{output_dir}/{name}.done"
        if files.exists(spark, marker_path):
            docs = spark.read.parquet(
                f"{output_dir}/{files.read_text(spark, marker_path)}"
            )
        else:
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            with own_scratch(spark):
                docs = materialize(
                    stage(spark, docs, sf_dir), f"{output_dir}/{attempt_id}"
                )
            files.create_text_file(spark, marker_path, attempt_id)
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("target", help="folder for the result of each stage")
    args = parser.parse_args()
    print(
        f"packed {run(build_session(), args.data, args.target).count()} pieces in {args.target}"
    )


if __name__ == "__main__":
    main()
