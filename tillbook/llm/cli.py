"""CLI that applies one corpus operator to a Parquet dataset and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tillbook.errors import TillbookError
from tillbook.llm.columns import unwrap_columns, wrap_columns
from tillbook.llm.mixing import MixtureSpec, mix_documents
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.neighbours import find_nearest_neighbours
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.pii import THRESHOLD, redact_pii
from tillbook.llm.quality import filter_quality
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.secret_scan import MIN_BITS, redact_secrets
from tillbook.llm.sharding import assign_shards, write_shards
from tillbook.llm.token_files import write_token_files
from tillbook.session import build_session
from tillbook.sources import files

_Command = Callable[[DataFrame, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The output path must not exist yet, so nothing is ever overwritten."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    if files.exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already")
    try:
        args.run(spark.read.parquet(args.input), args)
    except (TillbookError, ValueError) as error:
        raise SystemExit(str(error)) from error


def _filter(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep the documents that pass the quality threshold."""
    filter_quality(docs, args.threshold).write.parquet(args.output)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(docs, args.shingle_words, args.similarity).write.parquet(
        args.output
    )


def _cut_repeats(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove duplicate passages, keeping the first occurrence."""
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", wrap_columns()), args.min_bytes
    )
    _write_rewritten_docs(
        unwrap_columns(deduplicated_df, {"text": col("kept_text")}), args.output
    )


def _redact_personal(docs: DataFrame, args: argparse.Namespace) -> None:
    """Replace PII with its entity type."""
    _write_rewritten_docs(redact_pii(docs, args.threshold), args.output)


def _redact_secrets(docs: DataFrame, args: argparse.Namespace) -> None:
    """Replace keys, tokens and passwords by a placeholder."""
    _write_rewritten_docs(redact_secrets(docs, args.min_bits), args.output)


def _mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Sample documents to match target source and language weights, balancing topics."""
    targets = defaultdict(dict)
    for dimension, value, weight in args.weight:
        if dimension not in ("source", "lang"):
            raise ValueError(f"weights are for source and lang, not for {dimension}")
        targets[dimension][value] = float(weight)
    mixture = MixtureSpec(args.fraction, targets=dict(targets))
    mix_documents(docs, mixture, args.seed).write.parquet(args.output)


def _pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize the documents and write one row per training sequence."""
    packed_df = pack_documents(docs, args.tokenizer, args.end_id, args.capacity)
    assemble_sequences(packed_df).write.parquet(args.output)


def _export_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize the documents into binary files, in the order of their ids."""
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Partition the documents into one folder per shard."""
    write_shards(assign_shards(docs, args.shards, slack=args.slack), args.output)


def _neighbours(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Find each query's top-k embeddings by inner product."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    find_nearest_neighbours(
        vectors, queries, args.k, not args.keep_own_id
    ).write.parquet(args.output)


def _write_rewritten_docs(docs: DataFrame, output_path: str) -> None:
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook.llm", description="Prepare a text corpus."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: _Command, **defaults: float
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument("input", help="Parquet dataset to read")
        command.add_argument("output", help="new folder to write")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            arg_type = type(default)
            command.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
        command.set_defaults(run=handler)
        return command

    add_command("filter", _filter, threshold=0.5)
    add_command("dedup", _dedup, shingle_words=5, similarity=0.8)
    add_command("cut-repeats", _cut_repeats, min_bytes=100)
    add_command("redact-personal", _redact_personal, threshold=THRESHOLD)
    add_command("redact-secrets", _redact_secrets, min_bits=MIN_BITS)
    add_command("mix", _mix, fraction=MixtureSpec.fraction, seed=0).add_argument(
        "--weight",
        nargs=3,
        action="append",
        default=[],
        metavar=("COLUMN", "VALUE", "WEIGHT"),
        help="e.g. 'source books 2'; a weighted column's other values are left out",
    )
    for subparser in (
        add_command("pack", _pack, capacity=2048),
        add_command("export-tokens", _export_tokens),
    ):
        subparser.add_argument(
            "--tokenizer", required=True, help="vocabulary file in JSON"
        )
        subparser.add_argument(
            "--end-id", required=True, type=int, help="id after each document"
        )
    add_command("shard", _shard, slack=0.0).add_argument(
        "--shards", required=True, type=int
    )
    neighbours_parser = add_command("neighbours", _neighbours, k=20)
    neighbours_parser.add_argument(
        "--queries", required=True, help="Parquet dataset of query vectors"
    )
    neighbours_parser.add_argument(
        "--keep-own-id", action="store_true", help="let a query find its own id"
    )
    return parser
