"""Tests that each CLI command reads a dataset and writes its operator's output."""

import pytest

from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import create_df, collect_sorted_rows
from tillbook.llm.cli import main
from tillbook.llm.token_files import read_token_files
from tillbook.llm.tokens import get_tokenizer_path

# The email address and password are synthetic test data.
SENSITIVE_TEXT = "Write to ada@example.org with password: k7#Qz!9w"
ROWS = [
    (1, generate_prose(1)),
    (2, generate_prose(2)),
    (3, generate_prose(1)),
    (4, SENSITIVE_TEXT),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_path = str(tmp_path_factory.mktemp("commands") / "corpus")
    create_documents_df(spark, ROWS).coalesce(1).write.parquet(corpus_path)
    return corpus_path


@pytest.fixture
def run(corpus, tmp_path):
    def run_command(command, *options, source=corpus):
        output_path = str(tmp_path / command)
        main([command, source, output_path, *map(str, options)])
        return output_path

    return run_command


@pytest.mark.parametrize(
    "command, kept",
    [
        ("filter", [1, 2, 3]),
        ("dedup", [1, 2, 4]),
        ("mix --weight source web 1", [2, 4]),
    ],
)
def test_selection_commands_keep_expected_documents(spark, run, command, kept):
    output_df = spark.read.parquet(run(*command.split())).select("doc_id", "text")
    assert collect_sorted_rows(output_df) == [row for row in ROWS if row[0] in kept]


@pytest.mark.parametrize(
    "command, changes",
    [
        ("cut-repeats", {3: ""}),
        ("redact-personal", {4: SENSITIVE_TEXT.replace("ada@example.org", "[EMAIL]")}),
        ("redact-secrets", {4: SENSITIVE_TEXT.replace("k7#Qz!9w", "[SECRET]")}),
    ],
)
def test_rewrite_commands_update_text_and_n_chars(spark, run, command, changes):
    output_df = spark.read.parquet(run(command)).select("doc_id", "text", "n_chars")
    expected = dict(ROWS) | changes
    assert collect_sorted_rows(output_df) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_pack_and_export_have_equal_token_counts(spark, run):
    options = ["--tokenizer", get_tokenizer_path("byte_bpe_50k.json"), "--end-id", 0]
    sequences = spark.read.parquet(run("pack", *options, "--capacity", 64)).collect()
    exported_rows = read_token_files(spark, run("export-tokens", *options)).collect()
    lengths = [len(row.ids) // 4 for row in sequences]
    assert max(lengths) == 64 and sum(lengths) == sum(
        row.n_tokens for row in exported_rows
    )


def test_shards_are_balanced_and_not_overwritten(spark, run):
    sharded_df = spark.read.parquet(run("shard", "--shards", 2))
    with pytest.raises(SystemExit, match="exists already"):
        run("shard", "--shards", 3)
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_neighbours_command_writes_top_k(spark, run, tmp_path):
    path = str(tmp_path / "vectors")
    rows = [(1, [1.0, 0]), (2, [2.0, 1]), (3, [0.0, 3])]
    create_df(spark, rows, "vec_id long, embedding array<double>").write.parquet(path)
    output_df = spark.read.parquet(
        run("neighbours", "--queries", path, "--k", 1, source=path)
    )
    assert collect_sorted_rows(output_df) == [
        (1, 1, 2, 2.0),
        (2, 1, 3, 3.0),
        (3, 1, 2, 3.0),
    ]


def test_invalid_weight_dimension_exits_with_message(run):
    with pytest.raises(SystemExit, match="not for colour"):
        run("mix", "--weight", "colour", "red", 1)
