"""Test quality signals against a Python reference, and unsupervised scoring by the label model."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_final_plan, in_order, collect_sorted_rows
from tillbook.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillbook.llm.quality import filter_quality, score_quality
from tillbook.llm.queries import quality_verdicts
from tillbook.llm.signals import compute_text_signals
from tillbook.sources.tables import get_table_path

SIGNALS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_letterless_words".split()
)

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " | ".join(word for word in text.split() if len(word) > 4),
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: " ".join(str(index * 7919) for index, _ in enumerate(text.split())),
    lambda text: (text[:60] + "\n") * 20,
]


def test_signals_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "A",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<é>",
        "\u00a0",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "a b " * 50_000]),
        *make_edge_case_rows(),
    ]
    scored_df = score_quality(create_documents_df(spark, rows, clashing=True))
    expected = [(doc_id, *plain.compute_quality_signals(text)) for doc_id, text in rows]
    assert collect_sorted_rows(
        scored_df.select("doc_id", *SIGNALS, "base_failed")
    ) == in_order(expected)
    assert scored_df.where(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert_extra_columns_preserved(
        scored_df, replaced=["n_words", "votes", "quality", "kept"]
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracy_on_good = [0.99, 0.95, 0.7, 0.98, 0.9]
    accuracy_on_bad = [0.8, 0.5, 0.6, 0.7, 0.9]
    pattern_counts = Counter()
    label_counts = Counter()
    for _ in range(20_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.65 else (BAD, accuracy_on_bad)
        )
        raw_votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        votes = tuple(ABSTAIN if rng.random() < 0.1 else vote for vote in raw_votes)
        pattern_counts[votes] += 1
        label_counts[votes, label == GOOD] += 1

    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.65, abs=0.05)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.05)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.15)
    predictions = model.posterior(np.array(list(pattern_counts))) > 0.5
    assert (
        sum(label_counts[key] for key in zip(pattern_counts, predictions))
        > 0.93 * 20_000
    )


def test_rejects_corrupted_text_but_tolerates_single_bad_vote(spark):
    clean_rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(200)]
    # Simulate a language that the stop word rules do not cover.
    accent_map = str.maketrans("aeio", "äëïö")
    foreign_rows = [
        (200 + n, generate_prose(f"f{n}").translate(accent_map)) for n in range(30)
    ]
    corrupted_rows = [
        (300 + n, TEXT_CORRUPTIONS[n % len(TEXT_CORRUPTIONS)](generate_prose(f"j{n}")))
        for n in range(30)
    ]
    scored_rows = score_quality(
        create_documents_df(spark, clean_rows + foreign_rows + corrupted_rows)
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if row.kept) == list(range(230))
    assert all(BAD in row.votes for row in scored_rows if row.doc_id >= 200)


def test_filter_leaves_clean_corpus_unchanged(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_prose(n, 50 + 7 * n)) for n in range(100)], clashing=True
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 100
    assert_extra_columns_preserved(filtered_df)


def test_empty_input(spark):
    assert score_quality(create_documents_df(spark, [])).collect() == []


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    signals_df = spark.range(3).select(compute_text_signals(col("id").cast("string")))
    assert not re.search("Python|Arrow|Exchange", get_final_plan(signals_df))


def test_verdicts_match_held_out_labels(spark, sample_data):
    labels_df = spark.read.parquet(get_table_path(sample_data, "labels"))
    verdicts_df = (
        quality_verdicts(spark, sample_data).where("NOT base_failed").drop("quality")
    )
    labelled_df = verdicts_df.join(labels_df, "doc_id")
    keep_rates_df = labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")))
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
