"""Tests that calibrated probabilities and the resulting sample meet all marginal targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    settings,
)
from tillbook.llm.mixing import MixtureSpec, calibrate, draw_mixture, sample_mixture
from tillbook.llm.raking import attainable_totals, rake, with_attainable_totals
from tillbook.llm.topics import with_topics

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.55, "de": 0.45},
    "topic": {0: 0.5, 1: 0.3, 2: 0.2},
}


@pytest.fixture(scope="module")
def described(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(20_000):
        [source] = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 + (lang == "de")),
                rng.randint(1, 400),
            )
        )
    return create_df(
        spark, rows, "doc_id long, source string, lang string, topic int, n_tokens long"
    )


def sum_by_dimension(rows, dimension, weight_fn):
    sums = Counter()
    for row in rows:
        sums[row[dimension]] += row.n_tokens * weight_fn(row)
    return +sums


def test_meets_all_marginal_targets(described):
    mixture = MixtureSpec(0.25, targets=TARGETS)
    rows = draw_mixture(described, mixture).collect()
    budget = 0.25 * sum(row.n_tokens for row in rows)
    for dimension, shares in TARGETS.items():
        expected = {level: share * budget for level, share in shares.items()}
        assert sum_by_dimension(
            rows, dimension, lambda row: row.probability
        ) == pytest.approx(expected)
        assert sum_by_dimension(
            rows, dimension, lambda row: row.selected
        ) == pytest.approx(expected, rel=0.1)

    resampled_df = sample_mixture(described.repartition(5), mixture)
    assert collect_sorted_rows(resampled_df) == in_order(
        row[:5] for row in rows if row.selected
    )
    assert collect_sorted_rows(
        sample_mixture(described, mixture, seed=1)
    ) != collect_sorted_rows(resampled_df)


def test_dimensions_without_targets_use_temperature_sampling(described):
    rows = draw_mixture(described, MixtureSpec(0.3, exponent=0.5)).collect()
    available = sum_by_dimension(rows, "source", lambda row: 1)
    allocated = sum_by_dimension(rows, "source", lambda row: row.probability)
    assert allocated["web"] / allocated[None] == pytest.approx(
        (available["web"] / available[None]) ** 0.5
    )


def test_raking_preserves_odds_ratio_and_caps_rates_at_one():
    tokens = np.array([80.0, 20, 30, 70])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates, residual = rake(tokens, levels, [np.array([30.0, 10]), np.array([20.0, 20])])
    assert residual < 1e-8 and rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])
    rates, residual = rake(tokens, levels, [np.array([60.0, 40]), np.array([42.0, 58])])
    assert residual < 1e-8 and rates * tokens == pytest.approx([40, 20, 2, 38])


@pytest.mark.parametrize(
    "budget, wanted", [(100, [10, 30, 60, 0]), (900, [10, 30, 500, 0])]
)
def test_shortfall_is_redistributed_to_other_levels(spark, budget, wanted):
    shares = [2.0, 1, 1, 0]
    available = [10.0, 30, 500, 500]
    assert (
        list(attainable_totals(np.array(shares), np.array(available), budget)) == wanted
    )
    rows = zip(range(4), shares, available)
    levels_df = create_df(spark, rows, "level int, share double, available double")
    assert [
        row[-1]
        for row in collect_sorted_rows(with_attainable_totals(levels_df, budget))
    ] == wanted


def test_conflicting_targets_are_logged(described, caplog):
    # Topic 2 only occurs in German documents.
    mixture = MixtureSpec(
        0.1, targets={"topic": {0: 0.1, 2: 0.9}, "lang": {"en": 0.9, "de": 0.1}}
    )
    assert all(
        0 <= cell.probability <= 1 for cell in calibrate(described, mixture).collect()
    )
    assert "targets conflict" in caplog.text


def test_distributed_raking_matches_in_memory_sample(spark, described, monkeypatch):
    mixture = MixtureSpec(0.25, ["lang", "source"], {"source": TARGETS["source"]})
    in_memory_rows = collect_sorted_rows(draw_mixture(described, mixture))
    monkeypatch.setattr("tillbook.llm.mixing.CELLS_IN_MEMORY", 3)
    distributed_df = draw_mixture(described, mixture)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_final_plan(distributed_df)
    assert_rows_equal(collect_sorted_rows(distributed_df), in_memory_rows)


def test_distributed_raking_terminates_on_conflicting_targets(
    spark, monkeypatch, caplog
):
    # Sources map one-to-one to languages, so source and language shares must be equal.
    rows = [("en", "web", 100), ("de", "books", 100)]
    docs = create_df(spark, rows, "lang string, source string, n_tokens long")
    targets = {"lang": {"en": 1, "de": 1}, "source": {"web": 3, "books": 1}}
    monkeypatch.setattr("tillbook.llm.mixing.CELLS_IN_MEMORY", 1)
    cells = calibrate(docs, MixtureSpec(0.2, ["lang", "source"], targets)).collect()
    rates = {row.cell.source: row.probability for row in cells}
    assert (
        rates == pytest.approx({"web": 0.3, "books": 0.1})
        and "targets conflict" in caplog.text
    )


def test_topics_cluster_by_subject_not_language(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(400):
        lang, subject = ("en", "de")[doc_id % 2], doc_id // 200
        tokens = [f"{lang}{rng.randrange(40)}" for _ in range(60)]
        tokens += [f"subject{subject}-{rng.randrange(25)}" for _ in range(30)]
        rows.append((doc_id, " ".join(tokens), lang))
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    topics = collect_sorted_rows(with_topics(docs, topics=2, columns=["doc_id"]))
    assert len({(doc_id // 200, topic) for doc_id, topic, _ in topics}) == 2
    assert {row[1:] for row in topics} == {(0, 90), (1, 90)}
    assert (
        collect_sorted_rows(
            with_topics(docs.repartition(3), topics=2, columns=["doc_id"])
        )
        == topics
    )


def test_assigns_probability_to_every_edge_case_row(spark):
    docs = with_topics(create_documents_df(spark, make_edge_case_rows(), clashing=True))
    docs = docs.withColumn("n_tokens", when(col("doc_id") != 9004, col("n_tokens")))
    result_df = draw_mixture(docs)
    rows = result_df.collect()
    assert in_order(row[:2] for row in rows) == in_order(make_edge_case_rows())
    assert all(0 <= row.probability <= 1 and row.selected is not None for row in rows)
    assert_extra_columns_preserved(
        result_df, replaced=["topic", "n_tokens", "probability", "selected"]
    )


def test_empty_input_returns_no_rows(spark):
    assert draw_mixture(with_topics(create_documents_df(spark, []))).collect() == []
