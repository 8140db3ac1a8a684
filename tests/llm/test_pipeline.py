"""Tests for the output of each pipeline stage and for resuming from checkpoints."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillbook.sources.tables import get_table_path

# The credential and low-quality text are synthetic test data.
SECRET = "9f86d081884c7d659a2feaa0c55ad015"
INJECTED_ROWS = [
    (100, generate_prose(0)),
    (101, generate_prose(1) + " more"),
    (102, f'{generate_prose("leak")} api_key = "{SECRET}"'),
    (103, " ".join(f"{word.upper()}!!" for word in generate_prose("junk").split())),
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the full pipeline and return its input and output directories."""
    data_dir, target = (
        str(tmp_path_factory.mktemp(name)) for name in ("corpus", "stages")
    )
    rows = (
        [(doc_id, generate_prose(doc_id)) for doc_id in range(100)]
        + INJECTED_ROWS
        + make_edge_case_rows()
    )
    create_documents_df(spark, rows, clashing=True).write.parquet(
        get_table_path(data_dir, "documents")
    )
    corpus_pipeline.run(spark, data_dir, target)
    return data_dir, target


def read_stage_output(spark, target, stage):
    return spark.read.parquet(f"{target}/{Path(target, f'{stage}.done').read_text()}")


def ids(docs):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]


def test_each_stage_processes_previous_stage_output(spark, finished):
    data_dir, target = finished
    stage_outputs = [
        read_stage_output(spark, target, name) for name, _ in corpus_pipeline.STAGES
    ]
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = stage_outputs

    assert ids(filtered_df) == [-5, *range(103), 9007, 9008, 9008, 9009, 9009, None]
    assert (
        ids(deduped_df)
        == ids(redacted_df)
        == [-5, *range(100), 102, 9007, 9008, 9009, 9009, None]
    )
    changed_df = redacted_df.select("doc_id", "text").subtract(
        deduped_df.select("doc_id", "text")
    )
    assert collect_sorted_rows(changed_df) == [
        (102, INJECTED_ROWS[2][1].replace(SECRET, "[SECRET]"))
    ]
    assert redacted_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert set() < set(ids(mixed_df)) < set(ids(redacted_df))
    assert ids(packed_df.where("piece = 0")) == ids(mixed_df)

    input_df = spark.read.parquet(get_table_path(data_dir, "documents"))
    for docs in stage_outputs[:-1]:
        assert docs.dtypes == input_df.dtypes
        assert_extra_columns_preserved(docs)


def run_stage_on_edge_cases(spark, stage):
    """Run a stage on unfiltered edge-case rows and count each output ``(doc_id, text)`` pair."""
    docs = create_documents_df(spark, make_edge_case_rows(), clashing=True)
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    return Counter(collect_sorted_rows(result_df.select("doc_id", "text")))


def test_dedup_drops_only_duplicate_and_case_variant_from_edge_cases(spark):
    row_counts = run_stage_on_edge_cases(spark, corpus_pipeline.keep_one_of_each_group)
    assert row_counts == Counter(set(make_edge_case_rows()) - {(9005, "ONE ")})


def test_redaction_leaves_edge_case_rows_unchanged(spark):
    assert run_stage_on_edge_cases(spark, corpus_pipeline.blank_out_secrets) == Counter(
        make_edge_case_rows()
    )


def test_mixing_samples_duplicate_edge_case_rows_together(spark):
    row_counts = run_stage_on_edge_cases(spark, corpus_pipeline.mix_to_targets)
    assert row_counts and row_counts.items() <= Counter(make_edge_case_rows()).items()


def test_packing_includes_all_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows(), clashing=True)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert ids(packed_df.where("piece = 0")) == ids(docs)


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    packed_df = corpus_pipeline.run(spark, *finished)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        read_stage_output(spark, finished[1], "packing")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(get_table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
