"""Store versions are published atomically, stay readable, and never lose or duplicate rows."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import get_store_path, create_df, collect_sorted_rows
from tillbook import Store
from tillbook.errors import ConcurrentWriteError, TillbookError
from tillbook.sources import files, scratch
from tillbook.sources import store as store_module


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key string, value int")


def test_draft_is_invisible_to_readers_until_published(store, pairs):
    first = store.draft()
    first.append("a", pairs(("x", 1)))
    first.publish()

    second = store.draft()
    assert second.append("a", pairs(("y", 2))) == 1
    second.replace("b", pairs(("z", 3)))
    assert list(store.latest().tables) == ["a"]
    assert collect_sorted_rows(store.latest().read("a")) == [("x", 1)]

    second.publish()
    assert collect_sorted_rows(store.latest().read("a")) == [("x", 1), ("y", 2)]
    assert collect_sorted_rows(second.added("a")) == [("y", 2)]
    assert collect_sorted_rows(store.version(1).read("a")) == [("x", 1)]


def test_publishing_stale_draft_raises_concurrent_write_error(store):
    slow_writer = store.draft()
    fast_writer = store.draft()
    fast_writer.progress["writer"] = "faster"
    fast_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        slow_writer.publish()
    assert store.latest().progress == {"writer": "faster"}


def test_latest_returns_new_version_after_each_publish(store):
    for version_number in range(1, 20):
        store.draft().publish()
        assert store.latest().number == version_number


def test_upserts_replace_rows_by_key_across_merges_and_compaction(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 3)
    draft = store.draft()
    draft.append("t", pairs(("kept", 0), ("x", 0), (None, 0)))
    for value in range(1, 5):
        draft.upsert(
            "t", pairs(("x", value), (None, -value), (f"new{value}", None)), ["key"]
        )
    version = draft.publish()

    expected = [
        ("kept", 0),
        *((f"new{n}", None) for n in range(1, 5)),
        ("x", 4),
        (None, -4),
    ]
    assert len(version.tables["t"].changes) == 2
    assert collect_sorted_rows(version.read("t")) == expected
    assert collect_sorted_rows(store.compact("t").read("t")) == expected


def test_small_upserts_do_not_rewrite_large_change_set(store, pairs):
    draft = store.draft()
    draft.upsert("t", pairs(*((f"old{n}", n) for n in range(2000))), ["key"])
    [large_change_set] = draft.tables["t"].changes
    for value in range(20):
        draft.upsert(
            "t", pairs((f"new{value}", value), ("old0", value)).coalesce(1), ["key"]
        )

    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in get_store_path(store).rglob("*.parquet")
    )
    assert rows_written <= 2000 + 3 * 40
    assert (
        draft.tables["t"].changes[0] == large_change_set
        and len(draft.tables["t"].changes) <= 6
    )
    assert draft.read("t").count() == 2020
    assert collect_sorted_rows(draft.read("t").where("key = 'old0'")) == [("old0", 19)]


def test_append_split_routes_rows_with_null_condition_to_second_table(store, pairs):
    draft = store.draft()
    df = pairs(("a", 1), ("b", -1), ("c", None))
    draft.append_split(df, col("value") > 0, ("good", ["value"]), ("bad", ["key"]))
    assert collect_sorted_rows(draft.read("good")) == [(1,)]
    assert collect_sorted_rows(draft.read("bad")) == [("b",), ("c",)]

    wrong_type_df = df.withColumn("value", col("key"))
    with pytest.raises(ValueError, match="types of good"):
        draft.append_split(
            wrong_type_df, lit(True), ("good", ["value"]), ("bad", ["key"])
        )


def test_start_from_missing_table_raises(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.start_from(str(tmp_path), "shop_orders")


def test_start_from_is_idempotent(store, empty_data):
    assert [store.start_from(empty_data, "shop_orders").number for _ in range(2)] == [
        1,
        1,
    ]


def test_store_path_can_contain_spaces(spark, tmp_path, pairs):
    draft = Store(spark, str(tmp_path / "my 100% store")).draft()
    draft.append("t", pairs(("x", 1)))
    assert collect_sorted_rows(draft.publish().read("t")) == [("x", 1)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, pairs):
    materialized, count = scratch.materialize_counted(pairs(("x", 1), ("y", 2)))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert count == 2
    assert all(path.startswith(checkpoint_uri) for path in materialized.inputFiles())


def test_scratch_context_cleans_up_only_its_own_files(spark, pairs):
    outer = scratch.materialize(pairs(("x", 1)))
    with scratch.own_scratch(spark):
        [inner_file] = scratch.materialize(outer.coalesce(1)).inputFiles()
        assert files.exists(spark, inner_file)
    assert not files.exists(spark, inner_file)
    assert (
        collect_sorted_rows(outer)
        == collect_sorted_rows(scratch.materialize(outer))
        == [("x", 1)]
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
