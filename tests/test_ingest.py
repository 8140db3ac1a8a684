"""Tests that CSV parsing matches Python's csv module and that each file is loaded exactly once.

All files used here, including the corrupted ones, are synthetic.
"""

import csv
import io
import os
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, second

from tests import awkward
from tests.support import (
    get_final_plan,
    create_df,
    in_order,
    collect_sorted_rows,
    settings,
    read_table_rows,
)
from tillbook.errors import ReconciliationError
from tillbook.functions.csv_text import split_fields, cast_field
from tillbook.jobs import ingest, run_log
from tillbook.plans import deliveries
from tillbook.queries.ingest import infer_csv_schema
from tillbook.schemas import INT, MONEY, SALES_RAW, TEXT, schema_of
from tillbook.sources.landing import WHOLE_FILE_BYTES, LandingFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Draft

PRICE_SCHEMA = schema_of(item_name=TEXT, price=MONEY)


def parse_csv(text):
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff")))
        if record
    ]


def create_landing_folder(spark, landing_dir, texts_by_file_id, **options):
    """Create a landing folder with the given text for each file ID."""
    archive_rows = [
        (file_id, "export.csv", None, text)
        for file_id, text in texts_by_file_id.items()
    ]
    landing = LandingFolder(spark, str(landing_dir), **options)
    return landing.restore(create_df(spark, archive_rows, "landing_files"))


def collect_record_fields(landing):
    records_df = landing.records(landing.with_file_status(landing.manifest()))
    return collect_sorted_rows(
        records_df.select("file_id", "record_no", split_fields(col("record")))
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 97], ids=["whole", "in blocks"]
)
def test_parsing_random_files_matches_csv_module(spark, tmp_path, whole_file_bytes):
    rng = random.Random(4)
    tokens = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\\", "\U0001f600"]

    def generate_record():
        return [
            "".join(rng.choices(tokens, k=rng.randrange(7)))
            for _ in range(rng.randint(1, 4))
        ]

    texts = [
        awkward.csv_text(rng, [generate_record() for _ in range(count)])
        for count in (1, 3, 60, 90)
    ]
    # Synthetic edge cases: quotes inside unquoted fields, and a field that spans several blocks.
    texts.append('a,b\n12" ruler,1\n"' + "line\n" * 150 + '",2\n9" x 3",3\n')
    landing = create_landing_folder(
        spark, tmp_path, dict(enumerate(texts)), whole_file_bytes=whole_file_bytes
    )

    assert collect_record_fields(landing) == [
        (file_id, record_no, fields)
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(parse_csv(text))
    ]


def test_long_fields_and_records_are_not_truncated(spark, tmp_path):
    fields = ['"x,\n' * 100_000, *["y"] * 50_000]
    text = '"' + fields[0].replace('"', '""') + '",' + ",".join(fields[1:])
    assert collect_record_fields(create_landing_folder(spark, tmp_path, {1: text})) == [
        (1, 0, fields)
    ]


def test_whole_file_and_block_reads_match_on_malformed_quotes(spark, tmp_path):
    rng = random.Random(11)
    tokens = ["a", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r", "\ufeff"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(400)]
    texts[0] = 'h\n"open,1\n' + 'line,""\n' * 100
    create_landing_folder(spark, tmp_path, dict(enumerate(texts)))

    def read_records(block_bytes):
        landing = LandingFolder(spark, str(tmp_path), block_bytes)
        return collect_sorted_rows(
            landing.records(landing.with_file_status(landing.manifest()))
        )

    whole_file_records = read_records(WHOLE_FILE_BYTES)
    assert whole_file_records[1:3] == [(0, 1, '"open,1', 102), (0, 2, 'line,""', 102)]
    assert read_records(3) == read_records(17) == whole_file_records


def test_record_is_read_intact_or_fails_with_file_name(spark, tmp_path, monkeypatch):
    landing = create_landing_folder(
        spark, tmp_path, {7: 'a,b\n"x\nghost,5\ny",1\n'}, whole_file_bytes=4
    )
    assert collect_record_fields(landing) == [
        (7, 0, ["a", "b"]),
        (7, 1, ["x\nghost,5\ny", "1"]),
    ]
    monkeypatch.setattr("tillbook.sources.csv_files.MAX_RECORD_BYTES", 12)
    with pytest.raises(PythonException, match="000000000007.csv has a record"):
        collect_record_fields(landing)


def test_file_validation_reads_only_leading_lines(spark, tmp_path, monkeypatch):
    header = "item_name,price\n"
    blank_lines = "\r\n" * 700
    body = "a,1\n" * 2000
    cases = [
        (header + body, "valid"),
        ("item_name;price\n" + body, "bad_header"),
        (header + '"' + body + '",1', "valid"),
        ('"' + header + body + '"', "bad_header"),
        (blank_lines + header + blank_lines + "a,1", "valid"),
        (header + blank_lines, "no_records"),
        (blank_lines, "bad_header"),
        (header, "no_records"),
        ("", "empty"),
        (None, "missing"),
    ]
    texts, statuses = zip(*cases)
    landing = create_landing_folder(spark, tmp_path, dict(enumerate(texts)))
    inspected_df = ingest.inspect_files(landing, PRICE_SCHEMA.names)
    assert collect_sorted_rows(inspected_df.select("file_id", "status")) == list(
        enumerate(statuses)
    )
    # Lower the record size limit so that reading a long file body would fail the job.
    monkeypatch.setattr("tillbook.sources.csv_files.MAX_RECORD_BYTES", 4000)
    checked_df = ingest.check_files(landing, PRICE_SCHEMA.names)
    assert collect_sorted_rows(checked_df.select("file_id", "status")) == list(
        enumerate(statuses)
    )


def test_cast_field_accepts_only_plain_numbers_in_range(spark):
    invalid_values = [
        *awkward.INVALID_NUMBERS,
        "",
        "\u0665",
        "99999999.995",
        "2147483648",
    ]
    expected = {
        **dict.fromkeys(invalid_values, (None, None)),
        "0.005": (Decimal("0.01"), None),
        "-0.005": (Decimal("-0.01"), None),
        "0.004" + "9" * 60: (Decimal("0.00"), None),
        "99999999.994": (Decimal("99999999.99"), None),
        "0" * 60 + "7": (Decimal(7), 7),
        "-2147483648": (None, -(2**31)),
    }
    text_df = create_df(spark, [(text,) for text in expected], "text string")
    typed_df = text_df.select(
        "text", cast_field(col("text"), MONEY), cast_field(col("text"), INT)
    )
    assert {
        text: (amount, count) for text, amount, count in typed_df.collect()
    } == expected


def test_import_quarantines_bad_records_and_appends_late_arriving_file(
    spark, tmp_path, store
):
    texts = {
        1: 'Item Name,PRICE\n"a,b",1.005\n"",\nshort\nc,N/A\n',
        2: None,
        3: "price,item_name\n",
    }
    landing = create_landing_folder(spark, tmp_path / "in", texts)
    first_version = ingest.import_files(landing, store, PRICE_SCHEMA)
    staged_rows = collect_sorted_rows(first_version.read(ingest.STAGING))
    assert staged_rows == [(1, 1, "a,b", Decimal("1.01")), (1, 2, None, None)]
    assert collect_sorted_rows(ingest.get_rejections(first_version)) == [
        (1, 3, "wrong_width", "short"),
        (1, 4, "bad_number", "c,N/A"),
        (2, None, "missing", None),
        (3, None, "bad_header", None),
    ]
    assert (
        ingest.import_files(landing, store, PRICE_SCHEMA).number == first_version.number
    )

    late_file = tmp_path / "in" / "000000000002.csv"
    late_file.write_text("item-name,price\nlate,2")
    os.utime(late_file, (1e9, 1e9))
    second_version = ingest.import_files(landing, store, PRICE_SCHEMA)
    assert collect_sorted_rows(
        second_version.added_since(ingest.STAGING, first_version)
    ) == [(2, 1, "late", 2)]
    file_log_df = second_version.read(ingest.FILE_LOG).select(
        "file_id", "status", "rows_read", "rows_written"
    )
    assert collect_sorted_rows(file_log_df) == [
        (1, "valid", 4, 2),
        (2, "valid", 1, 1),
        (3, "bad_header", 0, 0),
    ]
    with pytest.raises(ValueError, match="another kind of load"):
        ingest.copy_files(landing, store, PRICE_SCHEMA.names)


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 5], ids=["whole", "in blocks"]
)
def test_corrected_file_with_same_size_loads_once(
    spark, tmp_path, store, whole_file_bytes
):
    text = "\n" * 9 + "item_name;price\nLamp;2\n"
    landing = create_landing_folder(
        spark, tmp_path / "in", {1: text}, whole_file_bytes=whole_file_bytes
    )
    first_version = ingest.import_files(landing, store, PRICE_SCHEMA)
    assert collect_sorted_rows(ingest.get_rejections(first_version)) == [
        (1, None, "bad_header", None)
    ]

    (tmp_path / "in" / "000000000001.csv").write_text(text.replace(";", ","))
    for _ in range(2):
        version = ingest.import_files(landing, store, PRICE_SCHEMA)
    assert collect_sorted_rows(version.read(ingest.STAGING)) == [(1, 1, "Lamp", 2)]
    assert collect_sorted_rows(ingest.get_rejections(version)) == []


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 2], ids=["whole", "in blocks"]
)
def test_reads_only_requested_files_without_shuffling_text(
    spark, tmp_path, whole_file_bytes
):
    texts = dict.fromkeys(range(5), "a\nb\n")
    landing = create_landing_folder(
        spark, tmp_path, texts, whole_file_bytes=whole_file_bytes
    )
    file_status_df = materialize(landing.with_file_status(landing.manifest()))
    for file_id in (0, 2, 4):
        (tmp_path / f"{file_id:012d}.csv").unlink()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        headers_df = landing.headers(file_status_df.where("file_id IN (1, 3)"))
        downstream_plan, _, upstream_plan = get_final_plan(headers_df).partition(
            "MapInArrow"
        )
    assert collect_sorted_rows(headers_df) == [(1, 0, "a", 2), (3, 0, "a", 2)]
    assert "Exchange" not in downstream_plan and landing.location not in upstream_plan
    assert downstream_plan.count("regexp_extract_all") == 1


def test_large_file_is_read_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.sources.csv_files.MAX_RECORD_BYTES", 10)
    landing = create_landing_folder(
        spark, tmp_path, {1: "a\n", 2: "b\n" * 20}, whole_file_bytes=10
    )
    assert len(collect_record_fields(landing)) == 21


def test_import_maps_custom_headers_to_columns(spark, tmp_path, store):
    landing = create_landing_folder(
        spark, tmp_path / "in", {1: "Item Name,Net (USD)\nLamp,2"}
    )
    version = ingest.import_files(
        landing, store, PRICE_SCHEMA, headings={"price": "Net (USD)"}
    )
    assert collect_sorted_rows(
        version.read(ingest.STAGING).select(PRICE_SCHEMA.names)
    ) == [("Lamp", 2)]


def test_interrupted_copy_resumes_without_duplicates(
    spark, tmp_path, store, monkeypatch
):
    landing = create_landing_folder(
        spark, tmp_path / "in", {n: f"item_name,price\n{n},,extra" for n in range(3)}
    )
    original_publish = Draft.publish

    def fail_after_first_publish(draft):
        if draft.number > 1:
            raise ConnectionError("stopped for the test")
        return original_publish(draft)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Draft, "publish", fail_after_first_publish)
        ingest.copy_files(landing, store, PRICE_SCHEMA.names, files_per_commit=2)
    assert store.latest().read(ingest.COPIES).count() == 2

    version = ingest.copy_files(landing, store, PRICE_SCHEMA.names)
    assert collect_sorted_rows(version.read(ingest.COPIES)) == [
        (n, 1, str(n), "", '["extra"]') for n in range(3)
    ]
    runs = (
        run_log.read_runs(store)
        .select("outcome", "figures.rows_written", "error")
        .collect()
    )
    assert runs == [
        ("succeeded", 1, None),
        ("failed", 2, "ConnectionError: stopped for the test"),
    ]


def test_dropped_record_fails_reconciliation_and_publishes_nothing(
    spark, tmp_path, store, monkeypatch
):
    original_typed_records = deliveries.typed_records
    monkeypatch.setattr(
        deliveries,
        "typed_records",
        lambda *args: original_typed_records(*args).where("record_no != 1"),
    )
    landing = create_landing_folder(
        spark, tmp_path / "in", {1: "item_name,price\na,1\nb,2"}
    )
    with pytest.raises(ReconciliationError):
        ingest.import_files(landing, store, PRICE_SCHEMA)
    assert store.latest().number == 0


def test_new_files_are_registered_in_modification_time_order(spark, tmp_path):
    landing_dir = tmp_path / "drop box"
    landing_dir.mkdir()
    texts = {
        "z é.csv": "item_name,price\na,1",
        "a+b%20.csv": "item_name,price",
        "[0].csv": "",
    }
    for mtime, (file_name, text) in enumerate(texts.items()):
        (landing_dir / file_name).write_text(text)
        os.utime(landing_dir / file_name, (mtime, mtime))

    landing = (
        LandingFolder(spark, str(landing_dir)).announce_new_files().announce_new_files()
    )
    inspected_df = ingest.inspect_files(landing, PRICE_SCHEMA.names)
    assert collect_sorted_rows(
        inspected_df.select("file_id", "file_name", second("modified_at"), "status")
    ) == [
        (1, "z é.csv", 0, "valid"),
        (2, "a+b%20.csv", 1, "no_records"),
        (3, "[0].csv", 2, "empty"),
    ]


def test_schema_inference_counts_every_field(spark, data_dir):
    records = []
    for file in read_table_rows(data_dir, "landing_files"):
        header, *body = parse_csv(file["csv_text"] or "") or [[]]
        if [re.sub("[ -]", "_", name.lower()) for name in header] == SALES_RAW.names:
            records += [record for record in body if len(record) == len(header)]

    patterns = ["", "-?[0-9]+", r"-?[0-9]+\.[0-9]+", "(?s).*"]
    expected = []
    for position, name in enumerate(SALES_RAW.names):
        values = [record[position] for record in records]
        pattern_counts = Counter(
            next(p for p in patterns if re.fullmatch(p, value)) for value in values
        )
        expected.append(
            (
                name,
                *(pattern_counts[p] for p in patterns),
                max(map(len, values), default=0),
            )
        )
    assert [row[:-1] for row in infer_csv_schema(spark, data_dir).collect()] == expected


def test_inferred_types_fit_column_values(spark):
    columns = {
        "int": ["1", "-999999999", "N/A"],
        "bigint": ["5000000001", "", "2"],
        "decimal(7,4)": ["-123", "0.1234", ""],
        "decimal(20,0)": ["9" * 20, "", ""],
        "string with leading zeros": ["01040", "2", "3"],
        "string with words": ["a", "b", "3"],
        "string without values": ["", "", ""],
    }
    records_df = create_df(
        spark, [(list(row),) for row in zip(*columns.values())], "fields array<string>"
    )
    proposals_df = deliveries.propose_types(records_df, list(columns))
    types_df = proposals_df.select("column_name", "proposed_type")
    assert collect_sorted_rows(types_df) == in_order(
        (name, name.split()[0]) for name in columns
    )
