"""End-to-end tests for the CLI commands."""

import pytest

from tests.support import collect_sorted_rows, read_table_rows
from tillbook import Store
from tillbook.cli import main
from tillbook.queries import all_queries
from tillbook.schemas import SALES_RAW
from tillbook.sources.exports import ExportDestination
from tillbook.sources.tables import read_table


@pytest.fixture
def tillbook(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_csv_export_import_round_trip(spark, tillbook, awkward_data, tmp_path, store):
    export_dir = tmp_path / "exported"
    options = ["--set", "table=sales_raw", "--output", export_dir, "--format", "csv"]
    assert tillbook("query", "scan_table", awkward_data, *options) == 0
    assert tillbook("import", export_dir, store.root, "--announce") == 0
    assert tillbook("compact", store.root, "staging") == 0
    assert tillbook("show", store.root, "staging", "--output", tmp_path / "staged") == 0

    original_df = read_table(spark, awkward_data, "sales_raw").replace("", None)
    staged_df = spark.read.parquet(str(tmp_path / "staged")).select(SALES_RAW.names)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(original_df)


def test_pipeline_from_landing_files_to_ranking(tillbook, tmp_path, store, capsys):
    def run_and_capture(*args):
        assert tillbook(*args) == 0
        return capsys.readouterr().out.replace(" ", "")

    def make_record(row_id, order_id, customer_name, sales):
        values = {
            "row_id": row_id,
            "order_id": order_id,
            "customer_name": customer_name,
            "sales": sales,
        }
        return ",".join(str(values.get(column, "")) for column in SALES_RAW.names)

    landing_dir = tmp_path / "exports"
    landing_dir.mkdir()
    records = [
        make_record(1, "A", "Ana", 5),
        make_record(2, "A", "Ana", 70),
        make_record(3, "B", "Bo", 9),
    ]
    (landing_dir / "monday.csv").write_text(
        "\n".join([",".join(SALES_RAW.names), *records])
    )

    assert "|3|true|18|valid|" in run_and_capture("inspect", landing_dir, "--announce")
    assert "|valid|3|0|0|3|" in run_and_capture("copy", landing_dir, tmp_path / "copy")
    assert "|Bo|9.00|1|\n|Ana|5.00|2|" in run_and_capture(
        "rank", landing_dir, store.root
    )
    assert "|orders|3|2|0|14.00|" in run_and_capture(
        "normalize", store.root, "from_files"
    )
    assert "|succeeded|" in run_and_capture("runs", store.root)


def test_import_with_custom_and_inferred_schemas(
    spark, tillbook, tmp_path, store, capsys
):
    landing_dir = tmp_path / "exports"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("Reason,Net Price\nlamp,2.5\ndesk,N/A\npen,1\n")
    schema_options = ["--schema", "item string, price decimal(4,1)"]
    schema_options += ["--heading", "item=Reason", "--heading", "price=Net Price"]
    assert (
        tillbook("import", landing_dir, store.root, "--announce", *schema_options) == 0
    )
    assert collect_sorted_rows(store.latest().read("staging")) == [
        (1, 1, "lamp", 2.5),
        (1, 3, "pen", 1),
    ]

    inferred_store = Store(spark, str(tmp_path / "inferred"))
    assert tillbook("import-new", landing_dir, inferred_store.root) == 0
    (landing_dir / "b.csv").write_text("REASON,net-price\n,07\n")
    assert tillbook("import-new", landing_dir, inferred_store.root, "--announce") == 0
    inferred_df = inferred_store.latest().read("table_1")
    assert inferred_df.dtypes == [("reason", "string"), ("net_price", "decimal(36,18)")]
    assert collect_sorted_rows(inferred_df) == [("lamp", 2.5), ("pen", 1), (None, 7)]
    assert tillbook("refused", inferred_store.root) == 0
    assert "|1|2|bad_number|desk,N/A|" in capsys.readouterr().out.replace(" ", "")


def test_copy_respects_write_mode(spark, tillbook, tmp_path):
    landing_dir = tmp_path / "exports"
    output_dir = tmp_path / "copies"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        ",".join(SALES_RAW.names).encode() + b'\n1," a\r\n""b"\n'
    )
    command = ["copy-to", landing_dir, output_dir, "--format", "csv"]
    assert tillbook(*command, "--announce") == 0
    assert tillbook(*command) == 1
    assert tillbook(*command, "--mode", "append") == 0
    copied_df = (
        ExportDestination(spark, str(output_dir))
        .read()
        .select("row_id", "order_id", "order_date")
    )
    assert collect_sorted_rows(copied_df) == [("1", ' a\r\n"b', None)] * 2


def test_copy_to_sink_is_idempotent(spark, awkward_data, tmp_path, store):
    sink_path = str(tmp_path / "sink")
    for _ in range(2):
        copied_df = all_queries()["copy_dataset"](
            spark, awkward_data, store.root, sink_path, "json"
        )
    assert collect_sorted_rows(
        ExportDestination(spark, sink_path).read()
    ) == collect_sorted_rows(copied_df)


def test_parameters_are_cast_to_type_of_default(
    tillbook, awkward_data, tmp_path, capsys
):
    date_options = ["--set", "first=2023-12-31", "--set", "last=2023-12-31"]
    tillbook(
        "query",
        "filter_date_between",
        awkward_data,
        *date_options,
        "--output",
        tmp_path / "out",
    )
    orders = read_table_rows(awkward_data, "shop_orders")
    expected = sum(str(order["order_date"]) == "2023-12-31" for order in orders)
    assert f"wrote {expected} rows" in capsys.readouterr().out


def test_amount_parameter_accepts_decimals(tillbook, awkward_data, tmp_path, capsys):
    command = [
        "query",
        "filter_greater_than",
        awkward_data,
        "--output",
        tmp_path / "out",
        "--set",
    ]
    with pytest.raises(SystemExit, match="a value like 1000"):
        tillbook(*command, "bound=much")
    tillbook(*command, "bound=9.98")
    expected = sum(
        (line["sales"] or 0) > 9.98
        for line in read_table_rows(awkward_data, "sales_raw")
    )
    assert f"wrote {expected} rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["no_such_query", "."], ["scan_table", ".", "--set", "x=1"]]
)
def test_unknown_query_or_parameter_reports_error(tillbook, arguments):
    with pytest.raises(SystemExit, match="no (query|parameter)"):
        tillbook("query", *arguments)


def test_missing_manifest_reports_error(tillbook, tmp_path, store):
    (tmp_path / "export.csv").write_text("row_id")
    with pytest.raises(SystemExit, match="--announce"):
        tillbook("import", tmp_path, store.root)


def test_empty_store_reports_error(tillbook, store):
    with pytest.raises(SystemExit, match="no staging"):
        tillbook("normalize", store.root, "sales")
    with pytest.raises(SystemExit, match="nothing was ever loaded"):
        tillbook("runs", store.root)


def test_exit_code_reflects_audit_result(tillbook, awkward_data, empty_data, store):
    assert tillbook("audit", awkward_data, store.root) == 1
    assert tillbook("audit", empty_data, store.root) == 0
