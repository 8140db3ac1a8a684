"""Command-line interface for running jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import TillbookError
from tillbook.jobs import (
    analysis_tables,
    copy_runs,
    declared,
    ingest,
    ledger,
    new_tables,
    run_log,
    shop_load,
)
from tillbook.jobs.audit import run_audit, with_pending_rows
from tillbook.jobs.order_batches import BATCH_LOG, apply_order_batches
from tillbook.queries import all_queries
from tillbook.schemas import SALES_RAW, SHOP_TABLES, INCOMING_TABLE_BY_TARGET
from tillbook.session import build_session
from tillbook.sources.exports import FORMATS, WRITE_MODES, ExportDestination, export
from tillbook.sources.landing import LandingFolder
from tillbook.sources.store import Store
from tillbook.sources.tables import read_table, read_tables
from tillbook.streaming import sales as streams

_ARGUMENT_HELP = {
    "landing": "folder of delivered CSV files",
    "store": "folder of the versioned tables",
    "data": "folder with one <table>.parquet per table",
    "batches": "data folder with incoming_orders and incoming_order_items",
    "waiting": "data folder with the four incoming_ tables",
    "destination": "folder of the exported dataset",
    "database": "catalog database to show the tables in",
    "table": "name of a table in the store",
    "name": "name of a query; see the list command",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an audit finds violations or a copy fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except TillbookError as error:
        raise SystemExit(str(error)) from error


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}; see 'tillbook list'")
    parameters = list(inspect.signature(query).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has no parameter {name}; it has {list(defaults)}"
            )
        try:
            options[name] = _cast_to_default_type(defaults[name], raw_value)
        except (ValueError, ArithmeticError) as error:
            raise SystemExit(
                f"{name} takes a value like {defaults[name]}, not {raw_value}"
            ) from error
    _show_or_export(query(spark, args.data, **options), args)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inspect the landing files without loading them."""
    _show_or_export(
        ingest.inspect_files(_open_landing_folder(spark, args)).drop(
            "header", "stored_millis"
        ),
        args,
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy raw, untyped records from valid files to a store."""
    version = ingest.copy_files(
        _open_landing_folder(spark, args), Store(spark, args.store)
    )
    _show_or_export(version.read(ingest.FILE_LOG), args)


def _copy_to(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy records from valid files to a destination using the given write mode."""
    destination = ExportDestination(spark, args.destination, args.format)
    outcome = copy_runs.copy_to(
        _open_landing_folder(spark, args), destination, args.mode
    )
    _show_or_export(
        destination.store.latest().read(copy_runs.COPY_RUNS).orderBy("run_no"), args
    )
    return int(outcome == copy_runs.FAILED)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the landing files into a store's typed staging table."""
    schema = StructType.fromDDL(args.schema) if args.schema else SALES_RAW
    header_by_column = dict(setting.partition("=")[::2] for setting in args.heading)
    if unknown_columns := header_by_column.keys() - set(schema.names):
        raise SystemExit(
            f"the schema has no column {', '.join(sorted(unknown_columns))}"
        )
    landing = _open_landing_folder(spark, args)
    store = Store(spark, args.store)
    if args.every:
        options = {"announce": args.announce, "headings": header_by_column}
        streams.import_files(
            landing, store, schema, args.every, **options
        ).awaitTermination()
    else:
        version = ingest.import_files(landing, store, schema, headings=header_by_column)
        _show_or_export(version.read(ingest.FILE_LOG), args)


def _import_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import files with arbitrary schemas, creating one typed table per distinct header."""
    version = new_tables.import_new_tables(
        _open_landing_folder(spark, args), Store(spark, args.store)
    )
    _show_or_export(new_tables.summarize_tables(version), args)


def _refused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List rejected records and files that are still rejected."""
    _show_or_export(ingest.get_rejections(Store(spark, args.store).latest()), args)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a data folder's staged sales lines and publish them for analysis."""
    lines_df = read_table(spark, args.data, "sales_raw")
    store = Store(spark, args.store)
    _show_or_export(
        analysis_tables.clean_sales(lines_df, store).read(analysis_tables.CLEAN_SALES),
        args,
    )


def _link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a data folder's staged sales lines into the fact table with their customer IDs."""
    lines_df = read_table(spark, args.data, "sales_raw")
    store = Store(spark, args.store)
    store.start_from(args.data, customers="ledger_customers")
    _show_or_export(
        analysis_tables.append_sales_fact(lines_df, store).read(
            analysis_tables.SALES_FACT
        ),
        args,
    )


def _load_declared(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a data folder's staged sales lines into tables with key and length constraints."""
    lines_df = read_table(spark, args.data, "sales_raw")
    store = Store(spark, args.store)
    version = declared.load_declared_tables(lines_df, store, args.database)
    _show_or_export(version.read(declared.LINE_OUTCOMES), args)


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize a store's staging table into customers, products and orders."""
    store = Store(spark, args.store)
    lines_df = store.latest().read(ingest.STAGING)
    _show_or_export(
        ledger.normalize_sales(lines_df, store, args.database, ingest.DELIVERY_ORDER),
        args,
    )


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import and normalize the landing files, then rank the customers."""
    ranking_df = ledger.rank_customers_from_files(
        _open_landing_folder(spark, args), Store(spark, args.store)
    )
    _show_or_export(ranking_df.orderBy("sales_rank", "customer_name"), args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the shop's existing and pending rows against all constraints."""
    tables = read_tables(
        spark, args.data, [*SHOP_TABLES, *INCOMING_TABLE_BY_TARGET.values()]
    )
    result = run_audit(with_pending_rows(tables), Store(spark, args.store))
    _show_or_export(result.summary, args)
    return 0 if result.passed else 1


def _apply_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply order batches, seeding the store from the data folder's shop tables if it is new."""
    store = Store(spark, args.store)
    store.start_from(args.data, *SHOP_TABLES)
    pending_tables = read_tables(
        spark, args.batches, ["incoming_orders", "incoming_order_items"]
    )
    _show_or_export(
        apply_order_batches(*pending_tables.values(), store, args.commits).read(
            BATCH_LOG
        ),
        args,
    )


def _load_shop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pending customers, products and order batches together, and list the changes."""
    store = Store(spark, args.store)
    store.start_from(args.data, *SHOP_TABLES)
    pending_tables = read_tables(spark, args.waiting, INCOMING_TABLE_BY_TARGET.values())
    version = shop_load.load_waiting_rows(pending_tables, store)
    _show_or_export(
        shop_load.get_shop_changes(
            version, read_table(spark, args.data, "shop_products")
        ),
        args,
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a table from a store."""
    store = Store(spark, args.store)
    version = store.version(args.version) if args.version else store.latest()
    _show_or_export(version.read(args.table), args)


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a store's run log with the outcome of each load."""
    _show_or_export(run_log.read_runs(Store(spark, args.store)), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table fragmented by many small appends."""
    Store(spark, args.store).compact(args.table)


def _open_landing_folder(
    spark: SparkSession, args: argparse.Namespace
) -> LandingFolder:
    landing = LandingFolder(spark, args.landing)
    if args.announce:
        return landing.announce_new_files()
    if not landing.has_manifest():
        raise SystemExit(
            f"{landing.location} has no manifest; --announce makes one from its files"
        )
    return landing


def _show_or_export(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        print(f"wrote {export(df, args.output, args.format)} rows to {args.output}")
    else:
        df.show(args.rows, truncate=False)


def _cast_to_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, bool):
        return raw_value.lower() == "true"
    if isinstance(default, int | float | Decimal):
        return type(default)(raw_value)
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    return tuple(raw_value.split(",")) if isinstance(default, tuple) else raw_value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if "landing" in arguments:
            subparser.add_argument(
                "--announce",
                action="store_true",
                help="add unlisted files to the manifest",
            )
        if handler is not _compact:
            subparser.add_argument(
                "--output", help="write the whole result to this new location"
            )
            subparser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to print otherwise"
            )
        return subparser

    add_command("query", _query, "name", "data").add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="change a default",
    )
    add_command("inspect", _inspect, "landing")
    add_command("copy", _copy, "landing", "store")
    add_command("copy-to", _copy_to, "landing", "destination").add_argument(
        "--mode",
        choices=WRITE_MODES,
        default=WRITE_MODES[0],
        help="if the destination exists",
    )
    import_parser = add_command("import", _import, "landing", "store")
    import_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep importing new files, e.g. '1 minute'"
    )
    import_parser.add_argument(
        "--schema", help="the files' columns, e.g. 'item string, units int'"
    )
    import_parser.add_argument(
        "--heading",
        action="append",
        default=[],
        metavar="COLUMN=HEADING",
        help="what the files call a column",
    )
    add_command("import-new", _import_new, "landing", "store")
    add_command("refused", _refused, "store")
    add_command("clean", _clean, "data", "store")
    add_command("link", _link, "data", "store")
    add_command("load-declared", _load_declared, "data", "store", "database")
    add_command("normalize", _normalize, "store", "database")
    add_command("rank", _rank, "landing", "store")
    add_command("audit", _audit, "data", "store")
    add_command(
        "apply-batches", _apply_batches, "data", "batches", "store"
    ).add_argument(
        "--commits", type=int, default=1, help="versions to spread the batches over"
    )
    add_command("load-shop", _load_shop, "data", "waiting", "store")
    add_command("show", _show, "store", "table").add_argument("--version", type=int)
    add_command("runs", _runs, "store")
    add_command("compact", _compact, "store", "table")
    return parser
