"""Register stored tables in a catalog database so they can be queried with Spark SQL."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.errors import TillbookError
from tillbook.operators.constraints import Check, PrimaryKey, find_violations
from tillbook.operators.rows import conform_to_schema
from tillbook.sources import files
from tillbook.sources.store import Store, Version

logger = logging.getLogger(__name__)


def create_typed_table(
    df: DataFrame,
    store: Store,
    database: str,
    name: str,
    schema: StructType,
    primary_key: Sequence[str] = (),
    text_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Conform ``df`` to ``schema``, write it to the store and return the registered catalog table.

    Values that violate ``primary_key`` or a length limit are still written, without truncation,
    and are reported in the store's ``<name>_violations`` table.
    """
    draft = store.draft()
    draft.replace(name, conform_to_schema(df, schema))
    constraints = (
        [PrimaryKey(f"{name}_pk", name, tuple(primary_key))] if primary_key else []
    )
    for column, limit in (text_limits or {}).items():
        if column in schema.names:
            constraints.append(
                Check(
                    f"{column}_length", name, (column,), f"length({column}) <= {limit}"
                )
            )
    if constraints:
        violations = find_violations({name: draft.read(name)}, constraints)
        if count := draft.replace(f"{name}_violations", violations):
            logger.warning(
                "%d values break the rules of %s; see %s_violations", count, name, name
            )
    register_tables(draft.publish(), database, [name])
    return store.spark.table(f"{_quote_identifier(database)}.{_quote_identifier(name)}")


def register_tables(
    version: Version, database: str, table_names: Iterable[str]
) -> None:
    """Create the database and its typed tables, or point existing tables at this version.

    The tables are external, so dropping one deletes no data. A catalog table has a single
    location, so each table must be stored in one folder. Raises an error if a table with the same
    name has its data outside the store, since the store does not own it.
    """
    store = version.store
    spark = store.spark
    namespace = _quote_identifier(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(store.root)}"
    )
    for name in table_names:
        table = version.tables[name]
        if table.source or table.changes or len(table.parts) > 1:
            raise ValueError(f"{name} does not lie in one folder; compact it first")
        location = store.locate(table.parts[0] if table.parts else f"{name}/empty")
        files.make_folder(spark, location)
        qualified_name = f"{namespace}.{_quote_identifier(name)}"
        if spark.catalog.tableExists(qualified_name):
            _check_table_ownership(store, qualified_name)
            if (
                spark.table(qualified_name).schema.simpleString()
                == table.schema.simpleString()
            ):
                spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
                )
                spark.catalog.refreshTable(qualified_name)
                continue
            spark.sql(f"DROP TABLE {qualified_name}")
        spark.catalog.createTable(qualified_name, location, "parquet", table.schema)


def _check_table_ownership(store: Store, qualified_name: str) -> None:
    [(description,)] = store.spark.sql(
        f"DESCRIBE EXTENDED {qualified_name} AS JSON"
    ).collect()
    metadata = json.loads(description)
    is_in_store = metadata.get("location", "").startswith(f"{store.root}/")
    if metadata["type"] != "EXTERNAL" or not is_in_store:
        raise TillbookError(
            f"{qualified_name} exists and does not show a table of {store.root}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
