"""Versioned Parquet store with atomic multi-table commits.

A job writes its rows to new directories that are not visible to readers, then commits a version by
creating a small JSON manifest that lists every table's directories and the job's progress. A job
that fails before committing has no effect, and earlier versions remain readable because files are
never overwritten or deleted. The cost of an append depends only on the new rows, not on table size.

A store supports one writer at a time. A commit fails if another writer has committed first.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DataType, StructField, StructType

from tillbook.errors import ConcurrentWriteError, UnknownTableError
from tillbook.operators.joins import lookup_join, filter_by_keys
from tillbook.operators.rows import (
    conform_to_schema,
    deduplicate_by_key,
    union_all,
    with_counter,
)
from tillbook.schemas import TABLES
from tillbook.sources import files
from tillbook.sources.tables import empty_table, get_table_path

# Size-tiered compaction: merge the latest upsert deltas once this many are of similar size. This
# keeps both write amplification and the number of deltas per table logarithmic.
MERGE_FAN_IN = 4

# A target table name and the columns to write to it.
Target = tuple[str, Sequence[str]]


@dataclasses.dataclass(frozen=True)
class Table:
    """Metadata describing a table's schema and data locations.

    ``source`` is the external Parquet data the table was initialized from, and ``parts`` are the
    directories appended since. ``changes`` are delta directories whose rows replace earlier rows
    with the same ``key``, and ``change_rows`` holds the row count of each delta.
    """

    schema: StructType
    source: str | None = None
    parts: Sequence[str] = ()
    changes: Sequence[str] = ()
    key: Sequence[str] = ()
    change_rows: Mapping[str, int] = dataclasses.field(default_factory=dict)

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> Table:
        return cls(**{**entry, "schema": StructType.fromJson(entry["schema"])})


@dataclasses.dataclass
class Version:
    """A snapshot of a store's tables and the progress of the jobs that write them."""

    store: Store
    number: int
    tables: dict[str, Table]
    progress: dict[str, Any]

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``keys_df``."""
        if name not in self.tables:
            raise UnknownTableError(
                f"{self.store.root} has {sorted(self.tables)}, but no {name}"
            )
        table = self.tables[name]
        df = self._scan(table, table.parts)
        if table.source:
            source_df = self.store.spark.read.schema(table.schema).parquet(table.source)
            df = source_df.unionByName(df)
        df = filter_by_keys(df, keys_df)
        if table.changes:
            changes_df = self._latest_changes(table, keys_df)
            df = lookup_join(
                df, changes_df.select(*table.key), table.key, "anti"
            ).unionByName(changes_df)
        return df

    def added_since(self, name: str, base_version: Version) -> DataFrame:
        """Return the rows appended to a table since ``base_version``."""
        table = self.tables[name]
        base_parts = (
            set(base_version.tables[name].parts)
            if name in base_version.tables
            else set()
        )
        return self._scan(
            table, [part for part in table.parts if part not in base_parts]
        )

    def absent_from(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Anti-join ``rows`` with a table on ``key``. Return all rows if the table is missing."""
        if name not in self.tables:
            return rows
        return lookup_join(rows, self.read(name).select(*key), key, "anti")

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        if not folders:
            return empty_table(spark, table.schema)
        return spark.read.schema(table.schema).parquet(*map(self.store.locate, folders))

    def _latest_changes(
        self, table: Table, keys_df: DataFrame | None = None
    ) -> DataFrame:
        newest_first = reversed(table.changes)
        delta_dfs = [
            filter_by_keys(self._scan(table, [folder]), keys_df)
            for folder in newest_first
        ]
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        changes_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(delta_dfs)
        )
        return deduplicate_by_key(changes_df, table.key, ["_age"]).drop("_age")


class Draft(Version):
    """An uncommitted version, visible only to its writer until it is published."""

    def __init__(self, base: Version) -> None:
        super().__init__(
            base.store, base.number + 1, dict(base.tables), dict(base.progress)
        )
        self.base = base

    def declare(self, name: str, schema: StructType, source: str | None = None) -> None:
        """Create a table, or add missing columns to its schema (null for existing rows).

        A new table is either empty or initialized from the Parquet data at ``source``. That data
        is read in place, so it must not change afterwards.
        """
        table = self.tables.get(name) or Table(schema, source)
        new_fields = [field for field in schema if field.name not in table.schema.names]
        self.tables[name] = dataclasses.replace(
            table, schema=StructType([*table.schema, *new_fields])
        )

    def forget(self, *names: str) -> None:
        """Drop tables from this version. Earlier versions are unaffected."""
        self.tables = {
            name: table for name, table in self.tables.items() if name not in names
        }

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table with ``rows`` and return the number of rows written."""
        self.forget(name)
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append to a table, creating it if needed, and return the number of rows written."""
        self.declare(name, rows.schema)
        counted_df, get_row_count = with_counter(
            conform_to_schema(rows, self.tables[name].schema)
        )
        folder = self._write(name, counted_df)
        row_count = get_row_count()
        if row_count:
            self._add_part(name, folder)
        return row_count

    def append_split(
        self,
        rows: DataFrame,
        accepted: Column,
        into: Target,
        otherwise: Target,
        order: Sequence[str] = (),
    ) -> None:
        """Append rows matching ``accepted`` to one table and the rest to another in one pass."""
        route = when(accepted, 0).otherwise(1)
        self.append_routed(rows, route, [[into], [otherwise]], order)

    def append_routed(
        self,
        rows: DataFrame,
        route: Column,
        targets: Sequence[Sequence[Target]],
        order: Sequence[str] = (),
    ) -> None:
        """Append each row to the tables in ``targets[route]``, computing and writing it once.

        Each file is sorted by ``order`` to enable data skipping for filters on those columns.
        """
        all_targets = list(itertools.chain.from_iterable(targets))
        for name, columns in all_targets:
            self.declare(name, StructType([rows.schema[column] for column in columns]))
            target_schema = self.tables[name].schema
            if any(
                target_schema[column].dataType != rows.schema[column].dataType
                for column in columns
            ):
                raise ValueError(
                    f"the rows lack the types of {name}: {target_schema.simpleString()}"
                )
        all_columns = dict.fromkeys(
            column for _, columns in all_targets for column in columns
        )
        routed_df = rows.select(
            *all_columns, route.alias("_route")
        ).sortWithinPartitions("_route", *order)
        folder = self._write(all_targets[0][0], routed_df, partition_by="_route")
        for route_index, route_targets in enumerate(targets):
            part = f"{folder}/_route={route_index}"
            if files.exists(self.store.spark, self.store.locate(part)):
                for name, _ in route_targets:
                    self._add_part(name, part)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` into a table. The input must be unique on ``key``."""
        self.declare(name, rows.schema)
        table = dataclasses.replace(self.tables[name], key=key)
        table = self._with_changes(name, table, conform_to_schema(rows, table.schema))
        while len(deltas := _select_deltas_to_compact(table)) >= MERGE_FAN_IN:
            compacted_df = self._latest_changes(
                dataclasses.replace(table, changes=deltas)
            )
            base_table = dataclasses.replace(
                table, changes=table.changes[: -len(deltas)]
            )
            table = self._with_changes(name, base_table, compacted_df)
        self.tables[name] = table

    def widen(self, name: str, column: str, data_type: DataType) -> None:
        """Widen a column's type. The Parquet reader must support the type promotion."""
        table = self.tables[name]
        fields = [
            StructField(column, data_type) if f.name == column else f
            for f in table.schema
        ]
        self.tables[name] = dataclasses.replace(table, schema=StructType(fields))

    def added(self, name: str) -> DataFrame:
        """Return the rows appended to a table in this draft."""
        return self.added_since(name, self.base)

    def publish(self) -> Version:
        """Atomically commit this draft, making its writes visible to readers."""
        tables = {name: table.to_json() for name, table in self.tables.items()}
        manifest_json = json.dumps({"tables": tables, "progress": self.progress})
        if not files.create_text_file(
            self.store.spark, self.store.version_file(self.number), manifest_json
        ):
            raise ConcurrentWriteError(
                f"{self.store.root} already has a version {self.number}"
            )
        return Version(self.store, self.number, dict(self.tables), dict(self.progress))

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{name}/v{self.number}-{uuid.uuid4().hex}"
        rows.write.parquet(self.store.locate(folder), partitionBy=partition_by)
        return folder

    def _with_changes(self, name: str, table: Table, rows: DataFrame) -> Table:
        counted_df, get_row_count = with_counter(rows)
        folder = self._write(name, counted_df)
        row_counts = {delta: table.change_rows.get(delta, 1) for delta in table.changes}
        if get_row_count():
            row_counts[folder] = get_row_count()
        return dataclasses.replace(
            table, changes=list(row_counts), change_rows=row_counts
        )

    def _add_part(self, name: str, part: str) -> None:
        table = self.tables[name]
        self.tables[name] = dataclasses.replace(table, parts=[*table.parts, part])


def _select_deltas_to_compact(table: Table) -> Sequence[str]:
    """Return the trailing deltas whose size tier does not exceed that of the latest delta."""
    size_tiers = [
        int(math.log(table.change_rows[delta], MERGE_FAN_IN)) for delta in table.changes
    ]
    higher_tier_indices = [
        i for i, tier in enumerate(size_tiers) if tier > size_tiers[-1]
    ]
    return table.changes[max(higher_tier_indices, default=-1) + 1 :]


class Store:
    """A directory of tables that are committed together as sequentially numbered versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def locate(self, relative_path: str) -> str:
        """Resolve a path relative to the store root."""
        return f"{self.root}/{relative_path}"

    def version_file(self, number: int) -> str:
        """Return a version's manifest path. Creating this file commits the version."""
        return self.locate(f"versions/{number:010d}.json")

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 is the empty store."""
        if number == 0:
            return Version(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self.version_file(number)))
        tables = {
            name: Table.from_json(entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["progress"])

    def latest(self) -> Version:
        """Load the latest committed version. Numbers are contiguous, so no listing is needed."""
        latest_number, step = 0, 1
        while step:
            if files.exists(self.spark, self.version_file(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return self.version(latest_number)

    def draft(self) -> Draft:
        """Create a draft based on the latest version."""
        return Draft(self.latest())

    def start_from(self, data_dir: str, *names: str, **aliases: str) -> Version:
        """Register tables from ``data_dir``, skipping any that already exist in the store.

        ``aliases`` maps store table names to source table names in ``data_dir``.
        """
        draft = self.draft()
        for name, source_name in {**dict(zip(names, names)), **aliases}.items():
            if name not in draft.tables:
                source_path = files.qualify_path(
                    self.spark, get_table_path(data_dir, source_name)
                )
                if not files.exists(self.spark, source_path):
                    raise FileNotFoundError(source_path)
                draft.declare(name, TABLES[source_name], source_path)
        return draft.base if draft.tables == draft.base.tables else draft.publish()

    def compact(self, *names: str) -> Version:
        """Compact small incremental writes by rewriting each table into one store directory."""
        draft = self.draft()
        for name in names:
            draft.replace(name, draft.read(name))
        return draft.publish()
