"""Export tables and query results for downstream systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.errors import DestinationExistsError
from tillbook.operators.rows import conform_to_schema, with_counter
from tillbook.sources.store import Store

FORMATS = ("parquet", "orc", "json", "csv")
WRITE_MODES = ("error", "append", "ignore", "overwrite")

# Match the CSV dialect used on import. By default Spark escapes with backslashes and trims spaces.
_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


def export(df: DataFrame, location: str, file_format: str = "parquet") -> int:
    """Write ``df`` to a new location and return the row count."""
    counted_df, get_row_count = with_counter(df)
    counted_df.write.save(location, file_format, **_OPTIONS.get(file_format, {}))
    return get_row_count()


class ExportDestination:
    """An export target that supports repeated writes, each with its own write mode.

    Every write creates a new folder under ``data/`` and then publishes the list of active folders,
    so a failed write leaves the dataset unchanged and an overwrite deletes no files.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> None:
        self.store = Store(spark, location)
        self.file_format = file_format

    def write(self, df: DataFrame, mode: str = "error") -> int | None:
        """Write ``df`` and return the row count, or None if ``mode`` skips the write.

        All modes create the dataset if it is missing. Appends use the existing format and schema.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"the write mode must be one of {WRITE_MODES}, not {mode}")
        draft = self.store.draft()
        metadata = draft.progress.get("export")
        if metadata and mode == "error":
            raise DestinationExistsError(
                f"{self.store.root} exists; choose another write mode"
            )
        if metadata and mode == "ignore":
            return None
        if not metadata or mode == "overwrite":
            metadata = {
                "format": self.file_format,
                "schema": df.schema.jsonValue(),
                "folders": [],
            }
        folder = f"data/v{draft.number}-{uuid.uuid4().hex}"
        conformed_df = conform_to_schema(df, StructType.fromJson(metadata["schema"]))
        row_count = export(conformed_df, self.store.locate(folder), metadata["format"])
        draft.progress["export"] = {
            **metadata,
            "folders": [*metadata["folders"], folder],
        }
        draft.publish()
        return row_count

    def read(self) -> DataFrame:
        """Read the latest published version of the dataset."""
        metadata = self.store.latest().progress["export"]
        folders = [self.store.locate(folder) for folder in metadata["folders"]]
        schema = StructType.fromJson(metadata["schema"])
        options = _OPTIONS.get(metadata["format"], {})
        return self.store.spark.read.load(
            folders, metadata["format"], schema, **options
        )
