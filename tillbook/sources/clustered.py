"""A date-clustered dataset that speeds up range queries via partition pruning and data skipping."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, xxhash64, year
from pyspark.sql.types import IntegerType, StructField, StructType

from tillbook.errors import ReconciliationError
from tillbook.operators.filters import where_between

_PARTITION_COLUMN = "year_month"


class DateClusteredDataset:
    """A Parquet dataset partitioned by month, where each file covers a narrow date range."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, date_column: str
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.date_column = date_column

    def write(self, df: DataFrame) -> int:
        """Write all rows, including null dates, to a new location and reconcile the row count."""
        date = col(self.date_column)
        # Salt with a row hash so that a skewed date can be spread across multiple tasks.
        (
            df.withColumn(_PARTITION_COLUMN, year(date) * 100 + month(date))
            .repartitionByRange(date, xxhash64(*df.columns))
            .sortWithinPartitions(_PARTITION_COLUMN, date)
            .write.parquet(self.location, partitionBy=_PARTITION_COLUMN)
        )
        rows_read = df.count()
        rows_written = self._scan().count()
        if rows_read != rows_written:
            raise ReconciliationError(
                f"{self.location} holds {rows_written} of {rows_read} rows"
            )
        return rows_written

    def between(self, start: datetime.date, end: datetime.date) -> DataFrame:
        """Return rows dated from ``start`` to ``end``, scanning only the matching partitions."""
        month_bounds = (day.year * 100 + day.month for day in (start, end))
        pruned_df = where_between(self._scan(), _PARTITION_COLUMN, *month_bounds)
        return where_between(pruned_df, self.date_column, start, end).drop(
            _PARTITION_COLUMN
        )

    def _scan(self) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(_PARTITION_COLUMN, IntegerType())]
        )
        return self.spark.read.schema(schema).parquet(self.location)
