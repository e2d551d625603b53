"""Exactly-once streaming ingestion: sales partitioned by day, and uploads validated against the data contract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.config import Contract
from tillcast.operators.reshape import create_small_df
from tillcast.operators.schema import split_valid_invalid
from tillcast.sources.folders import DAILY, read_partitioned_table
from tillcast.sources.tables import SCHEMAS
from tillcast.streaming.arrivals import build_append_sink, run_available_now


@dataclass(frozen=True)
class SalesIngestionJob:
    """Appends sales to daily partitions, however late they arrive. Rows with a null date are stored separately."""

    spark: SparkSession
    root: str

    def run(self, sales: DataFrame) -> None:
        """Ingest the rows that have arrived since the last checkpoint."""
        date = F.col("date")
        dated_df = (
            sales.filter(date.isNotNull())
            .hint("rebalance", "date")
            .withColumns(DAILY.columns(date))
        )
        run_available_now(
            build_append_sink(
                dated_df,
                f"{self.root}/progress/dated",
                f"{self.root}/dated",
                DAILY.levels,
            ),
            build_append_sink(
                sales.filter(date.isNull()),
                f"{self.root}/progress/undated",
                f"{self.root}/undated",
            ),
        )

    def dated(self) -> DataFrame:
        """Read the rows in the daily partitions."""
        return read_partitioned_table(
            self.spark, f"{self.root}/dated", SCHEMAS["store_sales"]
        )

    def undated(self) -> DataFrame:
        """Read the rows with a null date."""
        return read_partitioned_table(
            self.spark, f"{self.root}/undated", SCHEMAS["store_sales"]
        )


@dataclass(frozen=True)
class UploadIngestionJob:
    """Casts and stores uploaded rows that satisfy the data contract, and quarantines the rest with their raw values."""

    spark: SparkSession
    root: str
    contract: Contract

    def run(self, uploads: DataFrame) -> None:
        """Ingest the rows that have arrived since the last checkpoint."""
        valid_df, invalid_df = split_valid_invalid(uploads, self.contract)
        run_available_now(
            build_append_sink(
                valid_df, f"{self.root}/progress/accepted", f"{self.root}/accepted"
            ),
            build_append_sink(
                invalid_df,
                f"{self.root}/progress/quarantined",
                f"{self.root}/quarantined",
            ),
        )

    def accepted(self) -> DataFrame:
        """Read the valid rows, cast to the contract's types."""
        return read_partitioned_table(
            self.spark, f"{self.root}/accepted", self._schemas()[0]
        )

    def quarantined(self) -> DataFrame:
        """Read the rejected rows, with their raw values and ``failed_columns``."""
        return read_partitioned_table(
            self.spark, f"{self.root}/quarantined", self._schemas()[1]
        )

    def _schemas(self) -> list[StructType]:
        empty_df = create_small_df(self.spark, [], SCHEMAS["sales_uploads"])
        return [df.schema for df in split_valid_invalid(empty_df, self.contract)]
