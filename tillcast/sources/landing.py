"""The landing zone: five raw feeds under one root, in the partition layout that downstream jobs read."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import is_sunday
from tillcast.operators.joins import attach_summary
from tillcast.operators.reshape import union_with_labels
from tillcast.session import run_concurrently
from tillcast.sources.folders import (
    DAILY,
    WEEKLY,
    extract_partition_path,
    read_partitioned_table,
    write_folders,
)
from tillcast.sources.listing import list_folder
from tillcast.sources.tables import SCHEMAS, write_table

# Partition layout of each landed table; None means unpartitioned.
PARTITION_LAYOUTS = {
    "store_sales": DAILY,
    "store_traffic": DAILY,
    "inventory": WEEKLY,
    "promotions": None,
    "store_events": None,
}
_FILE_COUNT_COLUMNS = {
    "store_sales": "sales_file_count",
    "store_traffic": "traffic_file_count",
    "inventory": "inventory_file_count",
    "promotions": "promotion_file_count",
    "store_events": "event_file_count",
}


def write_weekly_snapshot(df: DataFrame, root: str) -> None:
    """Write Sunday rows as the snapshot for their ISO week, overwriting only those weekly partitions."""
    write_folders(df.filter(is_sunday(F.col("date"))), root, WEEKLY)


@dataclass(frozen=True)
class LandedDataset:
    """Daily sales and traffic, weekly inventory snapshots, unpartitioned promotions and events, and a manifest."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the root directory of a table."""
        return f"{self.root}/{name}"

    def land(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table with its values unchanged. Date-partitioned layouts drop rows with a null date."""
        if PARTITION_LAYOUTS[name] is None:
            write_table(df, self.path(name))
        elif PARTITION_LAYOUTS[name] is WEEKLY:
            write_weekly_snapshot(df, self.path(name))
        else:
            write_folders(df, self.path(name), PARTITION_LAYOUTS[name])

    def read(self, name: str) -> DataFrame:
        """Read a landed table with its declared schema."""
        return read_partitioned_table(self.spark, self.path(name), SCHEMAS[name])

    def folder_contents(self) -> DataFrame:
        """Return the row count and date range for each table and non-empty partition."""
        dates_by_table = {}
        for name, layout in PARTITION_LAYOUTS.items():
            partition_path = (
                extract_partition_path(F.col("_metadata.file_path"), layout)
                if layout
                else F.lit("")
            )
            dates_by_table[name] = self.read(name).select(
                partition_path.alias("folder"), "date"
            )
        return (
            union_with_labels(dates_by_table, "table_name")
            .groupBy("table_name", "folder")
            .agg(
                F.count("*").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )

    def write_manifest(self) -> DataFrame:
        """Write a single-row manifest of the landed files alongside the tables and read it back."""
        table_name = F.substring_index("file_path", "/", 1)
        files = list_folder(self.spark, self.root).filter(
            ~F.col("is_folder") & table_name.isin(*PARTITION_LAYOUTS)
        )
        file_counts = files.agg(
            *[
                F.count_if(table_name == name).alias(column)
                for name, column in _FILE_COUNT_COLUMNS.items()
            ],
            F.count("*").alias("total_files"),
        )
        sales_summary = self.read("store_sales").agg(
            F.current_timestamp().alias("generated_at"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count_distinct("store_id").alias("n_stores"),
            F.count_distinct("product_id").alias("n_products"),
        )
        return write_table(
            attach_summary(sales_summary, file_counts), self.path("manifest")
        )
