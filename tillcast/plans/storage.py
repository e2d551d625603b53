"""Jobs that write raw tables to date-partitioned storage and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import is_late_arrival
from tillcast.functions.numeric import measure, total
from tillcast.operators.missing import nan_to_null
from tillcast.operators.ordering import add_row_index
from tillcast.operators.splits import distinct_dates
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.folders import (
    WEEKLY,
    read_earliest_days,
    read_partitioned_table,
    write_folders,
)
from tillcast.sources.landing import (
    PARTITION_LAYOUTS,
    LandedDataset,
    write_weekly_snapshot,
)
from tillcast.sources.tables import BOOKED_SALES_SCHEMA, read_table


def land_retail_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the five raw tables with a manifest and return each partition's row count and date range.

    Partitioning by date lets downstream jobs read, and reruns overwrite, individual days. The summary is computed
    from the written files.
    """
    dataset = _land_raw_tables(spark, data_dir, output_dir)
    dataset.write_manifest()
    return dataset.folder_contents()


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the five raw tables and return a one-row manifest of dates, stores, products and files per table.

    The persisted manifest also includes the ``generated_at`` timestamp.
    """
    return (
        _land_raw_tables(spark, data_dir, output_dir)
        .write_manifest()
        .drop("generated_at")
    )


def weekly_inventory_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Sunday inventory snapshots to weekly partitions and return them with their ISO year and week.

    Inventory levels are not additive over time, so each week is represented by its last day.
    """
    root = resolve_output_dir(spark, output_dir, "inventory")
    inventory = read_table(spark, data_dir, "inventory")
    write_weekly_snapshot(inventory, root)
    return read_partitioned_table(spark, root, WEEKLY.with_levels(inventory.schema))


def replace_daily_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load on-time sales, then backfill by overwriting only the partitions with late-arriving rows.

    Returns the load number, row count and revenue of each daily partition.
    """
    root = resolve_output_dir(spark, output_dir, "sales")
    sales = read_table(spark, data_dir, "store_sales")
    is_late = is_late_arrival(F.col("date"), F.col("received_at"))
    on_time_sales = sales.filter(~is_late).withColumn("load_no", F.lit(1))
    write_folders(on_time_sales, root)
    backfill_sales = sales.filter(
        F.col("date").isin(distinct_dates(sales.filter(is_late)))
    )
    write_folders(backfill_sales.withColumn("load_no", F.lit(2)), root)

    grouped_sales = read_partitioned_table(spark, root, on_time_sales.schema).groupBy(
        "date", "load_no"
    )
    return grouped_sales.agg(
        F.count("*").alias("row_count"), total(measure("revenue")).alias("revenue")
    )


def first_n_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 50
) -> DataFrame:
    """Write sales partitioned by date and read only the earliest ``days`` partitions, for a quick trial run."""
    root = resolve_output_dir(spark, output_dir, "sales")
    write_folders(read_table(spark, data_dir, "store_sales"), root)
    return nan_to_null(read_earliest_days(spark, root, BOOKED_SALES_SCHEMA, days))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global row index to sales for export, ordered by store, product and date.

    ``position`` is zero-based and contiguous, so consumers can restore the order regardless of file layout.
    """
    order_by = ["store_id", "product_id", "date", "sale_id"]
    sales = nan_to_null(
        read_table(spark, data_dir, "store_sales").select(*order_by, "revenue")
    )
    return add_row_index(sales, order_by).select(
        "position", "sale_id", "store_id", "product_id", "date", "revenue"
    )


def _land_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LandedDataset:
    dataset = LandedDataset(spark, resolve_output_dir(spark, output_dir, "landed"))
    dataset.land(
        {name: read_table(spark, data_dir, name) for name in PARTITION_LAYOUTS}
    )
    return dataset
