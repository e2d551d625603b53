"""Jobs that aggregate raw sales, promotions and traffic into daily tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import rollups
from tillcast.operators.continuity import build_dense_panel
from tillcast.sources.tables import read_optional_table, read_table, read_tables


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: daily sales per store with promotion share, traffic and a holiday flag.

    Promotions and traffic are optional. Without them the share is 0, and traffic and the holiday flag are null.
    """
    promotions, traffic = (
        read_optional_table(spark, data_dir, name)
        for name in ("promotions", "store_traffic")
    )
    return rollups.build_training_table(
        read_table(spark, data_dir, "store_sales"), promotions, traffic
    )


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales totals, mean discount and mean price by date, store, product and category.

    Sales from multiple registers, returns and duplicate records are aggregated into one row. Rows with a null in
    any of the four grouping keys are dropped.
    """
    return rollups.roll_up_product_days(read_table(spark, data_dir, "store_sales"))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overlapping promotions to the maximum discount per date and product.

    The result has one row per join key, so joining it to sales does not duplicate rows.
    """
    return rollups.summarize_promotions(read_table(spark, data_dir, "promotions"))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum customer traffic across entrances for each store and date.

    A date is a holiday if any of the store's traffic records flags it as one.
    """
    return rollups.summarize_traffic(read_table(spark, data_dir, "store_traffic"))


def enriched_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily product sales with a promotion flag and store traffic for product-level models."""
    return (
        product_daily_sales(spark, data_dir)
        .select(*rollups.PRODUCT_DAY_KEYS, "sales", "quantity_sold")
        .transform(
            rollups.add_promotion_flag, read_table(spark, data_dir, "promotions")
        )
        .transform(rollups.add_traffic, read_table(spark, data_dir, "store_traffic"))
    )


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled sales panel covering every date and every product a store has sold or stocked.

    Point-of-sale data omits days without sales, so a model trained on it alone overestimates demand for
    slow-moving products. ``observed`` flags the days that had a source row.
    """
    return build_dense_panel(*read_tables(spark, data_dir, "store_sales", "inventory"))
