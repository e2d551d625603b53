"""Aggregate point-of-sale transactions to product-day and store-day grain.

Rows with a missing grouping key are dropped, duplicates are included, and strings are matched exactly. Promotions
and traffic are aggregated to one row per join key first, so the joins never fan out sales rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import measure, null_to_zero, total
from tillcast.operators.joins import attach, attach_summary
from tillcast.operators.missing import drop_missing_keys, nan_to_null
from tillcast.operators.series import Series
from tillcast.session import spread_by

PRODUCT_DAY_KEYS = ("date", "store_id", "product_id", "category")
STORE_DAY_KEYS = ("date", "store_id")
PROMOTION_DAY_KEYS = ("date", "product_id")

# A task holds its product-days four times: partial and final aggregation, promotions join sort, store-day aggregation.
_PRODUCT_DAY_COPIES = 4


def daily_revenue(sales: DataFrame, series: Series) -> DataFrame:
    """Sum revenue per series and day as ``sales``, which is null if all of the day's revenue is missing."""
    keys = series.key_cols
    return (
        drop_missing_keys(sales, keys)
        .groupBy(*keys)
        .agg(F.sum(measure("revenue")).alias("sales"))
    )


def roll_up_series(
    sales: DataFrame,
    series: Series,
    target: str,
    mean_cols: Sequence[str] = (),
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate per series and day: sum of ``target``, mean of ``mean_cols`` and max of ``label_cols``."""
    cleaned_df = nan_to_null(sales).withColumn(
        series.date_col, F.to_date(series.date_col)
    )
    grouped = drop_missing_keys(cleaned_df, series.key_cols).groupBy(*series.key_cols)
    mean_aggs = [F.avg(name).alias(name) for name in mean_cols]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    return grouped.agg(F.sum(target).alias(target), *mean_aggs, *label_aggs)


def roll_up_product_days(
    sales: DataFrame, partition_cols: Sequence[str] = PROMOTION_DAY_KEYS
) -> DataFrame:
    """Compute totals and the unweighted mean discount and price per day, store, product and category.

    The result is partitioned by ``partition_cols``, a subset of these keys. The default of day and
    product lets promotions be joined without shuffling the result again.
    """
    return (
        drop_missing_keys(sales, PRODUCT_DAY_KEYS)
        .transform(spread_by, *partition_cols, copies=_PRODUCT_DAY_COPIES)
        .groupBy(*PRODUCT_DAY_KEYS)
        .agg(
            total("quantity_sold").alias("quantity_sold"),
            total(measure("revenue")).alias("sales"),
            total(measure("cost")).alias("cost"),
            total(measure("profit")).alias("profit"),
            F.avg(measure("discount_percent")).alias("discount_percent"),
            F.avg(measure("unit_price")).alias("unit_price"),
        )
    )


def summarize_promotions(promotions: DataFrame) -> DataFrame:
    """Return the maximum discount per day and product, with ``has_promotion`` set to 1."""
    max_discount = F.max(measure("discount_percent")).alias("discount_percent")
    daily_promotions = (
        drop_missing_keys(promotions, PROMOTION_DAY_KEYS)
        .groupBy(*PROMOTION_DAY_KEYS)
        .agg(max_discount)
    )
    return daily_promotions.withColumn("has_promotion", F.lit(1))


def summarize_traffic(traffic: DataFrame) -> DataFrame:
    """Sum traffic across entrances per day and store, and set ``is_holiday`` if any entrance reported one."""
    return (
        drop_missing_keys(traffic, STORE_DAY_KEYS)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            total("customer_traffic").alias("customer_traffic"),
            F.bool_or("is_holiday").alias("is_holiday"),
        )
    )


def add_promotion_flag(
    product_days: DataFrame, promotions: DataFrame | None
) -> DataFrame:
    """Add ``has_promotion``: 1 if any promotion ran for that day and product, else 0."""
    if promotions is None:
        return product_days.withColumn("has_promotion", F.lit(0))
    promotion_flags = summarize_promotions(promotions).drop("discount_percent")
    return attach_summary(product_days, promotion_flags, PROMOTION_DAY_KEYS).withColumn(
        "has_promotion", null_to_zero("has_promotion")
    )


def add_planned_promotions(
    store_days: DataFrame, sales: DataFrame, promotions: DataFrame | None
) -> DataFrame:
    """Set ``has_promotion`` to the share of the store's previously sold products that are on promotion that day.

    Unlike a share based on same-day sales, this is known in advance. It is 0 on a store's first day.
    """
    if promotions is None:
        return store_days.withColumn("has_promotion", F.lit(0.0))
    grouped = drop_missing_keys(sales, PRODUCT_DAY_KEYS).groupBy(
        "store_id", "product_id"
    )
    assortment = grouped.agg(F.min("date").alias("first_sold")).hint("rebalance")
    promoted_products = assortment.join(
        summarize_promotions(promotions), "product_id"
    ).filter(F.col("date") > F.col("first_sold"))
    promoted_counts = promoted_products.groupBy(*STORE_DAY_KEYS).agg(
        F.count("*").alias("_on_offer")
    )
    new_product_counts = assortment.groupBy(
        F.col("first_sold").alias("date"), "store_id"
    ).agg(F.count("*").alias("_added"))

    prior_days_window = (
        Window.partitionBy("store_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    promoted_share = null_to_zero(
        F.col("_on_offer") / F.sum("_added").over(prior_days_window)
    )
    joined_df = attach(
        attach(store_days, promoted_counts, STORE_DAY_KEYS),
        new_product_counts,
        STORE_DAY_KEYS,
    )
    return joined_df.withColumn("has_promotion", promoted_share).drop(
        "_on_offer", "_added"
    )


def add_traffic(product_days: DataFrame, traffic: DataFrame | None) -> DataFrame:
    """Add ``customer_traffic`` and ``is_holiday``; both are null for store-days with no traffic data."""
    if traffic is None:
        return _add_null_traffic_columns(product_days)
    return attach_summary(product_days, summarize_traffic(traffic), STORE_DAY_KEYS)


def roll_up_store_days(
    product_days: DataFrame,
    promotions: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Compute totals per day and store, with the share of product-days on promotion, traffic and holiday flag.

    Traffic is constant within a store-day, so it is joined after the rollup and reuses its partitioning.
    """
    store_days = (
        add_promotion_flag(product_days, promotions)
        .groupBy(*STORE_DAY_KEYS)
        .agg(
            total("sales").alias("sales"),
            F.avg("has_promotion").alias("has_promotion"),
            total("quantity_sold").alias("quantity_sold"),
            total("profit").alias("profit"),
        )
    )
    return (
        _add_null_traffic_columns(store_days)
        if traffic is None
        else attach(store_days, summarize_traffic(traffic), STORE_DAY_KEYS)
    )


def build_training_table(
    sales: DataFrame,
    promotions: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Build the store-day table used for model training. Promotions and traffic are optional."""
    # Without a promotions join, both rollups can share one shuffle.
    product_days = roll_up_product_days(
        sales, STORE_DAY_KEYS if promotions is None else PROMOTION_DAY_KEYS
    )
    return roll_up_store_days(product_days, promotions, traffic)


def _add_null_traffic_columns(df: DataFrame) -> DataFrame:
    null_value = F.lit(None)
    return df.withColumns(
        {
            "customer_traffic": null_value.cast("long"),
            "is_holiday": null_value.cast("boolean"),
        }
    )
