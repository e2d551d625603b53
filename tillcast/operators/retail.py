"""Enrich retail facts with catalog, promotion and store event data, and compute rule-based estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import demand
from tillcast.functions.numeric import EPSILON, measure, null_to_zero
from tillcast.operators.joins import attach, attach_summary
from tillcast.operators.missing import drop_missing_keys, nan_to_null
from tillcast.operators.rollups import (
    PROMOTION_DAY_KEYS,
    STORE_DAY_KEYS,
    summarize_traffic,
)
from tillcast.session import get_fanout_partition_count

# Target number of a store's products per slice (salt bucket). One task explodes a slice into daily rows.
_PRODUCTS_PER_SLICE = 256


def add_product_attributes(
    facts: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Join the given catalog columns on ``product_id``, replacing columns of the same name; NaN becomes null."""
    return attach(
        facts, nan_to_null(products.select("product_id", *columns)), ["product_id"]
    )


def add_store_attributes(
    facts: DataFrame, stores: DataFrame, *columns: str
) -> DataFrame:
    """Join the given store columns on ``store_id``."""
    return attach(facts, stores.select("store_id", *columns), ["store_id"])


def add_list_price_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows with a positive quantity and add revenue, cost and profit from the catalog price and margin.

    Cost ignores the discount, so ``list_profit`` is negative where the discount exceeds the margin.
    """
    priced_sales = add_product_attributes(
        sales.filter(F.col("quantity_sold") > 0), products, "price", "margin"
    )
    gross_revenue = F.col("quantity_sold").cast("double") * F.col("price")
    revenue = gross_revenue * (1 - null_to_zero(measure("discount_percent")))
    cost = gross_revenue * (1 - F.col("margin"))
    return priced_sales.withColumns(
        {"list_revenue": revenue, "list_cost": cost, "list_profit": revenue - cost}
    )


def add_days_of_supply(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the day's ``quantity_sold`` and the ``days_of_supply`` at that rate, assuming at least one unit a day."""
    keys = ["date", "store_id", "product_id"]
    totals = sales.groupBy(*keys).agg(F.sum("quantity_sold").alias("quantity_sold"))
    # Inventory is counted on few days. Both sides are co-partitioned, so dropping the other days needs no shuffle.
    totals = totals.join(inventory.select(*keys).distinct(), keys, "left_semi")
    units = null_to_zero("quantity_sold")
    supply_days = F.col("inventory_level") / F.greatest(units, F.lit(1))
    return attach_summary(inventory, totals, keys).withColumns(
        {"quantity_sold": units, "days_of_supply": supply_days}
    )


def select_effective_promotions(promotions: DataFrame) -> DataFrame:
    """Return the lowest ``promotion_id`` and its ``promotion_discount`` for each day and product."""
    discount = null_to_zero(F.min_by(measure("discount_percent"), "promotion_id"))
    grouped_promotions = drop_missing_keys(promotions, PROMOTION_DAY_KEYS).groupBy(
        *PROMOTION_DAY_KEYS
    )
    return grouped_promotions.agg(
        F.min("promotion_id").alias("promotion_id"),
        discount.alias("promotion_discount"),
    )


def add_promotion_uplift(facts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the effective promotion's ID and discount, and its demand multiplier ``promotion_factor``."""
    discount = null_to_zero("promotion_discount")
    uplift_exprs = {
        "promotion_discount": discount,
        "promotion_factor": demand.promotion_factor(discount),
    }
    return attach_summary(
        facts, select_effective_promotions(promotions), PROMOTION_DAY_KEYS
    ).withColumns(uplift_exprs)


def add_event_impact(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Add each store-day's highest-priority event and its traffic multiplier ``event_factor``.

    Closures take priority, with ties broken by the lowest ``event_id``. Impacts are never combined.
    """
    stays_open = ~F.col("event_type").eqNullSafe("closure")
    top_event = F.min(
        F.struct(stays_open.alias("stays_open"), "event_id", "event_type", "impact")
    )
    effective_events = events.groupBy(*STORE_DAY_KEYS).agg(top_event.alias("_event"))
    event = F.col("_event")
    event_exprs = {
        "event_id": event["event_id"],
        "event_type": event["event_type"],
        "event_factor": demand.event_factor(event["impact"]),
    }
    return (
        attach_summary(facts, effective_events, STORE_DAY_KEYS)
        .withColumns(event_exprs)
        .drop("_event")
    )


def add_calendar_factors(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``seasonality`` and the seasonality and day-of-week factors for each row's date."""
    date = F.col("date")
    factors = {
        "seasonality_factor": demand.seasonality_factor(date, F.col("seasonality")),
        "day_of_week_factor": demand.weekday_factor(date),
    }
    return add_product_attributes(facts, products, "seasonality").withColumns(factors)


def add_expected_traffic(
    traffic: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``expected_traffic`` from the store's base traffic, weekday, holiday, weather and highest-priority event."""
    enriched_df = add_event_impact(
        add_store_attributes(traffic, stores, "base_traffic"), events
    )
    inputs = map(
        F.col, ("base_traffic", "date", "is_holiday", "weather_impact", "event_factor")
    )
    return enriched_df.select(
        *traffic.columns, demand.expected_visits(*inputs).alias("expected_traffic")
    )


def expected_demand(
    traffic: DataFrame,
    assortment: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    """Estimate rule-based ``demand`` for each store-day in ``traffic`` and each product in the store's ``assortment``.

    The result is hundreds of times larger than the inputs, so it is never shuffled: each store's traffic and each
    product's promotions are collected into one row, bounded by the number of days, and exploded only after the join.
    """
    discounts = F.map_from_entries(
        F.collect_list(F.struct("date", "promotion_discount"))
    )
    product_discounts = (
        select_effective_promotions(promotions)
        .groupBy("product_id")
        .agg(discounts.alias("discounts"))
    )
    daily_traffic = F.collect_list(F.struct("date", "customer_traffic"))
    store_traffic = (
        summarize_traffic(traffic).groupBy("store_id").agg(daily_traffic.alias("days"))
    )

    pairs = drop_missing_keys(
        assortment.select("store_id", "product_id"), ["store_id", "product_id"]
    ).distinct()
    slice_counts = pairs.groupBy("store_id").agg(
        F.ceil(F.count("*") / _PRODUCTS_PER_SLICE).alias("slices")
    )
    # Salt the join to limit skew: larger assortments get more slices, and the store's traffic is replicated to each.
    store_slices = (
        add_store_attributes(store_traffic, stores, "size")
        .join(slice_counts, "store_id")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    product_slices = (
        add_product_attributes(
            attach_summary(pairs, slice_counts, ["store_id"]),
            products,
            "price",
            "seasonality",
        )
        .transform(attach_summary, product_discounts, ["product_id"])
        .withColumn("slice", F.pmod(F.xxhash64("product_id"), F.col("slices")))
        .repartition(
            get_fanout_partition_count(traffic.sparkSession), "store_id", "slice"
        )
    )
    joined_df = product_slices.join(store_slices.hint("merge"), ["store_id", "slice"])
    panel = joined_df.select(
        "store_id",
        "product_id",
        "size",
        "price",
        "seasonality",
        "discounts",
        F.inline("days"),
    )

    date = F.col("date")
    units = (
        demand.base_demand(F.col("customer_traffic"), F.col("size"), F.col("price"))
        * demand.seasonality_factor(date, F.col("seasonality"))
        * demand.promotion_factor(F.try_element_at("discounts", date))
    )
    whole_units = F.when(F.col("demand") < 0, 0).otherwise(
        F.floor(F.col("demand") + EPSILON)
    )
    estimates = panel.select(date, "store_id", "product_id", units.alias("demand"))
    return estimates.withColumn("expected_quantity", whole_units)
