"""Jobs that enrich the fact tables using the product catalog, promotions, store events and planning rules."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import retail
from tillcast.operators.calendars import expand_planned_events, expand_promotion_rules
from tillcast.operators.rollups import STORE_DAY_KEYS, summarize_traffic
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.tables import read_table, read_tables, write_table


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join sales to the product and store dimensions.

    The category comes from the catalog, not the sales record. Rows with unmatched IDs are kept with null attributes.
    """
    sales, products, stores = read_tables(
        spark, data_dir, "store_sales", "products", "stores"
    )
    return (
        sales.select("sale_id", "date", "store_id", "product_id")
        .transform(
            retail.add_product_attributes,
            products,
            "category",
            "price",
            "margin",
            "seasonality",
        )
        .transform(
            retail.add_store_attributes, stores, "location", "size", "base_traffic"
        )
    )


def sales_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and profit for each sale at the current list price and margin.

    This shows what historical volumes and discounts would earn today. Returns and zero quantities are excluded.
    """
    repriced_sales = retail.add_list_price_metrics(
        *read_tables(spark, data_dir, "store_sales", "products")
    )
    return repriced_sales.select(
        "sale_id",
        "product_id",
        "quantity_sold",
        "list_revenue",
        "list_cost",
        "list_profit",
    )


def days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply for each inventory snapshot at that day's sales rate.

    Low values indicate stockout risk. Products with no sales are assumed to sell one unit per day.
    """
    return retail.add_days_of_supply(
        *read_tables(spark, data_dir, "inventory", "store_sales")
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the discount and expected demand uplift of the highest-priority promotion to each sales row.

    When promotions overlap, the lowest ``promotion_id`` takes precedence, even if another has a larger discount.
    """
    sales, promotions = read_tables(spark, data_dir, "store_sales", "promotions")
    return retail.add_promotion_uplift(
        sales.select("sale_id", "date", "product_id"), promotions
    )


def store_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority event and its traffic multiplier for each store and date with traffic data.

    The multiplier identifies low-traffic days with a known cause, such as a closure. It is 1 when there is no event.
    """
    traffic, events = read_tables(spark, data_dir, "store_traffic", "store_events")
    return retail.add_event_impact(
        summarize_traffic(traffic).select(*STORE_DAY_KEYS), events
    )


def seasonality_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's seasonal index and the day-of-week index to each sales row.

    Divide a quantity by these indices to deseasonalize it.
    """
    sales, products = read_tables(spark, data_dir, "store_sales", "products")
    return retail.add_calendar_factors(
        sales.select("sale_id", "date", "product_id"), products
    )


def baseline_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed traffic count with the rule-based expected traffic for its store and date.

    A large deviation suggests a faulty counter or an unrecorded event.
    """
    expected = retail.add_expected_traffic(
        *read_tables(spark, data_dir, "store_traffic", "stores", "store_events")
    )
    return expected.select(*STORE_DAY_KEYS, "customer_traffic", "expected_traffic")


def baseline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule-based expected demand for each stocked product, per store and date with traffic data.

    No sales history is required, so new products are covered. ``expected_quantity`` is the demand in whole units.
    """
    tables = read_tables(
        spark,
        data_dir,
        "store_traffic",
        "inventory",
        "stores",
        "products",
        "promotions",
    )
    return retail.expected_demand(*tables)


def promotion_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime.date = datetime.date(2024, 1, 1),
    end: datetime.date = datetime.date(2025, 12, 31),
) -> DataFrame:
    """Expand each annual promotion rule to one row per date and product, and write the calendar.

    The result has the same grain as ``promotions``, so future promotions join to forecasts as past ones do to sales.
    """
    calendar = expand_promotion_rules(
        read_table(spark, data_dir, "promotion_rules"), start, end
    )
    return write_table(
        calendar,
        f"{resolve_output_dir(spark, output_dir, 'calendar')}/promotion_calendar",
    )


def expand_store_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: datetime.date = datetime.date(2024, 12, 31),
) -> DataFrame:
    """Expand each planned closure, renovation or fair to one row per day, and write the result.

    The result has the same grain as ``store_events``. Overlapping events are not deduplicated.
    """
    event_days = expand_planned_events(
        read_table(spark, data_dir, "planned_events"), end
    )
    return write_table(
        event_days, f"{resolve_output_dir(spark, output_dir, 'calendar')}/event_days"
    )
