"""Expand yearly promotion rules and planned store events into daily rows."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import epoch_day_range
from tillcast.functions.numeric import measure, null_to_zero


def expand_promotion_rules(
    rules: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return one row per rule, yearly occurrence, active day and product, from ``start`` through ``end``.

    Anchor ``fixed`` starts on ``start_day`` of ``start_month``; ``fourth_thursday`` starts ``offset_days``
    after that month's fourth Thursday. A promotion must start within the date range and is truncated at ``end``.
    Unknown anchors, invalid dates and durations below one day produce no rows.
    """
    rule_products = rules.withColumn(
        "product_id", F.explode(F.array_distinct("product_ids"))
    ).drop("product_ids")
    range_start = F.unix_date(F.lit(start))
    range_end = F.unix_date(F.lit(end))
    # One rule may list most of the catalog, so rebalance before exploding the days to avoid skew.
    return (
        rule_products.hint("rebalance")
        .filter(F.col("product_id").isNotNull())
        .withColumn("year", F.explode(F.sequence(F.lit(start.year), F.lit(end.year))))
        .withColumn("first_day", _promotion_start_day())
        .filter(F.col("first_day").between(range_start, range_end))
        .withColumn(
            "day",
            F.explode(
                _covered_days(F.col("first_day"), F.col("duration_days"), range_end)
            ),
        )
        .select(
            "rule_id",
            F.date_from_unix_date(F.col("first_day").cast("int")).alias("start_date"),
            F.date_from_unix_date("day").alias("date"),
            "product_id",
            "promotion_type",
            measure("discount_percent").alias("discount_percent"),
        )
    )


def expand_planned_events(plans: DataFrame, end: datetime.date) -> DataFrame:
    """Return one row per planned event and active day through ``end``. A closure always lasts one day."""
    duration = F.when(F.col("event_type") == "closure", 1).otherwise(
        F.col("duration_days")
    )
    event_days = _covered_days(
        F.unix_date("start_date"), duration, F.unix_date(F.lit(end))
    )
    return plans.withColumn("day", F.explode(event_days)).select(
        "plan_id",
        "store_id",
        F.date_from_unix_date("day").alias("date"),
        "event_type",
        measure("impact").alias("impact"),
    )


def _promotion_start_day() -> Column:
    """Return the epoch day on which a rule starts in ``year``, or null if it has no valid start date."""
    fourth_thursday = F.next_day(_day_of_start_month(F.lit(21)), "THU")
    offset = null_to_zero("offset_days")
    return F.when(
        F.col("anchor") == "fixed", F.unix_date(_day_of_start_month(F.col("start_day")))
    ).when(
        F.col("anchor") == "fourth_thursday",
        F.try_add(F.unix_date(fourth_thursday), offset),
    )


def _day_of_start_month(day: Column) -> Column:
    date_parts = (
        F.col("year"),
        F.col("start_month").try_cast("int"),
        day.try_cast("int"),
    )
    return F.try_make_timestamp_ntz(*date_parts, F.lit(0), F.lit(0), F.lit(0)).cast(
        "date"
    )


def _covered_days(start_day: Column, duration: Column, range_end: Column) -> Column:
    days_left = range_end - start_day + 1
    return F.when(
        duration > 0,
        epoch_day_range(start_day, start_day + F.least(duration, days_left) - 1),
    )
