"""Detect, classify and fill date gaps. A gap is an interval of more than one day between consecutive dates.

String dates are parsed with the first matching format in ``formats``, and skipped if none matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import epoch_day_range
from tillcast.functions.numeric import measure, null_to_zero
from tillcast.operators.features import DATE_FORMATS, parse_dates
from tillcast.operators.joins import attach
from tillcast.operators.missing import drop_missing_keys
from tillcast.operators.rollups import STORE_DAY_KEYS, summarize_traffic
from tillcast.operators.series import STORE_PRODUCT_SERIES, STORE_SERIES, DailySeries
from tillcast.session import spread_by


def date_coverage(
    df: DataFrame, date_col: str = "date", formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return a single row with the table's first and last date, the days between them, and its gaps.

    ``max_gap_days`` is the longest gap, and ``gap_dates`` lists the dates on which data resumes.
    """
    distinct_dates = (
        parse_dates(df, date_col, formats)
        .select(F.to_date(date_col).alias("date"))
        .distinct()
    )
    calendar = distinct_dates.agg(F.sort_array(F.collect_list("date")).alias("dates"))
    dates = F.col("dates")
    intervals = F.transform(
        dates,
        lambda date, i: F.struct(
            date.alias("date"), F.datediff(date, F.get(dates, i - 1)).alias("days")
        ),
    )
    return calendar.withColumn(
        "gaps", F.filter(intervals, lambda interval: interval["days"] > 1)
    ).select(
        F.array_min(dates).alias("start_date"),
        F.array_max(dates).alias("end_date"),
        F.datediff(F.array_max(dates), F.array_min(dates)).alias("days"),
        F.size("gaps").cast("bigint").alias("gap_count"),
        null_to_zero(F.array_max("gaps.days")).alias("max_gap_days"),
        F.col("gaps.date").alias("gap_dates"),
    )


def list_gaps(
    df: DataFrame, series: DailySeries, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return one row per gap: the series keys, the date on which data resumes, and the interval as ``gap_days``.

    ``df`` may have any number of rows per series and day.
    """
    date_col = series.date_col
    df = parse_dates(df, date_col, formats)
    dates = drop_missing_keys(df, series.key_cols).select(
        *series.group_cols, F.to_date(date_col).alias(date_col)
    )
    intervals = dates.distinct().withColumn(
        "gap_days", F.datediff(date_col, F.lag(date_col).over(series.window))
    )
    return intervals.filter(F.col("gap_days") > 1)


def summarize_gaps(
    df: DataFrame, series: DailySeries, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return ``gap_count`` and ``max_gap_days`` for each series that has a gap."""
    grouped_gaps = list_gaps(df, series, formats).groupBy(*series.group_cols)
    return grouped_gaps.agg(
        F.count("*").alias("gap_count"), F.max("gap_days").alias("max_gap_days")
    )


def explain_missing_days(
    sales: DataFrame, events: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return the days without sales in each store's trading period, with columns to tell closures from data loss.

    ``is_closure`` flags a recorded closure, ``is_chain_wide`` flags a day on which no store has sales,
    and ``customer_traffic`` is the visitor count recorded that day.
    """
    valid_sales = drop_missing_keys(sales, STORE_DAY_KEYS)
    resume_day = F.unix_date("date")
    gap_range = epoch_day_range(resume_day - F.col("gap_days") + 1, resume_day - 1)
    missing_days = list_gaps(valid_sales, STORE_SERIES).select(
        "store_id", F.explode(gap_range).alias("date")
    )
    closures = events.filter(F.col("event_type") == "closure").select(
        *STORE_DAY_KEYS, F.lit(True).alias("closed")
    )
    # Safe to broadcast: at most one row per calendar day.
    trading_days = F.broadcast(
        valid_sales.select("date", F.lit(True).alias("traded")).distinct()
    )
    return (
        missing_days.withColumn("date", F.date_from_unix_date("date"))
        .join(trading_days, "date", "left")
        .transform(attach, closures.distinct(), STORE_DAY_KEYS)
        .transform(attach, summarize_traffic(traffic), STORE_DAY_KEYS)
        .select(
            "store_id",
            "date",
            F.col("closed").isNotNull().alias("is_closure"),
            F.col("traded").isNull().alias("is_chain_wide"),
            "customer_traffic",
        )
    )


def fill_calendar(
    df: DataFrame,
    series: DailySeries,
    amount_cols: Sequence[str],
    date_range: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Densify to one row per series and day, zero-filling missing amounts, so row offsets equal day offsets.

    Each series runs from its own first to its last date, or over ``date_range``, which must include both. Each
    row is exploded into the days up to the next row, so only the sparse input is shuffled.
    """
    day = F.unix_date(series.date_col)
    start, end = map(F.unix_date, date_range) if date_range else (day, day)
    bounds = {
        "_from": F.when(F.lag(day).over(series.window).isNull(), start).otherwise(day),
        "_through": F.coalesce(F.lead(day).over(series.window) - 1, end),
    }
    dense_df = df.withColumns(bounds).withColumn(
        "_day", F.explode(epoch_day_range(F.col("_from"), F.col("_through")))
    )
    return dense_df.select(
        *series.group_cols,
        F.date_from_unix_date("_day").alias(series.date_col),
        *[
            null_to_zero(F.when(F.col("_day") == day, F.col(name))).alias(name)
            for name in amount_cols
        ],
    )


def build_dense_panel(sales: DataFrame, assortment: DataFrame) -> DataFrame:
    """Return quantity and revenue for each store-product pair on every day of the sales period.

    A pair is included if it appears in ``sales`` or ``assortment``. ``observed`` distinguishes days with
    sales rows from zero-filled days.
    """
    group_cols = STORE_PRODUCT_SERIES.group_cols
    start, end = (
        F.lit(date).cast("date")
        for date in sales.agg(F.min("date"), F.max("date")).first()
    )
    combined_df = sales.select(
        *group_cols, "date", "quantity_sold", "revenue"
    ).unionByName(assortment.select(*group_cols), allowMissingColumns=True)
    # A row with a null date only shows that the pair exists, so assign it to the first day and ignore its amounts.
    has_date = F.col("date").isNotNull()
    sparse_df = (
        drop_missing_keys(combined_df, group_cols)
        .withColumn("day", F.coalesce("date", start))
        .transform(spread_by, *group_cols, "day")
        .groupBy(*group_cols, "day")
        .agg(
            F.sum(F.when(has_date, F.col("quantity_sold"))).alias("quantity_sold"),
            F.sum(F.when(has_date, measure("revenue"))).alias("sales"),
            F.count("date").alias("rows"),
        )
        .withColumnRenamed("day", "date")
    )
    panel = fill_calendar(
        sparse_df,
        STORE_PRODUCT_SERIES,
        ["quantity_sold", "sales", "rows"],
        (start, end),
    )
    return panel.select(
        "date",
        *group_cols,
        "quantity_sold",
        "sales",
        (F.col("rows") > 0).alias("observed"),
    )
