"""Validation jobs that audit delivered files and profile the source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULTS, Settings
from tillcast.functions.numeric import EPSILON
from tillcast.operators import continuity, outliers, profile
from tillcast.operators.audit import audit_register, summarize_audit
from tillcast.operators.missing import drop_missing_keys
from tillcast.operators.quantiles import Distribution
from tillcast.operators.report import validate
from tillcast.operators.reshape import melt_measures, union_with_labels
from tillcast.operators.series import CHAIN_SERIES, STORE_PRODUCT_SERIES
from tillcast.session import run_concurrently
from tillcast.sources.tables import (
    SALES_MEASURES,
    AUXILIARY_TABLES,
    read_with_inferred_schema,
    read_table,
    read_tables,
)
from tillcast.sources.workspace import materialize

log = logging.getLogger(__name__)


def audit_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivered sales files for empty files, missing required columns and negative amounts.

    The results identify files that need redelivery. Issues do not fail the run or filter out rows.
    """
    return audit_register(*read_tables(spark, data_dir, "sales_files", "store_sales"))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the file audit in one row for logging: file, row and issue counts, and the first five issues."""
    return summarize_audit(materialize(audit_sales_files(spark, data_dir), "audit"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and stored columns of the promotions, store events and traffic tables.

    Use this before training to detect empty tables or schema drift.
    """
    return profile.describe_shapes(
        {
            name: read_with_inferred_schema(spark, data_dir, name)
            for name in AUXILIARY_TABLES
        }
    )


def validation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full sales validation report: size, schema, column quality, value ranges and date continuity.

    The run timestamp and estimated data size are logged and attached to the ``value`` column's metadata.
    """
    raw_sales = read_with_inferred_schema(spark, data_dir, "store_sales")
    sales = raw_sales.drop("sale_id", "file_id", "received_at").withColumnRenamed(
        "revenue", "sales"
    )
    report = validate(sales, settings.contract)
    metadata = {
        "generated_at": report.generated_at.isoformat(),
        "estimated_megabytes": report.estimated_megabytes,
    }
    log.info(
        "Validated sales %s: %s",
        metadata,
        "; ".join(report.schema_errors + report.quality_issues) or "no issues",
    )
    return report.metrics.withMetadata("value", metadata)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each traffic and inventory column: nulls, distinct counts, summary statistics, outliers and duplicates.

    Start here to diagnose a faulty door counter or duplicated inventory records. All metrics are exact.
    """
    table_names = ("store_traffic", "inventory")
    profiles = run_concurrently(
        spark, profile.profile_quality, read_tables(spark, data_dir, *table_names)
    )
    return union_with_labels(
        dict(zip(table_names, profiles, strict=True)), "table_name"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and distinct counts for each sales column.

    Exact counts shuffle every distinct value; use the cheaper ``approx_column_profile`` for routine checks.
    """
    return profile.profile_columns(read_table(spark, data_dir, "store_sales"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of each sales measure per product, as a baseline for new sales."""
    sales = drop_missing_keys(
        read_table(spark, data_dir, "store_sales"), ["product_id"]
    )
    return profile.profile_numbers(sales, SALES_MEASURES, ["product_id"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for each sales column in a single scan."""
    return profile.profile_columns_approximately(
        read_table(spark, data_dir, "store_sales")
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each source table, ignoring ``promotion_id``, ``event_id`` and ``row_id``.

    The rollups do not deduplicate, so these counts show how much their totals are inflated.
    """
    names = (
        "store_sales",
        "store_traffic",
        "inventory",
        "promotions",
        "store_events",
        "sales_uploads",
    )
    tables = {
        name: read_table(spark, data_dir, name).drop(
            "promotion_id", "event_id", "row_id"
        )
        for name in names
    }
    return union_with_labels(
        {name: profile.count_duplicates(df) for name, df in tables.items()},
        "table_name",
    )


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier counts for each sales measure with non-null values."""
    melted = melt_measures(read_table(spark, data_dir, "store_sales"), SALES_MEASURES)
    return outliers.iqr_outliers(
        Distribution.of_values(melted, ["column_name"], "value")
    ).drop("unique_values")


def outliers_iqr_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue quartiles and IQR outlier counts for each product.

    Per-product bounds catch outliers that global bounds would miss, such as a bulk order of a cheap product.
    """
    sales = drop_missing_keys(
        read_table(spark, data_dir, "store_sales"), ["product_id"]
    )
    revenue_distribution = Distribution.of_values(sales, ["product_id"], "revenue")
    return outliers.iqr_outliers(revenue_distribution, tolerance=EPSILON).drop(
        "unique_values"
    )


def approx_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR outlier counts for each sales measure.

    This avoids a sort, so it suits routine checks where ``outliers_iqr`` would be too expensive.
    """
    return outliers.approximate_iqr_outliers(
        read_table(spark, data_dir, "store_sales"), SALES_MEASURES
    )


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales measure's mean, standard deviation and count of values with an absolute z-score above 3.

    Extreme values inflate the standard deviation, so this tends to report fewer outliers than the IQR method.
    """
    return outliers.zscore_outliers(
        read_table(spark, data_dir, "store_sales"), SALES_MEASURES
    )


def gaps_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap count and longest gap for each store-product series with missing dates.

    In these series a seven-row lag can span more than a week, so they may need zero-filling first.
    """
    return continuity.summarize_gaps(
        read_table(spark, data_dir, "store_sales"), STORE_PRODUCT_SERIES
    )


def gaps_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """List chain-wide sales gaps, each with the date sales resumed and the days since the previous sales date."""
    return continuity.list_gaps(
        read_table(spark, data_dir, "store_sales"), CHAIN_SERIES
    )


def date_range_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the first date after each gap for the sales, traffic and inventory tables.

    A date missing from an entire table almost always means a lost delivery and is worth backfilling.
    """
    table_names = ("store_sales", "store_traffic", "inventory")
    coverage = {
        name: continuity.date_coverage(read_table(spark, data_dir, name))
        for name in table_names
    }
    gap_dates_str = F.array_join(F.col("gap_dates").cast("array<string>"), ",")
    return union_with_labels(coverage, "table_name").withColumn(
        "gap_dates", gap_dates_str
    )


def explain_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's missing sales dates, with indicators that distinguish closures from data loss.

    Zero-filling is correct for a closed store, but not for one that recorded customer traffic.
    """
    tables = read_tables(
        spark, data_dir, "store_sales", "store_events", "store_traffic"
    )
    return continuity.explain_missing_days(*tables)
