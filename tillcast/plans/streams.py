"""Streaming jobs. Each processes the rows that have arrived since its last run, updates its tables and stops.

If ``inbox`` is set, a job reads new Parquet files under that directory. Otherwise it replays the raw table in
``data_dir`` in arrival order. Progress is checkpointed in ``output_dir``, so every run of a job must use the same
``output_dir`` and the same source.
"""

import datetime
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULTS, Settings
from tillcast.functions.dates import is_late_arrival
from tillcast.functions.numeric import measure, total
from tillcast.operators.profile import profile_numbers
from tillcast.operators.reshape import union_with_labels
from tillcast.plans.outputs import resolve_output_dir
from tillcast.session import spread_by
from tillcast.sources.baselines import stored_baseline
from tillcast.sources.tables import SCHEMAS, read_optional_table, read_table
from tillcast.streaming.arrivals import read_file_stream, replay_table
from tillcast.streaming.intake import SalesIngestionJob, UploadIngestionJob
from tillcast.streaming.monitors import MeanShiftMonitor, PerformanceMonitor
from tillcast.streaming.refresh import FeatureRefresh, TrainingTableRefresh

_DELIVERY_COLUMNS = {
    "store_sales": ("received_at", "file_id"),
    "sales_uploads": ("row_id",),
}


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally refresh the store-day training table with new and late-arriving sales.

    The result matches ``training_table``, but each run rewrites only the dates that received new sales.
    """
    root = resolve_output_dir(spark, output_dir, "training-table")
    static_tables = (
        read_optional_table(spark, data_dir, name)
        for name in ("promotions", "store_traffic")
    )
    refresh_job = TrainingTableRefresh(spark, root, *static_tables)
    _run_stream_job(spark, data_dir, "store_sales", inbox, root, refresh_job.run)
    return refresh_job.table()


def stream_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh store-day lags and rolling means, recomputing subsequent dates affected by late-arriving rows.

    Models can then read current features without waiting for a batch run over all sales.
    """
    root = resolve_output_dir(spark, output_dir, "feature-table")
    refresh_job = FeatureRefresh(
        spark, root, replace(settings.features, rolling_statistics=("mean",))
    )
    _run_stream_job(spark, data_dir, "store_sales", inbox, root, refresh_job.run)
    return refresh_job.table()


def stream_land_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest sales into daily partitions exactly once and count total, duplicate and late rows per date."""
    root = resolve_output_dir(spark, output_dir, "sales")
    ingestion_job = SalesIngestionJob(spark, root)
    _run_stream_job(spark, data_dir, "store_sales", inbox, root, ingestion_job.run)
    return (
        ingestion_job.dated()
        .unionByName(ingestion_job.undated())
        .transform(spread_by, "date", "sale_id")
        .groupBy("date")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count_distinct("sale_id")).alias("duplicate_rows"),
            F.count_if(is_late_arrival(F.col("date"), F.col("received_at"))).alias(
                "late_rows"
            ),
            total(measure("revenue")).alias("revenue"),
        )
    )


def stream_upload_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate incoming upload rows against the data contract, cast and store valid rows, and quarantine the rest.

    An invalid row does not block the rest of its upload. Quarantined rows keep their raw values for correction.
    """
    root = resolve_output_dir(spark, output_dir, "uploads")
    ingestion_job = UploadIngestionJob(spark, root, settings.contract)
    _run_stream_job(spark, data_dir, "sales_uploads", inbox, root, ingestion_job.run)
    dfs_by_status = {
        "accepted": ingestion_job.accepted().withColumn("failed_columns", F.lit("")),
        "quarantined": ingestion_job.quarantined().select(
            "row_id", "upload_id", "failed_columns"
        ),
    }
    return union_with_labels(dfs_by_status, "status").select(
        "row_id", "upload_id", "status", "failed_columns", *settings.contract.types
    )


def stream_mean_shift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    settings: Settings = DEFAULTS,
    start: datetime.date = datetime.date(2024, 1, 1),
    refit: bool = False,
) -> DataFrame:
    """Compare each product's weekly mean quantity and price since ``start`` with a baseline of earlier sales.

    A week flagged as ``shifted`` indicates drift: a model trained before ``start`` is stale for that product. After
    retraining, pass ``refit`` with the new ``start`` to recompute the baseline and re-evaluate the weeks since then.
    """
    root = resolve_output_dir(spark, output_dir, "mean-shift")
    monitored_cols = ("quantity_sold", "unit_price")
    training_sales = read_table(spark, data_dir, "store_sales").filter(
        F.col("date") < start
    )
    profile_by_product = partial(
        profile_numbers, columns=monitored_cols, group_cols=["product_id"]
    )
    baseline = stored_baseline(
        training_sales, profile_by_product, f"{root}/training_statistics", refit
    )
    monitor = MeanShiftMonitor(
        spark, root, baseline, monitored_cols, settings.monitoring.shift_stds
    )
    _run_stream_job(
        spark,
        data_dir,
        "store_sales",
        inbox,
        root,
        lambda sales: monitor.run(sales.filter(F.col("date") >= start)),
    )
    if refit:
        monitor.judge_again(start)
    return monitor.table()


def stream_performance_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each model's weekly forecast error metrics and alerts as actual sales arrive.

    Model degradation is visible within the same week. Late-arriving sales update the weeks they belong to.
    """
    root = resolve_output_dir(spark, output_dir, "performance")
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    monitor = PerformanceMonitor(
        spark, root, forecasts, settings.monitoring.error_limits
    )
    _run_stream_job(spark, data_dir, "store_sales", inbox, root, monitor.run)
    return monitor.table().drop("mse")


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    inbox: str | None,
    root: str,
    job: Callable[[DataFrame], None],
) -> None:
    if inbox:
        job(read_file_stream(spark, inbox, SCHEMAS[table]))
    else:
        replay_table(
            read_table(spark, data_dir, table),
            _DELIVERY_COLUMNS[table],
            f"{root}/inbox",
            job,
        )
