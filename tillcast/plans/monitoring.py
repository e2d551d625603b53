"""Jobs that monitor forecast accuracy and sales data drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULTS, Settings
from tillcast.operators import drift, metrics
from tillcast.operators.missing import drop_missing_keys, drop_missing_target
from tillcast.operators.rollups import STORE_DAY_KEYS, daily_revenue
from tillcast.operators.series import STORE_SERIES
from tillcast.operators.splits import split_recent
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.baselines import stored_baseline
from tillcast.sources.tables import SALES_MEASURES, read_table, read_tables

_MODEL_STORE_KEYS = ("model_name", "store_id")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for issued forecasts against actual sales, per model and store.

    Every forecast revision is scored. Forecasts with no actual revenue for their store and date are excluded.
    """
    return metrics.score_errors(
        _load_forecasts_with_actuals(spark, data_dir),
        "actual",
        "predicted_sales",
        _MODEL_STORE_KEYS,
    )


def performance_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an alert for each model, store and error metric that breaches its configured threshold.

    An empty result means no threshold was breached. Undefined metrics do not trigger alerts.
    """
    error_metrics = regression_metrics(spark, data_dir)
    return metrics.list_alerts(
        error_metrics, settings.monitoring.error_limits, _MODEL_STORE_KEYS
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent forecasts with prediction intervals based on each model's historical residuals.

    The models produce point forecasts; empirical intervals quantify their error without assuming normality.
    """
    history, recent = split_recent(
        _load_forecasts_with_actuals(spark, data_dir), settings.monitoring.recent_days
    )
    levels = settings.forecast.interval_levels
    return metrics.add_bands(
        recent, history, "actual", "predicted_sales", levels, ["model_name"]
    )


def ks_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov (KS) distance between historical and recent values of each sales measure.

    This detects any distribution shift, such as one caused by a new discount, and signals when to retrain.
    """
    periods = split_recent(
        read_table(spark, data_dir, "store_sales"), settings.monitoring.recent_days
    )
    return drift.ks_distances(
        *periods, SALES_MEASURES, settings.monitoring.drift_threshold
    )


def ks_drift_by_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the KS distances of quantity and revenue for each product with values in both periods.

    Chain-wide data can mask a single product's price change. Small samples inflate the distance, so check the counts.
    """
    periods = split_recent(
        read_table(spark, data_dir, "store_sales"), settings.monitoring.recent_days
    )
    history, recent = (drop_missing_keys(period, ["product_id"]) for period in periods)
    threshold = settings.monitoring.drift_threshold
    distances = drift.ks_distances(
        history, recent, ["quantity_sold", "revenue"], threshold, ["product_id"]
    )
    return distances.filter(F.col("ks_distance").isNotNull())


def approx_ks_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    refit: bool = False,
) -> DataFrame:
    """Approximate the KS distances between recent sales and a compact, persisted baseline summary.

    Later runs with the same ``output_dir`` reuse the baseline and read measures for the recent period only.
    Set ``refit`` to overwrite the baseline after retraining.
    """
    history, recent = split_recent(
        read_table(spark, data_dir, "store_sales"), settings.monitoring.recent_days
    )
    path = f"{resolve_output_dir(spark, output_dir, 'drift')}/baseline_summary"
    summarize = partial(drift.summarize_distributions, columns=SALES_MEASURES)
    baseline = stored_baseline(history, summarize, path, refit)
    return drift.ks_distances_of_summaries(
        baseline, summarize(recent), settings.monitoring.drift_threshold
    )


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, sales = read_tables(spark, data_dir, "issued_forecasts", "store_sales")
    valid_forecasts = drop_missing_target(
        drop_missing_keys(forecasts, STORE_DAY_KEYS), "predicted_sales"
    )
    # Use literal date bounds so that the filter is pushed down to the scan of the much larger sales table.
    min_date, max_date = (
        F.lit(date).cast("date")
        for date in valid_forecasts.agg(F.min("date"), F.max("date")).first()
    )
    daily_store_sales = daily_revenue(
        sales.filter(F.col("date").between(min_date, max_date)), STORE_SERIES
    )
    return metrics.add_actuals(valid_forecasts.drop("issued_on"), daily_store_sales)
