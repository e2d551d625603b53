"""Streaming jobs that update weekly monitoring results. Each batch overwrites only the affected weekly partitions."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.config import Bounds
from tillcast.functions.dates import week_start
from tillcast.functions.numeric import EPSILON
from tillcast.operators.drift import is_shifted
from tillcast.operators.joins import attach
from tillcast.operators.metrics import add_actuals, breaks_a_limit, score_errors
from tillcast.operators.missing import drop_missing_keys
from tillcast.operators.reshape import melt_measures
from tillcast.operators.rollups import STORE_DAY_KEYS, daily_revenue
from tillcast.operators.series import STORE_SERIES
from tillcast.session import cached, spread_by
from tillcast.sources import filesystem
from tillcast.sources.folders import WEEKLY, read_paths, write_folders
from tillcast.streaming.state import Ledger, IncrementalTable

_MEAN_SHIFT_KEYS = ("product_id", "week_start", "column_name")
_MEAN_SHIFT_STATE_SCHEMA = (
    "product_id string, week_start date, column_name string, count bigint, sum double"
)
_MEAN_SHIFT_SCHEMA = """product_id string, week_start date, column_name string, value_count bigint,
    current_mean double, train_mean double, train_std double, shifted boolean"""
_PERFORMANCE_SCHEMA = """model_name string, week_start date, pair_count bigint,
    rmse double, mse double, mae double, mape double, r2 double, alert boolean"""


@dataclass(frozen=True)
class MeanShiftMonitor(IncrementalTable):
    """Flags weeks in which a product's mean for one of ``columns`` drifts from its training statistics.

    ``statistics`` has a ``mean`` and a ``std`` per ``product_id`` and ``column_name``.
    """

    statistics: DataFrame
    columns: Sequence[str]
    stds: float

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        melted_df = melt_measures(
            _with_week_start(sales), self.columns, _MEAN_SHIFT_KEYS[:2]
        )
        grouped = drop_missing_keys(melted_df, [*_MEAN_SHIFT_KEYS, "value"]).groupBy(
            *_MEAN_SHIFT_KEYS
        )
        partial_aggs = grouped.agg(
            F.count("*").alias("count"), F.sum("value").alias("sum")
        )
        self._judge(
            Ledger.record(
                partial_aggs, batch_id, self.ledger_dir, "week_start"
            ).touched_entries()
        )

    def judge_again(self, start_date: datetime.date) -> None:
        """Re-evaluate the weeks from ``start_date`` onward against the current ``statistics``. Call after a refit."""
        ledger_paths = filesystem.filter_existing_paths(self.spark, [self.ledger_dir])
        entries = read_paths(
            self.spark, ledger_paths, StructType.fromDDL(_MEAN_SHIFT_STATE_SCHEMA)
        )
        self._judge(
            entries.filter(F.col("week_start") >= week_start(F.lit(start_date)))
        )

    def _judge(self, entries: DataFrame) -> None:
        count = F.sum("count")
        weekly_stats = entries.groupBy(*_MEAN_SHIFT_KEYS)
        weekly_stats = weekly_stats.agg(
            count.alias("value_count"), (F.sum("sum") / count).alias("current_mean")
        )
        train_stats = self.statistics.select(
            "product_id",
            "column_name",
            F.col("mean").alias("train_mean"),
            F.col("std").alias("train_std"),
        )
        shifted = is_shifted(
            F.col("current_mean"),
            F.col("train_mean"),
            F.col("train_std"),
            self.stds,
            EPSILON,
        )
        joined_df = attach(weekly_stats, train_stats, ["product_id", "column_name"])
        _overwrite_weekly_partitions(
            joined_df.withColumn("shifted", shifted), self.table_dir
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(_MEAN_SHIFT_SCHEMA)


@dataclass(frozen=True)
class PerformanceMonitor(IncrementalTable):
    """Computes weekly forecast error metrics per model as actuals arrive, and sets ``alert`` if a limit is breached.

    Late-arriving rows change a store-day's actual sales, so the ledger holds store-day sums rather than errors.
    """

    forecasts: DataFrame
    limits: Mapping[str, Bounds]

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        partial_aggs = _with_week_start(daily_revenue(sales, STORE_SERIES))
        ledger = Ledger.record(partial_aggs, batch_id, self.ledger_dir, "week_start")
        # Each task holds its store-days twice: in the partial and in the final aggregation.
        entries = spread_by(ledger.touched_entries(), *STORE_DAY_KEYS, copies=2)
        actuals = entries.groupBy(*STORE_DAY_KEYS).agg(F.sum("sales").alias("sales"))
        forecasts_with_actuals = add_actuals(
            ledger.on_touched_dates(_with_week_start(self.forecasts)), actuals
        )
        weekly_metrics = score_errors(
            forecasts_with_actuals,
            "actual",
            "predicted_sales",
            ["model_name", "week_start"],
        )
        _overwrite_weekly_partitions(
            weekly_metrics.withColumn("alert", breaks_a_limit(self.limits)),
            self.table_dir,
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(_PERFORMANCE_SCHEMA)


def _with_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", week_start(F.col("date")))


def _overwrite_weekly_partitions(df: DataFrame, table_dir: str) -> None:
    with cached(df):
        write_folders(df, table_dir, WEEKLY, "week_start")
