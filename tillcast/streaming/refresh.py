"""Streaming jobs that incrementally refresh the training and feature tables to match a full batch recompute."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.config import FeatureSettings
from tillcast.functions.numeric import null_to_false
from tillcast.operators.features import add_history_features
from tillcast.operators.reshape import create_small_df, union_all
from tillcast.operators.rollups import (
    PROMOTION_DAY_KEYS,
    PRODUCT_DAY_KEYS,
    STORE_DAY_KEYS,
    build_training_table,
    daily_revenue,
    roll_up_product_days,
    roll_up_store_days,
)
from tillcast.operators.series import STORE_SERIES
from tillcast.session import cached, spread_by
from tillcast.sources import filesystem
from tillcast.sources.folders import (
    MONTHLY,
    read_partitions_for_dates,
    read_partitioned_table,
    write_folders,
)
from tillcast.sources.tables import SCHEMAS
from tillcast.sources.workspace import materialize
from tillcast.streaming.state import Ledger, IncrementalTable, StagingArea, upsert

_SUM_COLUMNS = ("sales", "quantity_sold", "profit")


@dataclass(frozen=True)
class TrainingTableRefresh(IncrementalTable):
    """Maintains the store-day training table, overwriting only the daily partitions affected by each batch.

    The promotion share counts distinct products, so the ledger is kept at product-day grain.
    """

    promotions: DataFrame | None = None
    traffic: DataFrame | None = None

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        staging = StagingArea(self.spark, self.staging_dir, batch_id, self.schema)
        write_folders(
            staging.rows(lambda: self._touched_dates(sales, batch_id)), self.table_dir
        )

    def _touched_dates(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated contents of the affected daily partitions, re-aggregating only the batch's store-days."""
        ledger = Ledger.record(
            roll_up_product_days(sales).select(*PRODUCT_DAY_KEYS, *_SUM_COLUMNS),
            batch_id,
            self.ledger_dir,
        )
        store_days = (
            ledger.reopening_entries()
            .select(*STORE_DAY_KEYS)
            .distinct()
            .hint("rebalance")
        )
        prior_entries = ledger.touched_entries().filter(F.col("batch_id") != batch_id)
        matched_entries = prior_entries.join(
            store_days, list(STORE_DAY_KEYS), "left_semi"
        )
        entries = spread_by(
            ledger.latest_entries.unionByName(matched_entries), *PROMOTION_DAY_KEYS
        )
        product_days = entries.groupBy(*PRODUCT_DAY_KEYS).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        auxiliary_dfs = (
            None if df is None else ledger.on_touched_dates(df)
            for df in (self.promotions, self.traffic)
        )
        existing_df = read_partitions_for_dates(
            self.spark, self.table_dir, self.schema, ledger.touched
        )
        return upsert(
            existing_df,
            roll_up_store_days(product_days, *auxiliary_dfs),
            STORE_DAY_KEYS,
        )

    @cached_property
    def schema(self) -> StructType:
        return build_training_table(
            create_small_df(self.spark, [], SCHEMAS["store_sales"])
        ).schema


@dataclass(frozen=True)
class FeatureRefresh(IncrementalTable):
    """Maintains store-day sales with lag and rolling features (nulls not imputed), partitioned by month.

    A late-arriving row affects its own store-day and later rows whose lookback window includes it. Lags are
    row-based, so for a sparse store those rows can be any number of months later. An index with one row per
    store and month records which days have data, so a batch reads only the partitions it needs.
    """

    settings: FeatureSettings

    @property
    def index_dir(self) -> str:
        return f"{self.root}/index"

    @cached_property
    def schema(self) -> StructType:
        empty_df = daily_revenue(
            create_small_df(self.spark, [], SCHEMAS["store_sales"]), STORE_SERIES
        )
        return add_history_features(
            empty_df, STORE_SERIES, settings=self.settings
        ).schema

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        if not filesystem.exists(self.spark, f"{self.index_dir}/_complete"):
            write_folders(
                _build_monthly_day_bitmap(self.table()), self.index_dir, MONTHLY
            )
            filesystem.touch(self.spark, f"{self.index_dir}/_complete")
        with cached(daily_revenue(sales, STORE_SERIES)) as batch_df:
            staged_df = StagingArea(
                self.spark, self.staging_dir, batch_id, self.schema
            ).rows(lambda: self._refreshed(batch_df))
        write_folders(staged_df, self.table_dir, MONTHLY)
        write_folders(_build_monthly_day_bitmap(staged_df), self.index_dir, MONTHLY)

    def _refreshed(self, batch_df: DataFrame) -> DataFrame:
        """Return the updated contents of every monthly partition changed by the batch's store-day sums."""
        index_df = read_partitioned_table(
            self.spark, self.index_dir, _build_monthly_day_bitmap(batch_df).schema
        )
        affected_months = materialize(
            _find_affected_months(index_df, batch_df, self.settings.lookback),
            "months-in-reach",
        )
        rewrite_flags = dict(
            affected_months.groupBy("month").agg(F.bool_or("is_rewritten")).collect()
        )
        existing_df = read_partitions_for_dates(
            self.spark, self.table_dir, self.schema, rewrite_flags, MONTHLY
        )

        month = F.trunc("date", "month")
        history_df = existing_df.withColumn("month", month).join(
            affected_months, ["store_id", "month"], "left_semi"
        )
        store_days = (
            union_all(
                [
                    history_df.select(*batch_df.columns),
                    batch_df.withColumn("changed", F.lit(True)),
                ]
            )
            .groupBy(*STORE_SERIES.key_cols)
            .agg(F.sum("sales").alias("sales"), F.bool_or("changed").alias("changed"))
        )
        needs_refresh = F.bool_or("changed").over(
            STORE_SERIES.window.rowsBetween(-self.settings.lookback, 0)
        )
        features = add_history_features(
            store_days.withColumn("changed", needs_refresh),
            STORE_SERIES,
            settings=self.settings,
        )
        target_df = existing_df.filter(
            month.isin([start for start, rewrite in rewrite_flags.items() if rewrite])
        )
        return upsert(
            target_df, features.filter("changed").drop("changed"), STORE_SERIES.key_cols
        )


def _build_monthly_day_bitmap(store_days: DataFrame) -> DataFrame:
    """Build a ``days`` bitmap per store and month, with bit n set if day n has a row. ``date`` is the month start."""
    grouped = store_days.groupBy("store_id", F.trunc("date", "month").alias("month"))
    return grouped.agg(
        F.bit_or(_bit_mask(F.dayofmonth("date"))).alias("days")
    ).withColumnRenamed("month", "date")


def _find_affected_months(
    index_df: DataFrame, batch_df: DataFrame, lookback: int
) -> DataFrame:
    """Return each store and ``month`` that has a row within ``lookback`` rows of a row in the batch.

    ``is_rewritten`` is false if all such rows precede the batch's rows and are only needed as lookback history.
    """
    day = F.dayofmonth("date")
    batch_days = batch_df.select(
        "store_id", "date", _bit_mask(day).alias("days"), day.alias("day")
    )
    months = union_all([index_df, batch_days]).groupBy(
        "store_id", F.trunc("date", "month").alias("month")
    )
    months = months.agg(
        F.bit_or("days").alias("days"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )

    store_window = Window.partitionBy("store_id").orderBy("month")
    cumulative_rows = F.sum(F.bit_count("days")).over(store_window)

    def get_row_index(day_of_month: Column) -> Column:
        return cumulative_rows - F.bit_count(
            F.col("days").bitwiseAND(-_bit_mask(day_of_month))
        )

    row_ranges = months.withColumns(
        {
            "start": get_row_index(F.lit(0)),
            "end": cumulative_rows,
            "first": get_row_index(F.col("first")),
            "last": get_row_index(F.col("last")),
        }
    )
    needs_rewrite = F.col("start") - F.max("last").over(store_window) <= lookback
    needs_read = (
        F.min("first").over(store_window.rowsBetween(0, Window.unboundedFollowing))
        - F.col("end")
        < lookback
    )
    flagged_df = row_ranges.select(
        "store_id",
        "month",
        null_to_false(needs_rewrite).alias("is_rewritten"),
        needs_read.alias("is_read"),
    )
    return flagged_df.filter("is_rewritten OR is_read").drop("is_read")


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
