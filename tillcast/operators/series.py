"""Time series definitions and the partitioning strategies used to process them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.operators.joins import attach_summary
from tillcast.operators.ordering import (
    BLOCK_COL,
    ROW_ORDER_COL,
    fill_blocks,
    add_row_index_from_blocks,
    sort_into_blocks,
)
from tillcast.session import get_fanout_partition_count
from tillcast.sources.workspace import materialize

TABLE_POSITION_COL = "_table_position"

_DUPLICATE_ROWS_MESSAGE = "A DailySeries has several rows for %s: roll them up first, or use a LongSeries with tiebreak_cols"

Step = Callable[[DataFrame], DataFrame]
TrailingStep = Callable[[DataFrame, "DailySeries"], DataFrame]


@dataclass(frozen=True)
class Series(ABC):
    """Time series keyed by ``group_cols`` and ordered by date. With no group columns, the table is one series."""

    group_cols: tuple[str, ...] = ()
    date_col: str = "date"

    @property
    def key_cols(self) -> tuple[str, ...]:
        """The columns that identify a row, ordered to sort by series and then by date."""
        return (*self.group_cols, self.date_col)

    @property
    def time_order(self) -> tuple[str, ...]:
        """The key columns with the date first, for sorting chronologically."""
        return (
            self.date_col,
            *[name for name in self.key_cols if name != self.date_col],
        )

    @abstractmethod
    def arranged(self, df: DataFrame, steps: Step) -> DataFrame:
        """Partition ``df`` once for this series, then apply the operators chained in ``steps``."""

    @abstractmethod
    def trailing(self, df: DataFrame, lookback: int, step: TrailingStep) -> DataFrame:
        """Apply a step that reads the current row and at most ``lookback`` preceding rows.

        The step receives the DataFrame and a ``DailySeries`` whose partitions are small enough for a window function.
        """

    @abstractmethod
    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's zero-based index within its series."""

    @abstractmethod
    def filled(
        self, df: DataFrame, columns: Sequence[str], backward: bool = False
    ) -> DataFrame:
        """Forward-fill nulls within each series, then backward-fill any that remain if ``backward`` is set."""


@dataclass(frozen=True)
class DailySeries(Series):
    """Series with at most one row per day, such as the output of a daily rollup.

    Length is bounded by the date range regardless of sales volume, so each series fits in one task and all operators
    share one shuffle and one sort. Duplicate dates within a series fail the job; use ``LongSeries`` for such data.
    """

    @property
    def window(self) -> WindowSpec:
        """Window spec partitioned by series and ordered by date, nulls last."""
        return Window.partitionBy(*self.group_cols).orderBy(
            F.asc_nulls_last(self.date_col)
        )

    def arranged(self, df: DataFrame, steps: Step) -> DataFrame:
        # Shuffle while the rows are still narrow; the steps make them many times wider.
        return steps(
            df.repartition(
                get_fanout_partition_count(df.sparkSession), *self.group_cols
            )
            if self.group_cols
            else df
        )

    def trailing(self, df: DataFrame, lookback: int, step: TrailingStep) -> DataFrame:
        return self._checked(df, lambda series_df: step(series_df, self))

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        row_index = F.row_number().over(self.window).cast("bigint") - 1
        return self._checked(
            df, lambda series_df: series_df.withColumn(output_col, row_index)
        )

    def filled(
        self, df: DataFrame, columns: Sequence[str], backward: bool = False
    ) -> DataFrame:
        expanding_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def fill_nulls(name: str) -> Column:
            forward_filled = F.last(name, ignorenulls=True).over(expanding_window)
            # Only leading nulls remain after a forward fill, so fill them with the series' first non-null value.
            return (
                F.coalesce(
                    forward_filled, F.first(name, ignorenulls=True).over(full_window)
                )
                if backward
                else forward_filled
            )

        return self._checked(
            df,
            lambda series_df: series_df.withColumns(
                {name: fill_nulls(name) for name in columns}
            ),
        )

    def _checked(self, df: DataFrame, step: Step) -> DataFrame:
        """Apply a step and, in the same pass over the sorted rows, fail on duplicate dates within a series."""
        day = F.to_date(self.date_col)
        error_message = F.format_string(
            _DUPLICATE_ROWS_MESSAGE, F.to_json(F.struct(*self.key_cols))
        )
        result_df = step(
            df.withColumn("_day_before", F.lag(self.date_col).over(self.window))
        )
        uniqueness_check = F.when(
            F.to_date("_day_before") == day, F.raise_error(error_message)
        ).otherwise(True)
        return result_df.filter(uniqueness_check).drop("_day_before")


@dataclass(frozen=True)
class LongSeries(Series):
    """Series with any number of rows per day, ordered within a day by ``tiebreak_cols``.

    The data may be heavily skewed, so a series never has to fit in one task. Trailing steps run on
    segments of ``segment_rows`` rows, each prefixed with a copy of its lookback rows.
    """

    tiebreak_cols: tuple[str, ...] = ()
    segment_rows: int = 4096

    @property
    def key_cols(self) -> tuple[str, ...]:
        return (*self.group_cols, self.date_col, *self.tiebreak_cols)

    def arranged(self, df: DataFrame, steps: Step) -> DataFrame:
        if TABLE_POSITION_COL in df.columns:
            return steps(df)
        indexed_df = add_row_index_from_blocks(
            sort_into_blocks(df, self.key_cols), TABLE_POSITION_COL
        )
        return steps(indexed_df).drop(BLOCK_COL, ROW_ORDER_COL, TABLE_POSITION_COL)

    def trailing(self, df: DataFrame, lookback: int, step: TrailingStep) -> DataFrame:
        size = max(self.segment_rows, 4 * lookback)
        offset = F.col(TABLE_POSITION_COL) % size
        segment_start = F.col(TABLE_POSITION_COL) - offset
        segments = F.when(
            offset >= size - lookback, F.array(segment_start, segment_start + size)
        ).otherwise(F.array(segment_start))
        segment_series = DailySeries(("_segment", *self.group_cols), TABLE_POSITION_COL)

        def apply_per_segment(indexed_df: DataFrame) -> DataFrame:
            exploded_df = indexed_df.withColumn("_segment", F.explode(segments))
            return (
                step(exploded_df, segment_series)
                .filter(F.col("_segment") == segment_start)
                .drop("_segment")
            )

        return self.arranged(df, apply_per_segment)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        def add_series_index(indexed_df: DataFrame) -> DataFrame:
            if not self.group_cols:
                return indexed_df.withColumn(output_col, F.col(TABLE_POSITION_COL))
            offsets_df = indexed_df.groupBy(*self.group_cols).agg(
                F.min(TABLE_POSITION_COL).alias(output_col)
            )
            indexed_df = attach_summary(
                indexed_df, offsets_df, self.group_cols, match_nulls=True
            )
            return indexed_df.withColumn(
                output_col, F.col(TABLE_POSITION_COL) - F.col(output_col)
            )

        return self.arranged(df, add_series_index)

    def filled(
        self, df: DataFrame, columns: Sequence[str], backward: bool = False
    ) -> DataFrame:
        if not columns:
            return df
        # Filling reads its input twice, so materialize it to avoid recomputing upstream steps.
        df = materialize(df, "unfilled") if TABLE_POSITION_COL in df.columns else df
        return self.arranged(
            df,
            lambda indexed_df: fill_blocks(
                indexed_df, self.group_cols, columns, backward
            ),
        )


CHAIN_SERIES = DailySeries()
STORE_SERIES = DailySeries(("store_id",))
STORE_PRODUCT_SERIES = DailySeries(("store_id", "product_id"))
