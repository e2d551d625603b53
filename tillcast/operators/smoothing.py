"""Exponentially weighted moving averages (EWMA) of ``VALUE_COL`` over the full history of a series.

With ``a = 2 / (span + 1)``, a value ``x`` that comes ``k`` rows after the previous one updates the average ``y`` to
``(b*y + a*x) / (b + a)``, where ``b = (1 - a)**k``. A missing value carries ``y`` forward. No window aggregate can
express this recurrence, so it is computed on Arrow batches of the sorted partitions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.operators.ordering import BLOCK_COL
from tillcast.operators.reshape import create_small_df
from tillcast.operators.series import TABLE_POSITION_COL, DailySeries
from tillcast.sources.workspace import materialize

VALUE_COL = "_value"

_CARRY_SCHEMA = f"{BLOCK_COL} int, _through bigint, _before array<double>, _correction array<double>"


def smooth(df: DataFrame, series: DailySeries, spans: Mapping[str, int]) -> DataFrame:
    """Add one EWMA column per entry in ``spans``. Each series must fit in a single task."""
    return _apply_ewm(
        df, series, {name: (VALUE_COL, span) for name, span in spans.items()}
    )


def add_ewm_across_blocks(
    blocks_df: DataFrame, group_cols: Sequence[str], spans: Mapping[str, int]
) -> DataFrame:
    """Add EWMA columns like ``smooth``, for series of any length that are already sorted into blocks and indexed.

    Each block is smoothed independently, as if its series started there. The EWMA is linear in the block's first
    value, so a correction to that value, scaled by its remaining weight, gives the exact result for any span.
    """
    block_series = DailySeries((BLOCK_COL, *group_cols), TABLE_POSITION_COL)
    value = F.col(VALUE_COL)
    is_first = F.when(
        value.isNotNull(),
        (F.count(value).over(block_series.window) == 1).cast("double"),
    )
    weight_specs = {
        f"_weight_{name}": ("_is_first", span) for name, span in spans.items()
    }
    average_specs = {name: (VALUE_COL, span) for name, span in spans.items()}
    block_ewm_df = materialize(
        _apply_ewm(
            blocks_df.withColumn("_is_first", is_first),
            block_series,
            average_specs | weight_specs,
        ),
        "smoothed",
    )

    carry_df = create_small_df(
        blocks_df.sparkSession,
        _compute_carry_states(block_ewm_df, group_cols, spans, [*weight_specs]),
        _CARRY_SCHEMA,
    )
    corrected_exprs = {
        name: F.when(
            F.col(TABLE_POSITION_COL) <= F.col("_through"),
            F.coalesce(
                F.col(name) + F.col(weight_col) * F.col("_correction")[index],
                F.col("_before")[index],
            ),
        ).otherwise(F.col(name))
        for index, (name, weight_col) in enumerate(
            zip(spans, weight_specs, strict=True)
        )
    }
    return (
        block_ewm_df.join(F.broadcast(carry_df), BLOCK_COL, "left")
        .withColumns(corrected_exprs)
        .select(*blocks_df.columns, *spans)
    )


def _compute_carry_states(
    block_ewm_df: DataFrame,
    group_cols: Sequence[str],
    spans: Mapping[str, int],
    weight_cols: Sequence[str],
) -> Iterator[tuple]:
    """Yield the carry state for each block that continues a series from an earlier block.

    A state holds the block ID, the series' last position in the block, its previous averages and the corrections to
    its first value. Only one series can cross a block boundary, so at most two rows per block are collected.
    """
    non_null_position = F.when(F.col(VALUE_COL).isNotNull(), F.col(TABLE_POSITION_COL))
    summary_df = block_ewm_df.groupBy(BLOCK_COL, *group_cols).agg(
        F.max(TABLE_POSITION_COL).alias("_through"),
        F.struct(
            F.min(non_null_position).alias("first_place"),
            F.max(non_null_position).alias("last_place"),
            F.min_by(VALUE_COL, non_null_position).alias("first_value"),
            F.array(*[F.max_by(name, non_null_position) for name in spans]).alias(
                "averages"
            ),
            F.array(*[F.max_by(name, non_null_position) for name in weight_cols]).alias(
                "weights"
            ),
        ).alias("_summary"),
    )
    series_window = Window.partitionBy(*group_cols)
    block_bounds = {
        "_series": F.min(BLOCK_COL).over(series_window),
        "_last_block": F.max(BLOCK_COL).over(series_window),
    }
    multi_block_df = summary_df.withColumns(block_bounds).where("_series < _last_block")

    alpha = 2 / (np.array([*spans.values()]) + 1)
    state_by_series = {}
    for series_id, block_id, end_position, summary in sorted(
        multi_block_df.select("_series", BLOCK_COL, "_through", "_summary").collect()
    ):
        correction = np.zeros(len(spans))
        if series_id in state_by_series:
            prev_averages, prev_position = state_by_series[series_id]
            if summary.first_place is not None:
                decay = (1 - alpha) ** (summary.first_place - prev_position)
                correction = (
                    (prev_averages - summary.first_value) * decay / (decay + alpha)
                )
            yield block_id, end_position, prev_averages.tolist(), correction.tolist()
        if summary.first_place is not None:
            state_by_series[series_id] = (
                summary.averages + summary.weights * correction,
                summary.last_place,
            )


def _apply_ewm(
    df: DataFrame, series: DailySeries, ewm_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add the EWMA columns in ``ewm_specs``, which maps each output name to its input column and span."""
    schema = StructType(
        [*df.schema, *[StructField(name, DoubleType()) for name in ewm_specs]]
    )
    numbered_df = df.withColumn("_row", F.row_number().over(series.window))
    sorted_df = numbered_df.sortWithinPartitions(
        *series.group_cols, F.asc_nulls_last(series.date_col)
    )
    return sorted_df.mapInArrow(_make_ewm_mapper(ewm_specs), schema)


def _make_ewm_mapper(
    ewm_specs: Mapping[str, tuple[str, int]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the Arrow mapper for ``_apply_ewm``. It is self-contained, so executors don't need this package."""

    def compute_ewm(
        values: np.ndarray,
        series_ids: np.ndarray,
        span: int,
        prev_average: float,
        gap: int,
    ) -> tuple:
        """Return the averages and the number of rows since the last valid value.

        Series 0 continues from the previous batch, resuming from ``prev_average`` after ``gap`` nulls.
        """
        valid_indexes = np.flatnonzero(np.isfinite(values))
        continued_row_count = np.searchsorted(series_ids, 1)
        first_index = valid_indexes.min(initial=continued_row_count)
        alpha = 2 / (span + 1)
        if (
            first_index < continued_row_count
            and not np.isnan(prev_average)
            and prev_average != values[first_index]
        ):
            decay = (1 - alpha) ** (gap + first_index + 1)
            values[first_index] = (
                decay * prev_average + alpha * values[first_index]
            ) / (decay + alpha)
        averages = (
            pd.Series(values)
            .groupby(series_ids)
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy(copy=True)
        )
        averages[:first_index] = prev_average
        return averages, len(values) - 1 - valid_indexes.max(initial=-1 - gap)

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch may end mid-series. Only the latest EWMA state is carried over; rows are never buffered.
        carry_states = dict.fromkeys(ewm_specs, (np.nan, 0))
        for batch in batches:
            series_ids = (batch["_row"].to_numpy() == 1).cumsum()
            result = batch.drop_columns(["_row"])
            for name, (input_col, span) in ewm_specs.items():
                values = batch[input_col].to_numpy(zero_copy_only=False, writable=True)
                averages, gap = compute_ewm(
                    values, series_ids, span, *carry_states[name]
                )
                carry_states[name] = averages[-1], gap
                result = result.append_column(
                    name, pa.array(averages, pa.float64(), from_pandas=True)
                )
            yield result

    return smooth_batches
