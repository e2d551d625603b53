"""Rolling statistics on Arrow batches of sorted series.

A sliding window aggregate starts anew for every row, one value at a time, which is slow for spreads and medians.
Here all frames of a batch are the columns of one matrix, oldest value first, with NaN where there is none.
"""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.operators.series import DailySeries


def add_statistics(
    rows: DataFrame,
    series: DailySeries,
    value: Column,
    features: Mapping[str, tuple[int, str]],
    skipped: int,
) -> DataFrame:
    """Add, under each name of ``features``, its statistic of so many values, the last ``skipped`` rows back."""
    widest = max(size for size, _ in features.values())
    rows_back = skipped + np.arange(widest)[::-1, None]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = np.full(rows_back.max(), np.nan)
        for batch in batches:
            values = np.append(earlier, batch["_value"].to_numpy(zero_copy_only=False))
            earlier = values[len(batch) :]
            result = batch.drop_columns(["_value", "_row"])
            in_series = rows_back < batch["_row"].to_numpy()
            frames = np.where(
                in_series, sliding_window_view(values, len(batch))[:widest], np.nan
            )
            for name, (size, statistic) in features.items():
                result = result.append_column(
                    name, _compute_statistic(frames[-size:], statistic)
                )
            yield result

    marked = rows.withColumns(
        {"_value": value, "_row": F.row_number().over(series.window)}
    ).drop(*features)
    in_order = marked.sortWithinPartitions(
        *series.group_cols, F.asc_nulls_last(series.date_col)
    )
    schema = StructType(
        [
            *rows.drop(*features).schema,
            *[StructField(name, DoubleType()) for name in features],
        ]
    )
    return in_order.mapInArrow(describe, schema).select(
        *map(_quote_identifier, dict.fromkeys([*rows.columns, *features]))
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _compute_statistic(frames: np.ndarray, statistic: str) -> pa.Array:
    counts = len(frames) - np.isnan(frames).sum(axis=0)
    with np.errstate(all="ignore"):
        return pa.array(
            _STATISTICS[statistic](frames, counts),
            mask=counts < _MIN_PERIODS.get(statistic, 1),
        )


def _sum(frames: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(frames), 0, frames).sum(axis=0)


def _variance(frames: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Measured from one of them, equal values have a variance of exactly 0.
    is_missing = np.isnan(frames)
    shifted = np.where(is_missing, 0, frames - np.fmin.reduce(frames))
    deviations = np.where(is_missing, 0, shifted - shifted.sum(axis=0) / counts)
    return np.square(deviations).sum(axis=0) / (counts - 1)


def _median(frames: np.ndarray, counts: np.ndarray) -> np.ndarray:
    in_order = np.sort(frames, axis=0)
    own = np.arange(len(counts))
    return (in_order[(counts - 1) // 2, own] + in_order[counts // 2, own]) / 2


_MIN_PERIODS = {"count": 0, "std": 2, "var": 2}
_STATISTICS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "mean": lambda frames, counts: _sum(frames) / counts,
    "std": lambda frames, counts: np.sqrt(_variance(frames, counts)),
    "var": _variance,
    "min": lambda frames, _: np.fmin.reduce(frames),
    "max": lambda frames, _: np.fmax.reduce(frames),
    "sum": lambda frames, _: _sum(frames),
    "count": lambda _, counts: counts.astype(float),
    "median": _median,
}

# The task code travels to the executors, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
