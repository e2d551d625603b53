"""Time-based splits: train/validation/test sets, expanding-window folds and recent-day holdouts."""

import datetime
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tillcast.config import DEFAULTS, Settings, TrainingSettings
from tillcast.operators.features import add_default_features, parse_dates
from tillcast.operators.missing import (
    drop_missing_target,
    fillable_columns,
    impute_means,
    partial_mean_aggregates,
)
from tillcast.operators.ordering import add_row_index
from tillcast.operators.reshape import lead_with, numeric_columns, create_small_df
from tillcast.operators.schema import require_columns
from tillcast.operators.series import Series
from tillcast.operators.windows import add_lags, lag_column_name
from tillcast.sources.tables import write_table
from tillcast.sources.workspace import materialize

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class TrainingSets:
    """Train, validation and test sets, stored as one DataFrame with a ``split`` column."""

    rows: DataFrame
    written_rows: Mapping[str, int] | None = None

    @property
    def train(self) -> DataFrame:
        return self._only("train")

    @property
    def validation(self) -> DataFrame:
        return self._only("validation")

    @property
    def test(self) -> DataFrame:
        return self._only("test")

    @property
    def held_out(self) -> DataFrame:
        """The validation and test rows, including the ``split`` column."""
        return self.rows.filter(F.col("split") != "train")

    def row_counts(self) -> dict[str, int]:
        """Count the rows per split in one pass, or reuse the counts observed during ``write``."""
        return dict.fromkeys(SPLITS, 0) | dict(
            self.written_rows or self.rows.groupBy("split").count().collect()
        )

    def write(self, path: str) -> "TrainingSets":
        """Write the sets partitioned by ``split`` and read them back.

        All existing sets are overwritten, but only once the new write is complete.
        """
        observation = Observation()
        observed_df = self.rows.observe(
            observation,
            *[F.count_if(F.col("split") == name).alias(name) for name in SPLITS],
        )
        return TrainingSets(
            write_table(observed_df, path, partition_by=["split"]), observation.get
        )

    def _only(self, split: str) -> DataFrame:
        return self.rows.filter(F.col("split") == split).drop("split")


class Fold(NamedTuple):
    """A fold that trains on all dates before ``test_start`` and tests on ``test_start`` through ``test_end``."""

    fold: int
    test_start: datetime.date
    test_end: datetime.date


def prepare_training_sets(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: Settings = DEFAULTS,
    categorical_cols: Sequence[str] = (),
    leak_free: bool = False,
    known_cols: Sequence[str] = (),
    imputed_cols: Sequence[str] | None = None,
) -> TrainingSets:
    """Split chronologically, add the default features, then drop rows with a missing target.

    Missing values in ``imputed_cols``, by default the numeric columns other than the target, are imputed
    with the column mean.

    With ``leak_free``, each row contains only data available before its date, and means come from the train set.
    Only the keys, ``categorical_cols`` and ``known_cols``, such as planned promotions, count as known in advance.
    Other numeric columns, such as profit or traffic, are replaced by a forward-filled ``{name}_lag_1``, which is
    not imputed. All remaining columns are dropped.
    """
    require_columns(df, [*series.key_cols, target, *categorical_cols, *known_cols])
    df = parse_dates(df, series.date_col, settings.features.date_formats)
    key_cols = [name for name in df.columns if name in series.key_cols]
    base_cols = {target, *key_cols, *categorical_cols}
    outcome_cols = [
        name
        for name in df.columns
        if leak_free and name not in {*base_cols, *known_cols}
    ]
    if imputed_cols is None:
        excluded_cols = {*base_cols, *outcome_cols, *settings.features.date_parts}
        imputed_cols = [
            name for name in fillable_columns(df) if name not in excluded_cols
        ]
    daily_stats_df = _summarize_days(
        df, series.date_col, [] if leak_free else partial_mean_aggregates(imputed_cols)
    )
    split_df = lead_with(
        add_split(df, series.time_order, settings.training, daily_stats_df),
        [*key_cols, "split"],
    )

    def build_features(series_df: DataFrame) -> DataFrame:
        input_df = _drop_leaky_outcomes(series_df, series, outcome_cols)
        return add_default_features(
            input_df, series, target, settings.features, categorical_cols, leak_free
        )

    features_df = series.arranged(split_df, build_features)
    if leak_free:
        features_df = impute_means(
            features_df, imputed_cols, TrainingSets(split_df).train
        )
    else:
        features_df = impute_means(features_df, imputed_cols, parts=daily_stats_df)
    return TrainingSets(drop_missing_target(features_df, target))


def _drop_leaky_outcomes(
    df: DataFrame, series: Series, outcome_cols: Sequence[str]
) -> DataFrame:
    numeric_cols = [name for name in numeric_columns(df) if name in outcome_cols]
    for name in numeric_cols:
        df = add_lags(df, series, name, [1])
    return (
        series.filled(df, [lag_column_name(name, 1) for name in numeric_cols])
        if numeric_cols
        else df
    ).drop(*outcome_cols)


def add_split(
    df: DataFrame,
    order_cols: Sequence[str],
    settings: TrainingSettings = DEFAULTS.training,
    day_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column that labels rows ``train``, ``validation`` and ``test`` in chronological order.

    ``order_cols`` is the date column followed by its tiebreakers; nulls sort last. Split sizes are based on
    row counts, so a date can span two splits, but rows that tie on every order column stay together.

    Only the two boundary rows are looked up. Rows are labelled by comparison with them, so ``df`` is neither
    sorted nor shuffled. The lookup scans the order columns twice, so materialize an expensive ``df`` first.
    To save one scan, pass ``day_counts``: each ``day`` in ``df``, including null, with its row ``count``.
    """
    day_counts = (
        _summarize_days(df, order_cols[0]) if day_counts is None else day_counts
    )
    day_count_rows = day_counts.select("day", "count").collect()
    day_count_rows.sort(key=lambda row: (row[0] is None, row[0]))
    row_count = sum(count for _, count in day_count_rows)
    train_count = int(row_count * (1 - settings.test_size - settings.validation_size))
    boundaries = [train_count, train_count + int(row_count * settings.validation_size)]

    keys_df = df.select(*order_cols)
    sort_key = _nulls_last_key([F.col(name) for name in order_cols])
    split = F.lit(SPLITS[0])
    boundary_rows = _get_rows_at_positions(
        keys_df,
        day_count_rows,
        [boundary for boundary in boundaries if boundary < row_count],
    )
    for name, boundary_row in zip(SPLITS[1:], boundary_rows, strict=False):
        boundary_values = [
            F.lit(boundary_row[field.name]).cast(field.dataType)
            for field in keys_df.schema
        ]
        split = F.when(sort_key >= _nulls_last_key(boundary_values), name).otherwise(
            split
        )
    return df.withColumn("split", split)


def _summarize_days(
    df: DataFrame, date_col: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Eagerly compute the row ``count`` and ``aggregates`` per ``day``. The date range bounds the result size."""
    daily_stats_df = df.groupBy(F.to_date(date_col).alias("day")).agg(
        F.count("*").alias("count"), *aggregates
    )
    return create_small_df(
        df.sparkSession, daily_stats_df.collect(), daily_stats_df.schema
    )


def _get_rows_at_positions(
    keys_df: DataFrame, day_counts: Sequence[Row], positions: Sequence[int]
) -> list[Row]:
    """Return the rows at ``positions`` in the sort order of ``keys_df``. Only the days containing them are sorted."""
    if not positions:
        return []
    day_offsets = [0, *accumulate(count for _, count in day_counts)]
    day_indexes = [bisect_right(day_offsets, position) - 1 for position in positions]
    selected_indexes = sorted(set(day_indexes))
    subset_offsets = dict(
        zip(
            selected_indexes,
            accumulate((day_counts[index][1] for index in selected_indexes), initial=0),
            strict=False,
        )
    )
    subset_positions = [
        subset_offsets[index] + position - day_offsets[index]
        for index, position in zip(day_indexes, positions, strict=True)
    ]

    date = F.to_date(keys_df.columns[0])
    dates = [day_counts[index][0] for index in selected_indexes]
    subset_df = keys_df.filter(
        date.isin(dates) | date.isNull() if None in dates else date.isin(dates)
    )
    # A sort reads its input twice (once for sampling), so materialize the subset to avoid a second full table scan.
    subset_df = materialize(subset_df, "cut-days")
    matched_rows = (
        add_row_index(subset_df, keys_df.columns, "_place")
        .filter(F.col("_place").isin(subset_positions))
        .collect()
    )
    rows_by_position = {row["_place"]: row for row in matched_rows}
    return [rows_by_position[position] for position in subset_positions]


def _nulls_last_key(values: Sequence[Column]) -> Column:
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])


def expanding_folds(
    df: DataFrame, num_folds: int, date_col: str = "date"
) -> list[Fold]:
    """Split the distinct dates into ``num_folds + 1`` consecutive blocks; fold k is tested on block k + 1.

    Any remainder is distributed across the earliest blocks. Folds with an empty test block are omitted.
    """
    dates = distinct_dates(df, date_col)
    block_size, remainder = divmod(len(dates), num_folds + 1)
    block_starts = [
        block * block_size + min(block, remainder) for block in range(num_folds + 2)
    ]
    return [
        Fold(fold, dates[block_starts[fold]], dates[block_starts[fold + 1] - 1])
        for fold in range(1, num_folds + 1)
        if block_starts[fold] < block_starts[fold + 1]
    ]


def distinct_dates(df: DataFrame, date_col: str = "date") -> list[datetime.date]:
    """Return the sorted distinct non-null dates. The date range bounds the result size, however large the table."""
    return sorted(
        date for (date,) in df.select(F.to_date(date_col)).distinct().collect() if date
    )


def latest_date(df: DataFrame, date_col: str = "date") -> Column:
    """Eagerly compute the latest date as a literal, so that filters on it can be pushed down to the file scan."""
    return F.lit(df.agg(F.max(F.to_date(date_col))).first()[0]).cast("date")


def split_recent(
    df: DataFrame, num_days: int, date_col: str = "date"
) -> tuple[DataFrame, DataFrame]:
    """Split into earlier rows and the ``num_days`` days ending on the latest date. Rows with null dates are dropped."""
    cutoff_date = F.date_sub(latest_date(df, date_col), num_days - 1)
    return df.filter(F.col(date_col) < cutoff_date), df.filter(
        F.col(date_col) >= cutoff_date
    )
