"""Tests for row indexes, quantiles, drift and splits against brute-force results, with groups spanning many blocks."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.frames import configured, values
from tests.made_up import day
from tillcast import DEFAULTS, DailySeries
from tillcast.operators.ordering import add_row_index
from tillcast.operators.reshape import create_small_df
from tillcast.operators.series import STORE_SERIES
from tillcast.operators.splits import (
    TrainingSets,
    add_split,
    expanding_folds,
    prepare_training_sets,
)

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
amounts = st.lists(
    st.integers(-5, 30).map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=80
)
keys = st.tuples(
    st.none() | st.integers(0, 4).map(day),
    st.none() | st.text("aB Ａ\U0001f3ea", max_size=2),
)


@pytest.fixture(scope="module", autouse=True)
def many_blocks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def nulls_last(row):
    return [(value is None, value) for value in row]


@few_examples
@given(st.lists(keys, max_size=80))
def test_row_index_follows_sort_order_without_gaps(spark, rows):
    indexed_df = add_row_index(
        create_small_df(spark, rows, "date date, name string"), ["date", "name"]
    )
    expected = [(*row, index) for index, row in enumerate(sorted(rows, key=nulls_last))]
    assert [tuple(row) for row in indexed_df.orderBy("position").collect()] == expected


@few_examples
@given(
    st.lists(keys, max_size=60, unique=True),
    st.sampled_from([(0.2, 0.1), (0.0, 0.5), (0.4, 0.0)]),
)
def test_sorted_rows_are_split_by_row_count(spark, rows, fractions):
    training_config = replace(
        DEFAULTS.training, test_size=fractions[0], validation_size=fractions[1]
    )
    split_df = add_split(
        create_small_df(spark, rows, "date date, name string"),
        ["date", "name"],
        training_config,
    )
    num_train = int(len(rows) * (1 - fractions[0] - fractions[1]))
    num_validation = int(len(rows) * fractions[1])
    expected = (
        ["train"] * num_train
        + ["validation"] * num_validation
        + ["test"] * (len(rows) - num_train - num_validation)
    )
    assert [row.split for row in sorted(split_df.collect(), key=nulls_last)] == expected


@pytest.mark.parametrize(
    ("rows", "counts"), [(90, [63, 9, 18]), (6, [4, 0, 2]), (1, [0, 0, 1])]
)
def test_split_sizes_when_all_rows_have_same_date(spark, rows, counts):
    df = spark.range(rows).withColumn("date", F.lit(day(0)))
    assert (
        list(TrainingSets(add_split(df, ["date", "id"])).row_counts().values())
        == counts
    )


def test_timestamp_split_boundaries_can_fall_within_a_day(spark):
    start = F.lit("2024-01-01").cast("timestamp_ntz")
    hourly_df = spark.range(90).withColumn("at", F.timestamp_add("HOUR", "id", start))
    assert (
        values(add_split(hourly_df, ["at"]), "split", "id")
        == ["train"] * 63 + ["validation"] * 9 + ["test"] * 18
    )


def test_expanding_folds_assign_remainder_dates_to_earlier_blocks(spark):
    dates_df = create_small_df(
        spark, [(day(offset),) for offset in [*range(8), 0]] + [(None,)], "date date"
    )
    assert expanding_folds(dates_df, 2) == [(1, day(3), day(5)), (2, day(6), day(7))]
    assert len(expanding_folds(dates_df, 20)) == 7


def test_prepare_training_sets_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="shop, sold_on, sales"):
        prepare_training_sets(spark.range(1), DailySeries(("shop",), "sold_on"))


def test_training_sets_are_partitioned_by_split_and_fully_overwritten(spark, tmp_path):
    rows = [
        ("A", day(offset), None if offset == 3 else float(offset))
        for offset in range(20)
    ]
    df = create_small_df(spark, rows, "store_id string, date date, sales double")
    splits = prepare_training_sets(df, STORE_SERIES).write(f"{tmp_path}/sets")
    assert splits.row_counts() == {"train": 13, "validation": 2, "test": 4}
    assert values(splits.validation, "sales", "date") == [14, 15]
    assert (
        spark.read.parquet(f"{tmp_path}/sets/split=test").count() == splits.test.count()
    )

    smaller_splits = prepare_training_sets(
        df.filter(F.col("date") > day(13)), STORE_SERIES
    ).write(f"{tmp_path}/sets")
    assert smaller_splits.row_counts() == {"train": 4, "validation": 0, "test": 2}
