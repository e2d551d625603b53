"""Tests for preparing training sets without same-day leakage and from user-defined columns."""

import math
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.frames import collect_by_key, values
from tests.made_up import NAN, day
from tillcast.operators.reshape import create_small_df
from tillcast.operators.series import STORE_SERIES
from tillcast.operators.splits import prepare_training_sets


def test_leak_free_sets_drop_same_day_columns_unless_declared_known(spark):
    rows = [("A", day(n), 10.0 * n, n, "busy", n % 2) for n in range(3)]
    df = create_small_df(
        spark,
        rows,
        "store_id string, date date, sales double, profit int, mood string, on_offer int",
    )
    splits = prepare_training_sets(
        df, STORE_SERIES, leak_free=True, known_cols=["on_offer"]
    )
    assert not {"profit", "mood"} & set(splits.rows.columns)
    assert splits.rows.orderBy("date").select("on_offer", "profit_lag_1").collect() == [
        (0, None),
        (1, 0),
        (0, 1),
    ]


def test_mean_imputation_weights_rows_equally_regardless_of_date_keys_or_target(spark):
    rows = [
        ("A", day(0), 1.0, 1.0, None, math.inf),
        ("B", day(0), None, 2.0, NAN, 1.0),
        (None, day(0), 1.0, 3.0, None, 1.0),
        ("A", None, 1.0, 10.0, None, -math.inf),
        ("A", day(1), 1.0, NAN, None, 1.0),
        ("A", day(2), 1.0, None, None, None),
    ]
    schema = "store_id string, date date, sales double, price double, unknown double, extreme double"
    splits = prepare_training_sets(create_small_df(spark, rows, schema), STORE_SERIES)
    rows_by_date = collect_by_key(splits.rows.filter("store_id = 'A'"), "date")
    assert [rows_by_date[date].price for date in (day(0), day(1), day(2), None)] == [
        1,
        4,
        4,
        10,
    ]
    assert [rows_by_date[date].split for date in (day(0), day(1), day(2), None)] == [
        "train",
        "train",
        "test",
        "test",
    ]
    assert rows_by_date[day(2)].unknown is None and math.isnan(
        rows_by_date[day(2)].extreme
    )
    assert (
        prepare_training_sets(
            create_small_df(spark, [], schema), STORE_SERIES
        ).rows.collect()
        == []
    )


@pytest.fixture
def own_sales(tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, stores=[{"store_id": "S1", "size": "large"}]
    )
    columns = {
        "sold_on": ["01/31/2024", "31.01.2024", "2024-02-01", "02/02/2024", "soon"],
        "store_id": ["S1"] * 5,
        "channel": ["web"] * 5,
        "returns": [1, 2, None, 4, 5],
    }
    pq.write_table(pa.table(columns), tmp_path / "store_sales.parquet")
    return data_dir
