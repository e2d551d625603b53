"""Tests for encoding and imputation using hand-computed examples."""

import pytest

from tests.frames import collect_by_key, values
from tests.made_up import NAN
from tillcast.operators.missing import impute_means
from tillcast.operators.reshape import create_small_df


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("A", 10.0),
        ("A", 20.0),
        ("A", 60.0),
        ("A", 30.0),
        ("B", 100.0),
        ("B", 200.0),
        ("C", NAN),
    ]
    return create_small_df(spark, rows, "store string, sales double")


def test_mean_imputation_skips_non_numeric_and_all_null_columns(spark):
    rows = [
        ("a", 1, NAN, None, None),
        ("b", None, 4.0, None, "x"),
        ("c", 2, 8.0, None, "y"),
    ]
    df = create_small_df(
        spark, rows, "id string, units bigint, price double, blank double, note string"
    )
    imputed_by_id = collect_by_key(impute_means(df), "id")
    assert tuple(imputed_by_id["a"]) == ("a", 1.0, 6.0, None, None)
    assert imputed_by_id["b"].units == 1.5
