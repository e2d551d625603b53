"""Tests for data contracts, validation reports and the error bounds of approximate profiles."""

import datetime

import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from tests.frames import collect_by_key, values
from tests.made_up import NAN, day, make_sale
from tillcast.config import DEFAULTS, Bounds, Contract
from tillcast.operators import schema
from tillcast.operators.report import validate
from tillcast.operators.reshape import create_small_df
from tillcast.plans import monitoring, uploads, validation
from tillcast.plans.validation_sql import VALIDATION_REPORT_SQL
from tillcast.sources.tables import read_table

CHAIN_FIXTURES = ["medium_chain", "odd_chain", "empty_chain"]


def test_one_invalid_value_leaves_entire_column_unconverted(spark):
    rows = [
        (datetime.datetime(2024, 1, 5, 13), "1", 2.7, "3.5"),
        (None, "store_001", NAN, None),
    ]
    df = create_small_df(
        spark,
        rows,
        "date timestamp_ntz, store_id string, product_id double, sales string",
    )
    converted_df, failed_cols = schema.coerce_types(df, DEFAULTS.contract)
    assert failed_cols == ["store_id"]
    assert [tuple(row) for row in converted_df.collect()] == [
        (day(4), "1", 2, 3.5),
        (None, "store_001", None, None),
    ]


def test_contract_accepts_pandas_dtype_names(spark):
    df = create_small_df(
        spark, [("2024-01-05", "7", "1d")], "date string, store_id string, sales string"
    )
    contract = Contract(
        types={"date": "datetime64[ns]", "store_id": "int64", "sales": "float64"}
    )
    converted_df, failed_cols = schema.coerce_types(df, contract)
    assert (tuple(converted_df.first()), failed_cols) == (
        (datetime.datetime(2024, 1, 5), 7, "1d"),
        ["sales"],
    )


def test_absent_columns_are_reported_missing_only_if_required(spark):
    contract = Contract(
        required=("id", "sales"), types={"sales": "double", "tip": "double"}
    )
    result_df = schema.check_schema(spark.range(3), contract)
    assert {
        name: row.status
        for name, row in collect_by_key(result_df, "column_name").items()
    } == {
        "id": "ok",
        "sales": "missing",
        "tip": "ok",
    }
    assert values(result_df, "is_valid") == [False] * 3


def test_bounds_are_inclusive_and_optional(spark):
    sales_df = create_small_df(
        spark, enumerate([-1.0, 0.0, 1e6, 1e6 + 1, None, NAN]), "id int, sales double"
    )
    assert values(
        schema.list_violations(sales_df, DEFAULTS.contract, ["id"]), "rule", "id"
    ) == ["min", "max"]
    assert values(schema.range_issues(sales_df, DEFAULTS.contract), "observed") == [
        -1,
        1e6 + 1,
    ]
    min_only_contract = Contract(ranges={"sales": Bounds(min=0)})
    assert values(schema.range_issues(sales_df, min_only_contract), "issue") == [
        "below_minimum"
    ]


def test_conversion_errors_are_stored_once_per_upload_and_column(
    spark, odd_chain, tmp_path
):
    uploads.coerce_types(spark, odd_chain, str(tmp_path))
    unconvertible_df = uploads.validate_upload_schema(spark, odd_chain).where(
        "status = 'unconvertible'"
    )
    errors_df = spark.read.parquet(f"{tmp_path}/conversion_errors")
    assert (
        sorted(errors_df.collect())
        == sorted(unconvertible_df.select(*errors_df.columns).collect())
        != []
    )


def test_report_lists_errors_and_issues_without_modifying_input(spark):
    rows = [
        ("2024-01-01", "ST1", -5.0),
        ("2024-01-01", "ST1", -5.0),
        ("2024-01-04", "ST2", NAN),
    ]
    df = create_small_df(spark, rows, "date string, store_id string, sales double")
    report = validate(df)
    metrics = {tuple(row)[:3]: row.value for row in report.metrics.collect()}

    assert not report.is_valid
    assert report.schema_errors == [
        "product_id is missing",
        "store_id cannot be converted to bigint",
    ]
    assert report.quality_issues == [
        "repeated rows: 1",
        "sales has values below its minimum",
    ]
    assert metrics["schema", "product_id", "missing"] == 1
    assert metrics["time_series", "date", "max_gap_days"] == 3
    assert report.estimated_megabytes == 3 * (10 + 3 + 8) / 2**20
    assert datetime.datetime.now(
        datetime.UTC
    ) - report.generated_at < datetime.timedelta(minutes=5)
    assert dict(df.dtypes)["date"] == "string"


def test_fully_convertible_ids_are_profiled_as_numeric(spark, tmp_path):
    sales = [
        make_sale(sale_id, day(0), store_id=store_id)
        for sale_id, store_id in enumerate(["7", "007", " 9", None])
    ]
    data_dir = made_up.write_tables(tmp_path, store_sales=sales)
    report_df = validation.validation_report(spark, data_dir)
    assert_matches_sql(report_df, VALIDATION_REPORT_SQL, data_dir)
    assert (
        collect_by_key(report_df.where("column_name = 'store_id'"), "metric")[
            "unique_values"
        ].value
        == 2
    )
    assert report_df.schema["value"].metadata.keys() == {
        "generated_at",
        "estimated_megabytes",
    }


@pytest.mark.parametrize("chain", CHAIN_FIXTURES)
def test_approx_distinct_counts_are_within_five_percent(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    estimates = collect_by_key(
        validation.approx_column_profile(spark, data_dir), "column_name"
    )
    for exact in validation.column_profile(spark, data_dir).collect():
        assert tuple(estimates[exact.column_name])[:-1] == tuple(exact)[:-1]
        assert estimates[exact.column_name].unique_values == pytest.approx(
            exact.unique_values, rel=0.05
        )


@pytest.mark.parametrize("chain", CHAIN_FIXTURES)
def test_approx_quartiles_are_within_rank_error_bound(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    sales_pdf = read_table(spark, data_dir, "store_sales").toPandas()
    estimates = validation.approx_outliers_iqr(spark, data_dir).collect()
    assert len(estimates) == 6
    for name, count, q1, q3, outlier_count in estimates:
        column = sales_pdf[name].dropna()
        assert count == len(column)
        if not count:
            assert (q1, q3, outlier_count) == (None, None, 0)
            continue
        for quantile, estimate in ((0.25, q1), (0.75, q3)):
            assert (column < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (column <= estimate).sum() >= (quantile - 0.001) * count - 1
        assert (
            outlier_count
            == (~column.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))).sum()
        )


@pytest.mark.parametrize("chain", CHAIN_FIXTURES)
def test_approx_ks_distance_is_within_tolerance(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    estimates = collect_by_key(
        monitoring.approx_ks_drift(spark, data_dir), "column_name"
    )
    for exact in monitoring.ks_drift(spark, data_dir).collect():
        estimate = estimates[exact.column_name]
        assert tuple(estimate)[:3] == tuple(exact)[:3]
        assert estimate.ks_distance == pytest.approx(exact.ks_distance, abs=0.01)
        assert estimate.drift == (
            None if exact.drift is None else estimate.ks_distance > 0.1
        )
