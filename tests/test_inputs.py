"""Tests for how jobs handle missing or incomplete raw tables and reuse artifacts from earlier runs."""

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.frames import collect_by_key
from tests.made_up import day, make_sale
from tillcast.plans import monitoring, rollups, uploads
from tillcast.sources.tables import get_table_path


def write_sales_only(data_dir, rows, drop_cols=()):
    table = made_up.to_arrow("store_sales", rows).drop_columns(list(drop_cols))
    pq.write_table(table, get_table_path(str(data_dir), "store_sales"))
    return str(data_dir)


def test_training_table_does_not_require_promotions_or_traffic(spark, tmp_path):
    training_df = rollups.training_table(
        spark, write_sales_only(tmp_path, [make_sale(1, day(0))])
    )
    assert training_df.collect() == [(day(0), "S1", 10.0, 0.0, 1, 4.0, None, None)]


def test_drift_check_uses_saved_baseline_unless_refit(spark, tmp_path):
    recent_sales = [make_sale(2, day(40), revenue=99.0)]
    full_history_dir = made_up.write_tables(
        tmp_path / "all", store_sales=[make_sale(1, day(0)), *recent_sales]
    )
    monitoring.approx_ks_drift(spark, full_history_dir, f"{tmp_path}/out")

    recent_only_dir = made_up.write_tables(
        tmp_path / "recent", store_sales=recent_sales
    )
    distances = collect_by_key(
        monitoring.approx_ks_drift(spark, recent_only_dir, f"{tmp_path}/out"),
        "column_name",
    )
    assert (distances["revenue"].ks_distance, distances["cost"].ks_distance) == (1, 0)
    assert spark.read.parquet(
        f"{tmp_path}/out/baseline_summary"
    ).first().period_end == day(0)

    refit_dir = made_up.write_tables(
        tmp_path / "retrained",
        store_sales=[*recent_sales, make_sale(3, day(80), revenue=99.0)],
    )
    distances = collect_by_key(
        monitoring.approx_ks_drift(spark, refit_dir, f"{tmp_path}/out", refit=True),
        "column_name",
    )
    assert distances["revenue"].ks_distance == 0
    assert spark.read.parquet(
        f"{tmp_path}/out/baseline_summary"
    ).first().period_end == day(40)


def test_upload_validation_uses_saved_statistics_unless_refit(spark, tmp_path):
    training_dir = made_up.write_tables(
        tmp_path / "training",
        store_sales=[make_sale(1, day(0)), make_sale(2, day(1), revenue=12.0)],
    )
    uploads.validate_prediction_data(spark, training_dir, f"{tmp_path}/out")

    high_revenue_sales = [
        make_sale(3, day(2), revenue=490.0),
        make_sale(4, day(3), revenue=510.0),
    ]
    upload_rows = [{"row_id": 1, "upload_id": 1, "sales": "500"}]
    shifted_dir = made_up.write_tables(
        tmp_path / "later", store_sales=high_revenue_sales, sales_uploads=upload_rows
    )
    assert (
        uploads.validate_prediction_data(spark, shifted_dir, f"{tmp_path}/out")
        .first()
        .shifted_columns
        == "sales"
    )
    assert (
        uploads.validate_prediction_data(
            spark, shifted_dir, f"{tmp_path}/out", refit=True
        )
        .first()
        .shifted_columns
        == ""
    )
