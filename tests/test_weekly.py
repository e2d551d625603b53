"""Tests for the weekly pipeline's reporting, retry and resume behavior."""

import logging
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_sql
from tests.frames import values
from tests.made_up import day, make_sale
from tillcast.plans import weekly
from tillcast.plans.rollups_sql import TRAINING_TABLE_SQL
from tillcast.plans.weekly import WeeklyPipeline, run_weekly_training_pipeline


@pytest.fixture
def data_dir(tmp_path):
    return made_up.write_tables(
        tmp_path / "raw",
        store_sales=[make_sale(1, day(0)), make_sale(2, day(1), revenue=-3.0)],
    )


@pytest.fixture
def outage(monkeypatch):
    """Count calls to each stage. The counter's ``failures`` entry sets how many publish attempts fail."""
    calls = Counter()

    def patch_stage(name):
        original_stage = getattr(WeeklyPipeline, name)

        def wrapper(pipeline, *args):
            calls[" ".join([name, *args])] += 1
            if name == "publish" and calls[name] <= calls["failures"]:
                raise OSError("storage is unreachable")
            original_stage(pipeline, *args)

        monkeypatch.setattr(WeeklyPipeline, name, wrapper)

    for name in ("land", "audit", "publish"):
        patch_stage(name)
    return calls


def test_reports_issues_without_dropping_rows(spark, data_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tillcast"):
        training_df = run_weekly_training_pipeline(
            spark, data_dir, f"{tmp_path}/out", "week-1"
        )
    assert values(training_df, "sales", "date") == [10, -3]
    assert (
        "'issues_found': 1" in caplog.text
        and "'table_name': 'store_events'" in caplog.text
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out/runs/week-1/audit"),
        "issue_count",
        "file_path",
    ) == [0, 1]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/runs/week-1/audit_summary"), "total_rows"
    ) == [2]
    assert values(
        spark.read.parquet(f"{tmp_path}/out/runs/week-1/table_shapes"), "column_count"
    ) == [5, 5, 5]


def test_retries_only_failed_stage(spark, data_dir, outage):
    outage["failures"] = 1
    assert_matches_sql(
        run_weekly_training_pipeline(spark, data_dir), TRAINING_TABLE_SQL, data_dir
    )
    assert (outage["land store_sales"], outage["audit"], outage["publish"]) == (1, 1, 2)


def test_resume_after_exhausted_retries_skips_completed_stages(
    spark, data_dir, tmp_path, outage
):
    outage["failures"] = 2
    with pytest.raises(OSError, match="unreachable"):
        run_weekly_training_pipeline(spark, data_dir, f"{tmp_path}/out", "week-1")
    training_df = run_weekly_training_pipeline(
        spark, data_dir, f"{tmp_path}/out", "week-1"
    )
    assert_matches_sql(training_df, TRAINING_TABLE_SQL, data_dir)
    assert (outage["land store_sales"], outage["audit"], outage["publish"]) == (1, 1, 3)


def test_next_run_overwrites_incoming_date_partitions_and_published_table(
    spark, data_dir, tmp_path
):
    run_weekly_training_pipeline(spark, data_dir, f"{tmp_path}/out")
    next_week_dir = made_up.write_tables(
        tmp_path / "next",
        store_sales=[make_sale(2, day(1)), make_sale(3, day(7), revenue=5.0)],
    )
    assert values(
        run_weekly_training_pipeline(spark, next_week_dir, f"{tmp_path}/out"),
        "sales",
        "date",
    ) == [10, 10, 5]


def test_preserves_published_table_when_write_and_retry_fail(
    spark, data_dir, tmp_path, monkeypatch
):
    run_weekly_training_pipeline(spark, data_dir, f"{tmp_path}/out")
    failing_df = spark.range(1).select(
        F.raise_error("lost in the write").cast("double").alias("sales")
    )
    monkeypatch.setattr(weekly, "build_training_table", lambda *tables: failing_df)
    with pytest.raises(Exception, match="lost in the write"):
        run_weekly_training_pipeline(spark, data_dir, f"{tmp_path}/out")
    assert values(
        spark.read.parquet(f"{tmp_path}/out/training_table"), "sales", "date"
    ) == [10, -3]
