"""Streaming jobs process rows exactly once across batches, failures and restarts, rewriting only affected partitions."""

import os
import random
import re
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import configured, create_raw_df, recorded_plans, values
from tests.made_up import day, make_sale
from tillcast import DEFAULTS
from tillcast.operators.features import add_history_features
from tillcast.operators.rollups import build_training_table, daily_revenue
from tillcast.operators.series import STORE_SERIES
from tillcast.plans import streams, streams_sql
from tillcast.plans.rollups_sql import TRAINING_TABLE_SQL
from tillcast.sources.tables import SCHEMAS
from tillcast.streaming import refresh, state
from tillcast.streaming.arrivals import read_file_stream
from tillcast.streaming.intake import SalesIngestionJob, UploadIngestionJob
from tillcast.streaming.monitors import PerformanceMonitor
from tillcast.streaming.refresh import FeatureRefresh, TrainingTableRefresh

pytestmark = pytest.mark.slow

FEATURES = replace(DEFAULTS.features, lags=(1, 2), rolling_windows=(2,))
ON_TIME_SALES = [
    make_sale(offset, day(offset), store_id=store, revenue=float(offset))
    for store in ("S1", "S2")
    for offset in (0, 28, 30, 40, 70, 100, 130)
]
LATE_SALES = [
    make_sale(200, day(29), quantity_sold=9),
    make_sale(201, day(30), product_id="P2"),
    make_sale(202, None),
]


class LandingZone:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            made_up.to_arrow("store_sales", rows), self.folder / f"{file_index}.parquet"
        )

    def stream(self, **options):
        return read_file_stream(
            self.spark, str(self.folder), SCHEMAS["store_sales"], **options
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "inbox")


def training_table(spark, root):
    return TrainingTableRefresh(
        spark,
        root,
        create_raw_df(spark, "promotions", [{"date": day(30), "product_id": "P2"}]),
    )


def feature_table(spark, root):
    return FeatureRefresh(spark, root, FEATURES)


def performance(spark, root):
    forecasts = [
        {"model_name": "a", "store_id": "S1", "date": day(n), "predicted_sales": 20.0}
        for n in (0, 29, 30)
    ]
    return PerformanceMonitor(
        spark,
        root,
        create_raw_df(spark, "issued_forecasts", forecasts),
        DEFAULTS.monitoring.error_limits,
    )


def get_files_by_partition(job):
    return {
        str(path.parent.relative_to(job.table_dir)): path.name
        for path in Path(job.table_dir).rglob("part-*")
    }


@pytest.mark.parametrize("make_job", [training_table, feature_table, performance])
def test_batch_retry_after_write_is_idempotent(
    spark, inbox, tmp_path, monkeypatch, make_job
):
    job = make_job(spark, f"{tmp_path}/job")
    single_batch_job = make_job(spark, f"{tmp_path}/whole")
    inbox.deliver(ON_TIME_SALES)
    job.run(inbox.stream())
    inbox.deliver(LATE_SALES)
    original_apply = type(job).apply

    def apply_then_fail(self, sales, batch_id):
        original_apply(self, sales, batch_id)
        raise OSError("lost before the progress was saved")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(type(job), "apply", apply_then_fail)
        job.run(inbox.stream())
    job.run(inbox.stream())
    job.run(inbox.stream())

    single_batch_job.run(inbox.stream())
    assert_same_rows(job.table(), single_batch_job.table())


@pytest.mark.parametrize(
    ("make_job", "rewritten"),
    [
        (training_table, {"year=2024/month=01/day=30", "year=2024/month=01/day=31"}),
        (
            feature_table,
            {"year=2024/month=01", "year=2024/month=02", "year=2024/month=03"},
        ),
        (performance, {"year=2024/week=05"}),
    ],
)
def test_late_rows_rewrite_only_affected_partitions(
    spark, inbox, tmp_path, make_job, rewritten
):
    job = make_job(spark, f"{tmp_path}/job")
    inbox.deliver(ON_TIME_SALES)
    job.run(inbox.stream())
    files_before = get_files_by_partition(job)
    inbox.deliver(LATE_SALES)
    job.run(inbox.stream())
    assert {
        partition
        for partition, name in get_files_by_partition(job).items()
        if files_before.get(partition) != name
    } == rewritten


def test_backlog_in_micro_batches_matches_batch_job(spark, inbox, tmp_path):
    for rows in (
        LATE_SALES,
        ON_TIME_SALES[:5],
        [make_sale(300, None)],
        ON_TIME_SALES[5:],
    ):
        inbox.deliver(rows)
    job = TrainingTableRefresh(spark, f"{tmp_path}/job")
    job.run(inbox.stream(max_bytes_per_batch=1))
    assert (tmp_path / "job/progress/commits/3").exists()
    assert_same_rows(
        job.table(),
        build_training_table(
            create_raw_df(spark, "store_sales", ON_TIME_SALES + LATE_SALES)
        ),
    )
    assert set(
        job.table().select("has_promotion", "customer_traffic", "is_holiday").collect()
    ) == {(0, None, None)}


def test_batch_rescans_its_ledger_entries_only_for_months_with_prior_entries(
    spark, tmp_path
):
    job = TrainingTableRefresh(spark, f"{tmp_path}/job")

    def get_scanned_months(sales, batch_id):
        with configured(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), recorded_plans(spark) as plans:
            job.apply(create_raw_df(spark, "store_sales", sales), batch_id)
        return sorted(
            re.findall(
                rf"/ledger/year=2024/month=(\d+)/batch={batch_id}", "".join(plans)
            )
        )

    first_batch = [make_sale(1, day(0))]
    second_batch = [make_sale(2, day(0)), make_sale(3, day(31)), make_sale(4, day(60))]
    assert get_scanned_months(first_batch, 0) == ["01"]
    assert get_scanned_months(second_batch, 1) == ["01", "01", "02", "03"]
    assert_same_rows(
        job.table(),
        build_training_table(
            create_raw_df(spark, "store_sales", first_batch + second_batch)
        ),
    )


def test_ignores_empty_batches_and_null_keys_but_counts_duplicates(
    spark, inbox, tmp_path
):
    job = TrainingTableRefresh(spark, f"{tmp_path}/job")
    duplicate_row = make_sale(1, day(0))
    null_key_rows = [
        make_sale(2, None),
        *[
            make_sale(3, day(0), **{key: None})
            for key in ("store_id", "product_id", "category")
        ],
    ]
    for rows in (
        [],
        [duplicate_row, duplicate_row],
        null_key_rows,
        [duplicate_row, make_sale(4, day(0), revenue=made_up.NAN), *null_key_rows],
    ):
        inbox.deliver(rows)
        job.run(inbox.stream())
    assert job.table().select(
        "date", "store_id", "sales", "quantity_sold"
    ).collect() == [(day(0), "S1", 30, 4)]


def test_upsert_recovers_partially_written_partition_from_staging(
    spark, inbox, tmp_path, monkeypatch
):
    job = feature_table(spark, f"{tmp_path}/job")
    inbox.deliver(ON_TIME_SALES)
    job.run(inbox.stream())
    inbox.deliver(LATE_SALES)
    write_folders = refresh.write_folders

    def write_one_store_and_fail(df, root, layout):
        write_folders(df.filter("store_id = 'S1'"), root, layout)
        raise OSError("lost while replacing folders")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(refresh, "write_folders", write_one_store_and_fail)
        job.run(inbox.stream())
    job.run(inbox.stream())
    daily_revenue_df = daily_revenue(
        create_raw_df(spark, "store_sales", ON_TIME_SALES + LATE_SALES), STORE_SERIES
    )
    assert_same_rows(
        job.table(),
        add_history_features(daily_revenue_df, STORE_SERIES, settings=FEATURES),
    )


def test_sales_are_ingested_exactly_once_after_failed_batch(spark, inbox, tmp_path):
    job = SalesIngestionJob(spark, f"{tmp_path}/sales")
    inbox.deliver(ON_TIME_SALES)
    job.run(inbox.stream())
    inbox.deliver(LATE_SALES)
    failing_sale_id = F.when(F.col("sale_id") == 202, F.raise_error("lost")).otherwise(
        F.col("sale_id")
    )
    with pytest.raises(StreamingQueryException):
        job.run(inbox.stream().withColumn("sale_id", failing_sale_id))
    job.run(inbox.stream())

    assert_same_rows(
        job.dated(), create_raw_df(spark, "store_sales", ON_TIME_SALES + LATE_SALES[:2])
    )
    assert values(job.undated(), "sale_id") == [202]
    assert (tmp_path / "sales/dated/year=2024/month=01/day=30").is_dir()


def test_ingests_file_with_old_modification_time(spark, inbox, tmp_path):
    job = SalesIngestionJob(spark, f"{tmp_path}/sales")
    inbox.deliver(ON_TIME_SALES)
    job.run(inbox.stream())
    inbox.deliver(LATE_SALES)
    old_mtime = time.time() - 90 * 86_400
    os.utime(inbox.folder / "1.parquet", (old_mtime, old_mtime))
    job.run(inbox.stream())
    assert job.dated().count() + job.undated().count() == len(
        ON_TIME_SALES + LATE_SALES
    )


def test_quarantined_rows_keep_their_original_text(spark, tmp_path):
    # Synthetic data: one valid row and one with an unsupported date format and a negative amount.
    rows = [
        {"row_id": 1, "date": "2024-01-01", "sales": "5"},
        {"row_id": 2, "date": "1.1.24 ", "sales": "-5"},
    ]
    streams.stream_upload_quarantine(
        spark, made_up.write_tables(tmp_path / "raw", sales_uploads=rows), str(tmp_path)
    )
    job = UploadIngestionJob(spark, str(tmp_path), DEFAULTS.contract)
    assert job.accepted().select("date", "sales").collect() == [(day(0), 5.0)]
    assert job.quarantined().select("date", "sales", "failed_columns").collect() == [
        ("1.1.24 ", "-5", "date,sales")
    ]


def test_repeated_replay_ingests_only_new_rows(spark, tmp_path):
    sales = [
        make_sale(sale_id, day(sale_id % 3), received_on=sale_id)
        for sale_id in range(8)
    ]
    for row_count in (5, 5, 8):
        data_dir = made_up.write_tables(
            tmp_path / f"raw-{row_count}", store_sales=sales[:row_count]
        )
        result_df = streams.incremental_refresh(spark, data_dir, f"{tmp_path}/job")
        assert_matches_sql(result_df, TRAINING_TABLE_SQL, data_dir)


def test_job_with_inbox_does_not_require_raw_tables(spark, inbox, tmp_path):
    for rows in (ON_TIME_SALES, LATE_SALES):
        inbox.deliver(rows)
        result_df = streams.incremental_refresh(
            spark, f"{tmp_path}/nothing", f"{tmp_path}/job", str(inbox.folder)
        )
    assert_same_rows(
        result_df,
        build_training_table(
            create_raw_df(spark, "store_sales", ON_TIME_SALES + LATE_SALES)
        ),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.incremental_refresh, TRAINING_TABLE_SQL),
        (streams.stream_feature_refresh, streams_sql.STREAM_FEATURE_REFRESH_SQL),
        (streams.stream_land_sales, streams_sql.STREAM_LAND_SALES_SQL),
        (streams.stream_mean_shift, streams_sql.STREAM_MEAN_SHIFT_SQL),
        (
            streams.stream_performance_monitor,
            streams_sql.STREAM_PERFORMANCE_MONITOR_SQL,
        ),
    ],
    ids=["training", "features", "landing", "mean-shift", "performance"],
)
def test_restart_ingests_rows_with_equal_and_earlier_arrival_times(
    spark, tmp_path, job, sql
):
    forecasts = [
        {"model_name": "a", "store_id": "S1", "date": day(n), "predicted_sales": 20.0}
        for n in range(3)
    ]
    initial_rows = [
        make_sale(1, day(0), received_on=5),
        make_sale(2, day(1), received_on=5),
    ]
    tied_row = make_sale(3, day(1), received_on=5, file_id=2, revenue=1000.0)
    earlier_row = make_sale(4, day(2), received_on=3, file_id=3)
    for name, sales in {
        "first": initial_rows,
        "second": [*initial_rows, tied_row, tied_row, earlier_row, initial_rows[0]],
    }.items():
        data_dir = made_up.write_tables(
            tmp_path / name, store_sales=sales, issued_forecasts=forecasts
        )
        assert_matches_sql(job(spark, data_dir, f"{tmp_path}/job"), sql, data_dir)


def test_single_day_batch_prunes_partitions_outside_lookback(spark, inbox, tmp_path):
    job = feature_table(spark, f"{tmp_path}/job")
    history = [make_sale(n, day(n), revenue=float(n)) for n in range(121)]
    inbox.deliver(history)
    job.run(inbox.stream())
    # The lookback for 2 March starts on 29 February. Corrupt the January and April files so that reading them fails.
    file_backups = {
        path: path.read_bytes()
        for path in Path(job.table_dir).glob("*/month=0[14]/part-*")
    }
    for path in file_backups:
        path.write_bytes(b"not Parquet")
    inbox.deliver([make_sale(500, day(61))])
    job.run(inbox.stream())
    for path, contents in file_backups.items():
        path.write_bytes(contents)

    daily_revenue_df = daily_revenue(
        create_raw_df(spark, "store_sales", [*history, make_sale(500, day(61))]),
        STORE_SERIES,
    )
    assert len(file_backups) == 2
    assert_same_rows(
        job.table(),
        add_history_features(daily_revenue_df, STORE_SERIES, settings=FEATURES),
    )


def test_late_rows_for_sparse_stores_update_features_in_distant_months(
    spark, inbox, tmp_path
):
    rng = random.Random(1)
    job = feature_table(spark, f"{tmp_path}/job")
    stores = [rng.randrange(1, 40) for _ in range(400)]
    sales = [
        make_sale(
            n, day(rng.randrange(20 * store)), store_id=f"S{store}", revenue=float(n)
        )
        for n, store in enumerate(stores)
    ]
    for rows in (sales[:320], sales[320:370], sales[370:]):
        inbox.deliver(rows)
        job.run(inbox.stream())
    daily_revenue_df = daily_revenue(
        create_raw_df(spark, "store_sales", sales), STORE_SERIES
    )
    assert_same_rows(
        job.table(),
        add_history_features(daily_revenue_df, STORE_SERIES, settings=FEATURES),
    )


def test_ledger_compaction_recovers_from_partial_write(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "_MAX_BATCH_FOLDERS", 2)
    job = TrainingTableRefresh(spark, f"{tmp_path}/job")
    sales = [make_sale(n, day(n % 2), revenue=2.0**n) for n in range(5)]
    write_folders = state.write_folders

    def write_one_batch_and_fail(df, *args):
        write_folders(df.filter("batch_id = 0"), *args)
        raise OSError("lost while merging folders")

    for row in sales:
        inbox.deliver([row])
        if row["sale_id"] == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="merging"
            ):
                patch.setattr(state, "write_folders", write_one_batch_and_fail)
                job.run(inbox.stream())
        job.run(inbox.stream())
    assert [path.name for path in Path(job.ledger_dir).glob("*/*/batch=*")] == [
        "batch=4"
    ]
    assert_same_rows(
        job.table(), build_training_table(create_raw_df(spark, "store_sales", sales))
    )


def test_refit_reevaluates_stored_weeks_against_new_statistics(spark, tmp_path):
    prices = {-9: 10, -8: 11, 0: 50, 1: 50, 7: 50}
    data_dir = made_up.write_tables(
        tmp_path / "raw",
        store_sales=[make_sale(n, day(n), unit_price=p) for n, p in prices.items()],
    )

    def get_shift_flags(**options):
        weekly_df = streams.stream_mean_shift(
            spark, data_dir, f"{tmp_path}/job", **options
        )
        return values(
            weekly_df.filter("column_name = 'unit_price'"), "shifted", "week_start"
        )

    assert get_shift_flags() == get_shift_flags(start=day(7)) == [True, True]
    assert get_shift_flags(start=day(7), refit=True) == [True, False]
