"""Tests for physical plan structure and skew handling when one key holds a third of the rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import configured, physical_plan, recorded_plans, values
from tests.made_up import NAN, day, make_sale, write_tables
from tillcast import LongSeries, session
from tillcast.cli import JOBS
from tillcast.operators.joins import attach_summary
from tillcast.operators.ordering import BLOCK_COL, sort_into_blocks
from tillcast.operators.outliers import iqr_outliers
from tillcast.operators.retail import (
    add_days_of_supply,
    add_promotion_uplift,
    expected_demand,
)
from tillcast.operators.rollups import (
    add_traffic,
    build_training_table,
    daily_revenue,
    roll_up_product_days,
)
from tillcast.operators.series import STORE_PRODUCT_SERIES
from tillcast.operators.windows import add_lags
from tillcast.sources.folders import _repartition_for_write, write_folders
from tillcast.sources.tables import SALES_MEASURES, read_tables, write_table
from tillcast.sources.workspace import materialize
from tillcast.streaming.arrivals import replay_table
from tillcast.streaming.refresh import TrainingTableRefresh

ROWS = 180_000
# Between the hot key's share of the rows (1/3) and an even split across the eight shuffle partitions (1/8).
MAX_PARTITION_SHARE = 0.25


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed sales in which every third row has the same date, store and product."""
    skewed_id = F.when(F.col("id") % 3 != 0, F.col("id")).otherwise(0)
    sales_df = spark.range(ROWS, numPartitions=8).select(
        F.date_add(F.lit(day(0)), (skewed_id % 11).cast("int")).alias("date"),
        (skewed_id % 101).cast("string").alias("store_id"),
        (skewed_id % 997).cast("string").alias("product_id"),
        F.lit(1).alias("quantity_sold"),
        F.sqrt("id").alias("revenue"),
    )
    return materialize(sales_df, "crowded")


@pytest.fixture
def as_if_huge(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so that small test data triggers skew handling."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, options):
        yield


def get_max_partition_share(df, partition_col=None):
    """Return the fraction of rows in the largest partition, or with the most frequent value of ``partition_col``."""
    partition_ids = df.withColumn(
        "_part", F.spark_partition_id() if partition_col is None else partition_col
    ).toArrow()["_part"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def get_operators_after_scan(df):
    """Return the shuffle and aggregation operators downstream of the first file scan, in execution order."""
    return re.findall(
        r"Exchange|HashAggregate", physical_plan(df).partition("FileScan")[0]
    )[::-1]


@pytest.mark.parametrize(
    ("job", "shuffles", "sorts"),
    [
        ("product_daily_sales", 1, 0),
        ("leak_free_features", 2, 1),
        ("ewm_features", 2, 1),
        ("calendar_day_features", 2, 2),
        ("dense_panel", 2, 1),
        ("date_features", 0, 0),
        ("holiday_flag", 0, 0),
        ("contract_violations", 0, 0),
        ("join_dimensions", 0, 0),
        ("target_encoding", 0, 0),
        ("label_encode", 0, 0),
    ],
)
def test_jobs_avoid_unnecessary_shuffles_and_sorts(
    spark, small_chain, job, shuffles, sorts
):
    plan = physical_plan(JOBS[job](spark, small_chain))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (
        shuffles,
        sorts,
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_chain):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lags_plan, economics_plan, holdout_plan = (
            physical_plan(JOBS[job](spark, small_chain))
            for job in ("lag_features", "sales_economics", "target_encoding_holdout")
        )
    assert (
        "struct<date:date,store_id:string,product_id:string,revenue:double>"
        in lags_plan
    )
    assert "GreaterThan(quantity_sold,0)" in economics_plan
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date,", holdout_plan)


def test_forecast_period_filter_is_pushed_down_to_sales_scan(spark, small_chain):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(JOBS["regression_metrics"](spark, small_chain))
    assert re.search(
        r"store_sales.parquet.*PushedFilters: \[[^]]*GreaterThanOrEqual\(date,", plan
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("validation_report", {"store_sales": 2}),
        ("quality_report", {"store_traffic": 2, "inventory": 2}),
        ("column_profile", {"store_sales": 1}),
    ],
)
def test_profiles_scan_each_table_at_most_twice(spark, small_chain, job, scans):
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans(spark) as plans:
        JOBS[job](spark, small_chain).collect()
    assert {
        table: "".join(plans).count(f"/{table}.parquet") for table in scans
    } == scans


@pytest.mark.usefixtures("as_if_huge")
class TestWithoutSmallTables:
    @pytest.mark.parametrize(
        "job",
        [
            "training_table",
            "join_dimensions",
            "baseline_demand",
            "target_encoding",
            "label_encode",
        ],
    )
    def test_tables_that_grow_with_input_are_not_broadcast(
        self, spark, small_chain, job
    ):
        assert "Broadcast" not in physical_plan(JOBS[job](spark, small_chain))

    def test_hot_key_is_split_in_summary_join(self, crowded):
        joined_df = attach_summary(
            crowded, crowded.groupBy("store_id").count(), ["store_id"]
        )
        assert get_max_partition_share(joined_df) < MAX_PARTITION_SHARE

    def test_hot_key_is_split_in_retail_joins(self, crowded):
        promotions_df = crowded.withColumns(
            {"promotion_id": F.lit(1), "discount_percent": F.lit(0.1)}
        )
        traffic_df = crowded.withColumns(
            {"customer_traffic": F.lit(5), "is_holiday": F.lit(False)}
        )
        inventory_df = crowded.withColumnRenamed("quantity_sold", "inventory_level")
        assert (
            get_max_partition_share(add_promotion_uplift(crowded, promotions_df))
            < MAX_PARTITION_SHARE
        )
        assert (
            get_max_partition_share(add_traffic(crowded, traffic_df))
            < MAX_PARTITION_SHARE
        )
        assert (
            get_max_partition_share(add_days_of_supply(inventory_df, crowded))
            < MAX_PARTITION_SHARE
        )

    def test_skewed_series_is_aggregated_before_window(self, crowded):
        lagged_df = add_lags(
            daily_revenue(crowded, STORE_PRODUCT_SERIES),
            STORE_PRODUCT_SERIES,
            "sales",
            [1],
        )
        assert "partial_sum" in physical_plan(lagged_df)
        assert get_max_partition_share(lagged_df) < MAX_PARTITION_SHARE

    def test_single_series_is_distributed_across_partitions(self, crowded):
        series = LongSeries(tiebreak_cols=("revenue",), segment_rows=512)
        assert (
            get_max_partition_share(add_lags(crowded, series, "revenue", [1, 30]))
            < MAX_PARTITION_SHARE
        )

    def test_sort_distributes_equal_keys_across_blocks(self, crowded):
        assert (
            get_max_partition_share(
                sort_into_blocks(crowded, STORE_PRODUCT_SERIES.key_cols),
                F.col(BLOCK_COL),
            )
            <= MAX_PARTITION_SHARE
        )

    def test_store_with_many_products_is_distributed_across_partitions(self, spark):
        products_df = spark.range(20_000).selectExpr(
            "id AS product_id", "10 AS price", "'summer' AS seasonality"
        )
        stores_df = spark.sql("SELECT 'hub' AS store_id, 'large' AS size")
        traffic_df = stores_df.selectExpr(
            "*",
            "DATE '2024-01-01' AS date",
            "900 AS customer_traffic",
            "false AS is_holiday",
        )
        promotions_df = traffic_df.selectExpr(
            "date", "1L AS product_id", "1 AS promotion_id", "0.1 AS discount_percent"
        )
        demand_df = expected_demand(
            traffic_df,
            products_df.withColumn("store_id", F.lit("hub")),
            stores_df,
            products_df,
            promotions_df,
        )
        assert get_max_partition_share(demand_df) < MAX_PARTITION_SHARE


def test_only_skewed_date_partition_is_written_as_multiple_files(
    spark, crowded, tmp_path
):
    write_folders(crowded, str(tmp_path))
    grouped_by_date = spark.read.parquet(str(tmp_path)).groupBy("date")
    counts_df = grouped_by_date.agg(
        F.count_distinct("_metadata.file_path").alias("files"),
        F.count("*").alias("rows"),
    )
    skewed_file_count, *other_file_counts = values(counts_df, "files", "date")
    assert skewed_file_count > 1 and set(other_file_counts) == {1}
    assert sum(values(counts_df, "rows")) == ROWS


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("job", "shuffles"),
    [("product_daily_sales", 1), ("enriched_product_days", 2), ("training_table", 2)],
)
def test_daily_product_rollup_and_promotion_join_share_one_shuffle(
    spark, small_chain, job, shuffles
):
    operators = get_operators_after_scan(JOBS[job](spark, small_chain))
    assert (operators[0], operators.count("Exchange")) == ("Exchange", shuffles)


@pytest.mark.usefixtures("as_if_huge")
def test_micro_batch_refresh_aggregates_daily_store_sales_in_one_shuffle(
    spark, small_chain, tmp_path
):
    sales_df, promotions_df = read_tables(
        spark, small_chain, "store_sales", "promotions"
    )
    operators = get_operators_after_scan(
        TrainingTableRefresh(spark, str(tmp_path), promotions_df)._touched_dates(
            sales_df, 0
        )
    )
    assert operators[:4] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "HashAggregate",
    ]


def test_partitioned_write_bounds_rows_per_task_at_low_parallelism(spark, monkeypatch):
    df = spark.range(4_000_000).select(
        F.date_add(F.lit(day(0)), (F.col("id") % 100).cast("int")).alias("date")
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert get_max_partition_share(_repartition_for_write(df, F.col("date"))) <= 1 / 4


def test_replay_writes_batches_without_sorting_and_skips_empty_batches(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    cumulative_counts = []
    df = spark.range(90).where("id < 10 OR id >= 70")
    with recorded_plans(spark) as plans:
        replay_table(
            df,
            ["id"],
            input_dir,
            lambda _: cumulative_counts.append(
                spark.read.parquet(f"{input_dir}/*").count()
            ),
        )
    assert cumulative_counts == [10, 30]
    assert not re.search(r"Sort \[| AS wave#", "".join(plans))


def test_landed_sale_ids_are_counted_without_map_side_aggregation(spark, empty_chain):
    operators = get_operators_after_scan(JOBS["stream_land_sales"](spark, empty_chain))
    assert (operators[0], operators.count("Exchange")) == ("Exchange", 2)


def test_dense_panel_sums_daily_sales_without_map_side_aggregation(spark, small_chain):
    assert (
        get_operators_after_scan(JOBS["dense_panel"](spark, small_chain))[0]
        == "Exchange"
    )


def test_daily_product_rollup_parallelism_scales_with_input_size(spark, monkeypatch):
    def get_max_partition_size(num_rows):
        key_exprs = (
            "DATE '2024-01-01' AS date",
            "'A' AS store_id",
            "md5(string(id)) AS product_id",
            "'toys' AS category",
        )
        sales_df = spark.range(num_rows).selectExpr(
            *key_exprs, *[f"1 AS {name}" for name in SALES_MEASURES]
        )
        return num_rows * get_max_partition_share(
            roll_up_product_days(materialize(sales_df, "sales"))
        )

    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 64_000)
    assert get_max_partition_size(80_000) < 1.5 * get_max_partition_size(20_000)


@pytest.mark.usefixtures("as_if_huge")
def test_training_table_without_promotions_shuffles_sales_once(spark, odd_chain):
    sales_df, promotions_df, traffic_df = read_tables(
        spark, odd_chain, "store_sales", "promotions", "store_traffic"
    )
    training_df = build_training_table(sales_df, traffic=traffic_df)
    assert get_operators_after_scan(training_df).count("Exchange") == 1
    assert_same_rows(
        training_df, build_training_table(sales_df, promotions_df.limit(0), traffic_df)
    )


@pytest.mark.parametrize("write", [write_folders, write_table])
@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_output_tables_use_zstd_unless_session_sets_codec(
    spark, tmp_path, write, chosen, codec
):
    isolated_session = spark.newSession()
    if chosen:
        isolated_session.conf.set("spark.sql.parquet.compression.codec", chosen)
    write(
        isolated_session.range(1, numPartitions=1).withColumn("date", F.lit(day(0))),
        f"{tmp_path}/table",
    )
    files = tmp_path.rglob("*.parquet")
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    ] == [codec]


def test_daily_product_rollup_uses_smaller_partitions_to_offset_memory_overhead(
    spark, monkeypatch
):
    key_exprs = (
        "DATE '2024-01-01' AS date",
        "'A' AS store_id",
        "md5(string(id)) AS product_id",
        "'toys' AS category",
    )
    sales_df = materialize(
        spark.range(20_000).selectExpr(
            *key_exprs, *[f"1 AS {name}" for name in SALES_MEASURES]
        ),
        "sales",
    )
    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 64_000)
    assert (
        get_max_partition_share(roll_up_product_days(sales_df))
        < get_max_partition_share(session.spread_by(sales_df, "product_id")) / 3
    )


@pytest.mark.parametrize("job", ["stream_performance_monitor", "regression_metrics"])
def test_actuals_and_forecasts_use_sort_merge_join_even_for_small_files(
    spark, small_chain, job
):
    with recorded_plans(spark) as plans:
        JOBS[job](spark, small_chain).collect()
    assert set(re.findall(r"(\w+Join) \[date#\d+, store_id#", "".join(plans))) == {
        "SortMergeJoin"
    }


def test_date_gap_filling_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    def get_max_partition_size(num_products):
        sales = [
            make_sale(n, day(n % 2 * 7), product_id=f"P{n // 2}")
            for n in range(2 * num_products)
        ]
        features_df = JOBS["calendar_day_features"](
            spark, write_tables(tmp_path / str(num_products), store_sales=sales)
        )
        return num_products * get_max_partition_share(features_df)

    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 32_000)
    assert get_max_partition_size(8000) < 1.5 * get_max_partition_size(2000)


def test_date_gap_filling_handles_dirty_rows_with_many_partitions(
    spark, tmp_path, monkeypatch
):
    null_key_sales = [
        make_sale(4, None),
        make_sale(5, day(9), store_id=None),
        make_sale(6, day(9), product_id=None),
    ]
    sales = [
        make_sale(1, day(0)),
        make_sale(1, day(0)),
        make_sale(2, day(2), revenue=NAN),
        make_sale(3, day(3)),
        *null_key_sales,
    ]
    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 1000)
    features_df = JOBS["calendar_day_features"](
        spark, write_tables(tmp_path, store_sales=sales)
    )
    assert values(features_df, "sales", "date") == [20, 0, 0, 10]
    assert values(features_df, "sales_lag_3", "date") == [None, None, None, 20]
