"""Tests for date-partitioned tables, files with differing schemas, the landed dataset and file audits."""

import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.frames import configured, create_raw_df, values
from tests.made_up import NAN, day, make_sale
from tillcast.operators.audit import (
    audit_daily_partitions,
    audit_files,
    summarize_audit,
)
from tillcast.plans import storage
from tillcast.sources import filesystem, folders
from tillcast.sources.files import scan_files
from tillcast.sources.landing import PARTITION_LAYOUTS
from tillcast.sources.tables import SCHEMAS, write_table
from tillcast.sources.workspace import (
    delete_temp_tables,
    materialize,
    new_temp_path,
    get_checkpoint_dir,
)

SALES_SCHEMA = SCHEMAS["store_sales"]
# Synthetic content for a corrupt Parquet file.
NOT_PARQUET = b"this is no Parquet file"


def list_data_files(root):
    return sorted(
        str(path.relative_to(root)) for path in Path(root).rglob("[!.]*.parquet")
    )


def write_parquet_file(path, table, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(table), path, **options)


def test_second_write_overwrites_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        make_sale(1, day(0)),
        make_sale(2, day(1)),
        make_sale(3, day(1)),
        make_sale(4, None),
    ]
    folders.write_folders(
        create_raw_df(spark, "store_sales", initial_rows), str(tmp_path)
    )
    retained_file, overwritten_file = list_data_files(tmp_path)
    folders.write_folders(
        create_raw_df(spark, "store_sales", [make_sale(5, day(1))]), str(tmp_path)
    )

    assert retained_file.startswith("year=2024/month=01/day=01/")
    assert retained_file in list_data_files(
        tmp_path
    ) and overwritten_file not in list_data_files(tmp_path)
    assert values(
        folders.read_partitioned_table(spark, str(tmp_path), SALES_SCHEMA),
        "sale_id",
        "sale_id",
    ) == [1, 5]


@pytest.mark.parametrize(
    ("layout", "folder", "neighbours"),
    [
        (folders.DAILY, "year=2023/month=01/day=01", [2]),
        (folders.WEEKLY, "year=2022/week=52", [1, 2]),
        (folders.MONTHLY, "year=2023/month=01", [2, 3]),
    ],
)
def test_read_and_write_use_same_partition_at_year_boundary(
    spark, tmp_path, layout, folder, neighbours
):
    rows = [make_sale(sale_id, day(sale_id - 367)) for sale_id in (1, 2, 3)]
    folders.write_folders(
        create_raw_df(spark, "store_sales", rows), str(tmp_path), layout
    )
    result_df = folders.read_partitions_for_dates(
        spark, str(tmp_path), SALES_SCHEMA, [day(-365), day(100)], layout
    )
    assert (tmp_path / folder).is_dir()
    assert values(result_df, "sale_id", "sale_id") == neighbours


def test_partial_reads_prune_unrelated_partitions(spark, tmp_path):
    rows = [make_sale(offset, day(offset)) for offset in (-40, -1, 0, 9, 300)]
    folders.write_folders(create_raw_df(spark, "store_sales", rows), str(tmp_path))
    (tmp_path / "year=2024/month=10/day=27/broken.parquet").write_bytes(NOT_PARQUET)
    assert values(
        folders.read_earliest_days(spark, str(tmp_path), SALES_SCHEMA, 3),
        "sale_id",
        "date",
    ) == [-40, -1, 0]
    assert (
        folders.read_date_range(
            spark, str(tmp_path), SALES_SCHEMA, day(-1), day(9)
        ).count()
        == 3
    )
    assert (
        folders.read_date_range(
            spark, str(tmp_path), SALES_SCHEMA, day(20), day(30)
        ).count()
        == 0
    )


def test_write_rejects_partition_column_name_collisions(spark, tmp_path):
    with pytest.raises(ValueError, match="month"):
        folders.write_folders(
            create_raw_df(spark, "store_sales", []).withColumn("month", F.lit(1)),
            str(tmp_path),
        )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_scan_resolves_columns_by_name_regardless_of_type(spark, tmp_path, zone):
    end_of_day = datetime.datetime(2024, 1, 1, 23, 59)
    noon = datetime.datetime(2024, 1, 1, 12)
    root = tmp_path / "drop [1] 100%"
    write_parquet_file(
        root / "plain.parquet", {"id": [1], "date": [day(0)], "revenue": [NAN]}
    )
    write_parquet_file(
        root / "reordered.parquet",
        {
            "till": pa.array([1], pa.uint8()),
            "revenue": [2],
            "id": [2],
            "date": [day(0)],
        },
    )
    write_parquet_file(
        root / "a/nanos.parquet",
        {"id": [3], "date": pa.array([end_of_day], pa.timestamp("ns"))},
    )
    write_parquet_file(
        root / "a/micros.parquet",
        {
            "id": [4],
            "date": pa.array([end_of_day], pa.timestamp("us")),
            "Revenue": [4.0],
        },
    )
    write_parquet_file(
        root / "a/zoned.parquet",
        {
            "id": [5],
            "date": pa.array([noon], pa.timestamp("ns", "UTC")),
            "revenue": [None],
        },
    )
    write_parquet_file(
        root / "legacy.parquet",
        {"id": [6.0], "date": [noon]},
        use_deprecated_int96_timestamps=True,
    )
    write_parquet_file(
        root / "before_1970.parquet",
        {"id": [7], "date": pa.array([-1], pa.timestamp("ns"))},
    )

    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = scan_files(
            spark, str(root), StructType.fromDDL("id bigint, date date, revenue double")
        )
        assert values(df, "date", "id") == [day(0)] * 6 + [datetime.date(1969, 12, 31)]
        assert values(df, "revenue", "id") == [None, 2.0, None, None, None, None, None]


def test_scan_error_includes_unreadable_file_name(spark, tmp_path):
    (tmp_path / "broken.parquet").write_bytes(NOT_PARQUET)
    with pytest.raises(ValueError, match="broken.parquet"):
        scan_files(spark, str(tmp_path), SALES_SCHEMA)


@pytest.fixture
def faulty_days(tmp_path):
    def write_sales_file(day_of_month, rows, name="a", drop_cols=()):
        table = made_up.to_arrow("store_sales", rows).drop_columns(list(drop_cols))
        write_parquet_file(
            tmp_path / f"year=2024/month=01/day=0{day_of_month}/{name}.parquet", table
        )

    write_sales_file(
        1, [make_sale(1, day(0), revenue=None), make_sale(2, day(0), revenue=NAN)]
    )
    write_sales_file(1, [], name="b", drop_cols=["date"])
    write_sales_file(2, [], drop_cols=["revenue"])
    write_sales_file(
        3, [make_sale(3, day(2), quantity_sold=-1)], drop_cols=["revenue", "date"]
    )
    write_sales_file(4, [make_sale(4, day(3), revenue=-1.0)])
    write_sales_file(4, [make_sale(5, day(3))], name="b", drop_cols=["store_id"])
    (tmp_path / "year=2024/month=01/day=04/c.parquet").write_bytes(NOT_PARQUET)
    return str(tmp_path)


def test_partition_audit_distinguishes_empty_files_and_missing_columns_from_nulls(
    spark, faulty_days
):
    assert [
        tuple(row)
        for row in audit_daily_partitions(spark, faulty_days).orderBy("date").collect()
    ] == [
        (day(0), 2, False, "", False, False, 0, "", 0),
        (day(1), 0, True, "", False, False, 0, "", 1),
        (day(2), 1, False, "date,revenue", True, False, 0, "", 2),
        (day(3), 2, False, "store_id", False, True, 1, "", 3),
    ]


def test_file_audit_reports_corrupt_file_without_failing(spark, faulty_days):
    summary = summarize_audit(audit_files(spark, faulty_days), listed_issues=3).first()
    assert tuple(summary)[:3] == (7, 5, 7)
    issues = [issue.partition(":")[0] for issue in summary.first_issues.split(";")]
    assert issues == ["empty", "empty", "missing_columns"]


@pytest.mark.parametrize("chain", ["odd_chain", "empty_chain"])
def test_manifest_matches_data_on_disk_and_is_idempotent(
    spark, request, tmp_path, chain
):
    data_dir = request.getfixturevalue(chain)
    manifest = storage.dataset_manifest(spark, data_dir, str(tmp_path)).first()
    aggregates_sql = (
        "min(date), max(date), count(DISTINCT store_id), count(DISTINCT product_id)"
    )
    (sales_stats,) = run_sql(
        f"SELECT {aggregates_sql} FROM store_sales WHERE date IS NOT NULL", data_dir
    ).to_pylist()
    file_counts = [len(list_data_files(tmp_path / name)) for name in PARTITION_LAYOUTS]

    assert tuple(manifest) == (*sales_stats.values(), *file_counts, sum(file_counts))
    assert storage.dataset_manifest(spark, data_dir, str(tmp_path)).first() == manifest
    assert (
        spark.read.parquet(f"{tmp_path}/manifest")
        .filter("generated_at IS NOT NULL")
        .count()
        == 1
    )


def test_landing_preserves_values_and_duplicates(spark, odd_chain, tmp_path):
    storage.land_retail_dataset(spark, odd_chain, str(tmp_path))
    expected_df = spark.read.parquet(f"{odd_chain}/store_sales.parquet").filter(
        "date IS NOT NULL"
    )
    assert_same_rows(
        folders.read_partitioned_table(spark, f"{tmp_path}/store_sales", SALES_SCHEMA),
        expected_df,
    )


def test_overwrite_backs_up_table_and_rolls_back_if_swap_fails(
    spark, tmp_path, monkeypatch
):
    for num_rows in (1, 2):
        write_table(spark.range(num_rows), f"{tmp_path}/table")
    assert [
        spark.read.parquet(str(backup_dir)).count()
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [1]
    original_rename = filesystem.rename

    def fail_staged_rename(session, source, target):
        if "_staged" in source:
            raise OSError("storage is unreachable")
        original_rename(session, source, target)

    monkeypatch.setattr(filesystem, "rename", fail_staged_rename)
    with pytest.raises(OSError, match="unreachable"):
        write_table(spark.range(3), f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_temp_tables_are_stored_in_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_delete_temp_tables_preserves_results(spark):
    result_df = write_table(
        materialize(spark.range(3), "trial"), new_temp_path(spark, "result")
    )
    (temp_file,) = materialize(spark.range(1, numPartitions=1), "trial").inputFiles()
    delete_temp_tables(spark)
    assert not filesystem.exists(spark, temp_file)
    assert result_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
