"""Auditing and loading a folder of delivered files. Its damaged files are made up for the tests."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests import made_up
from tests.frames import collect_by_key, physical_plan, values
from tests.made_up import day, make_sale
from tillcast.operators.audit import audit_daily_partitions
from tillcast.plans.deliveries import audit_sales_folder, ingest_sales_folder
from tillcast.sources import files, listing
from tillcast.sources.tables import SCHEMAS

SALES_SCHEMA = SCHEMAS["store_sales"]


def make_file_bytes(**column_overrides):
    table = made_up.to_arrow(
        "store_sales",
        [
            make_sale(1, day(0)),
            make_sale(1, day(0)),
            make_sale(2, day(1), quantity_sold=-1),
        ],
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            dict(zip(table.column_names, table.columns, strict=True)) | column_overrides
        ),
        sink,
    )
    return sink.getvalue().to_pybytes()


def corrupt_page(file_bytes):
    row_group = pq.read_metadata(pa.BufferReader(file_bytes)).row_group(0)
    page_offset = row_group.column(SALES_SCHEMA.names.index("revenue")).data_page_offset
    return file_bytes[:page_offset] + b"\xff" * 12 + file_bytes[page_offset + 12 :]


@pytest.fixture
def delivered(tmp_path):
    """Create daily partitions with one data file each, plus a final partition with none."""
    valid_bytes = make_file_bytes()
    contents = {
        "good": valid_bytes,
        "zero": b"",
        "footer": valid_bytes[:-200] + b"\xff" * 192 + valid_bytes[-8:],
        "page": corrupt_page(valid_bytes),
        "text": make_file_bytes(revenue=["1", "12,50", None]),
        "fraction": make_file_bytes(
            quantity_sold=[1.5, 1.0, 1.0], date=["2024-01-01", "1.1.24", None]
        ),
        "convertible": make_file_bytes(
            revenue=["1.5", "-2", None], quantity_sold=[1.0, made_up.NAN, 2.0]
        ),
    }
    root = tmp_path / "délivré 100%"
    for day_of_month, name in enumerate([*contents, None], 1):
        partition_dir = root / f"year=2024/month=01/day=0{day_of_month}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "_SUCCESS").touch()
        if name:
            (partition_dir / f"{name}.parquet").write_bytes(contents[name])
    return root


def test_audit_returns_one_row_per_partition_regardless_of_contents(spark, delivered):
    columns = [
        "date",
        "row_count",
        "is_empty",
        "unreadable_files",
        "unconvertible_columns",
        "issue_count",
    ]
    assert audit_daily_partitions(spark, str(delivered)).orderBy("date").select(
        *columns
    ).collect() == [
        (day(0), 3, False, 0, "", 1),
        (day(1), 0, True, 0, "", 1),
        (day(2), 0, False, 1, "", 1),
        (day(3), 0, False, 1, "", 1),
        (day(4), 3, False, 0, "revenue", 2),
        (day(5), 3, False, 0, "date,quantity_sold", 1),
        (day(6), 3, False, 0, "", 1),
        (day(7), 0, True, 0, "", 1),
    ]


def test_audit_reports_status_per_file(spark, delivered):
    statuses = values(audit_sales_folder(spark, str(delivered)), "status", "file_path")
    assert statuses == [
        "usable",
        "empty",
        "unreadable",
        "unreadable",
        "unconvertible",
        "unconvertible",
        "usable",
    ]


def test_ingest_loads_only_usable_files_and_is_idempotent(spark, delivered, tmp_path):
    for _ in range(2):
        report_df = ingest_sales_folder(spark, str(delivered), f"{tmp_path}/out")
    assert report_df.filter("status = 'loaded'").orderBy("file_path").collect() == [
        (
            "year=2024/month=01/day=01/good.parquet",
            "loaded",
            3,
            day(0),
            30.0,
            "",
            True,
            False,
        ),
        (
            "year=2024/month=01/day=07/convertible.parquet",
            "loaded",
            3,
            day(0),
            -0.5,
            "",
            False,
            True,
        ),
    ]
    assert {
        tuple(row)[2:] for row in report_df.filter("status != 'loaded'").collect()
    } == {(None,) * 6}
    sales_df = spark.read.parquet(f"{tmp_path}/out/sales")
    assert sales_df.drop("file_path").schema == SALES_SCHEMA and sales_df.count() == 6
    audit_by_path = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/audit"), "file_path"
    )
    assert (
        audit_by_path["year=2024/month=01/day=05/text.parquet"].unconvertible_columns
        == "revenue"
    )


@pytest.mark.parametrize(
    ("number", "complaint"),
    [(4, "page.parquet"), (5, "text.parquet has values .* revenue")],
)
def test_scan_error_includes_name_of_invalid_file(spark, delivered, number, complaint):
    partition_dir = delivered / f"year=2024/month=01/day=0{number}"
    (partition_dir / "unlike.parquet").write_bytes(make_file_bytes(revenue=[1, 2, 3]))
    with pytest.raises(PythonException, match=complaint):
        files.scan_files(spark, str(partition_dir), SALES_SCHEMA).collect()


def test_uses_native_parquet_scan_for_uniform_schema(spark, delivered):
    plan = physical_plan(
        files.scan_files(
            spark, str(delivered / "year=2024/month=01/day=01"), SALES_SCHEMA
        )
    )
    assert "FileScan parquet" in plan and "Arrow" not in plan


def test_storage_error_is_not_treated_as_file_corruption():
    stream = Mock(
        wraps=pa.BufferReader(make_file_bytes()),
        **{"read.side_effect": OSError("connection reset")},
    )
    reader = files._Reader(listing.Folder("unused"), pa.schema([]), "UTC")
    with pytest.raises(files.StorageError):
        reader._examine(
            Mock(**{"open_input_file.return_value": stream}),
            "a.parquet",
            read_values=True,
        )


def test_multi_pass_listing_matches_single_pass(spark, delivered, monkeypatch):
    single_pass_entries = sorted(listing.list_folder(spark, str(delivered)).collect())
    monkeypatch.setattr(listing, "_ENTRIES_PER_TASK", 2)
    assert (
        sorted(listing.list_folder(spark, str(delivered)).collect())
        == single_pass_entries
    )
    assert len(single_pass_entries) == 2 + 8 + 7


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        audit_sales_folder(spark, f"{tmp_path}/nowhere")
