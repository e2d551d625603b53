"""Declared schemas of the raw tables, and full-table reads and writes."""

import datetime
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast.sources import filesystem

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "store_sales": _build_schema(
        sale_id=_LONG,
        date=_DATE,
        store_id=_TEXT,
        product_id=_TEXT,
        category=_TEXT,
        quantity_sold=_LONG,
        unit_price=_LONG,
        discount_percent=_DOUBLE,
        revenue=_DOUBLE,
        cost=_DOUBLE,
        profit=_DOUBLE,
        file_id=_LONG,
        received_at=_TIME,
    ),
    "sales_files": _build_schema(
        file_id=_LONG, file_path=_TEXT, received_at=_TIME, column_names=ArrayType(_TEXT)
    ),
    "store_traffic": _build_schema(
        date=_DATE,
        store_id=_TEXT,
        customer_traffic=_LONG,
        weather_impact=_DOUBLE,
        is_holiday=_BOOLEAN,
    ),
    "inventory": _build_schema(
        date=_DATE,
        store_id=_TEXT,
        product_id=_TEXT,
        inventory_level=_LONG,
        reorder_point=_LONG,
    ),
    "promotions": _build_schema(
        promotion_id=_LONG,
        date=_DATE,
        product_id=_TEXT,
        promotion_type=_TEXT,
        discount_percent=_DOUBLE,
    ),
    "store_events": _build_schema(
        event_id=_LONG, store_id=_TEXT, date=_DATE, event_type=_TEXT, impact=_DOUBLE
    ),
    "stores": _build_schema(
        store_id=_TEXT, location=_TEXT, size=_TEXT, base_traffic=_LONG
    ),
    "products": _build_schema(
        product_id=_TEXT,
        name=_TEXT,
        category=_TEXT,
        price=_LONG,
        margin=_DOUBLE,
        seasonality=_TEXT,
    ),
    "promotion_rules": _build_schema(
        rule_id=_LONG,
        promotion_type=_TEXT,
        anchor=_TEXT,
        start_month=_LONG,
        start_day=_LONG,
        offset_days=_LONG,
        duration_days=_LONG,
        discount_percent=_DOUBLE,
        product_ids=ArrayType(_TEXT),
    ),
    "planned_events": _build_schema(
        plan_id=_LONG,
        store_id=_TEXT,
        start_date=_DATE,
        duration_days=_LONG,
        event_type=_TEXT,
        impact=_DOUBLE,
    ),
    "sales_uploads": _build_schema(
        row_id=_LONG,
        upload_id=_LONG,
        date=_TEXT,
        store_id=_TEXT,
        product_id=_TEXT,
        sales=_TEXT,
        quantity_sold=_LONG,
        discount_percent=_DOUBLE,
        note=_TEXT,
    ),
    "issued_forecasts": _build_schema(
        forecast_id=_LONG,
        model_name=_TEXT,
        store_id=_TEXT,
        date=_DATE,
        issued_on=_DATE,
        predicted_sales=_DOUBLE,
    ),
}

AUXILIARY_TABLES = ("promotions", "store_events", "store_traffic")
SALES_MEASURES = (
    "quantity_sold",
    "unit_price",
    "discount_percent",
    "revenue",
    "cost",
    "profit",
)

# Sales as recorded by the store, without the ingestion metadata columns.
BOOKED_SALES_SCHEMA = StructType(
    [
        field
        for field in SCHEMAS["store_sales"]
        if field.name not in ("file_id", "received_at")
    ]
)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, values unchanged. Missing columns are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a raw table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if filesystem.exists(spark, get_table_path(data_dir, name))
        else None
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a raw table with its inferred schema, to check for problems that the declared schema would mask."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def compression(spark: SparkSession) -> str:
    """Return the codec for persistent tables: the session's if set, else zstd, which compresses better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    Data is written to a sibling staging directory and renamed to ``path`` once complete, so a failed write leaves
    the previous version intact. The previous version is archived under ``_replaced`` in the same parent directory.
    """
    spark, (parent, name) = df.sparkSession, posixpath.split(path.rstrip("/"))
    version = f"{name}-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = posixpath.join(parent, f"_staged-{version}")
    backup_dir = posixpath.join(parent, "_replaced", version)
    df.write.parquet(
        staging_dir, partitionBy=list(partition_by), compression=compression(spark)
    )
    has_previous = filesystem.exists(spark, path)
    if has_previous:
        filesystem.rename(spark, path, backup_dir)
    try:
        filesystem.rename(spark, staging_dir, path)
    except BaseException:
        if has_previous:
            filesystem.rename(spark, backup_dir, path)
        raise
    spark.catalog.refreshByPath(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
