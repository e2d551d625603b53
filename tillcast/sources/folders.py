"""Read and write tables partitioned by day, ISO week or month, with zero-padded partition values."""

import datetime
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillcast.functions.dates import iso_week_year, week_start
from tillcast.operators.reshape import create_small_df
from tillcast.sources import filesystem
from tillcast.sources.tables import compression

# A partition is split into multiple files above the first threshold if cores are idle, and always above the second.
# Each write task sorts its rows by partition, and the second threshold keeps that sort in memory.
_MIN_ROWS_TO_SPLIT = 50_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class PartitionLayout:
    """A mapping from dates to partition directories.

    ``pattern`` is the partition path in ``strftime`` format. ``period`` returns the start date of a date's
    partition, and ``parts`` returns its partition column values.
    """

    pattern: str
    period: Callable[[Column], Column]
    parts: Callable[[Column], list[Column]]

    @property
    def levels(self) -> list[str]:
        return [level.partition("=")[0] for level in self.pattern.split("/")]

    def columns(self, date: Column) -> dict[str, Column]:
        """Return the partition column expressions for ``date``, keyed by name."""
        return dict(zip(self.levels, self.parts(date), strict=True))

    def with_levels(self, schema: StructType) -> StructType:
        """Return ``schema`` with the partition columns prepended as integer fields."""
        return StructType(
            [*[StructField(level, IntegerType()) for level in self.levels], *schema]
        )


DAILY = PartitionLayout(
    "year=%Y/month=%m/day=%d",
    F.to_date,
    lambda date: [F.date_format(date, fmt) for fmt in ("yyyy", "MM", "dd")],
)
WEEKLY = PartitionLayout(
    "year=%G/week=%V",
    week_start,
    lambda date: [
        iso_week_year(date).cast("string"),
        F.lpad(F.weekofyear(date).cast("string"), 2, "0"),
    ],
)
MONTHLY = PartitionLayout(
    "year=%Y/month=%m",
    lambda date: F.trunc(date, "month"),
    lambda date: [F.date_format(date, fmt) for fmt in ("yyyy", "MM")],
)


def write_folders(
    df: DataFrame, root: str, layout: PartitionLayout = DAILY, date_col: str = "date"
) -> None:
    """Write rows with a non-null date using dynamic partition overwrite, leaving other partitions untouched.

    A first pass counts the rows per partition. Each partition is then written as one file, except large ones,
    which are split across tasks and files according to size. Cache ``df`` if it is expensive to compute.
    """
    conflicting_columns = [level for level in layout.levels if level in df.columns]
    if conflicting_columns:
        raise ValueError(
            f"These columns have the names of folder levels: {', '.join(conflicting_columns)}"
        )
    filesystem.make_folder(df.sparkSession, root)
    date = F.col(date_col)
    output_df = _repartition_for_write(
        df.filter(date.isNotNull()), layout.period(date)
    ).withColumns(layout.columns(date))
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root, "overwrite", layout.levels, compression(df.sparkSession))


def _repartition_for_write(df: DataFrame, period: Column) -> DataFrame:
    """Balance write tasks by cumulative row count in date order, splitting only large date partitions."""
    spark = df.sparkSession
    period_df = df.withColumn("_period", period)
    row_counts = dict(sorted(period_df.groupBy("_period").count().collect()))
    total_rows = max(1, sum(row_counts.values()))
    rows_per_task = min(
        math.ceil(total_rows / spark.sparkContext.defaultParallelism),
        _MAX_ROWS_PER_TASK,
    )
    split_threshold = max(rows_per_task, _MIN_ROWS_TO_SPLIT)
    ranges = [
        (start, offset, count if count > split_threshold else 1)
        for (start, count), offset in zip(
            row_counts.items(), accumulate(row_counts.values(), initial=0), strict=False
        )
    ]
    # Safe to broadcast: at most one row per calendar day.
    ranges = F.broadcast(
        create_small_df(spark, ranges, "_period date, _offset bigint, _length bigint")
    )
    # Hash only integers and strings so task retries are deterministic: recomputed float sums can differ slightly.
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    position = F.col("_offset") + F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_columns), F.col("_length")
    )
    assigned_df = period_df.join(ranges, "_period", "left").withColumn(
        "_task", (position / rows_per_task).cast("int")
    )
    return assigned_df.repartitionById(
        math.ceil(total_rows / rows_per_task), "_task"
    ).select(*df.columns)


def list_partitions(
    spark: SparkSession, root: str, layout: PartitionLayout = DAILY
) -> list[str]:
    """Return the partition paths under ``root`` in chronological order, without listing their files."""
    return filesystem.glob(
        spark, "/".join([root, *[f"{level}=*" for level in layout.levels]])
    )


def read_partitioned_table(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read all partitions under ``root``, selecting only the columns in ``schema``."""
    return spark.read.schema(schema).parquet(root).select(*schema.names)


def read_partitions_for_dates(
    spark: SparkSession,
    root: str,
    schema: StructType,
    dates: Iterable[datetime.date],
    layout: PartitionLayout = DAILY,
) -> DataFrame:
    """Read the partitions that contain ``dates``, without listing files in other partitions."""
    paths = [
        f"{root}/{name}"
        for name in sorted({date.strftime(layout.pattern) for date in dates})
    ]
    return read_paths(spark, filesystem.filter_existing_paths(spark, paths), schema)


def read_date_range(
    spark: SparkSession,
    root: str,
    schema: StructType,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Read the daily partitions from ``start`` to ``end``, inclusive."""
    start_suffix = start.strftime(DAILY.pattern)
    end_suffix = end.strftime(DAILY.pattern)
    paths = [
        path
        for path in list_partitions(spark, root)
        if start_suffix <= path[-len(start_suffix) :] <= end_suffix
    ]
    return read_paths(spark, paths, schema)


def read_earliest_days(
    spark: SparkSession, root: str, schema: StructType, num_days: int
) -> DataFrame:
    """Read the earliest ``num_days`` daily partitions."""
    return read_paths(spark, list_partitions(spark, root)[:num_days], schema)


def read_paths(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Recursively read all files under ``paths``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def extract_partition_path(path: Column, layout: PartitionLayout) -> Column:
    """Extract the partition path, such as ``year=2024/week=07``, from a data file's path."""
    partition_regex = "/".join(f"{level}=[^/]+" for level in layout.levels)
    return F.regexp_extract(path, f"/({partition_regex})/[^/]+$", 1)


def extract_partition_date(path: Column) -> Column:
    """Extract the date from a path at or under a daily partition, or return null for any other path."""
    date_parts = [
        F.regexp_extract(path, "/year=([^/]+)/month=([^/]+)/day=([^/]+)", group)
        for group in (1, 2, 3)
    ]
    return F.concat_ws("-", *date_parts).try_cast("date")
