"""Streaming state backed by Parquet tables.

Sales can arrive arbitrarily late, so no watermark could safely evict state from the executors. State is
stored in tables instead, and each batch reads only the affected monthly partitions. Every step is
idempotent, so Spark can safely retry a batch after a failure.
"""

import datetime
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import filesystem
from tillcast.sources.folders import (
    MONTHLY,
    read_partitions_for_dates,
    read_partitioned_table,
    read_paths,
    write_folders,
)
from tillcast.streaming.arrivals import run_available_now

# A monthly ledger partition with this many batch directories is compacted before the next batch is written.
_MAX_BATCH_FOLDERS = 16


@dataclass(frozen=True)
class IncrementalTable(ABC):
    """A date-partitioned table updated from a sales stream. Data, state and checkpoints are stored under ``root``."""

    spark: SparkSession
    root: str

    @property
    def table_dir(self) -> str:
        return f"{self.root}/table"

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/ledger"

    @property
    def staging_dir(self) -> str:
        return f"{self.root}/staging"

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The schema of the table."""

    @abstractmethod
    def apply(self, sales: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of sales."""

    def run(self, sales: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        filesystem.make_folder(self.spark, self.table_dir)
        run_available_now(
            sales.writeStream.option(
                "checkpointLocation", f"{self.root}/progress"
            ).foreachBatch(self.apply)
        )

    def table(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_partitioned_table(self.spark, self.table_dir, self.schema)


@dataclass(frozen=True)
class Ledger:
    """A state table of partial aggregates from all batches so far, partitioned by month and batch.

    ``batch_id`` is the latest batch, and ``touched`` lists the dates for which it has entries.
    """

    spark: SparkSession
    root: str
    schema: StructType
    date_col: str
    batch_id: int
    touched: Sequence[datetime.date] = ()

    @classmethod
    def record(
        cls, partial_aggs: DataFrame, batch_id: int, root: str, date_col: str = "date"
    ) -> "Ledger":
        """Write a batch's partial aggregates with its ``batch_id``. A retried batch overwrites its own entries."""
        spark = partial_aggs.sparkSession
        entries = partial_aggs.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        partition_cols = MONTHLY.columns(F.col(date_col)) | {"batch": F.col("batch_id")}
        filesystem.make_folder(spark, root)
        ledger = cls(spark, root, entries.schema, date_col, batch_id)
        ledger._compact()
        observation = Observation()
        observed_df = entries.observe(
            observation, F.collect_set(date_col).alias("dates")
        )
        writer = (
            observed_df.withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, date_col)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            root, "overwrite", [*partition_cols]
        )
        return replace(ledger, touched=observation.get["dates"])

    @cached_property
    def latest_entries(self) -> DataFrame:
        """The entries of the latest batch."""
        return read_paths(self.spark, self._latest_folders, self.schema)

    def reopening_entries(self) -> DataFrame:
        """Return the latest batch's entries in months that also have data from earlier batches, compacted or not."""
        path_counts = Counter(
            _get_month_path(path)
            for path in filesystem.glob(self.spark, f"{self.root}/*/*/*")
        )
        overlapping_dirs = [
            path
            for path in self._latest_folders
            if path_counts[_get_month_path(path)] > 1
        ]
        return read_paths(self.spark, overlapping_dirs, self.schema)

    def touched_entries(self) -> DataFrame:
        """Return the entries from all batches for the dates affected by the latest batch."""
        entries = read_partitions_for_dates(
            self.spark, self.root, self.schema, self.touched, MONTHLY
        )
        return self.on_touched_dates(entries)

    def on_touched_dates(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the dates affected by the latest batch."""
        return df.filter(self._is_touched)

    @cached_property
    def _is_touched(self) -> Column:
        return F.col(self.date_col).isin(*self.touched)

    @cached_property
    def _latest_folders(self) -> list[str]:
        return filesystem.glob(self.spark, f"{self.root}/*/*/batch={self.batch_id}")

    def _compact(self) -> None:
        """Compact earlier batches in fragmented months to bound the number of directories a read must open."""
        batch_counts = Counter(
            _get_month_path(path)
            for path in filesystem.glob(self.spark, f"{self.root}/*/*/batch=*")
        )
        dirs_to_compact = [
            month_dir
            for month_dir, count in batch_counts.items()
            if count >= _MAX_BATCH_FOLDERS
        ]
        staging = StagingArea(
            self.spark, f"{self.root}-staging", self.batch_id, self.schema
        )
        if dirs_to_compact or staging.is_complete:
            is_earlier = F.col("batch_id") < self.batch_id
            compacted_df = staging.rows(
                lambda: read_paths(self.spark, dirs_to_compact, self.schema).filter(
                    is_earlier
                )
            )
            write_folders(compacted_df, self.root, MONTHLY, self.date_col)


@dataclass(frozen=True)
class StagingArea:
    """Stages the new contents of partitions that a batch both reads and overwrites.

    If the overwrite fails, the retry resumes from the staged copy instead of re-reading the partitions. This
    prevents both losing unchanged rows and double-counting in stored sums.
    """

    spark: SparkSession
    path: str
    batch_id: int
    schema: StructType

    @property
    def is_complete(self) -> bool:
        """Whether any attempt of this batch has finished staging its rows."""
        return filesystem.exists(self.spark, self._marker)

    def rows(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the batch's staged rows, building and writing them first unless an earlier attempt already did."""
        if not self.is_complete:
            build_fn().write.parquet(self.path, "overwrite")
            filesystem.touch(self.spark, self._marker)
        return self.spark.read.schema(self.schema).parquet(self.path)

    @property
    def _marker(self) -> str:
        return f"{self.path}/_staged_batch_{self.batch_id}"


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, replacing rows that match on ``keys`` and inserting the rest."""
    combined_df = target_df.withColumn("_is_new", F.lit(False)).unionByName(
        updates_df.withColumn("_is_new", F.lit(True))
    )
    latest_values = [
        F.max_by(name, "_is_new").alias(name)
        for name in target_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*latest_values).select(*target_df.columns)


def _get_month_path(path: str) -> str:
    return path.rpartition("/")[0]
