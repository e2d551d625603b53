"""Spark session setup and helpers for partition sizing, caching and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_OPTIONS = {
    # The operators rely on adaptive query execution (AQE) to size shuffle partitions and handle skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If a lookup is too large to broadcast but its partitions fit, a shuffled hash join avoids sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tree models shuffle large histograms, for which Java serialization takes longer than the training itself.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # One window feature stage nearly fills the default 100 entries, and evicted classes are recompiled per task.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide feature vectors would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
# In a hash table or sort buffer, rows take about 20x their Parquet size.
_STORED_BYTES_PER_TASK = 24 << 20


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fanout_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output far exceeds its input, which AQE must not coalesce."""
    for key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if configured_count := spark.conf.get(key, None):
            return int(configured_count)
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so use at least Spark's default shuffle partition count.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_in_memory_partition_count(df: DataFrame, copies: int = 1) -> int:
    """Return the partition count for holding ``copies`` of ``df`` in memory, scaled up for large source files."""
    min_count = get_fanout_partition_count(df.sparkSession)
    if df.isStreaming:
        return min_count
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    # Only file sizes are reliable. Sizes of cached or checkpointed joins are estimates and can be hugely inflated.
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    relations = [
        scan.relation()
        for scan in scans
        if scan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return max(
        min_count,
        math.ceil(
            copies
            * sum(rel.sizeInBytes() for rel in relations)
            / _STORED_BYTES_PER_TASK
        ),
    )


def spread_by(df: DataFrame, *keys: Column | str, copies: int = 1) -> DataFrame:
    """Repartition by a subset of the grouping keys before an aggregation with nearly one group per row.

    Otherwise, Spark's map-side partial aggregation holds each input split in memory without reducing the data.
    ``copies`` is the number of hash tables and sort buffers that hold the rows at once before the next shuffle.
    """
    return df.repartition(get_in_memory_partition_count(df, copies), *keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to make use of idle cores.

    Results are returned in the order of ``items``. If an action fails, its exception is raised after the
    other actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def option_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option and restore its previous value on exit."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
