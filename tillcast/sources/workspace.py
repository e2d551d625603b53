"""Temporary tables and checkpoints on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import is_local, option_set
from tillcast.sources import filesystem

Materializer = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths written by `materialize` during this run.
_temp_table_paths: list[str] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster does not, because its
    executors could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory. Paths are grouped by application to allow bulk expiry."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/tillcast/{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This keeps the rows stable after executor loss, truncates the lineage, and gives Spark accurate size
    statistics for planning broadcast joins.
    """
    return _write_temp_table(df, purpose, _temp_table_paths)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped ``materialize`` function whose tables are deleted on exit and cannot be read afterwards."""
    temp_paths: list[str] = []
    try:
        yield lambda df, purpose: _write_temp_table(df, purpose, temp_paths)
    finally:
        _delete_paths(spark, temp_paths)


@contextmanager
def temporary_buckets(df: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Yield ``df`` as a bucketed table, dropped on exit, so that a join on ``key`` does not shuffle it.

    Each task writes one file per bucket it has rows for, so this is best suited to a small number of large rows.
    """
    spark = df.sparkSession
    table_name = f"tillcast_buckets_{uuid.uuid4().hex}"
    path = new_temp_path(spark, "buckets")
    fs, hadoop_path = filesystem.resolve(spark, path)
    try:
        df.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=fs.makeQualified(hadoop_path).toString()
        )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        _delete_paths(spark, [path])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than at garbage collection."""
    return option_set(spark, _SHUFFLE_CLEANUP_KEY, "true")


def delete_temp_tables(spark: SparkSession) -> None:
    """Delete the tables written by ``materialize`` in this run. DataFrames derived from them become unreadable."""
    _delete_paths(spark, _temp_table_paths)


def _write_temp_table(df: DataFrame, purpose: str, temp_paths: list[str]) -> DataFrame:
    path = new_temp_path(df.sparkSession, purpose)
    df.write.parquet(path)
    temp_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_paths(spark: SparkSession, paths: list[str]) -> None:
    while paths:
        fs, hadoop_path = filesystem.resolve(spark, paths.pop())
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage. Unlike ``materialize``, this preserves its partitioning."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
