"""Helpers for file stream sources and sinks, available-now runs, and replaying a table as a stream."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NumericType, StructType

from tillcast.sources import filesystem
from tillcast.sources.folders import read_paths
from tillcast.sources.workspace import materialize


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Stream the Parquet files under ``inbox``. A large backlog is split across multiple micro-batches."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, recursiveFileLookup=True
    )
    # By default Spark ignores files last modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").schema(schema).parquet(inbox)


def build_append_sink(
    stream: DataFrame, checkpoint_dir: str, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a sink that appends to a Parquet table with exactly-once semantics.

    Spark records each committed batch's files in a metadata log at the table root. Read the table from that root
    so that uncommitted files from an interrupted batch are ignored.
    """
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_dir
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def run_available_now(*sinks: DataStreamWriter) -> None:
    """Run the sinks concurrently from their checkpoints until all currently available files are processed."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_table(
    df: DataFrame,
    delivery_cols: Sequence[str],
    inbox: str,
    job: Callable[[DataFrame], None],
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job by replaying a table in arrival order.

    ``delivery_cols`` must be non-null and identify the delivery each row arrived in. The first, a timestamp or
    sequence number, is split into ``num_chunks`` equal-width ranges. Each chunk is written to ``inbox`` unchanged,
    and ``job`` is then restarted, as in a scheduled run. Subsequent calls write only the rows missing from
    ``inbox``, regardless of their recorded arrival time.
    """
    spark = df.sparkSession
    pending_df = _get_undelivered_rows(df, delivery_cols, inbox)
    arrival = F.col(delivery_cols[0])
    if not isinstance(df.schema[delivery_cols[0]].dataType, NumericType):
        arrival = arrival.cast("timestamp")
    arrival = arrival.cast("double")
    start, end = pending_df.agg(F.min(arrival), F.max(arrival)).first()

    filesystem.make_folder(spark, inbox)
    if start is None:
        job(read_file_stream(spark, inbox, df.schema))
        return
    chunk_col = F.least(
        F.floor((arrival - start) * num_chunks / (end - start or 1)),
        F.lit(num_chunks - 1),
    )
    run_id = uuid.uuid4().hex
    # Write chunks separately: a single write partitioned by chunk would have to sort every input split.
    for (chunk_id,) in sorted(pending_df.select(chunk_col).distinct().collect()):
        staging_dir = f"{inbox}-staging/{run_id}-{chunk_id}"
        pending_df.filter(chunk_col == chunk_id).write.parquet(staging_dir)
        filesystem.rename(spark, staging_dir, f"{inbox}/{run_id}-{chunk_id}")
        job(read_file_stream(spark, inbox, df.schema))


def _get_undelivered_rows(
    df: DataFrame, delivery_cols: Sequence[str], inbox: str
) -> DataFrame:
    """Return the rows of ``df`` that are not yet in ``inbox``, preserving duplicates (``EXCEPT ALL``).

    Row counts per delivery are compared first, so only new or changed deliveries need a full row comparison.
    """
    spark, keys = df.sparkSession, list(delivery_cols)
    if not filesystem.glob(spark, f"{inbox}/*"):
        return df
    delivered_df = read_paths(spark, [inbox], df.schema)
    changed_df = materialize(
        df.groupBy(*keys).count().subtract(delivered_df.groupBy(*keys).count()),
        "deliveries",
    )
    pending_df = df.join(changed_df, keys, "left_semi").exceptAll(
        delivered_df.join(changed_df, keys, "left_semi")
    )
    return materialize(pending_df.select(*df.columns), "undelivered")
