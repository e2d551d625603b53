"""Helpers for building small DataFrames and inspecting results and query plans."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import made_up
from tillcast.sources.tables import SCHEMAS


def create_raw_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the raw table ``name``. Missing values become null."""
    return spark.createDataFrame(made_up.to_arrow(name, rows), SCHEMAS[name])


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by ``order_by`` if given."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict keyed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_spark_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size of each file in the checkpoint directory, which Spark may be cleaning up concurrently."""
    sizes = {}
    for dirpath, _, filenames in os.walk(spark.conf.get("spark.checkpoint.dir")):
        with suppress(FileNotFoundError):
            sizes |= {
                f"{dirpath}/{name}": os.path.getsize(f"{dirpath}/{name}")
                for name in filenames
            }
    return sizes


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the plan of every DataFrame written, collected, counted or checkpointed inside the block."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def record_and_run(target, *args, **options):
            plans.append(
                physical_plan(target if isinstance(target, df_class) else target._df)
            )
            return action(target, *args, **options)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", wrap_action(DataFrameWriter.parquet))
        for name in ("collect", "toArrow", "count", "checkpoint"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield plans


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session options, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
