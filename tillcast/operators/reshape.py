"""Unpivot and union helpers that let one query plan handle any number of columns or tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tillcast.functions.numeric import measure

_MAX_SKETCHING_TASKS = 8192


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's key in ``dfs`` as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def lead_with(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Move the named columns to the front, preserving the order of the rest."""
    return df.select(*dict.fromkeys([*names, *df.columns]))


def melt_measures(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` into ``column_name`` and ``value``, converting NaN to null."""
    measures = df.select(*id_cols, *[measure(name).alias(name) for name in columns])
    return measures.unpivot(list(id_cols), list(columns), "column_name", "value")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the same named aggregates for many columns in one pass; return one row per group and ``column_name``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *alias_columns(exprs))
        for name, exprs in aggregates.items()
    ]
    wide_df = df.groupBy(*group_cols).agg(F.array(*structs).alias("_columns"))
    return wide_df.select(*group_cols, F.inline("_columns"))


def sketch_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Run ``aggregate_per_column`` for sketches, capping the partition count because one task merges them all."""
    return aggregate_per_column(df.coalesce(_MAX_SKETCHING_TASKS), aggregates)
