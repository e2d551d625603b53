"""Lookup joins that add columns to a table while preserving its row count.

Lookup tables grow with the data, so no broadcast is forced here: Spark broadcasts those below
``spark.sql.autoBroadcastJoinThreshold``. Otherwise it shuffles, and adaptive query execution (AQE) handles skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which must have at most one row per join key.

    Unmatched rows get nulls, and columns of the same name in ``facts`` are replaced. Null keys
    only match when ``match_nulls`` enables a null-safe join.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    aliases = {key: f"_lookup_{key}" for key in keys}
    equals = F.equal_null if match_nulls else lambda left, right: left == right
    conditions = [equals(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    return (
        facts.drop(*value_cols)
        .join(lookup.withColumnsRenamed(aliases), conditions, "left")
        .drop(*aliases.values())
    )


def attach_summary(
    facts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str] = (),
    match_nulls: bool = False,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``summary`` that was just aggregated on ``keys``; see ``attach``.

    AQE splits a skewed partition only if both sides come directly from the join's shuffle, which such a summary would
    skip. The rebalance hint keeps that shuffle in the plan. Without keys, the single summary row is added to every row.
    """
    if keys:
        return attach(facts, summary.hint("rebalance"), keys, match_nulls)
    summary_row = summary.select(F.struct(*summary.columns)).scalar()
    return (
        facts.drop(*summary.columns)
        .withColumn("_lookup", summary_row)
        .select("*", "_lookup.*")
        .drop("_lookup")
    )
