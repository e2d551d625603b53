"""Validate a DataFrame against a ``Contract``: required columns, types and ranges.

With ``group_cols``, each group, such as one upload, is validated as a separate dataset.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.config import Contract
from tillcast.functions.numeric import get_violated_bound, measure
from tillcast.functions.text import join_matching_names, parse_as_type
from tillcast.operators.joins import attach_summary
from tillcast.operators.reshape import aggregate_per_column, alias_columns


class CoercionResult(NamedTuple):
    """A DataFrame after type coercion, and the declared columns that could not be cast."""

    rows: DataFrame
    unconvertible: list[str]


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-sensitive."""
    return [name for name in dict.fromkeys(required) if name not in df.columns]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if there are any."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"The table lacks required columns: {', '.join(missing)}")


def column_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, or a null literal if it is not in ``df``."""
    if name not in df.columns:
        return F.lit(None).cast("string")
    is_floating = isinstance(df.schema[name].dataType, FloatType | DoubleType)
    return F.when(~F.isnan(name), F.col(name)) if is_floating else F.col(name)


def try_cast_column(df: DataFrame, name: str, type_name: str) -> Column:
    """Cast the column to ``type_name``, returning null for values that cannot be cast.

    Strings are parsed strictly. Fractional numbers are truncated when cast to integers, and timestamps to dates.
    """
    value = column_or_null(df, name)
    source_type = df.schema[name].dataType if name in df.columns else None
    if source_type is None or source_type.simpleString() == type_name:
        return value.cast(type_name)
    is_numeric_cast = isinstance(
        source_type, NumericType | BooleanType
    ) and type_name in ("int", "bigint", "double")
    is_date_cast = (
        isinstance(source_type, TimestampType | TimestampNTZType)
        and type_name == "date"
    )
    return (
        value.try_cast(type_name)
        if is_numeric_cast or is_date_cast
        else parse_as_type(value.cast("string"), type_name)
    )


def type_check_aggregates(
    df: DataFrame, name: str, contract: Contract
) -> dict[str, Column]:
    """Build the aggregates that validate a column: ``filled_values``, ``invalid_values`` and ``status``.

    The status is ``missing`` for a required column with no non-null values, ``unconvertible`` if any
    value cannot be cast to the declared type, and ``ok`` otherwise.
    """
    non_null_count = F.count(column_or_null(df, name))
    valid_count = (
        F.count(try_cast_column(df, name, contract.types[name]))
        if name in contract.types
        else non_null_count
    )
    status = (
        F.when((non_null_count == 0) & F.lit(name in contract.required), "missing")
        .when(valid_count < non_null_count, "unconvertible")
        .otherwise("ok")
    )
    return {
        "filled_values": non_null_count,
        "invalid_values": non_null_count - valid_count,
        "status": status,
    }


def check_schema(
    df: DataFrame, contract: Contract, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and contract column with the results of ``type_check_aggregates``.

    ``is_valid`` is true if every column in the group has status ``ok``.
    """
    column_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            *alias_columns(type_check_aggregates(df, name, contract)),
        )
        for name in contract.columns
    ]
    is_valid = F.forall("_verdicts", lambda check: check["status"] == "ok")
    checks_df = df.groupBy(*group_cols).agg(F.array(*column_checks).alias("_verdicts"))
    return checks_df.select(
        *group_cols, F.inline("_verdicts"), is_valid.alias("is_valid")
    )


def coerce_types(df: DataFrame, contract: Contract) -> CoercionResult:
    """Cast each column to its declared type if all its values can be cast; otherwise leave it unchanged."""
    pending_casts = {
        name: type_name
        for name, type_name in contract.types.items()
        if name in df.columns and df.schema[name].dataType.simpleString() != type_name
    }
    if not pending_casts:
        return CoercionResult(df, [])
    column_checks = check_schema(df, Contract(types=pending_casts)).collect()
    failed_cols = [check.column_name for check in column_checks if check.status != "ok"]
    cast_exprs = {
        name: try_cast_column(df, name, pending_casts[name])
        for name in pending_casts
        if name not in failed_cols
    }
    return CoercionResult(df.withColumns(cast_exprs), failed_cols)


def conversion_errors(
    df: DataFrame, contract: Contract, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and ``column_name`` that cannot be cast, with its ``invalid_values`` count."""
    failed_df = check_schema(df, contract, group_cols).filter(
        F.col("status") == "unconvertible"
    )
    return failed_df.select(*group_cols, "column_name", "invalid_values")


def coerce_groups(
    df: DataFrame, contract: Contract, group_cols: Sequence[str], errors: DataFrame
) -> DataFrame:
    """Cast each declared column all-or-nothing per group, using the output of ``conversion_errors``.

    A column that fails is set to null for the whole group, and ``{column}_text`` keeps the original values.
    """
    failures_df = errors.groupBy(*group_cols).agg(
        F.collect_set("column_name").alias("_failed")
    )
    cast_exprs, text_exprs = {}, {}
    for name, type_name in contract.types.items():
        has_failed = F.array_contains("_failed", name)
        cast_exprs[name] = F.when(has_failed, None).otherwise(
            try_cast_column(df, name, type_name)
        )
        text_exprs[f"{name}_text"] = F.when(
            has_failed, column_or_null(df, name).cast("string")
        )
    return (
        attach_summary(df, failures_df, group_cols, match_nulls=True)
        .withColumns(cast_exprs | text_exprs)
        .drop("_failed")
    )


def list_violations(
    df: DataFrame, contract: Contract, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per cell that violates a ``rule`` (``type``, ``min`` or ``max``), with its original ``value``."""
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            rule.alias("rule"),
            column_or_null(df, name).cast("string").alias("value"),
        )
        for name, rule in _rule_violations(df, contract).items()
    ]
    return df.select(*id_cols, F.inline(F.array(*violations))).filter(
        F.col("rule").isNotNull()
    )


def split_valid_invalid(
    df: DataFrame, contract: Contract
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, cast to the contract types, and invalid rows, unchanged with ``failed_columns`` added."""
    failed_cols = join_matching_names(
        {
            name: rule.isNotNull()
            for name, rule in _rule_violations(df, contract).items()
        }
    )
    cast_exprs = {
        name: try_cast_column(df, name, type_name)
        for name, type_name in contract.types.items()
    }
    return df.filter(failed_cols == "").withColumns(cast_exprs), df.filter(
        failed_cols != ""
    ).withColumn("failed_columns", failed_cols)


def range_issues(
    df: DataFrame, contract: Contract, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, column and violated bound, based on the min and max of the castable values."""
    min_max_aggs = {}
    for name, bounds in contract.ranges.items():
        value = try_cast_column(df, name, "double")
        min_max_aggs[name] = {
            "low": _range_issue_struct("below_minimum", F.min(value), bounds.min),
            "high": _range_issue_struct("above_maximum", F.max(value), bounds.max),
        }
    issues = F.array(
        F.when(F.col("low.observed") < F.col("low.bound"), F.col("low")),
        F.when(F.col("high.observed") > F.col("high.bound"), F.col("high")),
    )
    stats_df = aggregate_per_column(df, min_max_aggs, group_cols)
    return stats_df.select(
        *group_cols, "column_name", F.inline(F.array_compact(issues))
    )


def _range_issue_struct(issue: str, observed: Column, bound: float | None) -> Column:
    return F.struct(
        *alias_columns(
            {
                "issue": F.lit(issue),
                "observed": observed,
                "bound": measure(F.lit(bound)),
            }
        )
    )


def _rule_violations(df: DataFrame, contract: Contract) -> dict[str, Column]:
    """Map each column with a declared type or range to an expression naming the violated rule. Nulls always pass."""
    violations = {}
    for name in dict.fromkeys([*contract.types, *contract.ranges]):
        value = try_cast_column(df, name, contract.types.get(name, "double"))
        rule = F.when(column_or_null(df, name).isNotNull() & value.isNull(), "type")
        violations[name] = (
            rule.otherwise(get_violated_bound(value, contract.ranges[name]))
            if name in contract.ranges
            else rule
        )
    return violations
