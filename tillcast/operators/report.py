"""Table validation report covering size, schema, column quality, value ranges and date gaps."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.config import DEFAULTS, Bounds, Contract
from tillcast.functions.numeric import total
from tillcast.operators.continuity import date_coverage
from tillcast.operators.profile import (
    COUNTED_COLUMN,
    FREQUENCY,
    count_values,
    profile_quality,
)
from tillcast.operators.reshape import numeric_columns, create_small_df
from tillcast.operators.schema import coerce_types, missing_columns, try_cast_column
from tillcast.session import run_concurrently

WHOLE_TABLE = "*"

_COLUMN_METRICS = ("null_count", "null_percentage", "unique_values")
_NUMERIC_METRICS = ("mean", "std", "min", "max", "outliers")
# Bytes per value for types narrower than eight bytes.
_NARROW_TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}
_EPOCH = datetime.date(1970, 1, 1)

Metric = tuple[str, str, str, float | None]


@dataclass(frozen=True)
class ValidationReport:
    """Result of validating a table against a data contract.

    ``metrics`` has one row per ``section``, ``column_name`` and ``metric``; flags have a ``value`` of 1 or 0.
    ``schema_errors`` and ``quality_issues`` hold human-readable messages.
    """

    metrics: DataFrame
    schema_errors: list[str]
    quality_issues: list[str]
    generated_at: datetime.datetime
    estimated_megabytes: float

    @property
    def is_valid(self) -> bool:
        return not self.schema_errors


def validate(
    df: DataFrame, contract: Contract = DEFAULTS.contract, date_col: str = "date"
) -> ValidationReport:
    """Validate ``df`` against the contract, then profile it with columns cast to their declared types where possible.

    The table is scanned twice, for value counts and for duplicates; all other metrics are derived from the counts.
    Only the results, one row per column, are collected to the driver.
    """
    generated_at = datetime.datetime.now(datetime.UTC)
    missing_cols = missing_columns(df, contract.required)
    counts = count_values(df)
    typed_counts, uncastable_cols = coerce_types(counts, contract)
    cast_cols = [
        name
        for name in df.columns
        if typed_counts.schema[name].dataType != counts.schema[name].dataType
    ]
    typed_df = df.withColumns(
        {name: try_cast_column(df, name, contract.types[name]) for name in cast_cols}
    )
    if cast_cols:
        # Re-aggregate, since distinct strings such as "7" and "007" may cast to the same value.
        typed_counts = typed_counts.groupBy(*df.columns, COUNTED_COLUMN).agg(
            F.sum(FREQUENCY).alias(FREQUENCY)
        )
    queries = [
        lambda: profile_quality(typed_df, typed_counts),
        lambda: _estimate_size_bytes(df, counts),
    ]
    if _is_temporal_column(typed_df, date_col):
        queries.append(lambda: date_coverage(typed_counts, date_col))
    profiles, (size,), *coverage = run_concurrently(
        df.sparkSession, lambda query: query().collect(), queries
    )

    metrics = _section_metrics(
        "dataset",
        WHOLE_TABLE,
        {"rows": profiles[0].total_rows, "columns": len(profiles)},
    )
    metrics += _schema_section(df, typed_df, missing_cols, uncastable_cols)
    metrics += _quality_section(profiles, numeric_columns(typed_df), contract.ranges)
    for (coverage_row,) in coverage:
        metrics += _time_section(coverage_row, date_col)

    schema = "section string, column_name string, metric string, value double"
    return ValidationReport(
        metrics=create_small_df(df.sparkSession, metrics, schema),
        schema_errors=[f"{name} is missing" for name in missing_cols]
        + [
            f"{name} cannot be converted to {contract.types[name]}"
            for name in uncastable_cols
        ],
        quality_issues=_quality_issues(metrics),
        generated_at=generated_at,
        estimated_megabytes=size.bytes / 2**20,
    )


def _section_metrics(
    section: str, column_name: str, values: Mapping[str, float | None]
) -> list[Metric]:
    return [
        (section, column_name, name, None if value is None else float(value))
        for name, value in values.items()
    ]


def _schema_section(
    df: DataFrame, typed_df: DataFrame, missing: list[str], uncastable: list[str]
) -> list[Metric]:
    """Return metrics for missing columns and columns that do not have their declared type."""
    metrics = _section_metrics(
        "schema", WHOLE_TABLE, {"is_valid": not missing and not uncastable}
    )
    for name in missing:
        metrics += _section_metrics("schema", name, {"missing": True})
    for name in df.columns:
        if (
            name in uncastable
            or df.schema[name].dataType != typed_df.schema[name].dataType
        ):
            metrics += _section_metrics(
                "schema", name, {"type_error": name in uncastable}
            )
    return metrics


def _quality_section(
    columns: list[Row], numeric_cols: list[str], ranges: Mapping[str, Bounds]
) -> list[Metric]:
    metrics = _section_metrics(
        "quality", WHOLE_TABLE, {"duplicate_rows": columns[0].duplicate_rows}
    )
    for profile in columns:
        values = {name: profile[name] for name in _COLUMN_METRICS}
        if profile.column_name in numeric_cols:
            values |= {name: profile[name] for name in _NUMERIC_METRICS}
            bounds = ranges.get(profile.column_name, Bounds())
            if bounds.min is not None:
                values["below_minimum"] = (
                    None if profile.min is None else profile.min < bounds.min
                )
            if bounds.max is not None:
                values["above_maximum"] = (
                    None if profile.max is None else profile.max > bounds.max
                )
        metrics += _section_metrics("quality", profile.column_name, values)
    return metrics


def _time_section(coverage: Row, date_col: str) -> list[Metric]:
    """Return date coverage metrics, with dates expressed as days since 1970-01-01."""
    start, end = (
        None if date is None else (date - _EPOCH).days
        for date in (coverage.start_date, coverage.end_date)
    )
    gap_metrics = {
        name: coverage[name] for name in ("days", "gap_count", "max_gap_days")
    }
    return _section_metrics(
        "time_series", date_col, {"start": start, "end": end, **gap_metrics}
    )


def _quality_issues(metrics: list[Metric]) -> list[str]:
    templates = {
        "duplicate_rows": "repeated rows: {value:.0f}",
        "below_minimum": "{column} has values below its minimum",
        "above_maximum": "{column} has values above its maximum",
    }
    return [
        templates[metric].format(column=column, value=value)
        for _, column, metric, value in metrics
        if metric in templates and value
    ]


def _is_temporal_column(df: DataFrame, name: str) -> bool:
    return name in df.columns and isinstance(
        df.schema[name].dataType, DateType | TimestampType | TimestampNTZType
    )


def _estimate_size_bytes(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Estimate the uncompressed size, using byte length for string and binary values and a fixed width otherwise."""
    widths = []
    for field in df.schema:
        is_varlen = isinstance(field.dataType, StringType | BinaryType)
        width = (
            F.octet_length(field.name)
            if is_varlen
            else _NARROW_TYPE_BYTES.get(field.dataType.simpleString(), 8)
        )
        widths.append(F.when(F.col(COUNTED_COLUMN) == field.name, width))
    return counts.agg(total(F.coalesce(*widths) * F.col(FREQUENCY)).alias("bytes"))
