"""Data quality audits for corrupt or empty sales files, missing or mistyped columns and negative amounts.

Audits only report issues; they never fail a run or drop rows. Empty or corrupt files skip the remaining checks,
and missing or mistyped columns skip the negative amount check.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.numeric import (
    to_indicator,
    null_to_false,
    measure,
    null_to_zero,
    total,
)
from tillcast.functions.text import join_matching_names
from tillcast.operators.joins import attach, attach_summary
from tillcast.operators.reshape import alias_columns, union_all
from tillcast.sources.files import UNREADABLE, inspect_files
from tillcast.sources.folders import extract_partition_date
from tillcast.sources.listing import list_folder
from tillcast.sources.tables import BOOKED_SALES_SCHEMA

# The columns that every sales file must have.
REQUIRED_COLUMNS = ("date", "store_id", "product_id", "quantity_sold", "revenue")
# Maps each negative amount check to the column it validates.
_AMOUNT_CHECKS = {"negative_quantity": "quantity_sold", "negative_revenue": "revenue"}
_AUDITED_SCHEMA = StructType([BOOKED_SALES_SCHEMA[name] for name in REQUIRED_COLUMNS])


def audit_register(manifest: DataFrame, sales: DataFrame) -> DataFrame:
    """Audit each file in a manifest (``file_id``, ``file_path``, ``column_names``) using its sales rows."""
    negative_flags = [
        F.bool_or(measure(name) < 0).alias(check)
        for check, name in _AMOUNT_CHECKS.items()
    ]
    file_stats = sales.groupBy("file_id").agg(
        F.count("*").alias("row_count"), *negative_flags
    )
    return _select_findings(
        attach(manifest, file_stats, ["file_id"]), "file_id", "file_path"
    )


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    """Audit each file under ``root`` using its footer and the values of its required columns."""
    return audit_inspected_files(
        inspect_files(root, list_folder(spark, root), _AUDITED_SCHEMA)
    )


def audit_inspected_files(files: DataFrame) -> DataFrame:
    """Audit the output of ``inspect_files``, also reporting ``unreadable_files`` and ``unconvertible_columns``."""
    return _select_findings(_add_error_columns(files), "file_path", "status")


def audit_daily_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Audit each daily partition under ``root``, including empty ones. Other files are grouped under a null date.

    A column is reported if it is missing or unconvertible in any of the partition's non-empty files.
    """
    listing = list_folder(spark, root)
    partition_date = extract_partition_date(F.concat(F.lit(f"{root}/"), "file_path"))
    partition_dirs = listing.filter(
        F.col("is_folder") & partition_date.isNotNull()
    ).select("file_path")
    files = _add_error_columns(inspect_files(root, listing, _AUDITED_SCHEMA))

    def any_nonempty_file(condition: Column) -> Column:
        return null_to_false(F.bool_or((F.col("row_count") > 0) & condition))

    present_cols = [
        F.when(~any_nonempty_file(~F.array_contains("column_names", name)), name)
        for name in REQUIRED_COLUMNS
    ]
    mistyped_cols = [
        F.when(any_nonempty_file(F.array_contains("unconvertible_columns", name)), name)
        for name in REQUIRED_COLUMNS
    ]
    files_by_date = union_all([files, partition_dirs]).groupBy(
        partition_date.alias("date")
    )
    partition_stats = files_by_date.agg(
        F.sum("row_count").alias("row_count"),
        F.array(*present_cols).alias("column_names"),
        *[F.bool_or(check).alias(check) for check in _AMOUNT_CHECKS],
        total("unreadable_files").alias("unreadable_files"),
        F.array(*mistyped_cols).alias("unconvertible_columns"),
    )
    return _select_findings(partition_stats, "date")


def summarize_audit(audit: DataFrame, listed_issues: int = 5) -> DataFrame:
    """Return a summary row for logging: file, row and issue counts, plus the first few issues as ``issue:path``."""
    sort_cols = [name for name in ("file_path", "file_id") if name in audit.columns] + [
        "issue"
    ]
    issue_names = F.array_compact(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in _issue_conditions(audit.columns).items()
            ]
        )
    )
    first_issues = (
        audit.withColumn("issue", F.explode(issue_names))
        .orderBy(*sort_cols)
        .limit(listed_issues)
    )
    sorted_issues = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    formatted_issues = F.transform(
        sorted_issues,
        lambda entry: F.concat_ws(":", entry["issue"], entry["file_path"]),
    )
    totals = audit.agg(
        F.count("*").alias("total_files_validated"),
        total("row_count").alias("total_rows"),
        total("issue_count").alias("issues_found"),
    )
    return attach_summary(
        totals,
        first_issues.agg(F.array_join(formatted_issues, ";").alias("first_issues")),
    )


def _add_error_columns(files: DataFrame) -> DataFrame:
    negative_flags = {
        check: F.array_contains("negative_columns", name)
        for check, name in _AMOUNT_CHECKS.items()
    }
    return files.withColumns(
        {
            **negative_flags,
            "unreadable_files": to_indicator(F.col("status") == UNREADABLE),
        }
    )


def _issue_conditions(columns: Collection[str]) -> dict[str, Column]:
    """Map each applicable issue to its predicate. ``unreadable`` and ``unconvertible`` apply only to files on disk."""
    conditions = {
        "empty": F.col("is_empty"),
        "missing_columns": F.col("missing_columns") != "",
    }
    conditions |= {check: F.col(check) for check in _AMOUNT_CHECKS}
    if "unreadable_files" in columns:
        conditions |= {
            "unreadable": F.col("unreadable_files") > 0,
            "unconvertible": F.col("unconvertible_columns") != "",
        }
    return conditions


def _select_findings(stats: DataFrame, *key_cols: str) -> DataFrame:
    has_rows = null_to_false(F.col("row_count") > 0)
    has_column = {
        name: null_to_false(F.array_contains("column_names", name))
        for name in REQUIRED_COLUMNS
    }
    findings = {
        "row_count": null_to_zero("row_count"),
        "is_empty": ~has_rows,
        "missing_columns": join_matching_names(
            {name: has_rows & ~has_column[name] for name in REQUIRED_COLUMNS}
        ),
        **{
            check: has_column[name] & null_to_false(F.col(check))
            for check, name in _AMOUNT_CHECKS.items()
        },
    }
    if "unreadable_files" in stats.columns:
        findings |= {
            "is_empty": ~has_rows & (F.col("unreadable_files") == 0),
            "unreadable_files": F.col("unreadable_files"),
            "unconvertible_columns": F.concat_ws(",", "unconvertible_columns"),
        }
    issue_count = sum(
        to_indicator(condition) for condition in _issue_conditions(findings).values()
    )
    return stats.select(*key_cols, *alias_columns(findings)).withColumn(
        "issue_count", issue_count
    )
