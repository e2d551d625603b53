"""Audit and ingestion jobs. Here ``data_dir`` is an existing directory of sales files in any layout."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import measure, total
from tillcast.operators.audit import audit_files, audit_inspected_files, summarize_audit
from tillcast.operators.joins import attach
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.files import USABLE, inspect_files, read_files
from tillcast.sources.listing import list_folder
from tillcast.sources.tables import SCHEMAS, write_table

log = logging.getLogger(__name__)

_REPORTED_FINDINGS = ("missing_columns", "negative_quantity", "negative_revenue")


def audit_sales_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ``data_dir`` recursively for corrupt or empty files, missing or mistyped columns and negative amounts."""
    return audit_files(spark, data_dir)


def ingest_sales_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every file under ``data_dir`` and load the usable ones into the typed ``sales`` table.

    Files are never partially loaded, and each row keeps its source ``file_path``. A rerun overwrites the table.
    Return each file's ``status``, with summary statistics for loaded files. The ``audit`` table holds all findings.
    """
    output_root = resolve_output_dir(spark, output_dir, "ingested")
    schema = SCHEMAS["store_sales"]
    files = inspect_files(data_dir, list_folder(spark, data_dir), schema)
    is_usable = F.col("status") == USABLE
    sales = write_table(
        read_files(data_dir, files.filter(is_usable), schema), f"{output_root}/sales"
    )
    audit = write_table(audit_inspected_files(files), f"{output_root}/audit")
    summary = summarize_audit(audit).first()
    log.log(
        logging.WARNING if summary.issues_found else logging.INFO,
        "%s/audit: %s",
        output_root,
        summary.asDict(),
    )

    file_stats = sales.groupBy("file_path").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        total(measure("revenue")).alias("revenue"),
    )
    findings = [
        F.when(is_usable, F.col(name)).alias(name) for name in _REPORTED_FINDINGS
    ]
    status = F.when(is_usable, "loaded").otherwise(F.col("status")).alias("status")
    return attach(audit, file_stats, ["file_path"]).select(
        "file_path", status, *file_stats.columns[1:], *findings
    )
