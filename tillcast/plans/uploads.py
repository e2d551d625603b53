"""Jobs that validate the spreadsheets stores upload for scoring. Each upload is treated as a separate dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULTS, Contract, Settings
from tillcast.functions.text import detect_date_format, parse_date
from tillcast.operators import schema
from tillcast.operators.drift import gate_for_scoring, list_refusals
from tillcast.operators.reshape import alias_columns
from tillcast.plans.inputs import training_statistics
from tillcast.plans.outputs import resolve_output_dir
from tillcast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_UPLOAD_KEYS = ("upload_id",)


def validate_upload_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each upload has every required column and that all values can be cast to the declared type.

    ``status`` is ``ok``, ``missing`` or ``unconvertible``, and tells the uploader which column to correct.
    """
    results = schema.check_schema(
        read_table(spark, data_dir, "sales_uploads"), settings.contract, _UPLOAD_KEYS
    )
    return results.withColumnRenamed("is_valid", "upload_is_valid")


def coerce_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cast uploaded strings to their declared types, all or nothing per upload and column.

    Each column that cannot be cast is recorded as one row in the ``conversion_errors`` table.
    """
    contract = settings.contract
    uploads = read_table(spark, data_dir, "sales_uploads").select(
        "row_id", *_UPLOAD_KEYS, *contract.types
    )
    path = f"{resolve_output_dir(spark, output_dir, 'uploads')}/conversion_errors"
    errors = write_table(
        schema.conversion_errors(uploads, contract, _UPLOAD_KEYS), path
    )
    log.info("The columns that cannot be converted are listed in %s", path)
    return schema.coerce_groups(uploads, contract, _UPLOAD_KEYS, errors)


def contract_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every uploaded value that violates its declared type or range.

    Each violation includes the row ID, column, rule and raw value, so the uploader can fix that cell.
    """
    uploads = read_table(spark, data_dir, "sales_uploads")
    return schema.list_violations(uploads, settings.contract, ["row_id", *_UPLOAD_KEYS])


def range_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find uploads whose minimum or maximum sales amount is outside the allowed range.

    This catches amounts entered in cents or with the wrong sign. Non-numeric values are left to schema validation.
    """
    sales_contract = Contract(ranges={"sales": settings.contract.ranges["sales"]})
    return schema.range_issues(
        read_table(spark, data_dir, "sales_uploads"), sales_contract, _UPLOAD_KEYS
    ).drop("column_name")


def parse_text_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each uploaded date, such as 01/31/2024 or 31.01.2024, with the first configured format that matches.

    Feature and gap-check jobs parse date strings the same way. Pre-scoring validation accepts only YYYY-MM-DD.
    """
    text = F.col("date")
    formats = settings.features.date_formats
    date_cols = {
        "date_text": text,
        "date": parse_date(text, formats),
        "date_format": detect_date_format(text, formats),
    }
    return read_table(spark, data_dir, "sales_uploads").select(
        "row_id", *_UPLOAD_KEYS, *alias_columns(date_cols)
    )


def validate_prediction_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    refit: bool = False,
) -> DataFrame:
    """Validate each upload before scoring: check its schema and compare its means with the stored training baseline.

    Later calls with the same ``output_dir`` reuse the baseline instead of rescanning sales. Set ``refit`` to
    recompute it after retraining.
    """
    baseline = training_statistics(
        spark, data_dir, resolve_output_dir(spark, output_dir, "uploads"), refit
    )
    uploads = read_table(spark, data_dir, "sales_uploads")
    return gate_for_scoring(
        uploads,
        baseline,
        settings.contract,
        settings.monitoring.shift_stds,
        _UPLOAD_KEYS,
    )


def upload_refusal_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    refit: bool = False,
) -> DataFrame:
    """List the columns that cause ``validate_prediction_data`` to reject each upload, with the reason.

    Mean shifts include both the training and upload means. The two jobs share the stored baseline when given the
    same ``output_dir``.
    """
    baseline = training_statistics(
        spark, data_dir, resolve_output_dir(spark, output_dir, "uploads"), refit
    )
    uploads = read_table(spark, data_dir, "sales_uploads")
    return list_refusals(
        uploads,
        baseline,
        settings.contract,
        settings.monitoring.shift_stds,
        _UPLOAD_KEYS,
    )
