"""Output directory resolution for jobs."""

import logging

from pyspark.sql import SparkSession

from tillcast.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, output_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary path in the cluster's shared storage."""
    path = output_dir.rstrip("/") if output_dir else new_temp_path(spark, output_name)
    log.info("Writing %s to %s", output_name, path)
    return path
