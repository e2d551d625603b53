"""Weekly pipeline that builds and publishes the training table from the raw tables."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.audit import audit_files, summarize_audit
from tillcast.operators.profile import describe_shapes
from tillcast.operators.rollups import build_training_table
from tillcast.plans.outputs import resolve_output_dir
from tillcast.session import run_concurrently
from tillcast.sources import filesystem
from tillcast.sources.landing import PARTITION_LAYOUTS, LandedDataset
from tillcast.sources.tables import AUXILIARY_TABLES, read_table, write_table

log = logging.getLogger(__name__)


def run_weekly_training_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Land the raw tables, audit the landed sales files, and publish the store-day training table.

    Audit issues are reported but do not fail the run or filter out rows. Calling again with the same
    ``output_dir`` and ``run_id`` resumes a failed run, skipping completed stages.
    """
    root = resolve_output_dir(spark, output_dir, "weekly-run")
    pipeline = WeeklyPipeline(spark, data_dir, root, run_id or uuid.uuid4().hex)
    log.info("Starting run %s", pipeline.run_id)
    pipeline.complete(
        {f"land_{name}": partial(pipeline.land, name) for name in PARTITION_LAYOUTS}
    )
    pipeline.complete(
        {
            "manifest": pipeline.landed.write_manifest,
            "audit": pipeline.audit,
            "publish": pipeline.publish,
        }
    )
    return spark.read.parquet(pipeline.training_table_path)


@dataclass(frozen=True)
class WeeklyPipeline:
    """The stages of a single pipeline run. Each stage is idempotent."""

    spark: SparkSession
    data_dir: str
    root: str
    run_id: str

    @property
    def landed(self) -> LandedDataset:
        return LandedDataset(self.spark, f"{self.root}/landed")

    @property
    def training_table_path(self) -> str:
        return f"{self.root}/training_table"

    @property
    def run_folder(self) -> str:
        """The directory for this run's audit tables and stage completion markers."""
        return f"{self.root}/runs/{self.run_id}"

    def land(self, name: str) -> None:
        """Copy a raw table to the landing zone using its partition layout."""
        self.landed.write(name, read_table(self.spark, self.data_dir, name))

    def audit(self) -> None:
        """Write audit results for each landed sales file, then write and log the summary and auxiliary table shapes."""
        audit_df = audit_files(self.spark, self.landed.path("store_sales"))
        audit_df = write_table(audit_df, f"{self.run_folder}/audit")
        summary = write_table(
            summarize_audit(audit_df), f"{self.run_folder}/audit_summary"
        ).first()
        log.log(
            logging.WARNING if summary.issues_found else logging.INFO,
            "Sales audit: %s",
            summary.asDict(),
        )
        shapes = describe_shapes(
            {name: self.landed.read(name) for name in AUXILIARY_TABLES}
        )
        for shape in write_table(shapes, f"{self.run_folder}/table_shapes").collect():
            log.info("Landed table: %s", shape.asDict())

    def publish(self) -> None:
        """Build the training table from the landed files and overwrite the previous version."""
        inputs = map(self.landed.read, ("store_sales", "promotions", "store_traffic"))
        write_table(build_training_table(*inputs), self.training_table_path)

    def complete(self, stages: Mapping[str, Callable[[], object]]) -> None:
        """Run independent stages concurrently, skipping completed stages and retrying each failed stage once."""
        run_concurrently(
            self.spark, lambda name: self._complete_one(name, stages[name]), stages
        )

    def _complete_one(self, name: str, stage: Callable[[], object]) -> None:
        marker_path = f"{self.run_folder}/finished/{name}"
        if filesystem.exists(self.spark, marker_path):
            log.info("Stage %s has already finished", name)
            return
        try:
            stage()
        except Exception:
            log.exception("Stage %s failed and is tried once more", name)
            stage()
        filesystem.touch(self.spark, marker_path)
