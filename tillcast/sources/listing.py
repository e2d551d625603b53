"""Distributed directory listing that runs on the executors, so no single node holds every file name."""

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.operators.reshape import create_small_df, union_all
from tillcast.sources import filesystem
from tillcast.sources.workspace import materialize

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "bytes": pa.int64(),
        "is_folder": pa.bool_(),
        "is_pending": pa.bool_(),
    }
)
# After listing this many entries, a task returns its unvisited directories to be redistributed across tasks.
_ENTRIES_PER_TASK = 5000
_FOLDERS_PER_TASK = 4


@dataclass(frozen=True)
class Folder:
    """A directory that executors access through the PyArrow file system API."""

    uri: str

    def resolve(self) -> tuple[FileSystem, str]:
        """Return the file system and the directory path with a trailing slash."""
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", self.uri))
        return file_system, path.rstrip("/") + "/"

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Recursively list the given subdirectories for ``list_folder`` until the per-task entry limit is reached."""
        file_system, base_path = self.resolve()
        pending_dirs, entry_count = [
            path for batch in batches for path in batch["file_path"].to_pylist()
        ], 0
        while pending_dirs and entry_count < _ENTRIES_PER_TASK:
            entries = [
                (
                    info.path.removeprefix(base_path),
                    info.size,
                    info.type == FileType.Directory,
                    False,
                )
                for info in file_system.get_file_info(
                    FileSelector(base_path + pending_dirs.pop())
                )
                if not info.base_name.startswith(("_", "."))
            ]
            pending_dirs += [path for path, _, is_folder, _ in entries if is_folder]
            entry_count += len(entries)
            yield _to_record_batch(entries)
        yield _to_record_batch([(path, None, True, True) for path in pending_dirs])


def resolve_folder(spark: SparkSession, root: str) -> Folder:
    """Resolve ``root`` to a fully qualified ``Folder``. Raises ``FileNotFoundError`` if it is not a directory."""
    file_system, hadoop_path = filesystem.resolve(spark, root)
    if not file_system.isDirectory(hadoop_path):
        raise FileNotFoundError(f"There is no folder at {root}")
    return Folder(file_system.makeQualified(hadoop_path).toUri().toASCIIString())


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``root``, returning the relative ``file_path``, ``is_folder`` and file size in ``bytes``.

    Empty files and directories are included. Names that start with an underscore or a dot, such as marker
    and checksum files, are skipped.
    """
    folder, listings = resolve_folder(spark, root), []
    pending_df = create_small_df(spark, [("",)], "file_path string").coalesce(1)
    while True:
        observation = Observation()
        listing_df = pending_df.mapInArrow(
            folder.walk, from_arrow_schema(_LISTING_SCHEMA)
        )
        entries = materialize(
            listing_df.observe(observation, F.count_if("is_pending").alias("folders")),
            "listing",
        )
        listings.append(entries.where(~F.col("is_pending")).drop("is_pending"))
        if not observation.get["folders"]:
            return union_all(listings)
        pending_df = entries.where("is_pending").repartition(
            math.ceil(observation.get["folders"] / _FOLDERS_PER_TASK)
        )


def _to_record_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(entries, pa.struct(_LISTING_SCHEMA))
    )


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
