"""Inspect raw Parquet files and read files with differing schemas as one table.

Columns are matched by case-sensitive name, and missing columns are filled with null. Mismatched types are cast
to the declared type, e.g. timestamp (including nanosecond) to date. Files are listed and opened on the executors.
"""

import io
import math
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.operators.missing import nan_to_null
from tillcast.sources.listing import Folder, resolve_folder, list_folder
from tillcast.sources.workspace import materialize

EMPTY = "empty"
UNREADABLE = "unreadable"
UNCONVERTIBLE = "unconvertible"
USABLE = "usable"

_COLUMN_NAMES_TYPE = pa.list_(pa.string())
_INSPECTION_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "bytes": pa.int64(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "column_names": _COLUMN_NAMES_TYPE,
        "is_as_declared": pa.bool_(),
        "unconvertible_columns": _COLUMN_NAMES_TYPE,
        "negative_columns": _COLUMN_NAMES_TYPE,
    }
)
_BYTES_PER_TASK = 128 * 2**20
_FILES_PER_TASK = 128


class StorageError(Exception):
    """Raised on an I/O failure in the storage layer. It does not imply that the file is corrupt."""


def inspect_files(
    root: str, listing: DataFrame, schema: StructType, read_values: bool = True
) -> DataFrame:
    """Inspect the files in ``listing``, the ``list_folder`` output for ``root``, and materialize one row per file.

    ``status`` is the first match among ``empty`` (no bytes or no rows), ``unreadable``, ``unconvertible``
    (see ``unconvertible_columns``) and ``usable``. Readable files also report ``row_count``, ``column_names``
    and ``negative_columns`` (those with a value below 0). Only columns in ``schema`` are decoded, and only the
    footer is read if ``read_values`` is false. A storage outage fails the task instead of marking the file unreadable.
    """
    reader = _create_reader(listing.sparkSession, root, schema)
    files = _repartition_files(listing.where(~F.col("is_folder")))
    results = files.mapInArrow(
        lambda batches: reader.inspect(batches, read_values),
        from_arrow_schema(_INSPECTION_SCHEMA),
    )
    return materialize(results, "file-findings")


def read_files(root: str, files: DataFrame, schema: StructType) -> DataFrame:
    """Read the inspected ``files`` with the declared schema and add a ``file_path`` column."""
    reader = _create_reader(files.sparkSession, root, schema)
    return _repartition_files(files).mapInArrow(
        reader.read, StructType([*schema, files.schema["file_path"]])
    )


def scan_files(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all Parquet files under ``root`` as one table, keeping duplicates and converting NaN to null.

    Spark's native reader is used if no file needs conversion. A corrupt file or a failed cast raises an error
    that names the file; use ``inspect_files`` to find all such files in advance.
    """
    files = inspect_files(root, list_folder(spark, root), schema, read_values=False)
    first_corrupt_path = F.min(
        F.when(F.col("status") == UNREADABLE, F.col("file_path"))
    )
    corrupt_path, mismatch_count = files.agg(
        first_corrupt_path, F.count_if(~F.col("is_as_declared"))
    ).first()
    if corrupt_path:
        raise ValueError(f"Not a Parquet file: {root}/{corrupt_path}")
    if mismatch_count:
        return nan_to_null(
            read_files(root, files.where(F.col("status") == USABLE), schema).drop(
                "file_path"
            )
        )
    # Escape characters that Spark's reader would interpret as a glob pattern.
    escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", root)
    return nan_to_null(
        spark.read.option("recursiveFileLookup", True)
        .schema(schema)
        .parquet(escaped_root)
    )


def _create_reader(spark: SparkSession, root: str, schema: StructType) -> "_Reader":
    return _Reader(
        resolve_folder(spark, root),
        to_arrow_schema(schema),
        spark.conf.get("spark.sql.session.timeZone"),
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    num_files, num_bytes = files.agg(F.count("*"), F.sum("bytes")).first()
    num_partitions = max(
        1,
        math.ceil(num_files / _FILES_PER_TASK),
        min(num_files, (num_bytes or 0) // _BYTES_PER_TASK),
    )
    return files.select("file_path", "bytes").repartition(num_partitions)


@dataclass(frozen=True)
class _Reader:
    """Executor-side Parquet reader. Files are decoded in batches, so they do not need to fit in memory."""

    folder: Folder
    schema: pa.Schema
    time_zone: str

    def inspect(
        self, batches: Iterator[pa.RecordBatch], read_values: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = self.folder.resolve()
        for batch in batches:
            results = [
                file
                | (
                    self._examine(
                        file_system, base_path + file["file_path"], read_values
                    )
                    if file["bytes"]
                    else {}
                )
                for file in batch.append_column(
                    "status", pa.repeat(EMPTY, len(batch))
                ).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = self.folder.resolve()
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with _open_parquet_file(file_system, base_path + path) as file:
                for columns in self._converted(file):
                    if unconvertible_columns := [
                        name for name, values in columns.items() if values is None
                    ]:
                        raise ValueError(
                            f"{path} has values that do not fit the type of {', '.join(unconvertible_columns)}"
                        )
                    output_batch = pa.record_batch(columns)
                    yield output_batch.append_column(
                        "file_path", pa.repeat(path, len(output_batch))
                    )

    def _examine(self, file_system: FileSystem, path: str, read_values: bool) -> dict:
        unconvertible_columns, negative_columns = set(), set()
        try:
            with _open_parquet_file(file_system, path) as file:
                row_count = file.metadata.num_rows
                file_schema = file.schema_arrow
                for columns in self._converted(file) if read_values else ():
                    unconvertible_columns |= {
                        name for name, values in columns.items() if values is None
                    }
                    negative_columns |= {
                        name
                        for name, values in columns.items()
                        if _has_negatives(values)
                    }
        # Arrow raises one of these for a corrupt footer or page.
        except (
            pa.ArrowInvalid,
            pa.ArrowNotImplementedError,
            OSError,
            UnicodeDecodeError,
        ):
            return {"status": UNREADABLE}
        # Spark's native reader is case-insensitive, so a name that differs only in case must count as a mismatch.
        declared = {
            field.name.lower(): (field.name, field.type) for field in self.schema
        }
        matched_fields = [
            field for field in file_schema if field.name.lower() in declared
        ]
        return {
            "status": (
                EMPTY
                if not row_count
                else UNCONVERTIBLE if unconvertible_columns else USABLE
            ),
            "row_count": row_count,
            "column_names": file_schema.names,
            "is_as_declared": all(
                declared[field.name.lower()] == (field.name, field.type)
                for field in matched_fields
            ),
            "unconvertible_columns": [
                name for name in self.schema.names if name in unconvertible_columns
            ],
            "negative_columns": sorted(negative_columns - unconvertible_columns),
        }

    def _converted(self, file: pq.ParquetFile) -> Iterator[dict[str, pa.Array | None]]:
        """Yield each batch's columns cast to the declared schema, with ``None`` for any column whose cast fails."""
        available_columns = [
            name for name in self.schema.names if name in file.schema_arrow.names
        ]
        for batch in file.iter_batches(columns=available_columns, use_threads=False):
            columns, nulls = dict(
                zip(batch.schema.names, batch.columns, strict=True)
            ), pa.nulls(len(batch))
            yield {
                field.name: self._convert(columns.get(field.name, nulls), field.type)
                for field in self.schema
            }

    def _convert(self, values: pa.Array, target_type: pa.DataType) -> pa.Array | None:
        if values.type == target_type:
            return values
        if pa.types.is_floating(values.type) and not pa.types.is_floating(target_type):
            values = pc.if_else(pc.is_nan(values), None, values)
        if getattr(values.type, "tz", None) and not getattr(target_type, "tz", None):
            values = pc.local_timestamp(
                values.cast(pa.timestamp(values.type.unit, self.time_zone))
            )
        try:
            return pc.cast(
                values, options=pc.CastOptions(target_type, allow_time_truncate=True)
            )
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return None


def _has_negatives(values: pa.Array | None) -> bool:
    is_numeric = values is not None and (
        pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    )
    return is_numeric and (pc.min(values).as_py() or 0) < 0


@contextmanager
def _open_parquet_file(file_system: FileSystem, path: str) -> Iterator[pq.ParquetFile]:
    with _wrap_storage_errors(path):
        stream = file_system.open_input_file(path)
    try:
        yield pq.ParquetFile(
            _StorageStream(stream, path), page_checksum_verification=True
        )
    except (pa.ArrowException, OSError) as error:
        error.add_note(f"The file is {path}")
        raise
    finally:
        stream.close()


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"Cannot get the bytes of {path}") from error


class _StorageStream(io.RawIOBase):
    """Stream wrapper that raises ``StorageError`` on I/O failures, as the decoder uses ``OSError`` for corruption."""

    def __init__(self, stream: pa.NativeFile, path: str) -> None:
        self._stream, self._path = stream, path

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        with _wrap_storage_errors(self._path):
            return self._stream.read(None if size < 0 else size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        with _wrap_storage_errors(self._path):
            return self._stream.seek(offset, whence)


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
