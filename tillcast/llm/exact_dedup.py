"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (``name``).
Adjacent ids are then paired and assigned new ids in the same way, halving each document until only its content
id (``identity``) remains. Ids come from comparing the actual contents, so different texts never collide.
Text is shuffled once; all later levels shuffle only integers.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillcast.llm.documents import (
    join_decisions,
    document_key,
    text_or_empty,
    exclude_documents,
)
from tillcast.llm.expressions import let
from tillcast.sources.workspace import materialize

BLOCK_BYTES = 2048

# Bit offsets within a block id, which packs the level, the range partition id and the rank in that partition.
_LEVEL_SHIFT, _RANGE_SHIFT = 58, 36
_BLOCK_IDS_SCHEMA = "doc struct<doc_id: long, checksum: long>, position int, parts int, copies long, name long, edge binary"


def mark_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Among identical texts, the largest id is kept.

    Null and empty texts are treated as equal. ``group_size`` counts all rows, including duplicate rows, and
    ``kept`` is true for every row whose id equals ``keep_id``. ``keep_id`` is null only if all ids in the group are.
    """
    marked = join_decisions(docs, _find_duplicate_groups(docs, block_bytes))
    keep_id = F.coalesce("keep_id", F.col("doc_id").cast("long"))
    group_size = F.coalesce("group_size", F.lit(1))
    return marked.withColumns(
        {
            "keep_id": keep_id,
            "group_size": group_size,
            "kept": F.col("doc_id").eqNullSafe(keep_id),
        }
    )


def drop_duplicate_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping exactly one unchanged row with the largest id for each distinct text."""
    groups = _find_duplicate_groups(docs, block_bytes)
    return exclude_documents(
        docs, groups.filter(~F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc``, its content id (``identity``) and the number of input rows each row represents (``copies``).

    Two documents have the same content id if and only if their texts are identical. Content ids are not
    comparable across calls.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    values = _blocks(docs, block_bytes)
    level_results = []
    for level in count():
        block_ids, max_parts = _assign_value_ids(values, level)
        level_results.append(
            block_ids.filter("parts = 1").select(
                "doc", "copies", F.col("name").alias("identity")
            )
        )
        if max_parts <= 1:
            break
        values = _pair_adjacent_ids(block_ids.filter("parts > 1"))
    return reduce(DataFrame.unionByName, level_results)


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc``, ``keep_id`` and ``group_size`` for documents whose text occurs in more than one row."""
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.max("doc.doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    # Materialize so that adaptive query execution can split a skewed group in the join.
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copy-groups")
    return (
        content_ids.join(duplicate_groups, "identity")
        .select("doc", "keep_id", "group_size")
        .distinct()
    )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text's UTF-8 bytes into one row per block. An empty text produces one empty block."""

    def last_block_index(num_bytes: Column) -> Column:
        return F.floor(F.greatest(num_bytes - 1, F.lit(0)) / block_bytes).cast("int")

    def split_into_blocks(data: Column) -> Column:
        indices = F.sequence(F.lit(0), last_block_index(F.length(data)))
        return F.transform(
            indices,
            lambda index: F.substring(data, index * block_bytes + 1, block_bytes),
        )

    num_blocks = last_block_index(F.octet_length(text_or_empty())) + 1
    texts = docs.select(
        document_key(),
        num_blocks.alias("parts"),
        text_or_empty().cast("binary").alias("data"),
    )
    blocks = F.posexplode_outer(let(F.col("data"), split_into_blocks)).alias(
        "position", "value"
    )
    return texts.select("doc", "parts", F.lit(1).cast("long").alias("copies"), blocks)


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Build the next level's values from pairs of adjacent ids. If the count is odd, the last id is left unpaired."""
    is_left = F.col("position") % 2 == 0
    left_id = F.max(F.when(is_left, F.col("name")))
    right_id = F.max(F.when(~is_left, F.col("name")))
    pairs = block_ids.groupBy("doc", F.shiftright("position", 1).alias("pair")).agg(
        F.shiftright(F.max("parts") + 1, 1).alias("parts"),
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.concat_ws(" ", F.hex(left_id), F.hex(right_id)).cast("binary").alias("value"),
    )
    return pairs.withColumnRenamed("pair", "position")


def _assign_value_ids(values: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Replace each ``value`` with its id (``name``), and also return the maximum number of parts per document.

    Rows are sorted by a short prefix (the value's hash) and then by the value itself. They are range partitioned
    by prefix and document to avoid skew: a value that fills a third of the table spreads over a third of the tasks.
    Each task assigns ids independently. Only values at a partition boundary can also occur in another partition;
    their ids are reconciled through a lookup table with about two rows per task.
    """
    sorted_values = (
        values.withColumn("prefix", _sort_prefix(F.col("value")))
        .repartitionByRange(
            "prefix", F.xxhash64("doc", "position", F.spark_partition_id())
        )
        .sortWithinPartitions("prefix", "value")
    )
    metrics = Observation()
    local_ids = sorted_values.mapInArrow(
        partial(_assign_partition_ids, level=level), _BLOCK_IDS_SCHEMA
    )
    materialized = materialize(
        local_ids.observe(metrics, F.max("parts").alias("parts")), "block-names"
    )
    boundary_rows = materialized.filter(F.col("edge").isNotNull())
    id_mapping = boundary_rows.select(
        "name", F.min("name").over(Window.partitionBy("edge")).alias("unified")
    )
    joined = materialized.filter(F.col("parts").isNotNull()).join(
        F.broadcast(id_mapping), "name", "left"
    )
    global_ids = joined.select(
        "doc",
        "position",
        "parts",
        "copies",
        F.coalesce("unified", "name").alias("name"),
    )
    return global_ids, metrics.get["parts"] or 0


def _sort_prefix(value: Column) -> Column:
    """Return an 8-byte hash that keeps range bounds small and comparisons fast. Collisions do not affect results."""
    return F.xxhash64(value)


def _assign_partition_ids(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Assign ids to a sorted partition's distinct values, then emit boundary rows for its first and last prefix."""
    last_id = (level << _LEVEL_SHIFT) + (
        TaskContext.get().partitionId() << _RANGE_SHIFT
    )
    last_value = first_prefix = schema = None
    boundary_rows: list[tuple[int, dict]] = []
    for batch in filter(len, batches):
        values = batch["value"]
        prefixes = batch["prefix"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.concatenate(([values[0].as_py() != last_value], value_changed))
        ids = last_id + np.cumsum(is_new)
        last_id, last_value = ids[-1], values[-1].as_py()

        first_prefix = prefixes[0] if first_prefix is None else first_prefix
        boundary_prefixes = (first_prefix, prefixes[-1])
        boundary_rows = [
            entry for entry in boundary_rows if entry[0] in boundary_prefixes
        ]
        for row in np.flatnonzero(is_new & np.isin(prefixes, boundary_prefixes)):
            boundary_rows.append(
                (prefixes[row], {"name": ids[row], "edge": values[row].as_py()})
            )

        output_batch = batch.select(
            ["doc", "position", "parts", "copies"]
        ).append_column("name", pa.array(ids))
        output_batch = output_batch.append_column(
            "edge", pa.nulls(len(batch), values.type)
        )
        schema = output_batch.schema
        yield output_batch
    if boundary_rows:
        yield pa.RecordBatch.from_pylist([row for _, row in boundary_rows], schema)
