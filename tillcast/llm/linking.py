"""Find the connected components of a similarity graph with edges within groups, without materializing all pairs.

Each task compares the members of a bounded-size *tile*, skips pairs that are already connected, and returns a
spanning forest, which has fewer edges than members. A typical group fits in one tile. Larger groups are split
into blocks and take two passes. The first pass tiles each block with a shared pivot, which connects a large
cluster of similar members at linear cost. The second compares only the members outside the group's largest
component against the rest, block by block. No connectivity is lost, and the cost is quadratic only in members
that share a group but remain disconnected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.llm.arrays import split_by_weight, mark_run_starts
from tillcast.llm.components import connected_components
from tillcast.session import get_fanout_partition_count
from tillcast.sources.workspace import materialize

BLOCK_WEIGHT = 256

# A matcher takes a batch with payload columns and returns a predicate over row pairs, given as two index arrays.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]

_MAX_BATCH_WEIGHT = 2048


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that matches another node in the same group.

    ``members`` has distinct (``group``, ``node``) rows with a ``weight`` of 1, or more for a large payload.
    ``payloads`` has one row per ``node`` with the columns that ``matcher`` reads.
    """
    num_blocks = _block_count(F.lit(True), block_weight).alias("blocks")
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot"), num_blocks
    )
    observation = Observation()
    groups = groups.observe(observation, F.count_if(F.col("blocks") > 1).alias("large"))
    candidate_groups = materialize(
        groups.filter("size > 1").drop("size"), "shared-groups"
    )
    members = members.join(candidate_groups, "group")
    if observation.get["large"]:
        members = materialize(members, "group-members")

    components = connected_components(
        _find_spanning_edges(
            _build_pivot_tiles(members.join(payloads, "node")), matcher
        )
    )
    if not observation.get["large"]:
        return components
    unresolved = _find_unresolved_members(
        members.filter("blocks > 1"), components, block_weight
    )
    new_edges = _find_spanning_edges(
        _outsider_tiles(unresolved.join(payloads, "node")), matcher
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components.toDF("a", "b")))
    )


def _block_count(condition: Column, block_weight: int) -> Column:
    total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(F.ceil(total_weight / block_weight), F.count_if(condition))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile and replicate the pivot to every tile in its group."""
    own_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned = members.withColumn(
        "block",
        F.explode(
            F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(own_block)
        ),
    )
    tiles = assigned.withColumns(
        {"tile": F.col("block"), "side": F.col("node"), "component": F.col("node")}
    )
    return tiles.drop("node", "pivot", "block", "blocks")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Return the members of groups that still have multiple components, each assigned to a ``block``.

    The first ``outer`` blocks hold the members outside the group's largest component.
    """
    labelled = members.join(components, "node", "left").select(
        "group", "node", "weight", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    labelled = materialize(
        labelled.join(materialize(largest, "largest-components"), "group"),
        "labelled-members",
    )
    is_outside_largest = F.col("component") != F.col("largest")
    layout = labelled.groupBy("group").agg(
        _block_count(is_outside_largest, block_weight).alias("outer"),
        _block_count(~is_outside_largest, block_weight).alias("inner"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_outside_largest, F.pmod(node_hash, "outer")).otherwise(
        F.col("outer") + F.pmod(node_hash, "inner")
    )
    return labelled.join(
        materialize(layout.filter("outer > 0"), "tile-layout"), "group"
    ).withColumn("block", block)


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the largest component with itself and every other block in its group."""
    block = F.col("block")
    partner = F.col("partner")
    num_blocks = F.col("outer") + F.col("inner")
    num_partners = F.when(block < F.col("outer"), num_blocks).otherwise(F.col("outer"))
    tiles = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    ).withColumns(
        {
            "tile": F.least(block, partner) * num_blocks + F.greatest(block, partner),
            "side": F.when(block == partner, F.col("node")).otherwise(block),
        }
    )
    return tiles.drop("node", "largest", "outer", "inner", "block", "partner")


def _find_spanning_edges(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges connecting the components of matching rows that share a tile but differ in ``side``."""
    partitioned = tiles.repartition(
        get_fanout_partition_count(tiles.sparkSession), "group", "tile"
    )
    sorted_tiles = partitioned.sortWithinPartitions("group", "tile", "component")
    return materialize(
        sorted_tiles.mapInArrow(
            partial(_link_tiles, matcher=matcher), "a long, b long"
        ),
        "links",
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing rows at distances 1, 2, 3, ..., vectorized across tiles."""
    for batch in _rebatch_by_tile(batches):
        predicate = matcher(batch)
        is_start = _mark_tile_starts(batch)
        sides = batch["side"].to_numpy()
        components = batch["component"].to_numpy()
        rows = np.arange(len(batch))
        tile_ends = np.append(rows[is_start][1:], len(batch))[np.cumsum(is_start) - 1]
        roots = np.maximum.accumulate(
            np.where(is_start | mark_run_starts(components), rows, 0)
        )
        for distance in count(1):
            rows = rows[rows + distance < tile_ends[rows]]
            if not len(rows):
                break
            left = rows[
                (roots[rows] != roots[rows + distance])
                & (sides[rows] != sides[rows + distance])
            ]
            if len(left):
                left = left[predicate(left, left + distance)]
                roots = _union_sets(roots, left, left + distance)
        is_merged = components != components[roots]
        yield pa.record_batch(
            {"a": components[is_merged], "b": components[roots[is_merged]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of the paired rows and compress paths, so every row points to the first row of its set."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _mark_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of bounded weight, aligned to tile boundaries."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(_mark_tile_starts(batch))
        tile_weights = np.add.reduceat(batch["weight"].to_numpy(), starts)
        for start_tile, end_tile in split_by_weight(
            tile_weights[:-1], _MAX_BATCH_WEIGHT
        ):
            yield batch.slice(starts[start_tile], starts[end_tile] - starts[start_tile])
        pending = [batch.slice(starts[-1])]
    yield from pending
