"""Row indexes and running aggregates over sorted data too large for one task.

A window function processes a whole group in one task. Here the rows are instead range-partitioned into blocks
of similar size, regardless of key skew. Each block is processed independently and then adjusted with one summary
row from every preceding block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.functions.numeric import null_to_zero
from tillcast.operators.joins import attach
from tillcast.session import get_in_memory_partition_count, get_fanout_partition_count
from tillcast.sources.workspace import materialize

BLOCK_COL = "_block"
ROW_ORDER_COL = "_row_order"


def sort_into_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, adding ``BLOCK_COL`` and ``ROW_ORDER_COL``, which both increase in sort order.

    Ties are broken by source partition ID, so even heavily duplicated keys are spread over
    several blocks. Spark resamples the range boundaries on every evaluation, so the result is materialized to
    give all downstream steps and retried tasks the same blocks.
    """
    order = [F.asc_nulls_last(name) for name in order_cols]
    num_partitions = get_in_memory_partition_count(df)
    # Without an explicit partition count, AQE may coalesce small partitions.
    count_args = (
        [num_partitions]
        if num_partitions > get_fanout_partition_count(df.sparkSession)
        else []
    )
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*count_args, *order, "_source")
    blocks = partitioned_df.drop("_source").sortWithinPartitions(*order)
    labeled_df = blocks.withColumns(
        {
            BLOCK_COL: F.spark_partition_id(),
            ROW_ORDER_COL: F.monotonically_increasing_id(),
        }
    )
    return materialize(labeled_df, "sorted")


def add_row_index_from_blocks(blocks: DataFrame, index_col: str) -> DataFrame:
    """Add a global zero-based row index to the result of ``sort_into_blocks``."""
    block_stats = blocks.groupBy(BLOCK_COL).agg(
        F.count("*").alias("rows"), F.min(ROW_ORDER_COL).alias("first")
    )
    block_stats = sorted(block_stats.collect())
    offsets = [0] * (block_stats[-1][BLOCK_COL] + 1 if block_stats else 1)
    for stats, end in zip(
        block_stats, accumulate(stats.rows for stats in block_stats), strict=True
    ):
        offsets[stats[BLOCK_COL]] = end - stats.rows - stats.first
    offset_by_block = F.from_json(F.lit(str(offsets)), "array<bigint>")
    return blocks.withColumn(
        index_col, F.col(ROW_ORDER_COL) + F.get(offset_by_block, BLOCK_COL)
    )


def add_row_index(
    df: DataFrame, order_cols: Sequence[str], index_col: str = "position"
) -> DataFrame:
    """Add a contiguous zero-based row index, in ascending order with nulls last."""
    return add_row_index_from_blocks(sort_into_blocks(df, order_cols), index_col).drop(
        BLOCK_COL, ROW_ORDER_COL
    )


def add_running_counts(
    blocks: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """For each count column ``c``, add the group's running sum (``c_so_far``) and total (``c_total``).

    ``blocks`` must have been sorted by the group columns first.
    """
    running_window, block_window = _within_block_windows(group_cols)
    preceding_blocks, all_blocks = _cross_block_windows(group_cols)
    carry_exprs, count_exprs = {}, {}
    for name in count_cols:
        carry_exprs[f"{name}_so_far"] = F.sum(name).over(preceding_blocks)
        carry_exprs[f"{name}_total"] = F.sum(name).over(all_blocks)
        count_exprs[f"{name}_so_far"] = null_to_zero(f"{name}_so_far") + F.sum(
            name
        ).over(running_window)
        count_exprs[f"{name}_total"] = F.coalesce(
            f"{name}_total", F.sum(name).over(block_window)
        )
    aggs = [F.sum(name).alias(name) for name in count_cols]
    return _propagate_across_blocks(blocks, group_cols, aggs, carry_exprs).withColumns(
        count_exprs
    )


def fill_blocks(
    blocks: DataFrame, group_cols: Sequence[str], columns: Sequence[str], backward: bool
) -> DataFrame:
    """Forward-fill nulls within each group and, if ``backward`` is set, backward-fill leading nulls."""
    running_window, block_window = _within_block_windows(group_cols)
    preceding_blocks, all_blocks = _cross_block_windows(group_cols)
    aggs, carry_exprs, fill_exprs = [], {}, {}
    for name in columns:
        position = F.when(F.col(name).isNotNull(), F.col(ROW_ORDER_COL))
        aggs += [
            F.min_by(name, position).alias(f"_first_{name}"),
            F.max_by(name, position).alias(f"_last_{name}"),
        ]
        carry_candidates = [
            F.last(f"_last_{name}", ignorenulls=True).over(preceding_blocks)
        ]
        fill_candidates = [
            F.last(name, ignorenulls=True).over(running_window),
            F.col(f"_carried_{name}"),
        ]
        if backward:
            carry_candidates.append(
                F.first(f"_first_{name}", ignorenulls=True).over(all_blocks)
            )
            fill_candidates.append(F.first(name, ignorenulls=True).over(block_window))
        carry_exprs[f"_carried_{name}"] = F.coalesce(*carry_candidates)
        fill_exprs[name] = F.coalesce(*fill_candidates)
    return (
        _propagate_across_blocks(blocks, group_cols, aggs, carry_exprs)
        .withColumns(fill_exprs)
        .drop(*carry_exprs)
    )


def _propagate_across_blocks(
    blocks: DataFrame,
    group_cols: Sequence[str],
    aggs: Sequence[Column],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add ``carry_exprs``, evaluated over each group's per-block ``aggs``; they are null for single-block groups.

    Only one group can span the boundary between two blocks, so at most two rows per block are broadcast.
    """
    keys = [BLOCK_COL, *group_cols]
    _, all_blocks = _cross_block_windows(group_cols)
    summaries = (
        blocks.groupBy(*keys)
        .agg(*aggs)
        .withColumns({**carry_exprs, "_blocks": F.count("*").over(all_blocks)})
    )
    multi_block_groups = summaries.filter(F.col("_blocks") > 1).select(
        *keys, *carry_exprs
    )
    return attach(blocks, F.broadcast(multi_block_groups), keys, match_nulls=True)


def _within_block_windows(group_cols: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows over a group's rows in one block: up to the current row, and unbounded."""
    window = Window.partitionBy(BLOCK_COL, *group_cols).orderBy(ROW_ORDER_COL)
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _cross_block_windows(group_cols: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows over a group's per-block summary rows: preceding blocks, and all blocks."""
    window = Window.partitionBy(*group_cols).orderBy(BLOCK_COL)
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
