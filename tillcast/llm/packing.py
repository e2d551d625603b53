"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the histogram of piece lengths alone, so its size depends on the sequence
capacity rather than the corpus size. The plan assigns a range of ranks to each slot, and each piece is mapped
to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.shipping import broadcast_with_code
from tillcast.llm.tokenizing import Encoder
from tillcast.session import get_fanout_partition_count
from tillcast.sources.workspace import materialize

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 1

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)
_ENCODE_BYTES = 2 << 20


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens, run-length encoded as (piece length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a new pattern for ``count`` sequences with a piece of ``length`` tokens appended."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, count)


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split only documents longer than ``capacity``.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (token IDs as little-endian uint32). Null or empty text produces only the EOS token. Duplicate rows
    and null document IDs are preserved, and other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Broadcast the encoder so that workers reuse it, along with its word cache, across tasks.
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, _ENCODE_BYTES):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            row_indices = arrays.lengths_to_segment_ids(piece_counts)
            starts = capacity * arrays.ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": arrays.pack_binary(
                        ids_with_eos, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )
        # The worker outlives the task, and Arrow would otherwise retain the memory of its largest batch.
        pa.default_memory_pool().release_unused()

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``; all its columns are passed through. The assignment
    of equal-length pieces is stable across task retries, but depends on the partitioning.
    """
    spark = pieces.sparkSession
    piece_hash = F.xxhash64("doc_id", "start", F.spark_partition_id())
    hashed_pieces = pieces.drop("sequence_id", "offset").select(
        "length", piece_hash.alias("draw"), F.struct("*").alias("piece")
    )
    hashed_pieces = materialize(hashed_pieces, "pieces")
    histogram = dict(hashed_pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(_slots(plan_patterns(histogram, capacity)))

    rank, repeats = F.col("rank"), F.col("repeats")
    rank_in_slot = rank - F.col("first_rank")
    return (
        _rank_by_length(hashed_pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "piece.*",
            (
                F.col("first_sequence") + F.call_function("div", rank_in_slot, repeats)
            ).alias("sequence_id"),
            (F.col("first_offset") + rank_in_slot % repeats * F.col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``n_tokens`` and its pieces' ``doc_ids`` and ``offsets``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which kernels accept unpadded.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_tokens: F.concat(acc, piece_tokens)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids,
            padded_length * _TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns by assigning pieces, longest first, to the shortest sequences they fit in.

    Each length splits at most one pattern and creates at most two, giving at most ``3 * capacity`` patterns.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} ids")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = patterns[0]
            num_assigned = min(remaining, shortest.count)
            heapq.heapreplace(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        # Remaining pieces fit in no existing sequence, so fill each new sequence before starting the next.
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, num_full), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(patterns, reverse=True)


def _slots(patterns: list[Pattern]) -> pa.Table:
    """Return one row per run of each pattern, with its rank range and its first piece's sequence ID and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.count
            slots.append(
                (length, next_rank[length], end_rank, repeats, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + length * repeats
        sequence_id += pattern.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets that are ranked separately and then offset by
    cumulative counts. There are at most four buckets per task plus one per length, which bounds the size of
    the broadcast offset table.
    """
    spark = pieces.sparkSession
    bucket_size = max(
        1, -(-sum(histogram.values()) // (4 * get_fanout_partition_count(spark)))
    )
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_counts = spark.createDataFrame(
        pa.table({"length": lengths, "lanes": -(-counts // bucket_size)})
    )
    salted = pieces.join(F.broadcast(bucket_counts), "length").withColumn(
        "lane", F.pmod("draw", "lanes")
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw", "piece")
    )
    ranked = salted.withColumn("place", rank_in_bucket).join(
        F.broadcast(bucket_offsets), ["length", "lane"]
    )
    return ranked.select(
        "length", "piece", (F.col("before") + F.col("place") - 1).alias("rank")
    )
