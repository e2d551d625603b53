"""A probabilistic suffix tree over integer symbols, stored as one Spark table per level.

Level ``n`` lists the frequent sequences of ``n + 1`` symbols, each encoded as binary with four bytes per symbol.
A sequence's *context* omits its last symbol, and its *suffix* omits its first. Texts are concatenated into one
array, each terminated by ``END``, which also serves as the initial context of the next text.

Every retained context scales the next-symbol probability of its suffix by some factor. A text's score, its
log-likelihood ratio against the root, is therefore a sum of one *weight* per sequence occurrence, and partial
sums can be computed wherever the corresponding weights are stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.sequences import (
    SHARD_PAYLOAD_SCHEMA,
    SequenceIndex,
    from_shard_payloads,
    hashes_of,
    tally,
    to_shard_payloads,
)
from tillcast.operators.reshape import union_all
from tillcast.session import get_fanout_partition_count
from tillcast.sources.workspace import Materializer, materialize

END = 0

_BEFORE_TEXT, _PADDING = -1, -2
_SYMBOL_BYTES = 4
_SLICE_BYTES = 2 << 20
_TOKENS_PER_SHARD = 500_000
_WEIGHTS_PER_SHARD = 500_000
_ENTRIES_PER_SEARCH = 200_000
_SHARDING_SYMBOLS = 3
_MAX_FILTER_BITS = 28


@dataclass(frozen=True)
class SuffixTree:
    """Retained contexts by length, plus ``sequence``, ``count`` and ``weight`` for sequences that affect a score."""

    contexts: list[DataFrame]
    weights: DataFrame

    @property
    def states(self) -> list[int]:
        """The number of retained contexts of each length, starting at one."""
        return [level.count() for level in self.contexts]

    @classmethod
    def grow(
        cls,
        root: DataFrame,
        frequent_counts: list[DataFrame],
        num_tokens: int,
        prior_weight: float,
        min_divergence: float,
        materializer: Materializer = materialize,
    ) -> "SuffixTree":
        """Build a tree from the contexts that pass both divergence tests, along with all their suffixes.

        ``root`` has each symbol's ``sequence``, ``count`` and ``probability``. A context's Kullback-Leibler
        divergence from its suffix must reach ``min_divergence``. Summed over all occurrences, it must also exceed
        the description length of the context's parameters, which filters out noise. The returned tree does not
        depend on the intermediate tables written by ``materializer``.
        """
        levels = [root]
        for counts in frequent_counts:
            levels.append(
                materializer(_smooth(counts, levels[-1], prior_weight), "tree-level")
            )

        penalty = F.col("parameters") * (math.log(max(num_tokens, 2)) / 2)
        is_significant = (F.col("total") * F.col("divergence") > penalty) & (
            F.col("divergence") >= min_divergence
        )
        factor = F.col("probability") / F.col("inherited") / F.col("backoff")
        contexts = []
        weights = [
            root.select("sequence", "count", F.lit(0.0).alias("weight")).limit(0)
        ]
        required = root.select(F.col("sequence").alias("context")).limit(0)
        for level in levels[:0:-1]:
            level = level.withColumn("context", _context("sequence"))
            candidates = _compute_divergences(level, prior_weight).join(
                required.withColumn("needed", F.lit(True)), "context", "left"
            )
            retained = candidates.filter(is_significant | F.col("needed")).select(
                "context", "total", "backoff"
            )
            retained = materialize(retained, "tree-states")
            required = retained.select(_suffix("context").alias("context")).distinct()
            contexts.insert(0, retained)
            weights += [
                retained.select("context", "total", F.log10("backoff")).toDF(
                    "sequence", "count", "weight"
                ),
                level.join(retained, "context").select(
                    "sequence", "count", F.log10(factor).alias("weight")
                ),
            ]
        total_weights = (
            union_all(weights)
            .groupBy("sequence", "count")
            .agg(F.sum("weight").alias("weight"))
        )
        return cls(contexts, materialize(total_weights, "tree-weights"))


class PartitionedWeights:
    """An in-memory index of ``common_weights``, plus a Bloom filter over the sequences in ``other_weights``.

    The other weights are split into ``shards`` of bounded size and queried with batched lookup payloads.
    """

    def __init__(
        self, common_weights: DataFrame, other_weights: DataFrame, max_length: int
    ) -> None:
        self._levels = [
            SequenceIndex(*level)
            for level in _group_by_length(
                common_weights.select("sequence", "weight").toArrow(), max_length
            )
        ]
        other_count = other_weights.count()
        parallelism = other_weights.sparkSession.sparkContext.defaultParallelism
        self.shards = parallelism * math.ceil(
            max(other_count, 1) / parallelism / _WEIGHTS_PER_SHARD
        )
        self._bits = hash_bits = min(other_count.bit_length() + 6, _MAX_FILTER_BITS)

        def compute_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sequences, _ in _group_by_length(batch, max_length):
                    word_indices, bitmasks = _filter_positions(
                        hashes_of(sequences), hash_bits
                    )
                    yield pa.record_batch(
                        {"cell": word_indices.astype(np.int32), "marks": bitmasks}
                    )

        filter_words = other_weights.select("sequence", "weight").mapInArrow(
            compute_bitmasks, "cell int, marks long"
        )
        filter_words = (
            filter_words.groupBy("cell").agg(F.bit_or("marks").alias("marks")).toArrow()
        )
        self._filter = np.zeros(1 << (hash_bits - 6), np.int64)
        self._filter[filter_words["cell"].to_numpy()] = filter_words["marks"].to_numpy()

    def gains(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's sum of common weights and its list of lookup payloads for ``other_gains``.

        The payloads hold the sequences that may have a sharded weight, each with its text index. All payloads
        for the batch are attached to the first text.
        """
        max_length = len(self._levels)
        positions = np.arange(len(symbols))
        windows = _windows(symbols, max_length)
        text_ids = arrays.lengths_to_segment_ids(np.diff(offsets))
        scores, lookups = np.zeros(len(offsets) - 1), []
        for length, index in enumerate(self._levels, 1):
            sequences = windows[-length:].take(positions, axis=1)
            hashes = hashes_of(sequences)
            active_text_ids = text_ids.take(positions)
            match_indices = index.find(sequences, hashes)
            scores += np.bincount(
                active_text_ids, index.weights.take(match_indices), len(scores)
            )
            may_have_weight = match_indices >= 0
            misses = np.flatnonzero(match_indices < 0)
            word_indices, bitmasks = _filter_positions(hashes.take(misses), self._bits)
            candidates = misses.compress(
                self._filter.take(word_indices) & bitmasks != 0
            )
            lookups.append(
                np.vstack(
                    [
                        _pad_sequences(sequences.take(candidates, axis=1), max_length),
                        active_text_ids[candidates].astype("<i4"),
                    ]
                )
            )
            # From length two on, a sequence without a weight cannot be the suffix of one with a weight.
            if length > 1:
                may_have_weight[candidates] = True
                positions = positions.compress(may_have_weight)
        entries = np.hstack(lookups)
        payloads = to_shard_payloads(entries, entries[:max_length], self.shards)
        sizes = np.zeros(len(scores), np.int64)
        sizes[0] = len(payloads)
        return scores, arrays.to_list_array(payloads.to_struct_array(), sizes)

    def other_gains(self, texts: DataFrame, other_weights: DataFrame) -> DataFrame:
        """Return ``row`` and ``other_gain``, the sum of matching ``other_weights``, for texts that have any.

        ``texts`` has the payloads from ``gains`` in ``parcels``, and a ``row`` id that is consecutive within each
        ``gains`` call. A task loads one shard's weights at a time and streams that shard's lookup payloads.
        """
        max_length = len(self._levels)
        num_shards = self.shards

        def shard_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                levels, weights = zip(*_group_by_length(batch, max_length), strict=True)
                sequences = np.hstack(
                    [_pad_sequences(level, max_length) for level in levels]
                )
                packed_weights = np.concatenate(weights).view("<i4").reshape(-1, 2).T
                yield to_shard_payloads(
                    np.vstack([sequences, packed_weights]), sequences, num_shards
                )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard_batches in groupby(
                _split_shard_batches(batches), lambda batch: batch["shard"][0].as_py()
            ):
                yield from _score_shard(shard_batches, max_length)

        weight_payloads = other_weights.select("sequence", "weight").mapInArrow(
            shard_weights, SHARD_PAYLOAD_SCHEMA
        )
        payloads = texts.select("row", F.inline("parcels")).unionByName(
            weight_payloads, allowMissingColumns=True
        )
        sorted_payloads = payloads.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions("shard", F.asc_nulls_first("row"))
        partial_scores = sorted_payloads.mapInArrow(
            score_partition, "row long, texts array<int>, gains array<double>"
        )
        return partial_scores.groupBy("row").applyInArrow(
            _sum_partial_scores, "row long, other_gain double"
        )


def _split_shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted payloads into bounded batches, each holding either weights or lookups for a single shard."""
    for batch in filter(len, batches):
        group_keys = batch["shard"].to_numpy(), batch["row"].is_null().to_numpy(
            zero_copy_only=False
        )
        split_points = [
            start
            for start, _ in arrays.split_by_weight(
                batch["size"].to_numpy(), _ENTRIES_PER_SEARCH
            )
        ]
        starts = np.union1d(
            np.flatnonzero(arrays.mark_run_starts(*group_keys)), split_points
        ).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _score_shard(
    batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Sum the matching weights per text for each lookup payload. Weight payloads (null ``row``) must come first."""
    weight_chunks = [np.empty((max_length + 2, 0), "<i4")]
    index = None
    for payloads in batches:
        if payloads["row"].null_count:
            weight_chunks.append(from_shard_payloads(payloads, max_length + 2))
            continue
        if index is None:
            entries = np.hstack(weight_chunks)
            weight_chunks = []
            index = SequenceIndex(
                entries[:max_length], entries[max_length:].T.flatten().view(np.float64)
            )
        entries = from_shard_payloads(payloads, max_length + 1)
        weights = index.weights.take(
            index.find(entries[:max_length], hashes_of(entries[:max_length]))
        )
        offsets = arrays.lengths_to_offsets(payloads["size"].to_numpy())
        text_ids, scores = [], []
        for start, end in pairwise(offsets):
            sums = np.bincount(entries[max_length, start:end], weights[start:end])
            text_ids.append(np.flatnonzero(sums).astype(np.int32))
            scores.append(sums[text_ids[-1]])
        sizes = np.array([*map(len, text_ids)])
        text_ids, scores = (
            arrays.to_list_array(np.concatenate(chunks), sizes)
            for chunks in (text_ids, scores)
        )
        yield pa.record_batch(
            {"row": payloads["row"], "texts": text_ids, "gains": scores}
        )


def _sum_partial_scores(answers: pa.Table) -> pa.Table:
    text_ids, scores = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("texts", "gains")
    )
    sums = np.bincount(text_ids, scores).astype(np.float64)
    nonzero_ids = np.flatnonzero(sums)
    return pa.table(
        {
            "row": answers["row"][0].as_py() + nonzero_ids,
            "other_gain": sums[nonzero_ids],
        }
    )


def _group_by_length(
    weights: pa.Table | pa.RecordBatch, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sequences and their weights for each length from one to ``max_length``."""
    table = pa.table(weights)
    for length in range(1, max_length + 1):
        level = table.filter(
            pc.equal(pc.binary_length(table["sequence"]), length * _SYMBOL_BYTES)
        )
        symbols = arrays.unpack_binary(level["sequence"].combine_chunks(), "<i4")[0]
        yield symbols.reshape(-1, length).T, level["weight"].to_numpy()


def _pad_sequences(sequences: np.ndarray, max_length: int) -> np.ndarray:
    return np.vstack(
        [
            np.full((max_length - len(sequences), sequences.shape[1]), _PADDING, "<i4"),
            sequences,
        ]
    )


def encode_symbol(symbol: int) -> bytes:
    """Encode a symbol as a binary sequence of length one."""
    return symbol.to_bytes(_SYMBOL_BYTES, "little")


def count_symbols(words: DataFrame) -> DataFrame:
    """Sum word counts by ``symbol``, returning ``sequence`` and ``count`` for each symbol that occurs."""
    symbol_counts = (
        words.filter(F.col("count") > 0)
        .groupBy("symbol")
        .agg(F.sum("count").alias("count"))
    )
    big_endian = F.unhex(F.lpad(F.hex("symbol"), 2 * _SYMBOL_BYTES, "0"))
    sequence = F.concat(
        *[
            F.substring(big_endian, position, 1)
            for position in range(_SYMBOL_BYTES, 0, -1)
        ]
    )
    return symbol_counts.select(sequence.alias("sequence"), "count")


def count_sequences(
    texts: DataFrame,
    num_tokens: int,
    max_length: int,
    min_count: int,
    materializer: Materializer = materialize,
) -> list[DataFrame]:
    """Return ``sequence`` and exact ``count`` for sequences that occur at least ``min_count`` times.

    The result has one DataFrame per length, starting at two. Bigrams are counted in a separate pass, because
    sharding by bigram could overload a shard with a hot key. All longer sequences share one pass.
    """
    lengths, levels = range(2, max_length + 1), []
    for pass_lengths in filter(
        None, (lengths[: _SHARDING_SYMBOLS - 2], lengths[_SHARDING_SYMBOLS - 2 :])
    ):
        counts = materializer(
            _count_with_suffixes(texts, num_tokens, pass_lengths, min_count),
            "sequence-counts",
        )
        levels += [
            counts.filter(F.length("sequence") == length * _SYMBOL_BYTES)
            for length in pass_lengths
        ]
    return levels


def _count_with_suffixes(
    texts: DataFrame, num_tokens: int, lengths: range, min_count: int
) -> DataFrame:
    """Count sequences of the maximum length in ``lengths`` and derive their suffix counts.

    Tasks pre-aggregate their texts and shuffle packed arrays to shards keyed by a sequence's trailing symbols.
    The shard count scales with the corpus. Shards are assigned to partitions round-robin, because hash
    partitioning would skew the load, giving some tasks several times the average.
    """
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        num_tokens // _TOKENS_PER_SHARD,
    )
    num_partitions = min(num_shards, get_fanout_partition_count(texts.sparkSession))
    max_length = lengths[-1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, _SLICE_BYTES, "symbols"):
            sequences, counts = tally(
                _windows(
                    arrays.unpack_binary(batch["symbols"], np.int32)[0], max_length
                )
            )
            yield to_shard_payloads(
                np.vstack([sequences, counts.astype("<i4")]),
                sequences[-_SHARDING_SYMBOLS:],
                num_shards,
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        entries = from_shard_payloads(shard, max_length + 1)
        frequent_counts = []
        for length in lengths:
            sequences, totals = tally(
                entries[max_length - length : max_length], entries[max_length]
            )
            frequent_indices = np.flatnonzero(
                (totals >= min_count) & (sequences[0] != _BEFORE_TEXT)
            )
            frequent_counts.append(
                pa.table(
                    {
                        "sequence": _pack_keys(
                            sequences.take(frequent_indices, axis=1)
                        ),
                        "count": totals[frequent_indices],
                    }
                )
            )
        return pa.concat_tables(frequent_counts)

    partial_counts = texts.mapInArrow(
        count_partition, SHARD_PAYLOAD_SCHEMA
    ).repartitionById(num_partitions, "shard")
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "sequence binary, count long"
    )


def _smooth(
    counts: DataFrame, parent_level: DataFrame, prior_weight: float
) -> DataFrame:
    """Add each sequence's context ``total`` and a ``probability`` smoothed towards the ``inherited`` suffix value."""
    suffixes = parent_level.select(
        F.col("sequence").alias("suffix"), F.col("probability").alias("inherited")
    )
    contexts = parent_level.select(
        F.col("sequence").alias("context"), F.col("count").alias("total")
    )
    probability = (F.col("count") + prior_weight * F.col("inherited")) / (
        F.col("total") + prior_weight
    )
    return (
        counts.join(suffixes, _suffix("sequence") == F.col("suffix"))
        .join(contexts, _context("sequence") == F.col("context"))
        .select(
            "sequence", "count", "total", "inherited", probability.alias("probability")
        )
    )


def _compute_divergences(level: DataFrame, prior_weight: float) -> DataFrame:
    """Compute each context's KL ``divergence`` from its suffix, number of ``parameters`` and ``backoff`` weight.

    Infrequent next symbols share the remaining probability mass in proportion to the suffix distribution.
    """
    context_stats = level.groupBy("context").agg(
        F.max("total").alias("total"),
        F.sum("count").alias("listed"),
        F.greatest(1 - F.sum("inherited"), F.lit(math.ulp(1.0))).alias("rest"),
        F.sum(
            F.col("probability") * F.log(F.col("probability") / F.col("inherited"))
        ).alias("divergence"),
        (1 + F.count("*")).alias("parameters"),
    )
    backoff = ((F.col("total") - F.col("listed")) / F.col("rest") + prior_weight) / (
        F.col("total") + prior_weight
    )
    divergence = F.col("divergence") + backoff * F.col("rest") * F.log(backoff)
    return context_stats.select(
        "context",
        "total",
        "parameters",
        backoff.alias("backoff"),
        divergence.alias("divergence"),
    )


def _context(column: str) -> Column:
    return F.substring(column, 1, F.length(column) - _SYMBOL_BYTES)


def _suffix(column: str) -> Column:
    return F.substring(column, _SYMBOL_BYTES + 1, F.length(column))


def _windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return sliding windows: one column per position, holding the ``length`` symbols that end there."""
    lags = [symbols, np.roll(symbols, 1)][:length]
    while len(lags) < length:
        lags.append(np.where(lags[-1] > END, np.roll(lags[-1], 1), _BEFORE_TEXT))
    return np.stack(lags[::-1])


def _pack_keys(sequences: np.ndarray) -> pa.Array:
    length, num_sequences = sequences.shape
    return arrays.pack_binary(
        np.ascontiguousarray(sequences.T, "<i4").ravel(),
        np.arange(num_sequences + 1) * length,
    )


def _filter_positions(
    hashes: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's 64-bit word index and bitmask in a filter of ``2 ** hash_bits`` bits."""
    bit_indices = (hashes >> (64 - hash_bits)).view(np.int64)
    return bit_indices >> 6, 1 << (bit_indices & 63)
