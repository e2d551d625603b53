"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace with A to Z lowercased, and one end token is appended to each text.

- The root is an add-half smoothed unigram model of the *full* vocabulary, which remains a distributed table.
- Each frequent word has its own symbol, and all rare words share one. A rare word's probability is that of the
  shared symbol times the word's unigram share of it, so the model is a distribution over all words.
- Symbol sequences are counted across all training texts. A context is retained if its next-symbol
  distribution diverges from that of its suffix, or if a longer context depends on it.
- Each token is scored using the longest retained context that precedes it.

The frequency threshold is independent of corpus size, so the tree grows with the corpus and is also stored in
tables. The most common words and sequences are broadcast. The remaining words are looked up with joins, and the
remaining sequences are fetched from shards.
"""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.arrays import Words
from tillcast.llm.documents import select_id_and_text
from tillcast.llm.sequences import SHARD_PAYLOAD_SCHEMA
from tillcast.llm.shipping import broadcast_with_code
from tillcast.llm.suffix_tree import (
    END,
    SuffixTree,
    PartitionedWeights,
    count_sequences,
    count_symbols,
    encode_symbol,
)
from tillcast.session import get_in_memory_partition_count, option_set
from tillcast.sources.workspace import (
    Materializer,
    materialize,
    temporary_buckets,
    eager_shuffle_cleanup,
    temporary_tables,
)

# Words are never empty, so this sentinel cannot collide with one.
_END_WORD = ""
_PSEUDO_COUNT = 0.5
_MAX_LEXICON_WORD_BYTES = 64
_SLICE_BYTES = 4 << 20
# Searching the tree uses about 40 times as much memory as the input symbols.
_SEARCH_BYTES = 1 << 20
_MAX_FROZEN_AT_START = 10_000
# Most words and sequences have low counts, so each count below this value gets its own histogram bucket.
_EXACT_COUNT_BUCKETS = 64
# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
_BASE_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, rare_words array<string>"


@dataclass(frozen=True)
class TreeOptions:
    """Training options for the suffix tree.

    A word or sequence is frequent if it occurs at least ``min_count`` times. ``min_divergence`` is in nats, and
    ``prior_weight`` is the number of pseudo-observations used to smooth a context toward its suffix.
    ``broadcast_words`` and ``broadcast_sequences`` limit how many of the most common entries are broadcast; the
    rest are fetched through a shuffle. Neither limit affects scores.
    """

    max_depth: int = 3
    min_count: int = 3
    min_divergence: float = 0.01
    prior_weight: float = 20.0
    broadcast_words: int = 1_000_000
    broadcast_sequences: int = 500_000

    def __post_init__(self) -> None:
        if min(self.min_count, self.prior_weight) <= 0:
            raise ValueError("min_count and prior_weight must be positive")


@dataclass(frozen=True)
class Lexicon:
    """The broadcast vocabulary: the end token, followed by the most common words in descending count order.

    The first ``rare_symbol`` entries have their own symbols. ``other_symbols`` is the number of frequent words
    outside the lexicon, whose symbols are numbered after the rare symbol. ``hashes`` holds the word hashes in
    ascending order, and ``hashed_places`` maps each hash to its index in ``words``.
    """

    words: pa.Array = field(repr=False)
    counts: np.ndarray = field(repr=False)
    rare_symbol: int
    other_symbols: int
    train_tokens: int
    distinct_tokens: int
    hashes: np.ndarray = field(repr=False)
    hashed_places: np.ndarray = field(repr=False)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given token counts."""
        return (counts + _PSEUDO_COUNT) / (
            self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        )

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lexicon index (the lexicon size if missing) and the token offsets of each text."""
        encoded = words.values.dictionary_encode()
        indices = self._places(encoded.dictionary).take(encoded.indices.to_numpy())
        return np.insert(
            indices, np.cumsum(words.counts), END
        ), arrays.lengths_to_offsets(words.counts + 1)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Look up word indices by hash, since ``index_in`` would scan the whole lexicon for every batch."""
        hashes, order = _sorted_hashes(words)
        hash_indices = arrays.find_sorted(self.hashes, hashes)
        indices = np.full(len(words), len(self.words), np.int32)
        matched = order[hash_indices >= 0]
        indices[matched] = self.hashed_places[hash_indices[hash_indices >= 0]]
        collisions = matched[
            pc.not_equal(
                self.words.take(indices[matched]), words.take(matched)
            ).to_numpy(zero_copy_only=False)
        ]
        if len(collisions):
            indices[collisions] = (
                pc.index_in(words.take(collisions), self.words)
                .fill_null(len(self.words))
                .to_numpy()
            )
        return indices

    def root(self, counts: DataFrame) -> DataFrame:
        """Add each symbol's unigram ``probability``. The rare symbol gets the pseudo-counts of all its words."""
        num_rare_words = self.distinct_tokens - self.rare_symbol - self.other_symbols
        extra_count = F.when(
            F.col("sequence") == F.lit(encode_symbol(self.rare_symbol)),
            _PSEUDO_COUNT * num_rare_words,
        )
        return counts.withColumn(
            "probability",
            self.probabilities(F.col("count") + F.zeroifnull(extra_count)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree language model.

    ``other_words`` holds the ``word``, ``count`` and, if frequent, ``symbol`` of each training word outside the
    lexicon. ``other_sequences`` holds the tree weights that are not in ``common_weights``.
    """

    lexicon: Lexicon
    tree: SuffixTree
    other_words: DataFrame
    common_weights: PartitionedWeights
    other_sequences: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, options: TreeOptions = TreeOptions()
    ) -> "LanguageModel":
        """Fit the model on all rows, including duplicates. A null text counts as a single end token."""
        with _limit_resource_usage(docs.sparkSession), temporary_tables(
            docs.sparkSession
        ) as materializer:
            return cls._fit(docs, options, materializer)

    @classmethod
    def _fit(
        cls, docs: DataFrame, options: TreeOptions, materializer: Materializer
    ) -> "LanguageModel":
        texts = select_id_and_text(docs).select("text")
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        vocabulary = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        lexicon, other_words = _split_vocabulary(vocabulary, options)
        with _map_encoded(
            docs, lexicon, other_words, _select_symbols, "symbols binary"
        ) as encoded:
            symbols = materializer(encoded, "symbols")
            num_tokens = lexicon.train_tokens
            max_length = options.max_depth + 1
        root = materialize(
            lexicon.root(count_symbols(_get_symbol_counts(lexicon, other_words))),
            "tree-root",
        )
        frequent = count_sequences(
            symbols, num_tokens, max_length, options.min_count, materializer
        )
        tree = SuffixTree.grow(
            root,
            frequent,
            num_tokens,
            options.prior_weight,
            options.min_divergence,
            materializer,
        )

        is_common = F.col("count") >= _get_min_broadcast_count(
            _build_count_histogram(tree.weights), options.broadcast_sequences
        )
        common = tree.weights.filter(is_common)
        other = tree.weights.filter(~is_common)
        return cls(
            lexicon,
            tree,
            other_words,
            PartitionedWeights(common, other, max_length),
            other,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token counts and two log10 probabilities for every row, regardless of its ID.

        ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and ``train_tokens``
        is the size of the training data. ``base_score`` uses only the unigram root, while ``score`` uses the full
        tree. A model fitted on an empty DataFrame has no known tokens and gives every text a score of 0.
        """
        broadcast_weights = broadcast_with_code(docs.sparkSession, self.common_weights)

        def add_gains(batch: pa.RecordBatch) -> pa.RecordBatch:
            gains, shard_payloads = broadcast_weights.value.gains(
                *arrays.unpack_binary(batch["symbols"], np.int32)
            )
            base_scores = batch.drop_columns("symbols")
            return base_scores.append_column("gain", pa.array(gains)).append_column(
                "parcels", shard_payloads
            )

        schema = f"{_BASE_SCORES_SCHEMA}, gain double, parcels array<struct<{SHARD_PAYLOAD_SCHEMA}>>"
        scoring_context = _map_encoded(
            docs, self.lexicon, self.other_words, add_gains, schema
        )
        with _limit_resource_usage(docs.sparkSession), scoring_context as scored:
            # Materialize so that row IDs stay stable if tasks are rerun later.
            partial_scores = materialize(
                scored.withColumn("row", F.monotonically_increasing_id()),
                "partial-scores",
            )
        corrections = (
            partial_scores.select("row", F.explode("rare_words").alias("word"))
            .join(self.other_words, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") / _PSEUDO_COUNT + 1)).alias("raised"),
            )
        )
        other_gains = self.common_weights.other_gains(
            partial_scores, self.other_sequences
        )
        base_score = F.col("base_score") + F.zeroifnull("raised")
        return (
            partial_scores.join(corrections, "row", "left")
            .join(other_gains, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
                F.lit(self.lexicon.train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (base_score + F.col("gain") + F.zeroifnull("other_gain")).alias(
                    "score"
                ),
            )
        )


@contextmanager
def _limit_resource_usage(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly and cap the Arrow batch size, since each batch has several off-heap copies."""
    with eager_shuffle_cleanup(spark), option_set(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE_BYTES)
    ):
        yield


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices, then trim both memory pools, since Arrow and NumPy cannot reuse each other's freed memory."""
    # Workers run the garbage collector after every task; freezing avoids rescanning library objects each time.
    if gc.get_freeze_count() < _MAX_FROZEN_AT_START:
        gc.freeze()
    yield from arrays.iter_batch_slices(batches, _SLICE_BYTES)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _select_symbols(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(["symbols"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _iter_slices(batches):
        word_counts = pc.value_counts(Words.split(pc.ascii_lower(batch["text"])).values)
        yield pa.record_batch(
            {"word": word_counts.field("values"), "count": word_counts.field("counts")}
        )
        yield pa.record_batch({"word": [_END_WORD], "count": [len(batch)]})


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in ascending order and their indices in ``words``. Each word must be non-empty."""
    chunk_hashes = (
        Words(chunk, np.array([len(chunk)])).hashes()
        for chunk in arrays.iter_text_slices(words, _SLICE_BYTES // 8)
    )
    hashes = np.concatenate([np.empty(0, np.uint64), *chunk_hashes])
    order = np.argsort(hashes).astype(np.int32)
    return hashes[order], order


def _build_count_histogram(counts: DataFrame) -> list[Row]:
    """Return the ``largest`` count, number of ``entries`` and total ``tokens`` per count bucket, in ascending order."""
    buckets = counts.groupBy(
        F.length(F.bin("count")), F.least("count", F.lit(_EXACT_COUNT_BUCKETS))
    )
    stats = buckets.agg(
        F.max("count").alias("largest"),
        F.count("*").alias("entries"),
        F.sum("count").alias("tokens"),
    )
    return sorted(stats.select("largest", "entries", "tokens").collect())


def _get_min_broadcast_count(histogram: list[Row], max_entries: int) -> int:
    """Return the lowest bucket-aligned count threshold that selects at most ``max_entries`` entries."""
    min_count = 1
    remaining = sum(bucket.entries for bucket in histogram)
    for bucket in histogram:
        if remaining > max_entries:
            min_count = bucket.largest + 1
            remaining = remaining - bucket.entries
    return min_count


def _split_vocabulary(
    vocabulary: DataFrame, options: TreeOptions
) -> tuple[Lexicon, DataFrame]:
    """Collect the most common words up to the broadcast limit, and assign symbols to the remaining frequent words."""
    histogram = _build_count_histogram(vocabulary)
    num_tokens = sum(bucket.tokens for bucket in histogram)
    num_distinct = sum(bucket.entries for bucket in histogram)

    is_end = F.col("word") == _END_WORD
    is_short = F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES
    is_common = is_end | (
        is_short
        & (
            F.col("count")
            >= _get_min_broadcast_count(histogram, options.broadcast_words)
        )
    )
    common = vocabulary.filter(is_common).withColumn("is_end", is_end).toArrow()
    common = common.sort_by(
        [("is_end", "descending"), ("count", "descending"), ("word", "ascending")]
    )
    common = common if num_tokens else pa.table({"word": [_END_WORD], "count": [0]})
    counts = common["count"].to_numpy()
    rare_symbol = 1 + int(np.count_nonzero(counts[1:] >= options.min_count))

    other_words = vocabulary.filter(~is_common)
    is_frequent = F.col("count") >= options.min_count
    frequent_words, num_other_symbols = _assign_word_symbols(
        other_words.filter(is_frequent), rare_symbol + 1
    )
    words = common["word"].combine_chunks()
    hashes, order = _sorted_hashes(words[1:])
    lexicon = Lexicon(
        words,
        counts,
        rare_symbol,
        num_other_symbols,
        num_tokens,
        num_distinct,
        hashes,
        order + 1,
    )
    return lexicon, frequent_words.unionByName(
        other_words.filter(~is_frequent), allowMissingColumns=True
    )


def _assign_word_symbols(words: DataFrame, first: int) -> tuple[DataFrame, int]:
    """Return ``words`` with consecutive ``symbol`` IDs starting at ``first``, along with the row count."""
    indexed = materialize(
        words.withColumn("id", F.monotonically_increasing_id()), "other-symbols"
    )
    indexed = indexed.withColumn("part", F.shiftright("id", _POSITION_BITS))
    sizes = dict(indexed.groupBy("part").count().collect())
    offsets = first + arrays.lengths_to_offsets(
        np.array(
            [sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)]
        )
    )
    symbol = F.get(F.lit(offsets.tolist()), F.col("part").cast("int")) + F.col("id") % (
        1 << _POSITION_BITS
    )
    return indexed.select("word", "count", symbol.cast("int").alias("symbol")), sum(
        sizes.values()
    )


def _get_symbol_counts(lexicon: Lexicon, other_words: DataFrame) -> DataFrame:
    """Return the ``symbol`` and ``count`` of every training word, without rescanning the texts."""
    spark = other_words.sparkSession
    rare_symbol = lexicon.rare_symbol
    broadcast_counts = broadcast_with_code(spark, lexicon.counts)

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            yield pa.record_batch(
                {
                    "symbol": np.minimum(indices, rare_symbol),
                    "count": broadcast_counts.value[indices],
                }
            )

    lexicon_counts = spark.range(len(lexicon.counts)).mapInArrow(
        look_up_counts, "symbol long, count long"
    )
    return lexicon_counts.union(
        other_words.select(F.coalesce("symbol", F.lit(rare_symbol)), "count")
    )


@contextmanager
def _map_encoded(
    docs: DataFrame,
    lexicon: Lexicon,
    other_words: DataFrame,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> Iterator[DataFrame]:
    """Encode the texts and apply ``finish`` to each batch of base scores and packed 32-bit ``symbols``.

    The yielded DataFrame must be consumed inside the ``with`` block. If symbols have to be looked up with a join,
    the encoded slices are staged in a bucketed table so that only their out-of-lexicon words are shuffled.
    """
    broadcast_lexicon = broadcast_with_code(docs.sparkSession, lexicon)
    texts = select_id_and_text(docs)

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        return (
            _encode_locally(batch, broadcast_lexicon.value)
            for batch in _iter_slices(batches)
        )

    def finish_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(finish, arrays.iter_batch_slices(batches, _SEARCH_BYTES, "symbols"))

    def encode_and_finish(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return finish_batches(batch for batch, _ in encode(batches))

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_encoded_batch(*encoded) for encoded in encode(batches))

    def fill_symbols_and_finish(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["texts"], batch["fetched"], strict=True)
        )
        return finish_batches(_fill_rare_symbols(*row) for row in rows)

    if not lexicon.other_symbols:
        yield texts.mapInArrow(encode_and_finish, schema)
        return
    frequent_words = other_words.filter(F.col("symbol").isNotNull())
    # Prefilter by length: until the lexicon is full, the only frequent words outside it are very long ones.
    min_word_bytes = frequent_words.agg(F.min(F.octet_length("word"))).first()[0]
    packed = texts.mapInArrow(
        encode_and_pack, "texts binary, rare array<struct<word string, place long>>"
    )
    num_buckets = get_in_memory_partition_count(texts)
    with temporary_buckets(
        packed.withColumn("slice", F.monotonically_increasing_id()),
        "slice",
        num_buckets,
    ) as slices:
        fetched_symbols = (
            slices.select("slice", F.inline("rare"))
            .filter(F.octet_length("word") >= min_word_bytes)
            .join(frequent_words, "word")
            .repartition(num_buckets, "slice")
            .groupBy("slice")
            .agg(F.collect_list(F.struct("place", "symbol")).alias("fetched"))
        )
        joined = slices.join(fetched_symbols.hint("shuffle_hash"), "slice", "left")
        yield joined.select("texts", "fetched").mapInArrow(
            fill_symbols_and_finish, schema
        )


def _encode_locally(
    batch: pa.RecordBatch, lexicon: Lexicon
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Score and encode texts, treating out-of-lexicon words as unknown.

    Return the encoded batch and the positions of those words in its flattened symbols.
    """
    words = Words.split(pc.ascii_lower(batch["text"]))
    indices, offsets = lexicon.look_up(words)
    is_rare = indices == len(lexicon.words)
    starts = offsets[:-1]
    counts = np.where(is_rare, 0, lexicon.counts.take(indices, mode="clip"))
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(counts > 0, starts),
        "base_score": np.add.reduceat(np.log10(lexicon.probabilities(counts)), starts),
        "rare_words": arrays.to_list_array(
            words.values.filter(is_rare[indices != END]),
            np.add.reduceat(is_rare, starts),
        ),
        "symbols": arrays.pack_binary(
            np.minimum(indices, lexicon.rare_symbol), offsets
        ),
    }
    return pa.record_batch(columns), np.flatnonzero(is_rare)


def _pack_encoded_batch(
    encoded: pa.RecordBatch, rare_positions: np.ndarray
) -> pa.RecordBatch:
    """Pack an encoded batch into one row: the compressed ``texts`` and the ``rare`` words with their positions."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_batch(encoded)
    rare_words = pa.StructArray.from_arrays(
        [encoded["rare_words"].flatten(), pa.array(rare_positions)], ["word", "place"]
    )
    texts = [sink.getvalue().to_pybytes()]
    return pa.record_batch(
        {
            "texts": texts,
            "rare": arrays.to_list_array(rare_words, np.array([len(rare_words)])),
        }
    )


def _fill_rare_symbols(
    texts: pa.BinaryScalar, fetched: pa.ListScalar
) -> pa.RecordBatch:
    """Deserialize a batch from ``_pack_encoded_batch`` and write the ``fetched`` symbols at their positions."""
    encoded = pa.ipc.open_stream(
        texts.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    if not fetched.is_valid:
        return encoded
    symbols, offsets = arrays.unpack_binary(encoded["symbols"], np.int32)
    symbols = symbols.copy()
    symbols[fetched.values.field("place").to_numpy()] = fetched.values.field(
        "symbol"
    ).to_numpy()
    return encoded.drop_columns("symbols").append_column(
        "symbols", arrays.pack_binary(symbols, offsets)
    )
