"""Near-duplicate detection with MinHash.

1. Compute a MinHash signature over each document's word shingles in a single pass.
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
3. Build candidate clusters from nodes that share an LSH band and match on enough signature positions.
4. Fetch text for the candidates only, and verify edges against the full shingle sets.
5. Compute connected components of the verified edges with alternating large-star and small-star.

An oversized LSH bucket is usually caused by boilerplate, and most of its nodes are not near-duplicates. These
nodes are regrouped by their rarest shingles, an exact filter that separates those sharing only boilerplate.

There are no false-positive edges. With the default bands, the false-negative probability is about
1 in 7 million for a pair with a similarity of exactly 0.8, and 1 in 10 billion at 0.85.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.arrays import Words
from tillcast.llm.components import connected_components
from tillcast.llm.documents import document_key, text_or_empty, exclude_documents
from tillcast.llm.linking import BLOCK_WEIGHT, PairPredicate, link_within_groups
from tillcast.sources.workspace import materialize

_SKETCH_SCHEMA = (
    "doc struct<doc_id: long, checksum: long>, n_shingles long, set_high long, set_low long, "
    "bands array<long>, signature binary"
)
_SET_DIGEST_COLUMNS = ["set_high", "set_low"]
# Sized so that a batch's shingles stay in CPU cache while all hash functions are applied.
_SKETCH_BYTES = 256 << 10
_BYTES_PER_WEIGHT = 2048
_SIGNATURE_MISS_RATE = 1e-8


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity threshold and candidate generation settings.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each document is represented by its distinct
    shingles of ``shingle_words`` words; a shorter document is a single shingle. Two documents match if their
    Jaccard similarity is at least ``min_percent``. If you lower ``min_percent``, lower ``band_rows`` too.

    ``block_weight`` sets the tile size, and buckets larger than ``crowd_size`` are regrouped. Neither reduces recall.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 5
    block_weight: int = BLOCK_WEIGHT
    crowd_size: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_weight) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and block_weight must be positive"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """A high-probability lower bound on matching signature positions for a pair at the threshold."""
        n, p = self.hashes, self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > _SIGNATURE_MISS_RATE
        )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and rows with that ID are marked
    ``kept``. Null or blank text has no shingles and never matches. Rows with a null or duplicate ID are
    matched on their text like any other row.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    raw_sketches = texts.mapInArrow(
        lambda batches: _compute_sketches(batches, minhash), _SKETCH_SCHEMA
    )
    # Materialize so that the generated row IDs stay stable across task retries.
    sketches = materialize(
        raw_sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )
    aggregations = F.min("row").alias("node"), F.min("doc.doc_id").alias("least_id")
    shingle_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_DIGEST_COLUMNS)
        .agg(*aggregations),
        "shingle-sets",
    )
    components = _cluster_shingle_sets(
        sketches.withColumnRenamed("row", "node"),
        shingle_sets.select("node"),
        texts,
        minhash,
    )

    min_doc_ids = (
        shingle_sets.join(components, "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("linked_id"))
    )
    node_labels = components.join(
        materialize(min_doc_ids, "component-ids"), "component"
    )
    set_labels = shingle_sets.join(node_labels, "node", "left").select(
        *_SET_DIGEST_COLUMNS, "linked_id", "least_id"
    )
    doc_id = F.col("doc.doc_id")
    component_id = F.coalesce("linked_id", "least_id", doc_id)
    return sketches.join(set_labels, _SET_DIGEST_COLUMNS, "left").select(
        "doc",
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` marks as ``kept``, with duplicate rows removed."""
    return exclude_documents(
        docs, find_near_duplicates(docs, minhash).filter(~F.col("kept"))
    )


def _cluster_shingle_sets(
    sketches: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHashOptions
) -> DataFrame:
    """Return ``node`` and ``component`` for each node (a distinct shingle set) that has a verified edge."""

    def cluster_by_signature(members: DataFrame) -> DataFrame:
        unit_weight_members = members.select("group", "node", F.lit(1).alias("weight"))
        signatures = sketches.select("node", "signature")
        return link_within_groups(
            unit_weight_members,
            signatures,
            partial(_make_signature_predicate, minhash),
            minhash.block_weight,
        )

    bands = sketches.join(nodes, "node", "left_semi").select(
        "node", F.explode("bands").alias("group")
    )
    buckets = materialize(
        bands.groupBy("group").count().filter("count > 1"), "shared-bands"
    )
    collisions = materialize(bands.join(buckets, "group"), "collisions")
    is_oversized = F.col("count") > minhash.crowd_size
    clusters = cluster_by_signature(collisions.filter(~is_oversized))
    nodes_to_regroup = collisions.filter(is_oversized).select("node")

    candidates = _join_texts(
        sketches.join(
            clusters.select("node").union(nodes_to_regroup), "node", "left_semi"
        ),
        texts,
    )
    if not nodes_to_regroup.isEmpty():
        regrouped = cluster_by_signature(
            _group_by_rare_shingles(
                candidates.join(nodes_to_regroup, "node", "left_semi"), minhash
            )
        )
        clusters = connected_components(clusters.union(regrouped).toDF("a", "b"))

    members = candidates.join(clusters, "node").select(
        "node", F.col("component").alias("group"), "weight"
    )
    payloads = candidates.select("node", "signature", "text")
    return link_within_groups(
        members,
        payloads,
        partial(_make_jaccard_predicate, minhash),
        minhash.block_weight,
    )


def _join_texts(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` and a size-based ``weight`` to the given nodes. This is the only join against the corpus."""
    candidates = materialize(
        sketches.select("doc", "node", "n_shingles", "signature"), "candidates"
    )
    candidate_texts = texts.join(candidates, "doc").drop("doc").dropDuplicates(["node"])
    weight = F.ceil(F.octet_length("text") / _BYTES_PER_WEIGHT)
    return materialize(candidate_texts.withColumn("weight", weight), "candidate-texts")


def _group_by_rare_shingles(
    candidates: DataFrame, minhash: MinHashOptions
) -> DataFrame:
    """Assign each node to a ``group`` for every shingle that could be the rarest it shares with a match.

    The overlap of two nodes is bounded by the number of shingles either has from their rarest shared shingle
    onward. This implements the prefix and positional filters used in exact similarity joins.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            _build_hashed_shingle_sets(chunk, minhash.shingle_words)
            for chunk in arrays.iter_text_slices(texts, _SKETCH_BYTES)
        )
        return pa.concat_arrays(
            [
                arrays.to_list_array(shingles.view(np.int64), sizes)
                for shingles, sizes in shingle_sets
            ]
        )

    shingles = candidates.select(
        "node", "n_shingles", F.explode(hash_shingles("text")).alias("group")
    )
    shared_shingles = materialize(
        shingles.groupBy("group").count().filter("count > 1"), "repeated-shingles"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "group")
    ranked = shingles.join(shared_shingles, "group").withColumn(
        "reach", F.row_number().over(frequency_window).cast("long")
    )

    percent = minhash.min_percent
    max_overlap = F.col("reach")
    size = F.col("n_shingles")
    prefixes = materialize(
        ranked.filter(100 * max_overlap >= percent * size), "prefixes"
    )
    min_sizes = materialize(
        prefixes.groupBy("group").agg(F.min(size).alias("smallest")), "smallest-sets"
    )
    return prefixes.join(min_sizes, "group").filter(
        (100 + percent) * max_overlap >= percent * (size + F.col("smallest"))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], minhash: MinHashOptions
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, 128-bit set digest, band keys and signature (one byte per MinHash)."""
    coefficients = np.random.default_rng(minhash.seed).integers(
        0, 1 << 64, (minhash.hashes, 2), np.uint64
    )
    salts = arrays.GOLDEN * np.arange(1, minhash.hashes + 1, dtype=np.uint64)
    for batch in arrays.iter_batch_slices(batches, _SKETCH_BYTES):
        shingles, sizes = _build_hashed_shingle_sets(
            batch["text"], minhash.shingle_words
        )
        has_shingles = sizes > 0
        starts = arrays.lengths_to_offsets(sizes)[:-1][has_shingles]
        digests = np.zeros((2, len(batch)), np.uint64)
        digests[:, has_shingles] = np.add.reduceat(shingles, starts), np.add.reduceat(
            arrays.mix64(shingles), starts
        )
        signatures = np.zeros((len(batch), minhash.hashes), np.uint64)
        signatures[has_shingles] = _compute_minhashes(
            shingles >> 32, starts, coefficients
        )
        bands = (
            arrays.mix64(signatures + salts).reshape(-1, minhash.band_rows).sum(axis=1)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": sizes,
                "set_high": digests[0].view(np.int64),
                "set_low": digests[1].view(np.int64),
                "bands": arrays.to_list_array(
                    bands.view(np.int64), np.full(len(batch), minhash.bands)
                ),
                "signature": arrays.pack_binary(
                    signatures.astype(np.uint8),
                    np.arange(len(batch) + 1) * minhash.hashes,
                ),
            }
        )


def _compute_minhashes(
    keys: np.ndarray, starts: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash values with multiply-add-shift hashing (strongly universal on 32-bit keys)."""
    minhashes = np.empty((len(coefficients), len(starts)), np.uint64)
    hashes = np.empty_like(keys)
    for row, (multiplier, offset) in zip(minhashes, coefficients):
        np.multiply(keys, multiplier, out=hashes)
        hashes += offset
        np.minimum.reduceat(hashes, starts, out=row)
    return minhashes.T >> 32


def _build_shingle_columns(
    codes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word codes for each shingle position, zero-padded for short texts, and the shingle count per text."""
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    offsets = arrays.lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], codes.dtype)
    padded[arrays.ranges(offsets[:-1], word_counts)] = codes
    starts = arrays.ranges(offsets[:-1], shingle_counts)
    return [padded[position:][starts] for position in range(width)], shingle_counts


def _build_hashed_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and their count."""
    words = Words.split(pc.ascii_lower(texts))
    (hashes, *remaining_columns), counts = _build_shingle_columns(
        words.hashes(), words.counts, width
    )
    for column in remaining_columns:
        hashes = arrays.mix64(hashes * arrays.GOLDEN + column)
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_indices = arrays.lengths_to_segment_ids(counts)
    is_first = arrays.mark_run_starts(text_indices, hashes)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _build_exact_shingle_sets(texts: pa.Array, width: int) -> np.ndarray:
    """Return sorted, distinct, collision-free keys: text index in the high 32 bits, shingle ID in the low 32."""
    words = Words.split(pc.ascii_lower(texts))
    codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    (shingles, *remaining_columns), counts = _build_shingle_columns(
        codes, words.counts, width
    )
    for column in remaining_columns:
        shingles = (
            pa.array(shingles << 32 | column)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return arrays.distinct(arrays.lengths_to_segment_ids(counts) << 32 | shingles)


def _make_signature_predicate(
    minhash: MinHashOptions, rows: pa.RecordBatch
) -> PairPredicate:
    signatures = arrays.unpack_binary(rows["signature"], np.uint8)[0].reshape(
        len(rows), -1
    )
    min_agreement = minhash.min_agreement
    return (
        lambda left, right: np.count_nonzero(
            signatures[left] == signatures[right], axis=1
        )
        >= min_agreement
    )


def _make_jaccard_predicate(
    minhash: MinHashOptions, rows: pa.RecordBatch
) -> PairPredicate:
    signatures_agree = _make_signature_predicate(minhash, rows)
    keys = _build_exact_shingle_sets(rows["text"], minhash.shingle_words)
    sizes = np.bincount(keys >> 32, minlength=len(rows))
    starts = arrays.lengths_to_offsets(sizes)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = signatures_agree(left, right)
        left, right = left[is_match], right[is_match]
        pair_indices = arrays.lengths_to_segment_ids(sizes[left])
        probes = (
            keys[arrays.ranges(starts[left], sizes[left])]
            + ((right - left) << 32)[pair_indices]
        )
        overlap = np.bincount(
            pair_indices[arrays.find_sorted(keys, probes) >= 0], minlength=len(left)
        )
        is_match[is_match.nonzero()] = 100 * overlap >= minhash.min_percent * (
            sizes[left] + sizes[right] - overlap
        )
        return is_match

    return is_similar
