"""Per-category document toxicity scoring with a classifier chain.

A text's features are its hashed words, word stems, punctuation runs and log-scale length bucket. Features are
binary and not normalized by length, so one insult carries the same weight in a long text as in a short one.
Spark selects the features most predictive of each category, and the chain is fitted on a bounded sample of the
labelled documents. Scoring is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.arrays import Words
from tillcast.llm.classifier_chain import (
    CategoryModel,
    SparseFeatures,
    fit_chain,
    predict_chain,
)
from tillcast.llm.documents import select_id_and_text, text_or_empty
from tillcast.sources.workspace import materialize

THRESHOLD = 0.5

_STEM_BYTES = range(3, 9)
_SLICE_BYTES, _COUNT_BYTES = 1 << 20, 4 << 20
_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Limits training to ``sample_rows`` labelled documents and ``max_features`` features per category."""

    sample_rows: int = 20_000
    max_features: int = 2048
    folds: int = 5

    def __post_init__(self) -> None:
        if min(self.sample_rows, self.max_features) < 1 or self.folds < 2:
            raise ValueError(
                "sample_rows and max_features must be positive, and folds at least 2"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain: ordered categories, sorted feature hashes and one classifier per category."""

    categories: tuple[str, ...]
    features: np.ndarray = field(repr=False)
    links: tuple[CategoryModel, ...] = field(repr=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit the model using ``labels``, which has ``doc_id`` and a 0/1 column for each category.

        Null labels are treated as unknown, and duplicate labels for an id resolve to the maximum. Labels
        without a document are ignored; an id with several texts uses the lexicographically greatest. A category
        with no labels gets probability 0.5 for every text, which the default threshold does not reject.
        """
        sample = _sample_labelled_docs(docs, labels, categories, config)
        features, num_candidates = _select_features(
            sample, len(categories), config.max_features
        )
        # With this many candidates, the best feature reaches roughly this log-likelihood ratio by chance.
        min_llr = math.log(max(num_candidates, 2))
        classifiers = fit_chain(
            *_collect_examples(sample, features, len(categories)), min_llr
        )
        return cls(tuple(categories), features, tuple(classifiers))

    def probabilities(self, text: Column) -> Column:
        """Return a struct with the probability of each category. Null text is scored as an empty string."""
        categories = self.categories
        features = self.features
        classifiers = self.links

        @F.arrow_udf(", ".join(f"`{category}` double" for category in categories))
        def predict(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(
                    predict_chain(
                        classifiers, _build_presence_matrix(texts, features)
                    ).T
                ),
                categories,
            )

        return predict(F.coalesce(text, F.lit("")))

    def score(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str],
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Add ``probabilities`` and a ``rejected`` flag, set when any of ``reject_categories`` exceeds ``threshold``.

        Each row is scored on its text alone, so ids and duplicate rows do not affect the result.
        """
        scored = docs.withColumn("probabilities", self.probabilities(text_or_empty()))
        return scored.withColumn(
            "rejected",
            _exceeds_threshold(F.col("probabilities"), reject_categories, threshold),
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str],
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Filter out the rows that ``score`` would reject, leaving the rest unchanged."""
        return docs.filter(
            ~_exceeds_threshold(
                self.probabilities(text_or_empty()), reject_categories, threshold
            )
        )


def _exceeds_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float
) -> Column:
    return (
        F.array_max(F.array(*(probabilities[category] for category in categories)))
        > threshold
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample ``doc_id``, ``text``, ``labels`` and ``fold`` by lowest id hash. Duplicate texts share a fold."""
    texts = select_id_and_text(docs)
    max_labels = F.array(
        *(F.max((F.col(name).cast("int") > 0).cast("double")) for name in categories)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(max_labels.alias("labels"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.sample_rows
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(config.folds))),
        "labelled-sample",
    )


def _select_features(
    sample: DataFrame, num_categories: int, max_features: int
) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the most predictive features per category, and the number of candidates."""
    hit_columns = [f"hits_{i}" for i in range(num_categories)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, _COUNT_BYTES):
            labels = _label_matrix(batch["labels"], num_categories) == 1
            for rows, hashes in _extract_features(batch["text"]):
                dict_encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                presence = _build_sorted_presence(
                    rows,
                    dict_encoded.indices.to_numpy(),
                    len(batch),
                    len(dict_encoded.dictionary),
                )
                groups = [
                    presence.features,
                    *(
                        presence.features[is_positive[presence.rows]]
                        for is_positive in labels.T
                    ),
                ]
                counts = [
                    np.bincount(group, minlength=presence.width) for group in groups
                ]
                yield pa.record_batch(
                    [dict_encoded.dictionary, *counts],
                    names=["feature", "seen", *hit_columns],
                )

    schema = ", ".join(f"{name} long" for name in ["feature", "seen", *hit_columns])
    grouped_counts = (
        sample.select("text", "labels")
        .mapInArrow(count_features, schema)
        .groupBy("feature")
    )
    totals = grouped_counts.agg(
        *(F.sum(name).alias(name) for name in ["seen", *hit_columns])
    )
    totals = materialize(totals.filter("seen > 1"), "feature-counts")
    base_rates = sample.agg(
        *(
            (F.count_if(F.col("labels")[i] == 1) + 0.5) / (F.count("*") + 1)
            for i in range(num_categories)
        )
    )

    top_features = []
    for name, base_rate in zip(hit_columns, base_rates.first()):
        positives, doc_freq = F.col(name), F.col("seen")
        positive_rate = (positives + 0.5 * base_rate) / (doc_freq + 0.5)
        llr = positives * F.ln(positive_rate / base_rate) + (
            doc_freq - positives
        ) * F.ln((1 - positive_rate) / (1 - base_rate))
        ranked = (
            totals.filter(positive_rate > base_rate)
            .orderBy(llr.desc(), "feature")
            .limit(max_features)
        )
        top_features += [row.feature for row in ranked.collect()]
    return (
        arrays.distinct(np.array(top_features, np.int64).view(np.uint64)),
        totals.count(),
    )


def _collect_examples(
    sample: DataFrame, features: np.ndarray, num_categories: int
) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    """Collect each sampled document's selected features, labels and fold to the driver, without the text."""

    @F.arrow_udf("array<int>")
    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        batch_presence = _build_presence_matrix(texts, features)
        indices_by_text = batch_presence.features[
            np.argsort(batch_presence.rows, kind="stable")
        ].astype(np.int32)
        return arrays.to_list_array(
            indices_by_text, np.bincount(batch_presence.rows, minlength=len(texts))
        )

    table = (
        sample.select(
            "doc_id", "fold", "labels", extract_feature_indices("text").alias("found")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["found"].combine_chunks()
    labels = table["labels"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    presence = _build_sorted_presence(rows, feature_indices, len(table), len(features))
    return presence, _label_matrix(labels, num_categories), table["fold"].to_numpy()


def _label_matrix(labels: pa.Array, num_categories: int) -> np.ndarray:
    return labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_categories)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, one feature type at a time."""
    lowercased = pc.utf8_lower(texts)
    words = Words.split(lowercased, arrays.ALPHANUMERIC)
    punctuation = Words.split(lowercased, arrays.PUNCTUATION)
    rows = arrays.lengths_to_segment_ids(words.counts)
    yield from (
        (rows, hashes) for hashes in [words.hashes(), *words.prefix_hashes(_STEM_BYTES)]
    )
    yield arrays.lengths_to_segment_ids(punctuation.counts), punctuation.hashes()
    yield np.arange(len(texts)), arrays.mix64(
        np.log2(words.counts + 1).astype(np.uint64)
    )


def _build_presence_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatures:
    """Build a binary matrix of the sorted ``features`` in ``texts``. A hash-prefix filter avoids most lookups."""
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[features >> (64 - _FILTER_BITS)] = True
    pairs = [np.empty((2, 0), np.int64)]
    row_offset = 0
    for batch in arrays.iter_text_slices(texts, _SLICE_BYTES):
        for rows, hashes in _extract_features(batch):
            candidates = np.flatnonzero(
                prefix_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            indices = arrays.find_sorted(features, hashes[candidates])
            presence = _build_sorted_presence(
                rows[candidates][indices >= 0],
                indices[indices >= 0],
                len(batch),
                len(features),
            )
            pairs.append(np.stack([row_offset + presence.rows, presence.features]))
        row_offset += len(batch)
    return _build_sorted_presence(
        *np.concatenate(pairs, axis=1), len(texts), len(features)
    )


def _build_sorted_presence(
    rows: np.ndarray, features: np.ndarray, num_rows: int, num_features: int
) -> SparseFeatures:
    packed_pairs = arrays.distinct(features.astype(np.int64) << 32 | rows)
    return SparseFeatures(
        packed_pairs & 0xFFFFFFFF, packed_pairs >> 32, num_rows, num_features
    )
