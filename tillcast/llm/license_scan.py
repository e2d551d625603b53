"""Detect license notices with an exact set-similarity join (Xiao et al., 2008).

Each template is matched against a sliding window that advances one word at a time. The window is twice the
template length, rounded up to a power of two. For candidate generation, texts are split into blocks two windows
long with 50% overlap, so every window is fully contained in a block. Words are ranked by corpus frequency, rarest
first. Prefix, length and positional filters then prune the (block, template) pairs before verification, without
dropping any window that meets the template's containment threshold.

The corpus is scanned twice, to count words and to join, and is never shuffled. Templates are shipped to every task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.llm import arrays
from tillcast.llm.arrays import Words
from tillcast.llm.documents import select_id_and_text, text_or_empty
from tillcast.llm.license_templates import TEMPLATES, Template

# Packed keys store a word rank or template ID in these low bits and the block start above them.
# This also limits the total size of the templates.
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1
_SLICE_BYTES = 2 << 20
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "word": pa.int64(),
        "containment": pa.float64(),
        "verbatim": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)}
)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of (``label``, ``word``, ``containment``, ``verbatim``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``word`` is the
    zero-based word offset where a verbatim match or matching window starts. Every matching window that starts with
    one of the template's words is reported. A null or empty text has zero words and an empty array. Each row's
    result depends only on its text, not on IDs or other rows.
    """
    words = _split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not (
        words.counts.all()
        and 0 < len(words.values) <= _LOW_MASK
        and all(0 < t.min_percent <= 100 for t in templates)
    ):
        raise ValueError(
            f"Templates need words, at most {_LOW_MASK} in all, and a min_percent from 1 to 100"
        )
    index = _TemplateIndex(
        templates, words, _sort_by_frequency(docs, words.values.unique())
    )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in arrays.iter_text_slices(texts, _SLICE_BYTES)
                for row in index.scan(chunk)
            ],
            _SCAN_RESULT_TYPE,
        )

    scanned = docs.withColumn("licenses", scan(text_or_empty()))
    return scanned.withColumns(
        {name: F.col("licenses")[name] for name in _SCAN_RESULT_TYPE.names}
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), arrays.ALPHANUMERIC)


def _sort_by_frequency(docs: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the template vocabulary by ascending frequency in ``docs``. Other words cannot affect containment."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, _SLICE_BYTES):
            word_counts = pc.value_counts(
                pc.index_in(_split_words(batch["text"]).values, vocabulary).drop_null()
            )
            yield pa.record_batch(
                {
                    "place": word_counts.field("values"),
                    "count": word_counts.field("counts"),
                }
            )

    totals = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_words, "place int, count long")
        .groupBy("place")
        .sum("count")
    )
    counts = dict(totals.collect())
    return vocabulary.take(
        sorted(range(len(vocabulary)), key=lambda index: counts.get(index, 0))
    )


class _TemplateIndex:
    """An index of templates as sorted sets of word ranks, with the minimum overlap required to match each."""

    def __init__(
        self, templates: Sequence[Template], words: Words, vocabulary: pa.Array
    ) -> None:
        self._templates = tuple(templates)
        self._vocabulary = vocabulary
        ranks = self._ranks(words)
        self._sequences = [
            sequence.tolist() for sequence in np.split(ranks, np.cumsum(words.counts))
        ]
        template_keys = arrays.distinct(
            arrays.lengths_to_segment_ids(words.counts) << _LOW_BITS | ranks
        )
        self._members = template_keys & _LOW_MASK
        self._sizes = np.bincount(template_keys >> _LOW_BITS)
        self._starts = arrays.lengths_to_offsets(self._sizes)[:-1]
        self._needed = -(
            -self._sizes
            * np.array([template.min_percent for template in templates])
            // 100
        )

        # One inverted index of prefixes per window length. A prefix holds a template's rarest words, and any match
        # must contain at least one of them.
        self._prefixes = {}
        strides = np.array(
            [2 << (count - 1).bit_length() for count in words.counts.tolist()]
        )
        for stride in set(strides.tolist()):
            prefix_lengths = np.where(
                strides == stride, self._sizes - self._needed + 1, 0
            )
            prefix_ranks = self._members[arrays.ranges(self._starts, prefix_lengths)]
            offsets = arrays.lengths_to_offsets(
                np.bincount(prefix_ranks, minlength=len(vocabulary))
            )
            self._prefixes[stride] = (
                offsets,
                arrays.lengths_to_segment_ids(prefix_lengths)[np.argsort(prefix_ranks)],
            )

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return the word count and sorted matches for each text."""
        words = _split_words(texts)
        ranks = self._ranks(words)
        text_offsets = arrays.lengths_to_offsets(words.counts)
        positions = np.flatnonzero(ranks >= 0)
        word_offsets = positions - np.repeat(text_offsets[:-1], words.counts)[positions]
        matches = [[] for _ in range(len(texts))]
        for stride in self._prefixes:
            keys = (positions - word_offsets % stride) << _LOW_BITS | ranks[positions]
            block_keys = arrays.distinct(
                np.concatenate(
                    [keys, keys[word_offsets >= stride] - (stride << _LOW_BITS)]
                )
            )
            for start, template_id in self._verify(
                block_keys, self._filter(block_keys, stride)
            ):
                row = np.searchsorted(text_offsets, start, side="right") - 1
                template = self._templates[template_id]
                block = ranks[
                    start : min(start + 2 * stride, text_offsets[row + 1])
                ].tolist()
                search = self._occurrences if template.verbatim else self._windows
                for offset, containment in search(block, template_id, stride):
                    matches[row].append(
                        (
                            template.label,
                            start + offset - text_offsets[row],
                            containment,
                            template.verbatim,
                        )
                    )
        return list(zip(words.counts.tolist(), map(sorted, matches)))

    def _ranks(self, words: Words) -> np.ndarray:
        return pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()

    def _filter(self, block_keys: np.ndarray, stride: int) -> np.ndarray:
        """Return the candidate (block, template) pairs that pass the prefix, length and positional filters."""
        starts = np.flatnonzero(arrays.mark_run_starts(block_keys >> _LOW_BITS))
        sizes = np.diff(starts, append=len(block_keys))
        offsets, postings = self._prefixes[stride]
        counts = np.diff(offsets)[block_keys & _LOW_MASK]
        key_indices = arrays.lengths_to_segment_ids(counts)
        template_ids = postings[arrays.ranges(offsets[block_keys & _LOW_MASK], counts)]
        block_ids = arrays.lengths_to_segment_ids(sizes)[key_indices]
        is_long_enough = sizes[block_ids] >= self._needed[template_ids]
        # Positional filter: the overlap must fit at or after the first shared word. The prefix filter already
        # guarantees this on the template side.
        can_reach_overlap = (
            starts[block_ids] + sizes[block_ids] - key_indices
            >= self._needed[template_ids]
        )
        return arrays.distinct(
            (block_keys[key_indices] & ~_LOW_MASK | template_ids)[
                is_long_enough & can_reach_overlap
            ]
        )

    def _verify(
        self, block_keys: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the block start and template ID of each candidate that meets its overlap threshold."""
        template_ids = candidates & _LOW_MASK
        sizes = self._sizes[template_ids]
        probes = (
            np.repeat(candidates & ~_LOW_MASK, sizes)
            | self._members[arrays.ranges(self._starts[template_ids], sizes)]
        )
        overlaps = np.bincount(
            arrays.lengths_to_segment_ids(sizes)[
                arrays.find_sorted(block_keys, probes) >= 0
            ],
            minlength=len(candidates),
        )
        is_match = overlaps >= self._needed[template_ids]
        return zip(
            *(
                column[is_match].tolist()
                for column in (candidates >> _LOW_BITS, template_ids)
            )
        )

    def _occurrences(
        self, block: list[int], template_id: int, stride: int
    ) -> list[tuple[int, float]]:
        """Find verbatim matches that start in the block's first half, so overlapping blocks yield no duplicates."""
        sequence = self._sequences[template_id]
        return [
            (offset, 1.0)
            for offset in range(stride)
            if block[offset : offset + len(sequence)] == sequence
        ]

    def _windows(
        self, block: list[int], template_id: int, stride: int
    ) -> list[tuple[int, float]]:
        """Return (offset, containment) for matching windows that start on a template word in the block's first half."""
        template_ranks = set(self._sequences[template_id])
        starts = (
            offset
            for offset, rank in enumerate(block[:stride])
            if rank in template_ranks
        )
        overlaps = (
            (offset, len(template_ranks.intersection(block[offset : offset + stride])))
            for offset in starts
        )
        return [
            (offset, overlap / len(template_ranks))
            for offset, overlap in overlaps
            if overlap >= self._needed[template_id]
        ]
