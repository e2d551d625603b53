"""Benchmark decontamination using q-gram filtering and banded alignment (Rasmussen, Stoye and Myers, 2006).

A passage is a substring of a benchmark item and may start at any offset. By the q-gram lemma, a passage of ``m``
characters that occurs in a text with at most ``k`` edits shares at least ``m + 1 - (k + 1) * q`` q-grams with
it, all within ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands,
using a sliding window over the item, and only passages that reach this threshold are aligned. The filter has
no false negatives. Items that are too short for it are matched exactly with an Aho-Corasick automaton.

The corpus is scanned without a shuffle. The benchmark is broadcast in size-bounded shards, with one scan per shard.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.llm import arrays
from tillcast.llm.documents import join_decisions, document_key, text_or_empty
from tillcast.llm.shipping import broadcast_with_code
from tillcast.operators.reshape import union_all
from tillcast.sources.workspace import materialize

# The low bytes of this many characters fit into one 64-bit word.
QGRAM_SIZE = 8

_MATCHES_SCHEMA = "doc struct<doc_id: long, checksum: long>, item string, chars long, edits long, start long, end long"
_SCAN_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 18
_BANDS_PER_BATCH = 4096
_SPACE = ord(" ")
# A hit is packed into one integer: the diagonal in this many low bits, and the item index in the high bits.
_DIAGONAL_BITS = 40
# Number of adjacent passages that are pruned together if their overlap does not align.
_GROUP_SIZE = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchOptions:
    """Thresholds for matching benchmark text.

    Texts are lowercased, and each run of whitespace and punctuation is collapsed to one space. A passage is any
    substring of an item with a length from ``passage_chars`` to twice that; a shorter item is a single passage.
    A passage matches with up to one edit per ``chars_per_edit`` characters, so any longer excerpt within that
    edit rate contains a matching passage.

    An item shorter than ``min_chars`` must match exactly and on word boundaries. If it also has fewer than
    ``min_words`` words, such as "yes", it is too generic and is skipped; a warning reports the skipped count.
    """

    chars_per_edit: int = 10
    passage_chars: int = 64
    min_chars: int = 32
    shard_chars: int = 2_000_000
    min_words: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_chars <= self.passage_chars
            or min(self.chars_per_edit, self.shard_chars) < 1
        ):
            raise ValueError(
                "All limits must be positive, and min_chars at most passage_chars"
            )
        if (
            self.shared_grams(np.arange(self.min_chars, 2 * self.passage_chars)) < 1
        ).any():
            raise ValueError(
                "So many edits could destroy every q-gram; raise chars_per_edit or min_chars"
            )

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for matching passages of the given lengths."""
        return lengths + 1 - (lengths // self.chars_per_edit + 1) * QGRAM_SIZE


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return one row per matching ``doc`` and ``item_id``, with ``matched_chars`` and the minimum ``edits``.

    ``matched_chars`` is the number of item characters covered by at least one matching passage. ``edits`` is summed
    over non-overlapping segments that cover those characters. ``start`` and ``end`` (exclusive) are the code point
    offsets that span the segments' matches. ``benchmark`` must have ``item_id`` and ``text``. Null and empty
    texts on either side never match, duplicate rows count once, and null ids are preserved.
    """
    metrics = Observation()
    char_count = F.length("item")
    word_count = F.size(F.split("item", " "))
    is_trivial = (char_count < options.min_chars) & (word_count < options.min_words)
    totals = F.sum(F.when(~is_trivial, char_count)).alias("chars"), F.count_if(
        is_trivial
    ).alias("trivial")
    normalised = (
        _normalise_items(benchmark).filter(char_count > 0).observe(metrics, *totals)
    )
    item_lookup = materialize(normalised, "benchmark-items").filter(~is_trivial)
    if num_trivial := metrics.get["trivial"]:
        message = "%d benchmark items of under %d characters and under %d words are not sought"
        _log.warning(message, num_trivial, options.min_chars, options.min_words)
    num_shards = max(1, math.ceil((metrics.get["chars"] or 0) / options.shard_chars))
    items = item_lookup.select("item").distinct()
    shard_id = F.pmod(F.xxhash64("item"), F.lit(num_shards))
    return (
        union_all(
            _scan_shard(docs, items.filter(shard_id == i), options)
            for i in range(num_shards)
        )
        .join(item_lookup, "item")
        .distinct()
        .groupBy("doc", "item_id")
        .agg(
            F.sum("chars").alias("matched_chars"),
            F.sum("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids`` and the total ``matched_chars`` from ``find_leaks`` to every row."""
    item_ids = F.sort_array(F.collect_list(F.struct("item_id")))["item_id"]
    leaks = find_leaks(docs, benchmark, options).groupBy("doc")
    marked = join_decisions(
        docs,
        leaks.agg(
            item_ids.alias("item_ids"), F.sum("matched_chars").alias("matched_chars")
        ),
    )
    return marked.withColumns(
        {
            "contaminated": F.col("item_ids").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "matched_chars": F.coalesce("matched_chars", F.lit(0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Drop rows that match a benchmark item. All other rows, including duplicates, are returned unchanged."""
    leaks = materialize(
        find_leaks(docs, benchmark, options).select("doc"), "contaminated"
    )
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(leaks, "doc", "left_anti")
        .select("row.*")
    )


def _normalise_items(benchmark: DataFrame) -> DataFrame:
    folding = _build_folding_table()

    @F.arrow_udf("string")
    def normalise_udf(texts: pa.Array) -> pa.Array:
        normalised = (_normalise([text], folding).points for text in texts.to_pylist())
        return pa.array(
            [
                codepoints.tobytes().decode("utf-32-le").strip(" ")
                for codepoints in normalised
            ],
            pa.string(),
        )

    return benchmark.select("item_id", normalise_udf(text_or_empty()).alias("item"))


def _scan_shard(docs: DataFrame, shard: DataFrame, options: MatchOptions) -> DataFrame:
    """Broadcast an index of one benchmark shard and return its matches across the corpus."""
    index = broadcast_with_code(
        docs.sparkSession, _PassageIndex(shard.toArrow()["item"].to_pylist(), options)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, _SCAN_BYTES):
            rows, match_columns = index.value.search(batch["text"].to_pylist())
            yield pa.record_batch({"doc": batch["doc"].take(rows), **match_columns})

    matches = materialize(
        docs.select(document_key(), text_or_empty().alias("text")).mapInArrow(
            scan_partition, _MATCHES_SCHEMA
        ),
        "matches",
    )
    index.destroy()
    return matches


def _build_folding_table() -> np.ndarray:
    """Build a lookup table for the Unicode BMP that lowercases alphanumerics and maps everything else to a space."""
    characters = map(chr, range(1 << 16))
    return np.array(
        [ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters],
        np.uint32,
    )


class _NormalisedTexts(NamedTuple):
    """Concatenated normalised code points, the text boundaries, and each code point's original offset."""

    points: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


def _normalise(texts: list[str], folding: np.ndarray) -> _NormalisedTexts:
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    normalised = np.where(
        codepoints < len(folding), folding.take(codepoints, mode="clip"), codepoints
    )
    bounds = arrays.lengths_to_offsets(
        np.array([len(text) for text in texts], np.int64)
    )
    keep_mask = normalised != _SPACE
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[bounds[bounds < len(codepoints)]] = True
    source_offsets = np.flatnonzero(keep_mask)
    return _NormalisedTexts(
        normalised[source_offsets],
        np.searchsorted(source_offsets, bounds),
        source_offsets,
    )


class _PassageIndex:
    """Inverted index of q-gram positions in the items. Q-grams are hashed to slots; collisions only inflate counts."""

    def __init__(self, items: list[str], options: MatchOptions) -> None:
        self._folding = _build_folding_table()
        self._matching = options
        short_items = [item for item in items if len(item) < options.min_chars]
        items = [item for item in items if len(item) >= options.min_chars]
        self._items = pa.array(items + short_items, pa.string())
        self._short_items = ahocorasick.Automaton()
        for item_idx, item in enumerate(short_items, len(items)):
            self._short_items.add_word(f" {item} ", (item_idx, len(item)))
        self._short_items.make_automaton()

        self._points = np.frombuffer("".join(items).encode("utf-32-le"), "<u4")
        self._lengths = np.array([len(item) for item in items], np.int64)
        self._starts = arrays.lengths_to_offsets(self._lengths)[:-1]
        self._shortest = np.minimum(self._lengths, options.passage_chars)
        self._longest = 2 * options.passage_chars - 1
        # Every match has the shortest passage with the same edit budget as a prefix, so filter on those lengths only.
        extra_lengths = range(options.passage_chars + 1, self._longest + 1)
        self._windows = [
            self._shortest,
            *(
                np.full(len(items), n)
                for n in extra_lengths
                if n % options.chars_per_edit == 0
            ),
        ]
        self._needed = options.shared_grams(
            np.minimum(self._windows, self._lengths)
        ).min(axis=0)
        # A band spans two cells of 2**_cell_bits diagonals, enough for any alignment within its edit budget.
        self._cell_bits = (self._longest // options.chars_per_edit).bit_length()
        self._reach = 2 * options.passage_chars + (3 << self._cell_bits)
        # Bias added to diagonals to keep them non-negative.
        self._lift = int(self._lengths.max(initial=0))

        self._slot_bits = min(len(self._points).bit_length() + 4, 23)
        qgram_counts = self._lengths - QGRAM_SIZE + 1
        positions = arrays.ranges(self._starts, qgram_counts)
        item_idx = arrays.lengths_to_segment_ids(qgram_counts)
        slots = self._slots(self._points)[positions]
        order = np.argsort(slots)
        self._offsets = (positions - self._starts[item_idx])[order]
        # Adding a text position to an entry gives a packed (item, diagonal) hit.
        self._entries = (item_idx[order] << _DIAGONAL_BITS) + self._lift - self._offsets
        slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._is_used = slot_sizes > 0
        self._slot_bounds = arrays.lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(
        self, texts: list[str]
    ) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Return the text's row index and the match columns for each matching (text, item) pair."""
        codepoints, bounds, source_offsets = _normalise(texts, self._folding)
        exact_matches = self._find_short_items(codepoints, bounds)
        # Pad with zeros, which never match, so that a passage's band cannot span two texts.
        codepoints = np.insert(codepoints, np.repeat(bounds, self._reach), 0)
        padding = self._reach * np.arange(1, len(bounds))
        text_ends = bounds[1:] + padding

        matches = np.empty((6, 0), np.int64)
        for cells, offsets in self._promising_hits(codepoints):
            verified = self._verify(
                codepoints, text_ends, self._candidates(codepoints, cells, offsets)
            )
            matches = _select_best_per_offset(np.hstack([matches, verified]))
        rows, item_idx, offsets, lengths, _, diagonals = _select_minimal_cover(matches)
        _, edits, starts, ends = self._align(
            codepoints, item_idx, diagonals, offsets, lengths, lengths, lengths
        )

        pair_starts = np.flatnonzero(arrays.mark_run_starts(rows, item_idx))
        rows = rows[pair_starts]
        starts = np.minimum.reduceat(starts, pair_starts)
        ends = np.maximum.reduceat(ends, pair_starts)
        spans = np.clip(
            [starts, ends - 1] - padding[rows], bounds[rows], bounds[rows + 1] - 1
        )
        totals = np.add.reduceat(lengths, pair_starts), np.add.reduceat(
            edits, pair_starts
        )
        rows, item_idx, chars, edits, *spans = np.hstack(
            [np.vstack([rows, item_idx[pair_starts], *totals, spans]), exact_matches]
        )
        starts, inclusive_ends = (
            source_offsets[np.array(spans)] - source_offsets[bounds[rows]]
        )
        items = self._items.take(item_idx)
        return rows, {
            "item": items,
            "chars": chars,
            "edits": edits,
            "start": starts,
            "end": inclusive_ends + 1,
        }

    def _find_short_items(
        self, codepoints: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return (row, item, length, edits, start, inclusive end) for each short item's first match in each text."""
        matches = {}
        for row, start in enumerate(
            bounds[:-1].tolist() if len(self._short_items) else []
        ):
            text = codepoints[start : bounds[row + 1]].tobytes().decode("utf-32-le")
            for end, (item_idx, length) in self._short_items.iter(f" {text} "):
                last_pos = start + end - 2
                matches.setdefault(
                    (row, item_idx),
                    (row, item_idx, length, 0, last_pos + 1 - length, last_pos),
                )
        return np.array(list(matches.values()), np.int64).reshape(-1, 6).T

    def _slots(self, codepoints: np.ndarray) -> np.ndarray:
        qgrams = np.ndarray(
            len(codepoints),
            "<u8",
            np.pad(codepoints.astype(np.uint8), (0, QGRAM_SIZE)),
            strides=(1,),
        )
        return ((qgrams * arrays.GOLDEN) >> (64 - self._slot_bits)).view(np.int64)

    def _promising_hits(
        self, codepoints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (band's first cell, item offset) for hits in bands that reach the q-gram threshold."""
        slots = self._slots(codepoints)
        positions = np.flatnonzero(self._is_used[slots])
        slot_starts = self._slot_bounds[slots[positions]]
        slot_sizes = self._slot_bounds[slots[positions] + 1] - slot_starts
        for start, end in arrays.split_by_weight(slot_sizes, _HITS_AT_ONCE):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._reach)
            )
            entry_idx = arrays.ranges(slot_starts[chunk], slot_sizes[chunk])
            hits = (
                self._entries[entry_idx]
                + np.repeat(positions[chunk], slot_sizes[chunk])
            ) >> self._cell_bits
            cells, counts = np.unique(hits, return_counts=True)
            counts[:-1] += np.where(cells[1:] == cells[:-1] + 1, counts[1:], 0)
            cells = cells[
                counts >= self._needed[cells >> (_DIAGONAL_BITS - self._cell_bits)]
            ]
            bands = np.concatenate([hits, hits - 1])
            selected = np.flatnonzero(
                pc.is_in(bands, pa.array(cells)).to_numpy(zero_copy_only=False)
            )
            yield bands[selected], self._offsets[entry_idx[selected % len(hits)]]

    def _candidates(
        self, codepoints: np.ndarray, cells: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (item, first diagonal, offset) for passages with enough hits to satisfy the q-gram lemma."""
        cells, bands = np.unique(cells, return_inverse=True)
        item_idx, diagonals = np.divmod(
            (cells - 1) << self._cell_bits, 1 << _DIAGONAL_BITS
        )
        diagonals = diagonals - self._lift
        stride = self._lift + 1
        bands, offsets = np.divmod(arrays.distinct(bands * stride + offsets), stride)
        candidates = []
        for window in self._windows:
            lengths = window[item_idx]
            max_starts = (self._lengths - window)[item_idx]
            # Try each hit as the first of a passage's required hits.
            last_hits = (
                np.arange(len(bands)) + self._matching.shared_grams(lengths)[bands] - 1
            )
            first_hits = np.flatnonzero(
                np.append(bands, -1).take(last_hits, mode="clip") == bands
            )
            band_idx = bands[first_hits]
            low = np.maximum(
                offsets[last_hits[first_hits]] + QGRAM_SIZE - lengths[band_idx], 0
            )
            high = np.minimum(offsets[first_hits], max_starts[band_idx])
            low, high = (band_idx * stride + np.array([low, high]))[:, low <= high]
            low[1:] = np.maximum(low[1:], high[:-1] + 1)
            passages = arrays.ranges(low, high + 1 - low)

            band_idx, starts = np.divmod(passages, stride)
            groups = np.flatnonzero(
                arrays.mark_run_starts(
                    band_idx,
                    (starts - starts[np.searchsorted(band_idx, band_idx)])
                    // _GROUP_SIZE,
                )
            )
            group_sizes = np.diff(groups, append=len(passages))
            band_idx = band_idx[groups]
            low = starts[groups]
            high = starts[groups + group_sizes - 1]
            overlaps = low + lengths[band_idx] - high
            edit_budgets = lengths[band_idx] // self._matching.chars_per_edit
            aligned_lengths = self._align(
                codepoints,
                item_idx[band_idx],
                diagonals[band_idx],
                high,
                overlaps,
                overlaps,
                edit_budgets,
            )[0]
            candidates.append(
                passages[np.repeat(aligned_lengths >= overlaps, group_sizes)]
            )
        band_idx, starts = np.divmod(
            arrays.distinct(np.concatenate(candidates)), stride
        )
        return np.vstack([item_idx[band_idx], diagonals[band_idx], starts])

    def _verify(
        self, codepoints: np.ndarray, text_ends: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return (row, item, offset, length, edits, first diagonal) for the longest match at each candidate offset.

        A few seed offsets that tile the item are aligned first. If their matches cover the whole item, the
        remaining candidates cannot add coverage and are skipped.
        """
        item_idx, diagonals, offsets = candidates
        rows = np.searchsorted(text_ends, diagonals + offsets, side="right")
        min_lengths = self._shortest[item_idx]
        remaining_chars = self._lengths[item_idx] - offsets

        def align_candidates(mask: np.ndarray) -> np.ndarray:
            max_lengths = np.minimum(remaining_chars[mask], self._longest)
            lengths, edits = self._align(
                codepoints,
                *candidates[:, mask],
                min_lengths[mask],
                max_lengths,
                np.zeros_like(max_lengths),
            )[:2]
            return np.vstack(
                [
                    rows[mask],
                    item_idx[mask],
                    offsets[mask],
                    lengths,
                    edits,
                    diagonals[mask],
                ]
            )[:, lengths > 0]

        is_seed = (offsets % min_lengths == 0) | (remaining_chars == min_lengths)
        seed_matches = _select_best_per_offset(align_candidates(is_seed))
        cover = _select_minimal_cover(seed_matches)
        pair_starts = np.flatnonzero(arrays.mark_run_starts(*cover[:2]))
        full_matches = cover[
            :,
            pair_starts[
                np.add.reduceat(cover[3], pair_starts)
                == self._lengths[cover[1, pair_starts]]
            ],
        ]
        is_covered = np.isin(
            rows * len(self._lengths) + item_idx,
            full_matches[0] * len(self._lengths) + full_matches[1],
        )
        return np.hstack([seed_matches, align_candidates(~is_seed & ~is_covered)])

    def _align(self, codepoints: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        """Run ``_align_bands`` in batches over any number of bands."""
        alignments = np.zeros((4, len(columns[0])), np.int64)
        for start in range(0, len(columns[0]), _BANDS_PER_BATCH):
            batch = slice(start, start + _BANDS_PER_BATCH)
            alignments[:, batch] = self._align_bands(
                codepoints, *(column[batch] for column in columns)
            )
        return alignments

    def _align_bands(
        self,
        codepoints: np.ndarray,
        item_idx: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
        min_lengths: np.ndarray,
        max_lengths: np.ndarray,
        edit_budgets: np.ndarray,
    ) -> np.ndarray:
        """Return (length, edits, start, end) for the longest substring at each offset that aligns within three cells.

        The edit limit is the larger of the length-based allowance and ``edit_budgets``. All bands advance together,
        one character at a time, and are pruned once they can no longer match. The length is 0 if nothing aligns.
        """
        # Each cost is encoded as edits * band width + the alignment's starting diagonal.
        width = 3 << self._cell_bits
        chars_per_edit = self._matching.chars_per_edit
        shifts = np.arange(width, dtype=np.int32)
        text_starts = diagonals + offsets
        item_starts = self._starts[item_idx] + offsets
        max_edits = np.maximum(edit_budgets, max_lengths // chars_per_edit)
        alignments = np.zeros((4, len(item_idx)), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        windows = np.lib.stride_tricks.sliding_window_view(codepoints, width)
        costs = np.tile(shifts, (len(active), 1))
        length = 0
        while len(active):
            mismatches = (
                windows[text_starts[active] + length]
                != self._points[item_starts[active] + length, None]
            )
            next_costs = costs + mismatches * np.int32(width)
            np.minimum(next_costs[:, :-1], costs[:, 1:] + width, out=next_costs[:, :-1])
            costs = (
                np.minimum.accumulate(next_costs - shifts * width, axis=1)
                + shifts * width
            )
            length = length + 1
            end_shifts = costs.argmin(axis=1)
            edits, start_shifts = np.divmod(
                costs[np.arange(len(active)), end_shifts], width
            )
            is_match = (length >= min_lengths[active]) & (
                edits <= np.maximum(edit_budgets[active], length // chars_per_edit)
            )
            if len(matched := active[is_match]):
                alignments[0, matched] = length
                alignments[1:, matched] = (
                    edits[is_match],
                    text_starts[matched] + start_shifts[is_match],
                    text_starts[matched] + length + end_shifts[is_match],
                )
            can_extend = (edits <= max_edits[active]) & (length < max_lengths[active])
            active = active[can_extend]
            costs = costs[can_extend]
        return alignments


def _select_best_per_offset(matches: np.ndarray) -> np.ndarray:
    """Return the longest match per (row, item, offset), sorted by that key. Ties go to the fewest edits."""
    rows, item_idx, offsets, lengths, edits, diagonals = matches
    matches = matches[
        :, np.lexsort([diagonals, edits, -lengths, offsets, item_idx, rows])
    ]
    return matches[:, arrays.mark_run_starts(*matches[:3])]


def _select_minimal_cover(matches: np.ndarray) -> np.ndarray:
    """Return the smallest subset of the sorted matches with the same coverage, each truncated at the next start."""
    starts = (
        np.cumsum(arrays.mark_run_starts(*matches[:2])) << _DIAGONAL_BITS
    ) + matches[2]
    ends = (starts + matches[3]).tolist()
    selected = []
    for i, start in enumerate(starts.tolist()):
        if not selected or ends[i] > ends[selected[-1]]:
            if len(selected) > 1 and start <= ends[selected[-2]]:
                selected.pop()
            selected.append(i)
    cover = matches[:, selected]
    cover[3, :-1] = np.minimum(cover[3, :-1], np.diff(starts[selected]))
    return cover
