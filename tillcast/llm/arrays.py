"""Executor-side array helpers for size-bounded batching, tokenization, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.expressions import ASCII_SPACE

# Lookup tables marking which UTF-8 bytes are part of a word. Non-ASCII characters are never split.
NON_SPACE = bytes(chr(byte) not in ASCII_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
PUNCTUATION = bytes(
    is_non_space and not is_alnum
    for is_non_space, is_alnum in zip(NON_SPACE, ALPHANUMERIC)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into (start, end) ranges whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield ``texts`` in slices of roughly ``max_bytes``. Individual texts are never split."""
    for start, end in split_by_weight(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[start:end]


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``max_bytes`` of data in ``column``. Individual rows are never split."""
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array with one element per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    array: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into a flat array of ``dtype`` and the row offsets into it."""
    _, offsets_buffer, data_buffer = (array := array.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as a flat array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenize texts into maximal runs of the bytes marked in ``word_bytes``. Texts must be non-null."""
        padded_texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        data, offsets = unpack_binary(padded_texts, np.uint8)
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        values = pack_binary(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).view(pa.string())
        return cls(values, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows, starts, lengths = self._layout()
        num_chunks = (lengths + 7) // 8
        chunk_offsets = 8 * ranges(np.zeros_like(num_chunks), num_chunks)
        remaining = np.repeat(lengths, num_chunks) - chunk_offsets
        chunks = (
            windows[np.repeat(starts, num_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN),
            lengths_to_offsets(num_chunks)[:-1],
        )

    def prefix_hashes(self, prefix_sizes: Iterable[int]) -> list[np.ndarray]:
        """Return a 64-bit hash of each word's prefix, for each prefix size (at most 8 bytes)."""
        windows, starts, lengths = self._layout()
        prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        return [
            mix64((prefixes & _LOW_BYTE_MASKS[size]) ^ (GOLDEN >> size))
            for size in prefix_sizes
        ]

    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the 8-byte window at each byte offset as a uint64, plus each word's start offset and length."""
        data, offsets = unpack_binary(self.values, np.uint8)
        windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        return windows, offsets[:-1], np.diff(offsets)
