"""Counting, finding and sending sequences of 32-bit symbols inside tasks.

Sequences of one length are the columns of a matrix. Hashes only order and place them; whether two are equal is
always decided by their symbols.
"""

import numpy as np
import pyarrow as pa

from tillcast.llm import arrays

SHARD_PAYLOAD_SCHEMA = "shard int, size long, entries binary"


def hashes_of(sequences: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence, of which the high bits are the good ones."""
    hashes = np.full(sequences.shape[1], arrays.GOLDEN)
    for symbols in sequences:
        hashes += symbols.view(np.uint32)
        hashes *= arrays.GOLDEN
    return hashes


def tally(
    sequences: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences, and how often each occurs or else the sum of its ``counts``."""
    size = sequences.shape[1]
    bits = size.bit_length()
    # Sorting numbers that carry their own places is several times quicker than an indirect sort or a hash table.
    marked = hashes_of(sequences) >> bits << bits | np.arange(size, dtype=np.uint64)
    marked.sort()
    order = marked.view(np.int64) & (1 << bits) - 1
    ordered = sequences.take(order, axis=1)
    starts = np.flatnonzero(arrays.mark_run_starts(*ordered))
    if len(starts) > np.count_nonzero(arrays.mark_run_starts(marked >> bits)):
        # Different sequences share a hash, so equal ones may not be neighbours.
        order = np.lexsort(sequences)
        ordered = sequences.take(order, axis=1)
        starts = np.flatnonzero(arrays.mark_run_starts(*ordered))
    bounds = np.append(starts, size)
    totals = np.diff(
        bounds
        if counts is None
        else arrays.lengths_to_offsets(counts.take(order)).take(bounds)
    )
    return ordered.take(starts, axis=1), totals


class SequenceIndex:
    """Distinct sequences with their ``weights``. It is built once and then searched by any number of batches."""

    def __init__(self, sequences: np.ndarray, weights: np.ndarray) -> None:
        self._sequences = np.ascontiguousarray(sequences)
        self.weights = np.append(weights, 0.0)
        self._bits = len(weights).bit_length() + 2
        homes = self._homes(hashes_of(sequences))
        steps = np.arange(len(weights))
        order = np.argsort(homes)
        # Each sequence takes the first free slot from its home on.
        self._slots = np.full((1 << self._bits) + len(weights), -1, np.int32)
        self._slots[np.maximum.accumulate(homes[order] - steps) + steps] = order

    def find(self, sequences: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The place of each sequence in ``weights``. An absent one gets -1, where the weight is 0."""
        slots = self._homes(hashes)
        found = self._slots.take(slots).astype(np.intp)
        waiting = np.flatnonzero(found >= 0)
        while len(waiting):
            differs = self._sequences.take(
                found.take(waiting), axis=1
            ) != sequences.take(waiting, axis=1)
            waiting = waiting.compress(differs.any(axis=0))
            slots[waiting] += 1
            found[waiting] = following = self._slots.take(slots.take(waiting))
            waiting = waiting.compress(following >= 0)
        return found

    def _homes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)


def to_shard_payloads(
    entries: np.ndarray, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Deal the columns of ``entries`` to shards by those of ``keys``, as one compressed ``PARCEL`` for each shard."""
    targets = ((arrays.mix64(hashes_of(keys)) >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(targets, kind="stable")
    sizes = np.bincount(targets)
    used = np.flatnonzero(sizes)
    bounds = arrays.lengths_to_offsets(sizes)
    # Bytes of equal significance compress far better side by side.
    planes = (
        entries.take(order, axis=1)
        .view(np.uint8)
        .reshape(*entries.shape, 4)
        .swapaxes(1, 2)
    )
    parts = (
        np.ascontiguousarray(planes[:, :, bounds[shard] : bounds[shard + 1]]).ravel()
        for shard in used
    )
    packed = pa.array(
        [pa.compress(part, "zstd", asbytes=True) for part in parts], pa.binary()
    )
    return pa.record_batch(
        {"shard": used.astype(np.int32), "size": sizes[used], "entries": packed}
    )


def from_shard_payloads(parcels: pa.RecordBatch | pa.Table, rows: int) -> np.ndarray:
    """The entries, of so many ``rows``, of one parcel after the other."""
    bounds = arrays.lengths_to_offsets(parcels["size"].to_numpy()).tolist()
    planes = np.empty((rows, 4, bounds[-1]), np.uint8)
    for data, start, end in zip(
        parcels["entries"].to_pylist(), bounds, bounds[1:], strict=False
    ):
        part = pa.decompress(data, 4 * rows * (end - start), "zstd")
        planes[:, :, start:end] = np.frombuffer(part, np.uint8).reshape(rows, 4, -1)
    return np.stack(planes.swapaxes(0, 1), axis=2).view("<i4")[:, :, 0]
