"""Tests for exact sequence counting, lookup and sharding, including hash collision handling."""

from collections import Counter

import numpy as np
import pytest

from tillcast.llm import sequences

TRIPLES = np.random.default_rng(1).choice(
    np.array([-1, 0, 1, 2, 300, 2**31 - 1], "<i4"), (3, 400)
)


@pytest.fixture(params=[0, 62], ids=["whole hashes", "four hashes"])
def hashing(request, monkeypatch):
    original_hash_fn = sequences.hashes_of
    monkeypatch.setattr(
        sequences,
        "hashes_of",
        lambda columns: original_hash_fn(columns) >> request.param << request.param,
    )


def to_tuples(columns):
    return [*map(tuple, columns.T.tolist())]


@pytest.mark.usefixtures("hashing")
def test_sequence_counts_are_exact():
    distinct, counts = sequences.tally(TRIPLES)
    assert sorted(zip(to_tuples(distinct), counts)) == sorted(
        Counter(to_tuples(TRIPLES)).items()
    )
    assert (
        sequences.tally(TRIPLES, np.full(400, 2**30, "<i4"))[1].tolist()
        == (counts * 2**30).tolist()
    )


@pytest.mark.usefixtures("hashing")
@pytest.mark.parametrize("known", [0, 100])
def test_lookup_matches_only_indexed_sequences(known):
    index = sequences.SequenceIndex(*sequences.tally(TRIPLES[:, :known]))
    counts = Counter(to_tuples(TRIPLES[:, :known]))
    positions = index.find(TRIPLES, sequences.hashes_of(TRIPLES))
    assert index.weights[positions].tolist() == [
        counts[triple] for triple in to_tuples(TRIPLES)
    ]


def test_sharding_preserves_entries_and_colocates_equal_keys():
    payloads = sequences.to_shard_payloads(TRIPLES, TRIPLES[:2], 5)
    assert sorted(to_tuples(sequences.from_shard_payloads(payloads, 3))) == sorted(
        to_tuples(TRIPLES)
    )
    keys_by_shard = [
        set(to_tuples(sequences.from_shard_payloads(payloads[i : i + 1], 3)[:2]))
        for i in range(len(payloads))
    ]
    assert len(keys_by_shard) > 1 and sum(map(len, keys_by_shard)) == len(
        set(to_tuples(TRIPLES[:2]))
    )
