"""Tests that packed sequences contain every token of every document exactly once, with little padding."""

import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.frames import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    create_documents_df,
    generate_text,
)
from tillcast.llm.packing import (
    Pattern,
    build_sequences,
    split_into_pieces,
    assign_to_sequences,
    plan_patterns,
)
from tillcast.llm.tokenizing import Encoder, default_encoder

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "Σ",
    "İ",
    "a",
    "B",
    "'s",
    "'",
    "!",
    "7",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def encoder():
    return default_encoder()


@pytest.fixture(scope="module")
def tokenizer(encoder):
    return Tokenizer.from_str(encoder.definition)


def assert_round_trip(docs_df, rows, encoder, capacity):
    """Assert that packing and unpacking preserves every token, and return the fraction of capacity used."""
    assignments_df = assign_to_sequences(
        split_into_pieces(docs_df, encoder, capacity), capacity
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(assignments_df, capacity).collect()
    }
    pieces = assignments_df.collect()
    assert sorted(sequences) == list(range(len(sequences)))
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids.tolist(), piece.start)
        )
    for sequence_id, num_tokens in sequence_lengths.items():
        assert num_tokens == sequences[sequence_id].n_tokens <= capacity
        assert len(sequences[sequence_id].ids) == 4 * (
            num_tokens if num_tokens.bit_count() == 1 else capacity
        )

    tokenizer = Tokenizer.from_str(encoder.definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    return sequence_lengths.total() / (capacity * max(len(sequences), 1))


def test_round_trip_with_skewed_document_lengths(spark):
    rows = [
        (
            n,
            (
                generate_text(n, random.Random(n).randint(1, 60))
                if n % 2
                else "the same short text"
            ),
        )
        for n in range(400)
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        assert (
            assert_round_trip(
                create_documents_df(spark, rows), rows, default_encoder(), 128
            )
            > 0.98
        )


def test_handles_edge_cases_and_column_name_collisions(spark):
    assert_round_trip(
        create_documents_df(spark, EDGE_CASE_ROWS, "length", "start", "ids", "offset"),
        EDGE_CASE_ROWS,
        default_encoder(),
        2048,
    )


def test_round_trip_with_whitespace_preserving_tokenizer(spark):
    rows = [(1, "two  spaces\n\nand lines "), (2, None), (3, generate_text(3, 90))]
    byte_level_encoder = Encoder.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert_round_trip(create_documents_df(spark, rows), rows, byte_level_encoder, 100)


def test_handles_empty_input(spark):
    assert (
        assert_round_trip(create_documents_df(spark, []), [], default_encoder(), 2048)
        == 0
    )


@pytest.fixture(scope="module", params=[0, 40, 300, 1 << 20])
def forgetful_encoder(request):
    return replace(default_encoder(), memory_bytes=request.param)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer_even_on_cache_overflow(
    forgetful_encoder, tokenizer, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encode_texts(forgetful_encoder, texts)
        == encode_texts(forgetful_encoder, texts)
        == expected
    )


def test_cached_words_are_not_reencoded(monkeypatch):
    encoder = default_encoder()
    encode_calls = []
    original_encode = Encoder.encode
    monkeypatch.setattr(
        Encoder,
        "encode",
        lambda self, words: encode_calls.append(words.to_pylist())
        or original_encode(self, words),
    )
    for text in ("one two one", "two three", "three one"):
        encode_texts(encoder, [text])
    assert encode_calls == [["one", "two"], ["three"], []]


def test_word_cache_stays_within_memory_limit_for_texts_without_spaces(tokenizer):
    encoder = replace(default_encoder(), memory_bytes=20_000)
    baseline_bytes = pa.total_allocated_bytes()
    for seed in range(100):
        text = generate_text(seed, 200).replace(" ", "、")
        assert encode_texts(encoder, [text]) == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]
    assert pa.total_allocated_bytes() - baseline_bytes < encoder.memory_bytes


def test_plan_assigns_pieces_to_shortest_sequences_first():
    assert plan_patterns({7: 1, 6: 2, 3: 1}, 10) == [
        Pattern(9, ((6, 1), (3, 1)), 1),
        Pattern(7, ((7, 1),), 1),
        Pattern(6, ((6, 1),), 1),
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_assigns_every_piece_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 32)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 32
        )
        assigned_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert assigned_counts == histogram and len(patterns) <= 3 * len(histogram)
