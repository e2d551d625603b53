"""Tests that candidate filtering and banded alignment match a full alignment of every document-item pair."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tillcast.llm import decontamination
from tillcast.llm.decontamination import (
    MatchOptions,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)

ITEM = generate_text(1, 40)
OTHER_ITEM = generate_text(2, 15)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows, "passage", "doc_id", id_col="item_id")


def min_edit_distance(passage, text):
    text_codes = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for length, char in enumerate(passage, 1):
        next_costs = np.append(
            length, np.minimum(costs[:-1] + (text_codes != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def count_matched_chars(item, text):
    """Count the characters of ``item`` covered by matching passages, using a full alignment from every offset."""
    text_codes = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1, dtype=np.int16)
    item_codes = np.array([ord(char) for char in item])
    min_length = min(len(item), 64)
    covered = set()
    costs = np.zeros((len(item) - min_length + 1, len(text) + 1), np.int16)
    for length in range(1, min(len(item), 127) + 1):
        costs = costs[: len(item) - length + 1]
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:],
            costs[:, :-1]
            + (text_codes != item_codes[length - 1 :][: len(costs), None]),
        )
        costs = np.minimum.accumulate(next_costs - positions, axis=1) + positions
        for offset in np.flatnonzero(
            (costs.min(axis=1) <= length // 10) & (length >= min_length)
        ):
            covered.update(range(offset, offset + length))
    return len(covered)


def corrupt_text(text, n_edits, edit_types, rng):
    # Corrupt the test text deliberately, spacing the edits evenly to break as many q-grams as possible.
    chars = list(text)
    for index in np.linspace(4, len(text) - 5, n_edits).astype(int):
        chars[index] = rng.choice(
            [
                {"delete": "", "replace": "z", "insert": chars[index] + "z"}[edit_type]
                for edit_type in edit_types
            ]
        )
    return "".join(chars)


def test_leaks_match_full_alignment_across_shards_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(0)

    def generate_letters(count):
        return "".join(rng.choices("abéš", k=count))

    items = [(n, generate_letters(rng.randint(32, 127))) for n in range(8)]
    rows = []
    for doc_id in range(160):
        item = items[doc_id % 8][1]
        edit_types = rng.choice(
            [["delete"], ["insert"], ["replace"], ["delete", "insert", "replace"]]
        )
        quote = corrupt_text(
            item, len(item) // 10 + rng.randint(-2, 1), edit_types, rng
        )
        rows.append(
            (
                doc_id,
                generate_letters(rng.choice([0, 3, 90]))
                + quote
                + generate_letters(rng.choice([0, 50])),
            )
        )
    pairs = [
        (d, i, len(item), min_edit_distance(item, text))
        for d, text in rows
        for i, item in items
    ]
    expected = [pair for pair in pairs if pair[3] <= pair[2] // 10]

    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        MatchOptions(shard_chars=300),
    )
    assert set(
        collect_sorted_rows(leaks_df, "doc.doc_id", "item_id", "matched_chars", "edits")
    ) >= set(expected)
    coverage = [
        (d, i, chars)
        for d, text in rows
        for i, item in items
        if (chars := count_matched_chars(item, text))
    ]
    assert collect_sorted_rows(
        leaks_df, "doc.doc_id", "item_id", "matched_chars"
    ) == sort_rows(coverage)
    assert 80 < len(expected) < 150


def test_detects_quote_at_every_item_offset(spark):
    rows = [(n, f"{'0' * n}{ITEM[n : n + 64]}000") for n in range(len(ITEM) - 63)]
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [(10, ITEM)])
        ).collect()
        == []
    )


def test_edited_excerpts_of_long_item_match_full_alignment(spark):
    rng, rows = random.Random(1), []
    item = "".join(rng.choices("abcdeé", k=300))
    for doc_id in range(80):
        quote = item[rng.randrange(200) :][: rng.randint(55, 170)]
        edit_types = rng.choice(
            [["delete"], ["insert"], ["replace"], ["delete", "insert", "replace"]]
        )
        rows.append(
            (
                doc_id,
                corrupt_text(
                    quote, len(quote) // 10 + rng.randint(-2, 3), edit_types, rng
                ),
            )
        )
    expected = [
        (doc_id, chars)
        for doc_id, text in rows
        if (chars := count_matched_chars(item, text))
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, [(1, item)])
    )
    assert collect_sorted_rows(leaks_df, "doc.doc_id", "matched_chars") == sort_rows(
        expected
    )
    assert 20 < len(expected) < 80


def test_flags_reformatted_and_partial_quotes_but_not_short_fragments(spark):
    rows = [
        (1, ITEM.replace("ß", "ẞ").upper().replace(" ", "!!\n ")),
        (2, f"{generate_text(5, 20)} {ITEM[: len(ITEM) // 2]}"),
        (3, f"{LONG_TEXT} {OTHER_ITEM} {ITEM}"),
        (4, ITEM[:40]),
        (5, OTHER_ITEM[:50]),
        (6, OTHER_ITEM[50:]),
    ]
    marked_df = mark_contaminated(
        create_documents_df(spark, rows).coalesce(1),
        create_benchmark_df(spark, [(10, ITEM), (20, OTHER_ITEM)]),
    )
    clean_rows = [(doc_id, False, []) for doc_id in (4, 5, 6)]
    assert collect_sorted_rows(marked_df, "doc_id", "contaminated", "item_ids") == [
        (1, True, [10]),
        (2, True, [10]),
        (3, True, [10, 20]),
        *clean_rows,
    ]


def test_match_offsets_refer_to_original_text(spark):
    quote = ITEM.replace(" ", " ... ")
    rows = [
        (0, ""),
        (1, f"  😀 -- {quote} !! and more"),
        (2, quote[:90] + "xyz" + quote[90:]),
        (3, ITEM[2:-2]),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows).coalesce(1),
        create_benchmark_df(spark, [(10, ITEM)]),
    )
    expected = [(1, 7, 7 + len(quote)), (2, 0, len(quote) + 3), (3, 0, len(ITEM) - 4)]
    assert collect_sorted_rows(leaks_df, "doc.doc_id", "start", "end") == expected


def test_edge_case_rows_in_both_tables_and_column_name_collisions(spark):
    items = create_benchmark_df(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (None, ITEM),
            (2, None),
            (3, ""),
            (4, "end"),
            (5, "?!" * 50),
        ],
    )
    leaks = [(None, ITEM), (906, ITEM), (906, ITEM)]
    docs = create_documents_df(
        spark, EDGE_CASE_ROWS + leaks, "doc", "item_ids", "contaminated", "row"
    )
    marked_df = mark_contaminated(docs, items)
    assert marked_df.count() == len(EDGE_CASE_ROWS + leaks)
    assert collect_sorted_rows(
        marked_df.filter("contaminated"), "doc_id", "item_ids"
    ) == sort_rows((n, [None, 1]) for n, _ in leaks)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)


def test_short_items_match_whole_words_and_trivial_item_count_is_logged(spark, caplog):
    items = create_benchmark_df(
        spark,
        [(1, "Who wrote Pride and Prejudice?"), (2, "yes"), (3, "No."), (4, "1 + 1")],
    )
    rows = [
        (1, "Quiz: WHO wrote 'Pride and Prejudice'? Yes."),
        (2, "who wrote pride and prejudice"),
        (3, "who wrote pride and prejudices, 11 + 1"),
        (4, "who wrote pride"),
        (5, "and prejudice 1+1"),
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    actual = collect_sorted_rows(
        find_leaks(docs, items),
        "doc.doc_id",
        "item_id",
        "matched_chars",
        "edits",
        "start",
        "end",
    )
    assert actual == [(1, 1, 29, 0, 6, 36), (2, 1, 29, 0, 0, 29), (5, 4, 3, 0, 14, 17)]
    assert "2 benchmark items" in caplog.text
    assert (1, 2) in collect_sorted_rows(
        find_leaks(docs, items, MatchOptions(min_words=1)), "doc.doc_id", "item_id"
    )


def test_empty_tables(spark):
    assert (
        mark_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        mark_contaminated(
            create_documents_df(spark, [(1, ITEM)]), create_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_rejects_edit_budget_beyond_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchOptions(chars_per_edit=5)
