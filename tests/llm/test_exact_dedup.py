"""Tests that block-based deduplication assigns two texts the same id if and only if they are equal."""

import pytest
from pyspark.sql import functions as F

from tests.frames import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
)
from tillcast.llm import exact_dedup
from tillcast.llm.exact_dedup import drop_duplicate_texts, mark_duplicates

# With four-byte blocks, these cover reordered blocks, repeated blocks and differences in the last byte.
EDGE_CASE_TEXTS = ["abcd", "abcdabcd", "abcd" * 3, "abcd" * 4, "abcdefgh", "efghabcd"]
EDGE_CASE_TEXTS += ["abcde", "abcdf", "abcd\x00", "abcé", "ABCD"]
RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def brute_force_exact_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, text, keep_id, len(group_ids), doc_id == keep_id


def test_skewed_text_gets_same_id_across_range_partitions(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 3 + ["hot text, hot text"] * 40))
    with configured(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted_rows(
            mark_duplicates(create_documents_df(spark, rows), block_bytes=4),
            *RESULT_COLUMNS
        ) == sort_rows(brute_force_exact_dedup(rows))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_sort_prefix", lambda value: F.xxhash64(value) % 2
    )
    rows = list(enumerate(EDGE_CASE_TEXTS * 3))
    with configured(spark, MANY_PARTITIONS_CONF):
        assert collect_sorted_rows(
            mark_duplicates(create_documents_df(spark, rows), block_bytes=4),
            *RESULT_COLUMNS
        ) == sort_rows(brute_force_exact_dedup(rows))


def test_edge_case_rows_and_column_name_collisions(spark):
    marked_df = mark_duplicates(
        create_documents_df(
            spark, EDGE_CASE_ROWS, "Kept", "keep_id", "doc", "row", "name", "a.b"
        )
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_exact_dedup(EDGE_CASE_ROWS)
    )
    assert set(collect_sorted_rows(marked_df, "doc", "row", "name", "`a.b`")) == {
        ("theirs",) * 4
    }


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (3, ""),
        (4, None),
    ]
    deduped_df = drop_duplicate_texts(create_documents_df(spark, rows, "doc", "kept"))
    assert deduped_df.columns == ["doc_id", "text", "doc", "kept"]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [(2, "a"), (2, "b"), (None, "c"), (4, None)]
    )


def test_empty_input(spark):
    assert (
        mark_duplicates(create_documents_df(spark, [])).collect()
        == drop_duplicate_texts(create_documents_df(spark, [])).collect()
        == []
    )


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        mark_duplicates(create_documents_df(spark, []), block_bytes=0)
