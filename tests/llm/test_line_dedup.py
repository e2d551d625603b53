"""Tests that lines repeated across documents are kept only in the document with the smallest ID."""

from collections import defaultdict

from tests.frames import configured, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    create_documents_df,
    sort_rows,
    min_id,
    lower_ascii,
    generate_text,
    collect_sorted_rows,
)
from tillcast.llm.expressions import ASCII_SPACE
from tillcast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps


def brute_force_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(ASCII_SPACE))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or min_id(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def run_line_dedup(docs_df):
    return collect_sorted_rows(
        apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_removes_lines_duplicated_across_documents(spark):
    rows = [
        (
            2,
            "\tTEN CHARS! \r\nnine char\nÉCOLE NORMALE\nown line twice\nown line twice\nten chars!",
        ),
        (1, "ten chars!\nnine char\nécole normale\nten chars!"),
    ]
    assert run_line_dedup(create_documents_df(spark, rows)) == [
        (1, rows[1][1], 4, 0),
        (2, "nine char\nÉCOLE NORMALE\nown line twice\nown line twice", 6, 2),
    ]


def test_deduplicates_skewed_line_across_range_partitions(spark):
    rows = [
        (n, f"the usual footer\n{generate_text(n % 70, 4)}\nThe usual footer")
        for n in range(5, 105)
    ]
    rows += [(None, "the usual footer")]
    with configured(spark, MANY_PARTITIONS_CONF):
        assert run_line_dedup(create_documents_df(spark, rows)) == sort_rows(
            brute_force_line_dedup(rows)
        )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [generate_text(n, 5) for n in range(200)]
    (bitmap,) = build_keep_bitmaps(
        create_documents_df(
            spark, [(1, f"{lines[63]}\n{lines[129]}"), (2, "\n".join(lines))]
        )
    ).collect()
    assert (bitmap.doc.doc_id, bitmap.n_dropped, bitmap.keep_bitmap) == (
        2,
        2,
        {0: 2**63 - 1, 2: ~0b10},
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = create_documents_df(
        spark,
        EDGE_CASE_ROWS,
        "n_lines",
        "n_dropped",
        "doc",
        "position",
        "line",
        "lines",
    )
    assert run_line_dedup(docs_df) == sort_rows(brute_force_line_dedup(EDGE_CASE_ROWS))


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert run_line_dedup(create_documents_df(spark, [])) == []
    plan = physical_plan(
        build_keep_bitmaps(create_documents_df(spark, [(1, "a line of some length")]))
    )
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
