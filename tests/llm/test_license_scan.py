"""Tests that the license scan's filtered join matches a brute-force comparison of all windows and templates."""

import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    lower_ascii,
    generate_text,
)
from tillcast.llm.license_scan import find_licenses
from tillcast.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, Template


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_license_scan(text):
    words, matches = split_words(text), []
    for template in TEMPLATES:
        template_words = split_words(template.text)
        if template.verbatim:
            matches += [
                (template.label, i, 1.0, True)
                for i in range(len(words))
                if words[i : i + len(template_words)] == template_words
            ]
            continue
        window_size = 2 << (len(template_words) - 1).bit_length()
        for start in (i for i, word in enumerate(words) if word in template_words):
            overlap = len(set(template_words) & set(words[start : start + window_size]))
            if 100 * overlap >= template.min_percent * len(set(template_words)):
                matches.append(
                    (template.label, start, overlap / len(set(template_words)), False)
                )
    return len(words), sorted(matches)


def run_license_scan(spark, rows, *extra_cols):
    results = find_licenses(create_documents_df(spark, rows, *extra_cols)).collect()
    return sort_rows(
        (row.doc_id, row.n_words, [tuple(match) for match in row.licenses])
        for row in results
    )


def generate_noisy_text(seed):
    # Synthetic test data: license notices with words deliberately dropped, separated by random filler.
    rng = random.Random(seed)
    parts = []
    for template in rng.choices(TEMPLATES, k=3):
        drop_rate = rng.choice([0, 0.1, 0.25])
        parts += [
            generate_text(rng.random(), rng.randrange(9)),
            *(word for word in template.text.split() if rng.random() >= drop_rate),
        ]
    return rng.choice([" ", "\n", " * "]).join(parts)


def test_scan_matches_brute_force(spark):
    rows = [(n, generate_noisy_text(n)) for n in range(300)]
    expected = sort_rows(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )
    assert run_license_scan(spark, rows) == expected
    assert any(match[2] < 1 for _, _, matches in expected for match in matches)


def test_detects_notice_at_every_offset(spark):
    notice = next(
        template for template in NOTICE_TEMPLATES if template.label == "bsd"
    ).text
    results = run_license_scan(
        spark,
        [
            (n, f"{generate_text(n, n)} {notice} {generate_text(-n, 70)}")
            for n in range(70)
        ],
    )
    assert all(
        max((match[2], match[0]) for match in matches) == (1.0, "bsd")
        for _, _, matches in results
    )


@pytest.mark.parametrize(("inserted", "is_found"), [(0, True), (2, True), (3, False)])
def test_notice_with_inserted_words_gets_same_label_at_every_offset(
    spark, inserted, is_found
):
    filler = "x " * inserted
    notice = f"GNU General Public License as published by the Free Software Foundation, {filler}either version 3"
    results = run_license_scan(
        spark, [(n, f"{'x ' * n}{notice}{' x' * 40}") for n in range(33)]
    )
    assert {
        any(match[0] == "gpl-3.0" for match in matches) for _, _, matches in results
    } == {is_found}


def test_license_names_match_only_consecutive_words_within_one_document(spark):
    rows = [
        (1, "by CC_BY cc-by"),
        (2, "license mit"),
        (3, "apache"),
        (4, "license"),
        (5, "émit license"),
    ]
    matches = [("cc-by", 1, 1.0, True), ("cc-by", 3, 1.0, True)]
    assert run_license_scan(spark, rows) == [
        (1, 5, matches),
        (2, 2, []),
        (3, 1, []),
        (4, 1, []),
        (5, 2, []),
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (None, f"{LONG_TEXT} MIT License")]
    assert run_license_scan(spark, rows, "licenses", "n_words") == sort_rows(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )
    assert run_license_scan(spark, []) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="need words"):
        find_licenses(create_documents_df(spark, []), [Template("none", "...")])
