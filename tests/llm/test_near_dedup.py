"""Tests that MinHash finds the same connected components as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.frames import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    create_documents_df,
    sort_rows,
    min_id,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from tillcast.llm import linking
from tillcast.llm.components import connected_components
from tillcast.llm.near_dedup import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_dedup(rows, shingle_size=5):
    doc_words = [split_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in doc_words
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    for row_index, members in find_components(range(len(rows)), edges).items():
        component_id = min_id(rows[member][0] for member in members)
        yield rows[row_index][0], len(shingles[row_index]), component_id, rows[
            row_index
        ][0] == component_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize("crowd_size", [1, 1000])
def test_jaccard_threshold_is_exact_and_matches_are_transitive(spark, crowd_size):
    words = generate_text(1, 200).split()
    # Nested sets of 100, 80, 64 and 51 shingles: the 100/80 and 80/64 pairs have a Jaccard similarity of exactly 80%.
    rows = [
        (doc_id, " ".join(words[: num_shingles + 4]))
        for doc_id, num_shingles in ((7, 100), (8, 80), (3, 64), (1, 51))
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(
            create_documents_df(spark, rows), MinHashOptions(crowd_size=crowd_size)
        ),
        *RESULT_COLUMNS,
    )
    assert actual == [
        (1, 51, 1, True),
        (3, 64, 3, True),
        (7, 100, 3, False),
        (8, 80, 3, False),
    ]


@pytest.mark.parametrize("crowd_size", [1, 30, 1000])
def test_matches_brute_force_when_group_spans_many_tiles(spark, crowd_size):
    original = generate_text(2, 120)
    variants = [apply_random_edits(original, 1 + n % 5, n) for n in range(90)]
    texts = (
        variants
        + [apply_random_edits(text, 1, 100 + n) for n, text in enumerate(variants[::3])]
        + [variants[4]] * 40
    )
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    options = MinHashOptions(block_weight=8, crowd_size=crowd_size)
    with configured(spark, MANY_PARTITIONS_CONF):
        actual = collect_sorted_rows(
            find_near_duplicates(create_documents_df(spark, rows), options),
            *RESULT_COLUMNS,
        )
    assert actual == sort_rows(brute_force_near_dedup(rows))
    assert 10 < sum(is_kept for *_, is_kept in actual) < 80


@pytest.mark.parametrize("own_words", [15, 60])
def test_shared_boilerplate_does_not_trigger_large_group_comparison(
    spark, monkeypatch, own_words
):
    monkeypatch.setattr(
        linking, "_outsider_tiles", lambda members: pytest.fail("a large group is left")
    )
    rows = [
        (n, f"{generate_text(-1000, 85)} {generate_text(n, own_words)}")
        for n in range(200)
    ]
    rows += [(1000 + n, f"{text} again") for n, text in rows[:10]]
    actual = collect_sorted_rows(
        find_near_duplicates(
            create_documents_df(spark, rows),
            MinHashOptions(block_weight=32, crowd_size=2),
        ),
        *RESULT_COLUMNS,
    )
    assert actual == sort_rows(brute_force_near_dedup(rows))
    assert sum(is_kept for *_, is_kept in actual) == 200


def test_handles_edge_cases_short_texts_and_column_name_collisions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two words"),
        (2, "two\twords\n"),
        (3, "words two"),
        (4, "a a a a a a a"),
        (5, "a a a a a"),
    ]
    docs_df = create_documents_df(
        spark, rows, "doc", "node", "row", "kept", "component"
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs_df), *RESULT_COLUMNS
    ) == sort_rows(brute_force_near_dedup(rows))


def test_dedup_keeps_one_row_per_component_and_all_empty_documents(spark):
    text = generate_text(3, 100)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (None, text),
        (7, ""),
        (8, None),
        (6, "another text"),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows, "kept"))
    assert deduplicated_df.columns == ["doc_id", "text", "kept"]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(5, text), (7, ""), (8, None), (6, "another text")]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(1, 50)),
        (1, 50),
        (50, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (300, 300), (None, 1)], "a long, b long")
    )
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert dict(components_df.collect()) == {
        node: min(members) for node, members in expected.items()
    }


def test_rejects_invalid_options():
    with pytest.raises(ValueError, match="min_percent"):
        MinHashOptions(min_percent=0)
