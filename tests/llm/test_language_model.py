"""Tests that the suffix tree model is normalised, matches a reference model, and beats unigrams on held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest

from tests.frames import configured, physical_plan, recorded_plans, get_spark_file_sizes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
    split_words,
)
from tillcast.llm import jobs, language_model
from tillcast.llm.arrays import Words
from tillcast.llm.language_model import LanguageModel, TreeOptions

END, RARE = "", " "
OPTIONS = TreeOptions()
COUNT_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens")


def generate_phrases(seed):
    """Generate text in which the word after "york" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "New York city",
        "old york minster",
        "one two three four",
        "zero two three five",
        "a",
        "b",
        "c",
    ]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(150)}"])
        for _ in range(rng.randrange(12))
    )


class ReferenceModel:
    """Pure-Python reference implementation of ``LanguageModel``, using dictionaries and recursion."""

    def __init__(self, texts):
        self.counts = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        self.alphabet = {END, RARE} | {
            word for word, count in self.counts.items() if count >= OPTIONS.min_count
        }
        self.grams = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.histories(text)
            for i in range(len(ngram))
        )
        self.distribution = cache(self.distribution)
        divergent_contexts = {
            ngram[:-1]
            for ngram in self.grams
            if len(ngram) > 1 and self.diverges(ngram[:-1])
        }
        self.states = {()} | {
            context[i:] for context in divergent_contexts for i in range(len(context))
        }

    def base(self, token):
        return (self.counts[token] + 0.5) / (
            self.counts.total() + 0.5 * (len(self.counts) + 1)
        )

    def histories(self, text):
        symbols = [
            END,
            *(word if word in self.alphabet else RARE for word in split_words(text)),
            END,
        ]
        return [
            tuple(symbols[max(0, i - OPTIONS.max_depth) : i + 1])
            for i in range(1, len(symbols))
        ]

    def listed(self, context):
        return [
            symbol
            for symbol in self.alphabet
            if self.grams[(*context, symbol)] >= OPTIONS.min_count
        ]

    def distribution(self, context):
        if not context:
            root = {symbol: self.base(symbol) for symbol in self.alphabet - {RARE}}
            return root | {RARE: 1 - sum(root.values())}
        parent = self.distribution(context[1:])
        total = self.grams[context] + OPTIONS.prior_weight
        probs = {
            s: (self.grams[(*context, s)] + OPTIONS.prior_weight * parent[s]) / total
            for s in self.listed(context)
        }
        backoff = (1 - sum(probs.values())) / (
            1 - sum(parent[symbol] for symbol in probs)
        )
        return {
            symbol: probs.get(symbol, backoff * parent[symbol]) for symbol in parent
        }

    def diverges(self, context):
        probs = self.distribution(context)
        parent = self.distribution(context[1:])
        kl_divergence = sum(
            probs[symbol] * math.log(probs[symbol] / parent[symbol]) for symbol in probs
        )
        penalty = (1 + len(self.listed(context))) * math.log(self.counts.total()) / 2
        return (
            kl_divergence >= OPTIONS.min_divergence
            and self.grams[context] * kl_divergence > penalty
        )

    def score(self, text):
        log_prob = sum(
            math.log10(self.base(token)) for token in [*split_words(text), END]
        )
        for *context, symbol in self.histories(text):
            state = next(
                tuple(context[i:])
                for i in range(len(context) + 1)
                if tuple(context[i:]) in self.states
            )
            log_prob += math.log10(
                self.distribution(state)[symbol] / self.distribution(())[symbol]
            )
        return log_prob


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_scores_match_reference_model_regardless_of_broadcast_size(
    spark, broadcast_words
):
    rows = [(n, generate_phrases(n)) for n in range(400)]
    reference = ReferenceModel([text for _, text in rows[:300]])
    with configured(spark, MANY_PARTITIONS_CONF):
        model = LanguageModel.fit(
            create_documents_df(spark, rows[:300]),
            replace(OPTIONS, broadcast_words=broadcast_words),
        )
        scores = (
            model.score(create_documents_df(spark, rows)).orderBy("doc_id").collect()
        )
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text) for _, text in rows]
    )
    assert all(
        sum(reference.distribution(state).values()) == pytest.approx(1)
        for state in reference.states
    )
    assert {("new", "york"), ("one", "two", "three")} <= reference.states and (
        "a",
        "b",
    ) not in reference.states
    assert model.tree.states == [
        sum(len(state) == depth for state in reference.states) for depth in (1, 2, 3)
    ]


@pytest.mark.parametrize("broadcast_sequences", [0, 20])
def test_states_beyond_broadcast_limit_fall_back_to_join(spark, broadcast_sequences):
    rows = [(n, generate_phrases(n).replace("minster", "m" * 100)) for n in range(400)]
    reference = ReferenceModel([text for _, text in rows[:300]])
    options = replace(
        OPTIONS, broadcast_words=8, broadcast_sequences=broadcast_sequences
    )
    model = LanguageModel.fit(create_documents_df(spark, rows[:300]), options)
    scores = model.score(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text) for _, text in rows]
    )
    assert (
        model.other_sequences.count()
        >= model.tree.weights.count() - broadcast_sequences
        > 0
    )
    assert len(model.lexicon.words) <= 8


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "quartz zebras vex jaded monks"
    filler_df = spark.range(1100).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    model = LanguageModel.fit(
        filler_df.union(create_documents_df(spark, [(-1, phrase)] * 10))
    )
    result = model.score(create_documents_df(spark, [(1, phrase)])).first()
    assert result.train_tokens > 11_000_000
    assert result.score > result.base_score + 20
    assert model.lexicon.rare_symbol == 7


def test_edge_case_rows_and_column_name_collisions(spark):
    train_rows = EDGE_CASE_ROWS[:-1]
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), END]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*split_words(text), END]]
        base_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )

    model = LanguageModel.fit(
        create_documents_df(spark, train_rows, "word", "count"),
        replace(OPTIONS, broadcast_words=100),
    )
    actual = collect_sorted_rows(
        model.score(create_documents_df(spark, EDGE_CASE_ROWS, "row", "score", "word")),
        *COUNT_COLUMNS,
        "base_score",
    )
    assert [row[:4] for row in actual] == [row[:4] for row in sort_rows(expected)]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in sort_rows(expected)]
    )


def test_oversized_word_is_in_vocabulary_but_not_broadcast(spark):
    docs = create_documents_df(spark, [(n, "short " + "x" * 5000) for n in range(5)])
    model = LanguageModel.fit(docs)
    assert model.lexicon.words.to_pylist() == [END, "short"]
    assert set(collect_sorted_rows(model.score(docs), "n_tokens", "n_known")) == {
        (3, 3)
    }


def test_empty_tables(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "a b")])), *COUNT_COLUMNS, "score"
    ) == [(1, 3, 0, 0, 0.0)]


def test_suffix_tree_beats_unigrams_on_held_out_documents(spark, medium_chain):
    held_out = (
        jobs.language_model_scores(spark, medium_chain).filter("held_out").collect()
    )
    assert 150 < len(held_out) < 250
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_only_model_and_score_tables_remain_on_disk(spark):
    docs = create_documents_df(spark, [(n, generate_phrases(n)) for n in range(100)])
    files_before = get_spark_file_sizes(spark)
    model = LanguageModel.fit(docs, replace(OPTIONS, max_depth=1, broadcast_words=0))
    assert len(model.score(docs).collect()) == 100
    tables = {
        path.split("/")[-2].rpartition("-")[0]
        for path in get_spark_file_sizes(spark)
        if path not in files_before
    }
    assert tables == {
        "vocabulary",
        "other-symbols",
        "tree-root",
        "tree-states",
        "tree-weights",
        "partial-scores",
    }


def test_weight_lookups_are_batched_instead_of_joined_per_sequence(spark):
    rows = [
        (n, " ".join(generate_phrases(n + seed) for seed in range(20)))
        for n in range(40)
    ]
    docs = create_documents_df(spark, rows)
    reference = ReferenceModel([text for _, text in rows])
    scores = (
        LanguageModel.fit(docs, replace(OPTIONS, broadcast_sequences=0))
        .score(docs)
        .orderBy("doc_id")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert [row.score for row in scores.collect()] == pytest.approx(
            [reference.score(text) for _, text in rows]
        )
    assert "Join [sequence" not in physical_plan(scores)


def test_lexicon_includes_frequent_words_within_limit_and_verifies_hash_matches(spark):
    docs = create_documents_df(spark, [(1, "a a a b b b c c d d e e")])
    lexicon = LanguageModel.fit(
        docs, replace(OPTIONS, max_depth=1, broadcast_words=4)
    ).lexicon
    assert (lexicon.words.to_pylist(), lexicon.other_symbols) == ([END, "a", "b"], 0)
    corrupted_lexicon = replace(lexicon, hashed_places=lexicon.hashed_places[::-1])
    assert corrupted_lexicon.look_up(Words.split(pa.array(["b a c"])))[0].tolist() == [
        2,
        1,
        3,
        0,
    ]


def test_symbols_outside_lexicon_are_joined_without_shuffling_texts(spark):
    docs = create_documents_df(spark, [(n, generate_phrases(n)) for n in range(100)])
    model = LanguageModel.fit(docs, replace(OPTIONS, max_depth=1, broadcast_words=0))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans(spark) as plans:
        scores = model.score(docs)
    plan_above_scan = plans[-1].partition("FileScan")[0]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
    assert len(scores.collect()) == 100
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_arrow_batch_size_is_capped_for_long_texts(spark, monkeypatch):
    count_words = language_model._count_words
    oversized_batches = spark.sparkContext.accumulator(0)

    def count_words_spy(batches):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 5 << 20))
            yield from count_words([batch])

    monkeypatch.setattr(language_model, "_count_words", count_words_spy)
    docs = spark.range(600, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(rpad('a', 50), 400) AS text"
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        LanguageModel.fit(docs, replace(OPTIONS, max_depth=1)).lexicon.train_tokens
        == 600 * 401
    )
    assert oversized_batches.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
