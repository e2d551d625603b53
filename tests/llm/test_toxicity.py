"""Tests that the toxicity classifier chain is accurate on held-out documents."""

import random

import numpy as np
import pytest

from tests.conftest import sample_data_dir
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tillcast.llm import jobs
from tillcast.llm.classifier_chain import (
    SparseFeatures,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from tillcast.llm.documents import read_corpus_table
from tillcast.llm.toxicity import ToxicityModel, TrainingConfig

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic vocabulary: "grobnik" with any suffix is an insult, and "zappling" is a threat.
    flags = [(n, int(n % 5 == 0), int(n % 7 == 0)) for n in range(600)]
    rows = [
        (
            n,
            generate_text(n, 40)
            + f" Grobnik{generate_text(-n, 1)}," * insult
            + " zappling" * threat,
        )
        for n, insult, threat in flags
    ]
    labels = [
        (n, insult, None if n % 11 == 0 else threat, insult | threat)
        for n, insult, threat in flags
    ]
    labels += [
        labels[0],
        (5, 0, 0, 0),
        (None, 1, 1, 1),
        (10**6, 1, 1, 1),
        (906, 0, 0, 0),
        (901, None, None, None),
    ]
    docs_df = create_documents_df(
        spark, rows + EDGE_CASE_ROWS, "labels", "fold", "toxic"
    )
    return ToxicityModel.fit(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CATEGORIES,
        TrainingConfig(sample_rows=500),
    )


def test_detects_each_category_from_one_word_regardless_of_text_length(spark, model):
    rows = [
        (1, generate_text(1001, 40)),
        (2, "GROBNIKKISH!"),
        (3, f"{LONG_TEXT} zappling"),
    ]
    scored_rows = (
        model.score(create_documents_df(spark, rows), ["threat"])
        .orderBy("doc_id")
        .collect()
    )
    assert [[round(value) for value in row.probabilities] for row in scored_rows] == [
        [0, 0, 0],
        [1, 0, 1],
        [0, 1, 1],
    ]
    assert [row.rejected for row in scored_rows] == [False, False, True]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (None, "zappling"), (906, "grobnik")],
        "probabilities",
        "rejected",
    )
    scored_rows = model.score(docs_df, ["toxic"]).collect()
    assert (
        sorted(row.rejected for row in scored_rows)
        == [False] * len(EDGE_CASE_ROWS) + [True] * 2
    )
    filtered_df = model.drop_rejected(docs_df, ["toxic"])
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)


def test_rejects_nothing_when_labels_or_documents_are_empty(spark, model):
    docs_df = create_documents_df(spark, [(1, "zappling")])
    model_without_labels = ToxicityModel.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert collect_sorted_rows(
        model_without_labels.score(docs_df, CATEGORIES),
        "probabilities.toxic",
        "rejected",
    ) == [(0.5, False)]
    assert model.score(create_documents_df(spark, []), CATEGORIES).collect() == []


def to_sparse_features(matrix):
    feature_indices, row_indices = np.nonzero(matrix.T)
    return SparseFeatures(row_indices, feature_indices, *matrix.shape)


def test_sparsely_labelled_category_learns_from_previous_classifier():
    # Each of the ten features predicts both categories, but the second has too few labels to learn any feature weight.
    matrix = np.arange(2000)[:, None] % 20 == np.arange(10)
    first_category_labels = matrix.any(axis=1).astype(float)
    labels = np.column_stack(
        [
            first_category_labels,
            np.where(np.arange(2000) < 40, first_category_labels, np.nan),
        ]
    )
    classifiers = fit_chain(
        to_sparse_features(matrix), labels, np.arange(2000) // 400, min_evidence=5
    )
    assert not classifiers[1].weights.any()
    assert (
        predict_chain(classifiers, to_sparse_features(matrix))[:, 1].round()
        == first_category_labels
    ).all()


def test_out_of_fold_probabilities_ignore_own_fold_labels():
    matrix = np.random.default_rng(0).random((300, 8)) < 0.2
    labels = matrix[:, 0].astype(float)
    folds = np.arange(300) % 3
    empty_chain_features = np.empty((300, 0))
    perturbed_labels = np.where(
        folds == 0, random.Random(0).choices([0.0, 1.0], k=300), labels
    )
    before, after = (
        predict_out_of_fold(
            to_sparse_features(matrix), empty_chain_features, targets, folds, 2
        )
        for targets in (labels, perturbed_labels)
    )
    assert (before == after)[folds == 0].all() and (before != after)[folds != 0].all()


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = sample_data_dir("sf0.1")
    docs_df = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    fitted_model = jobs.fit_toxicity(docs_df, labels_df.filter("doc_id % 5 > 0"))
    scored_df = fitted_model.score(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), ["toxic"]
    )
    rejection_rates = dict(
        scored_df.selectExpr("toxic", "int(rejected)")
        .groupBy("toxic")
        .avg("rejected")
        .collect()
    )
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.01
