"""Tests that excluding documents by key removes the right rows and shuffles the texts only once."""

from pyspark.sql import functions as F

from tests.frames import configured, physical_plan
from tests.llm.corpus import (
    MANY_PARTITIONS_CONF,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
)
from tillcast.llm.documents import document_key, exclude_documents
from tillcast.sources.workspace import materialize


def materialize_document_keys(spark, rows):
    return materialize(create_documents_df(spark, rows).select(document_key()), "keys")


def test_exclude_matches_on_id_and_text_and_ignores_unmatched_keys(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (3, None),
        (None, None),
    ]
    excluded_keys = materialize_document_keys(
        spark, [(1, "a"), (1, "a"), (None, "b"), (3, ""), (9, "absent")]
    )
    result_df = exclude_documents(
        create_documents_df(spark, rows, "row", "stays"), excluded_keys
    )
    assert result_df.columns == ["doc_id", "text", "row", "stays"]
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        [(1, "b"), (2, "a"), (None, "a"), (None, None)]
    )


def test_deduplication_is_independent_of_row_order(spark):
    docs = create_documents_df(spark, [(1, "a")]).withColumn(
        "source", F.explode(F.lit(["x", "z", "y"]))
    )
    for sorted_df in (docs.orderBy("source"), docs.orderBy(F.desc("source"))):
        assert collect_sorted_rows(
            exclude_documents(sorted_df, materialize_document_keys(spark, [])), "*"
        ) == [(1, "a", "z")]


def test_exclude_shuffles_once_when_broadcast_is_disabled(spark):
    docs = materialize(create_documents_df(spark, [(1, "a"), (2, "b")]), "documents")
    with configured(spark, MANY_PARTITIONS_CONF):
        assert (
            physical_plan(
                exclude_documents(docs, materialize_document_keys(spark, [(1, "a")]))
            ).count("Exchange")
            == 1
        )
