"""Corpus table schemas, and helpers for joining decisions computed on narrow rows back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.schema import missing_columns, require_columns
from tillcast.sources.tables import read_with_inferred_schema
from tillcast.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
_OPTIONAL_COLUMNS = ("lang", "source", "n_chars", "quality")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table and cast it to its declared schema. Missing optional columns are filled with nulls."""
    raw_df = read_with_inferred_schema(spark, data_dir, table_name)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    require_columns(
        raw_df, [column for column in schema.names if column not in _OPTIONAL_COLUMNS]
    )
    filled_df = raw_df.withColumns(
        {column: F.lit(None) for column in missing_columns(raw_df, schema.names)}
    )
    return filled_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions in operators."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build the ``doc`` join key: the id plus a text checksum that distinguishes rows with duplicate or null ids.

    The key depends only on the row, so it is deterministic across scans and task retries.
    """
    key_fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("checksum")
    return F.struct(*key_fields).alias("doc")


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join ``decisions``, which must have at most one row per ``doc``, to ``docs``. Unmatched rows get nulls.

    The decisions are materialized first, so Spark knows whether they are small enough to broadcast and can
    otherwise split a skewed join key.
    """
    decisions = materialize(decisions, "decisions")
    decision_columns = [name for name in decisions.columns if name != "doc"]
    keyed_docs = docs.drop(*decision_columns).select(
        document_key(), F.struct("*").alias("row")
    )
    return keyed_docs.join(decisions, "doc", "left").select("row.*", *decision_columns)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``doc`` key is in ``excluded_keys`` and deduplicate the rest by that key.

    If duplicates differ in their other columns, the row whose JSON sorts last is kept. The excluded keys go
    through the same aggregation as the rows, so texts are shuffled once, and duplicates only once per task.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    grouped = keyed_docs.unionByName(
        excluded_keys.select("doc"), allowMissingColumns=True
    ).groupBy("doc")
    last_row = F.max_by("row", F.to_json(F.col("row").dropFields("text")))
    deduplicated = grouped.agg(
        last_row.alias("row"), F.bool_and(F.col("row").isNotNull()).alias("stays")
    )
    return deduplicated.filter("stays").select("row.*")
