"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import decontamination, exact_dedup, jobs, near_dedup
from tillcast.llm.documents import read_corpus_table
from tillcast.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier chain on the labelled documents and drop every document it rejects."""
    model = jobs.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.drop_rejected(docs, jobs.REJECTED_CATEGORIES)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents a position in a 2,048-token sequence."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
