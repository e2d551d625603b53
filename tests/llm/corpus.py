"""Small corpora, all made up for the tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Iterable[tuple[int | None, str | None]]

# Use many small partitions and batches so that small inputs hit the same boundaries as a large table.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share words only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(-line, 12) for line in range(1000, 9000))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, generate_text(904, 30)),
    (904, generate_text(904, 30)),
    (None, generate_text(905, 30)),
    (906, generate_text(906, 30)),
    (906, generate_text(906, 30)),
    (906, generate_text(907, 30)),
    (-(2**63), "ÉCOLE École école \x00 İ 😀 ǅ\r\n\n"),
    (2**63 - 1, "x" * 20_000),
    (908, LONG_TEXT),
    (909, LONG_TEXT + " end"),
]


def create_documents_df(
    spark: SparkSession, rows: Rows, *extra_cols: str, id_col: str = "doc_id"
) -> DataFrame:
    """Create a three-partition documents DataFrame, with a constant string column per name in ``extra_cols``."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit("theirs").alias(name) for name in extra_cols))
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted((tuple(row) for row in rows), key=repr)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples ordered by ``sort_rows``."""
    return sort_rows(df.select(*columns).collect())


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
