"""Deduplicate lines across documents using only built-in Spark functions.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by hash, document and position,
so a single pass sees each line's first occurrence before its duplicates. The result is a small bitmap per
document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.documents import join_decisions, document_key, text_or_empty
from tillcast.llm.expressions import ASCII_SPACE, let, lower_ascii
from tillcast.session import get_fanout_partition_count
from tillcast.sources.workspace import materialize

MIN_CHARS = 10

_HASH_COLUMNS = ["high", "low"]
_WORD_SHIFT, _WORD_BITS, _ALL_KEPT = 6, 64, -1
_BUCKETS_PER_TASK = 16


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc``, ``n_dropped`` and a sparse ``keep_bitmap`` for each document that has lines to drop.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A to Z. A normalized line of at least ``min_chars`` characters is
    kept only under the smallest document ID that contains it, including any repeats within that document. If
    several rows share that ID, they all keep the line.

    The bitmap maps a word index to a 64-bit word in which bit ``i`` is set if line ``64 * word + i`` is kept.
    Words with no dropped lines are omitted.
    """
    # Materialize the hashes because range sampling, skew detection and the sort all read them.
    line_hashes = materialize(_hash_lines(docs, min_chars), "line-hashes")
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    drop_masks = (
        _find_duplicate_lines(line_hashes)
        .groupBy("doc", F.shiftright("position", _WORD_SHIFT).alias("word"))
        .agg(F.bit_or(line_mask).alias("dropped"))
    )
    bitmap = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped"))))
    )
    return drop_masks.groupBy("doc").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"), bitmap.alias("keep_bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (the original count) and ``n_dropped`` to every row."""
    joined = join_decisions(docs, bitmaps)
    bitmap = F.col("keep_bitmap")
    deduplicated_text = let(
        _split_lines(), lambda lines: F.array_join(_filter_lines(lines, bitmap), "\n")
    )
    return joined.withColumns(
        {
            "text": F.when(bitmap.isNull(), text_or_empty()).otherwise(
                deduplicated_text
            ),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
        }
    ).drop("keep_bitmap")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _filter_lines(lines: Column, bitmap: Column) -> Column:
    word_indices = F.sequence(F.lit(0), F.shiftright(F.size(lines) - 1, _WORD_SHIFT))
    dense_bitmap = F.transform(
        word_indices,
        lambda index: F.coalesce(F.try_element_at(bitmap, index), F.lit(_ALL_KEPT)),
    )

    def is_kept(words: Column, position: Column) -> Column:
        return (
            F.getbit(words[F.shiftright(position, _WORD_SHIFT)], position % _WORD_BITS)
            == 1
        )

    return let(
        dense_bitmap,
        lambda words: F.filter(lines, lambda _, position: is_kept(words, position)),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(document_key(), _split_lines().alias("lines"))
    lines = texts.select("doc", F.posexplode_outer("lines").alias("position", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_SPACE))).filter(
        F.length("line") >= min_chars
    )
    keys = trimmed.select("doc", "position", lower_ascii(F.col("line")).alias("key"))
    return keys.select(
        "doc",
        "position",
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
    )


def _find_duplicate_lines(line_hashes: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs under a different document ID.

    All rows of a non-skewed hash land in one range partition. Skewed hashes are salted so that they can span
    partitions, and each salted row carries the precomputed smallest document ID for its hash.
    """
    doc_id = F.col("doc.doc_id")
    salt = F.when(
        F.col("occurrences").isNotNull(),
        F.xxhash64("doc", "position", F.spark_partition_id()),
    )
    partitioned = (
        line_hashes.join(
            F.broadcast(_find_skewed_hashes(line_hashes)), _HASH_COLUMNS, "left"
        )
        .withColumn("lane", salt)
        .repartitionByRange(*_HASH_COLUMNS, "lane")
    )
    window = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy(
        doc_id.asc_nulls_last(), "position"
    )
    first_id = F.first(doc_id).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_first_id = partitioned.select(
        "doc", "position", F.coalesce("first_id", first_id).alias("owner")
    )
    return with_first_id.filter(~doc_id.eqNullSafe(F.col("owner")))


def _find_skewed_hashes(line_hashes: DataFrame) -> DataFrame:
    """Return the hashes whose row count exceeds half an average partition, each with its ``first_id``.

    This threshold limits the result to fewer than twice as many hashes as partitions. A coarse histogram rules
    out nearly all hashes first, which avoids shuffling them just to count them.
    """
    num_partitions = get_fanout_partition_count(line_hashes.sparkSession)
    skew_threshold = line_hashes.count() / (2 * num_partitions)
    bucketed = line_hashes.withColumn(
        "cell", F.pmod("high", F.lit(_BUCKETS_PER_TASK * num_partitions))
    )
    skewed_buckets = (
        bucketed.groupBy("cell").count().filter(F.col("count") > skew_threshold)
    )
    return (
        bucketed.join(F.broadcast(skewed_buckets), "cell", "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("occurrences"), F.min("doc.doc_id").alias("first_id"))
        .filter(F.col("occurrences") > skew_threshold)
    )
