"""Corpus-level reporting jobs. Each job applies one operator to the tables in ``data_dir``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    pseudonyms,
    secret_scan,
)
from tillcast.llm.documents import read_corpus_table, text_or_empty
from tillcast.llm.language_model import LanguageModel
from tillcast.llm.license_scan import find_licenses
from tillcast.llm.tokenizing import default_encoder
from tillcast.llm.toxicity import ToxicityModel

REJECTED_CATEGORIES = ("toxic",)
PSEUDONYM_KEY_OPTION = "spark.tillcast.pseudonyms.secret"

_DEMO_KEY = "public key for trial runs"
_FOLDS, _HELD_OUT_FOLD = 5, 1

_log = logging.getLogger(__name__)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates: for each document, the id to keep, the duplicate group size and the text's SHA-256."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return exact_dedup.mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of lines duplicated from earlier documents, and the remaining text's SHA-256."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest id in each document's connected component, at 80% Jaccard similarity of 4-word shingles."""
    components = near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir), near_dedup.MinHashOptions(shingle_words=4)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece's placement, with a CRC-32 instead of its token ids."""
    pieces = packing.split_into_pieces(docs, default_encoder(tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document matches, exactly or approximately."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    marked = decontamination.mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "item_ids", "matched_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a suffix tree model trained on an 80% split by id."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(
        _HELD_OUT_FOLD
    )
    scores = LanguageModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's low-quality and toxicity probabilities, and whether it is classified as toxic."""
    docs = read_corpus_table(spark, data_dir)
    scored = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs, REJECTED_CATEGORIES
    )
    return scored.select(
        "doc_id",
        F.col("rejected").alias("toxic"),
        F.col("probabilities.toxic").alias("p_toxic"),
        F.col("probabilities.low_quality").alias("p_low_quality"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a classifier chain on the two categories in ``labels``: low quality first, then toxic."""
    categories = labels.select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    return ToxicityModel.fit(docs, categories, ("low_quality", "toxic"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a SHA-256 of the spans matched by the generic rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Return each document's text with PII pseudonymised, and the number of PII values of each kind.

    ``key`` defaults to the Spark option ``spark.tillcast.pseudonyms.secret``.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_OPTION, None)
    if not key:
        _log.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_OPTION
        )
    counts = {
        kind: F.size("pii_kinds") - F.size(F.array_remove("pii_kinds", kind))
        for kind in pseudonyms.PII_KINDS
    }
    return pseudonyms.pseudonymise(
        read_corpus_table(spark, data_dir), key or _DEMO_KEY
    ).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_pii"),
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, and its highest template containment score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only verbatim license name matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("licenses")
    verbatim_matches = F.filter(matches, lambda match: match["verbatim"])
    return find_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(verbatim_matches).cast("long").alias("n_base"),
        F.array_min(verbatim_matches["word"]).alias("first_word"),
        F.array_max(verbatim_matches["word"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["containment"])).alias("score"),
    )
