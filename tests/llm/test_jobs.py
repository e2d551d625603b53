"""End-to-end tests of the corpus jobs and the pipeline, on the sample corpus and on synthetic tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tillcast import cli
from tillcast.llm import jobs, jobs_sql
from tillcast.llm.documents import SCHEMAS, read_corpus_table
from tillcast.llm.pseudonyms import depseudonymise
from tillcast.sources.workspace import materialize

pytestmark = pytest.mark.slow


def write_corpus(spark, data_dir, documents=(), benchmark=(), labels=()):
    tables = {
        "documents": [(*row, None, "src", None) for row in documents],
        "benchmark": benchmark,
        "labels": labels,
    }
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql_on_documents(sql, data_dir):
    path = Path(data_dir, "documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("documents")
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        return pa.table(conn.sql(sql))


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    # The credentials are fake test data.
    texts = [
        f"😀 API_KEY' = '{'0f' * 20} AKIA{'0' * 40} token=token: 12345678 ſecret=12345678",
        "cc cc by by CC-BY; GNU General\nPublic License, apache licenses, éMIT license, MIT_LICENSE",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("awkward"), enumerate(texts))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.repeated_lines, jobs_sql.DUPLICATE_LINES_SQL),
        (jobs.near_copies, jobs_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "lines", "near"],
)
def test_deduplication_matches_reference_sql(spark, medium_chain, job, sql):
    assert_same_table(
        job(spark, medium_chain).toArrow(), run_sql_on_documents(sql, medium_chain)
    )


@pytest.mark.parametrize("corpus", ["medium_chain", "awkward_corpus"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.language_model_scores, jobs_sql.UNIGRAM_SCORES_SQL),
        (jobs.secret_spans, jobs_sql.GENERIC_SECRETS_SQL),
        (jobs.license_labels, jobs_sql.LICENSE_NAMES_SQL),
    ],
    ids=["unigrams", "secrets", "licenses"],
)
def test_scans_and_scores_match_reference_sql_on_shared_columns(
    spark, request, corpus, job, sql
):
    data_dir = request.getfixturevalue(corpus)
    expected = run_sql_on_documents(sql, data_dir)
    assert_same_table(
        job(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_scan_reports_match_hand_computed_values(spark, tmp_path):
    # The token and IP address are fake test data.
    text = f"token={'0f' * 16} from 192.0.2.17, MIT License or CC BY-NC"
    data_dir = write_corpus(spark, tmp_path, [(1, text), (2, None)])
    spans = "assign:0:38,hex:6:38"
    assert collect_sorted_rows(jobs.secret_spans(spark, data_dir), "*") == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert collect_sorted_rows(jobs.license_labels(spark, data_dir), "*") == [
        (1, 13, 2, 7, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    counts = collect_sorted_rows(
        jobs.pseudonymised_texts(spark, data_dir), "doc_id", "n_pii", "n_ipv4", "n_card"
    )
    assert counts == [(1, 1, 1, 0), (2, 0, 0, 0)]


def test_read_corpus_table_casts_to_schema_and_validates_required_columns(
    spark, tmp_path
):
    for name in ("labels", "documents"):
        spark.sql("SELECT 7 AS doc_id, true AS toxic, 'x' AS note").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_sorted_rows(
        read_corpus_table(spark, str(tmp_path), "labels"), "*"
    ) == [(7, None, 1)]
    with pytest.raises(ValueError, match="text"):
        read_corpus_table(spark, str(tmp_path))


def test_cli_discovers_all_jobs_and_runs_selected_job(spark, tmp_path):
    # The IP address and key are fake test data.
    data_dir = write_corpus(spark, tmp_path, [(1, "192.0.2.17")])
    commands = cli.discover_jobs(jobs)
    cli.main(
        [
            "pseudonymised_texts",
            data_dir,
            "--key",
            "made up",
            "--save",
            f"{tmp_path}/result",
        ],
        commands,
    )
    assert len(commands) == 10
    assert collect_sorted_rows(
        depseudonymise(spark.read.parquet(f"{tmp_path}/result"), "made up"), "text"
    ) == [("192.0.2.17",)]


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    # Synthetic test data: "grobnik" is a placeholder for an insult.
    clean = [(n, generate_text(n, 60)) for n in range(200)]
    toxic = [(n, f"{generate_text(n, 60)} grobnik") for n in range(200, 240)]
    exact_dup = (-5, clean[0][1])
    near_dup = (300, clean[1][1] + " more")
    leak = (301, f"{generate_text(301, 30)} {generate_text(700, 25)}")
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id, _ in clean + toxic[:30]]
    rows = [*clean, *toxic, exact_dup, near_dup, leak, *EDGE_CASE_ROWS]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(0, generate_text(700, 25))], labels
    )
    removed_by_stage = {
        "toxicity": toxic,
        "exact_dedup": [
            exact_dup,
            (901, None),
            (None, None),
            (None, generate_text(904, 30)),
            (906, generate_text(906, 30)),
        ],
        "minhash_near_dedup": [near_dup, EDGE_CASE_ROWS[-1]],
        "decontamination": [leak],
    }

    docs = read_corpus_table(spark, data_dir).selectExpr(
        "*", "map(1, 2) AS doc", "1 AS row", "2 AS kept", "3 AS length"
    )
    columns, (*filter_stages, (_, pack)) = docs.columns, corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir), name)
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs.columns == columns and collect_sorted_rows(
            docs, "doc_id", "text"
        ) == sort_rows(rows), name
    assert collect_sorted_rows(
        pack(spark, docs, data_dir).filter("start = 0"), "doc_id"
    ) == sort_rows(row[:1] for row in rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
