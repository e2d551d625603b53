"""Tests for the command-line interface."""

import pytest

from tests.frames import values
from tillcast.cli import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_applies_settings_file_to_saved_result(spark, small_chain, tmp_path):
    (tmp_path / "lags.yaml").write_text("features: {lags: [4]}")
    main(
        [
            "lag_features",
            small_chain,
            "--settings",
            f"{tmp_path}/lags.yaml",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").columns[-2:] == [
        "sales",
        "sales_lag_4",
    ]


def test_passes_options_to_job_and_prints_result(spark, small_chain, tmp_path, capsys):
    main(
        [
            "promotion_calendar",
            small_chain,
            "--output-dir",
            str(tmp_path),
            "--start",
            "2025-01-01",
        ]
    )
    assert {
        date.year
        for date in values(spark.read.parquet(f"{tmp_path}/promotion_calendar"), "date")
    } == {2025}
    assert "promotion_type" in capsys.readouterr().out


def test_applies_conf_options_to_spark_session(spark, small_chain):
    main(["table_shapes", small_chain, "--conf", "spark.tillcast.trial=a=b"])
    assert spark.conf.get("spark.tillcast.trial") == "a=b"


def test_rejects_unsupported_job_options(small_chain):
    with pytest.raises(SystemExit):
        main(["training_table", small_chain, "--days", "3"])


def test_reports_missing_required_options(small_chain, capsys):
    with pytest.raises(SystemExit):
        main(["forecast_with_chosen_model", small_chain])
    assert "required: --model-dir" in capsys.readouterr().err
