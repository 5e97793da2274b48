"""End-to-end tests for the command-line interface."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.__main__ import main
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.duckdb_sql import (
    DEFAULT_TRAINING_SYMBOLS,
    MERGED_TICK_TABLE,
    TICK_VERSIONS,
)


def test_writes_result_to_output_path(spark, data_dir, tmp_path):
    main(["tick_dedup", "--data-dir", data_dir, "--output", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), run_sql(TICK_VERSIONS, data_dir)
    )


def test_rejects_unknown_setting_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["training_set_build", "--data-dir", "nowhere", "--set", "horizon=5"])
    assert "Unknown settings: horizon" in capsys.readouterr().err


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "volatility_surface" in capsys.readouterr().out
