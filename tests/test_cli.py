"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from revsense.__main__ import find_job, main
from revsense.plans import reports


def test_cli_writes_job_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    main(["sentiment_totals", sf_small, "--out", out])
    written = spark.read.parquet(out).collect()
    assert written == reports.sentiment_totals_job(spark, sf_small).collect()


def test_unknown_job_is_refused():
    assert find_job("daily_sentiment") is reports.daily_sentiment_job
    with pytest.raises(SystemExit):
        find_job("no_such_job")
