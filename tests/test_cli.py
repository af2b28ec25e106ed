"""The command line runs a job and writes or shows its result."""

import os

from tests.conftest import data_root
from tiermart.__main__ import _jobs, main


def test_every_command_is_offered():
    jobs = _jobs()
    assert {"revenue_by_category", "customer_report", "silver_gate", "load_gold", "stream_clean_sales"} <= set(jobs)
    assert "build_star" not in jobs and "star" not in jobs


def test_job_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "result")
    main(["revenue_by_category", os.path.join(data_root(), "sf0.001"), "--as-of", "2026-01-01", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"category", "total_revenue"}


def test_job_shows_rows(spark, capsys):
    main(["key_metrics", os.path.join(data_root(), "sf0.001"), "--show", "6"])
    assert "Total Sales" in capsys.readouterr().out
