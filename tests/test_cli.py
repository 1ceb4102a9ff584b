"""The command line finds every job and runs one by name."""

from __future__ import annotations

import os
import tempfile

from counterline.__main__ import jobs, main
from conftest import sf_dir


def test_every_job_is_listed(capsys):
    names = set(jobs())
    assert {"best_sellers_report", "post_sale_requests", "stream_daily_totals"} <= names
    main(["--list"])
    assert "period_sales_report" in capsys.readouterr().out.split()


def test_runs_a_job_with_parameters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top3")
    main(["best_sellers_report", sf_dir("sf0.001"), "n=3", "write_file=false", "--out", out])
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3]
