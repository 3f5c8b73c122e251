"""The command-line runner lists the jobs and runs one into Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "newsgauge", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_lists_jobs():
    out = run("--list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert "topic_relevance" in names and "news_run_end_to_end" in names


def test_runs_a_job_into_parquet(spark):
    tables = os.path.join(data_root(), "sf0.001")
    out_dir = os.path.join(tempfile.mkdtemp(prefix="cli-"), "relevance")
    res = run("topic_relevance", tables, out_dir, "--master", "local[2]")
    assert res.returncode == 0, res.stderr[-2000:]
    from newsgauge.plans.relevance_jobs import topic_relevance
    assert spark.read.parquet(out_dir).count() == topic_relevance(spark, tables).count()
