"""Tests for the corpus jobs CLI."""

import runpy
import sys

from starmill.llm import queries


def test_lists_jobs_and_runs_job_with_parameters(
    spark, small_data, tmp_path, monkeypatch, capsys
):
    def run_cli(*args):
        monkeypatch.setattr(sys, "argv", ["starmill.llm", *args])
        runpy.run_module("starmill.llm", run_name="__main__")

    run_cli("list")
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == queries.__all__
    run_cli(
        "run",
        "shard_manifest",
        "--data",
        small_data,
        "--set",
        "shards=3",
        "--output",
        f"{tmp_path}/manifest",
    )
    assert {
        row.shard for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    } == {0, 1, 2}
