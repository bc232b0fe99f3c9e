"""The command-line runner lists the jobs and writes a job's result."""

import os

from tarmac.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"report_delay", "distinct_messages", "stream_report_tumbling", "route_delay_report"} <= names


def test_run_writes_the_result(spark, data_root, scratch):
    out = os.path.join(scratch, "report")
    assert main(["report_delay", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["airport", "delay_count", "delay_minutes"]
