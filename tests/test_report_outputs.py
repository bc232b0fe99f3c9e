"""The batch report job's side outputs: quarantine with reasons, and tuple text."""

import os

from tarmac.plans.reports import run_delay_report_job
from tarmac.sources.text import read_text_lines


def test_report_job_writes_quarantine_and_text(spark, scratch):
    lines = spark.createDataFrame(
        [
            (1, "f/a.csv", 1, "header,that,is,skipped,XXX,a,b,c,5"),
            (2, "f/a.csv", 2, "2024-03-01,1,1,JFK,LAX,1,1,1,4,60,100,2"),
            (3, "f/a.csv", 3, "2024-03-01,1,1,JFK,LAX,1,1,1,7.0,60,100,3"),
            (4, "f/a.csv", 4, "2024-03-01,1,1,JFK"),
            (5, "f/a.csv", 5, "2024-03-01,1,1,JFK,it's,1,1,1,2,60,100,5"),
            (6, "f/a.csv", 6, "2024-03-01,1,1,JFK,LAX,1,1,1,0,60,100,6"),
        ],
        "line_id bigint, file_path string, line_no int, line string",
    )
    out, quarantine = os.path.join(scratch, "text"), os.path.join(scratch, "quarantine")
    report = run_delay_report_job(lines, out, quarantine)
    assert sorted(tuple(r) for r in report.collect()) == [("LAX", 1, 4), ("it's", 1, 2)]
    rejected = sorted((r.line_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert rejected == [(3, "bad_value"), (4, "too_few_fields")]
    texts = sorted(r.value for r in read_text_lines(spark, out).collect())
    assert texts == sorted(
        [repr(("LAX", {"Qtd_Atrasos": [1], "Tempo_Atrasos": [4]})), repr(("it's", {"Qtd_Atrasos": [1], "Tempo_Atrasos": [2]}))]
    )
