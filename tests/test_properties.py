"""Laws between jobs, and checks on their physical plans."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from tarmac.functions.nested import flatten_nested, nest_record, unwrap_first
from tarmac.functions.records import is_late, with_flight_fields
from tarmac.operators import core
from tarmac.plans import custom, flights, reports, text
from tarmac.sources import tables
from tarmac.streaming import jobs
from tests.compare import assert_same_bag, spark_rows


def _lines(spark, data_root, scale="sf0.001"):
    return tables.flight_file_lines(spark, os.path.join(data_root, scale))


def test_composed_pipeline_equals_fused_report(spark, data_root):
    lines = reports.skip_first_lines(_lines(spark, data_root, "odd"))
    late = with_flight_fields(lines).where(is_late("arr_delay"))
    counts = core.count_per_key(late, "dest", "value")
    sums = core.sum_per_key(late, "dest", "arr_delay", "value")
    grouped = core.cogroup_by_key({"Qtd_Atrasos": counts, "Tempo_Atrasos": sums})
    nested = nest_record(grouped, "key", "airport", "lista", ["Qtd_Atrasos", "Tempo_Atrasos"])
    table = unwrap_first(flatten_nested(nested), strict=True)
    fused = reports.delay_table_rows(reports.delay_report(with_flight_fields(lines)))
    assert_same_bag(spark_rows(table), spark_rows(fused))


def test_window_totals_sum_to_the_archive_report(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    windows = jobs.stream_tumbling_agg(spark, tables_dir)
    per_airport = windows.groupBy("airport").agg(F.sum("delay_minutes").alias("m"))
    archive = reports.report_delay_messages(spark, tables_dir).select("airport", F.col("delay_minutes").alias("m"))
    assert_same_bag(spark_rows(per_airport), spark_rows(archive))


def test_backfill_totals_are_the_sum_of_both_sources(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    both = reports.report_delay_backfill_union(spark, tables_dir)
    files = reports.report_delay_keep_first_line(spark, tables_dir)
    topic = reports.report_delay_messages(spark, tables_dir)
    summed = files.unionByName(topic).groupBy("airport").agg(F.sum("delay_count").alias("delay_count"), F.sum("delay_minutes").alias("delay_minutes"))
    assert_same_bag(spark_rows(both), spark_rows(summed))


def test_repartitioning_changes_nothing(spark, data_root):
    lines = _lines(spark, data_root)
    plain = reports.delay_report(with_flight_fields(lines))
    shuffled = reports.delay_report(with_flight_fields(lines.repartition(13, "line_no")))
    assert_same_bag(spark_rows(plain), spark_rows(shuffled))


def test_load_and_quarantine_partition_the_lines(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    loaded = flights.load_flight_records(spark, tables_dir).select("line_id")
    rejected = flights.quarantine_flight_lines(spark, tables_dir).select("line_id")
    ids = sorted(r.line_id for r in loaded.unionAll(rejected).collect())
    assert ids == sorted(r.line_id for r in _lines(spark, data_root, "odd").select("line_id").collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_plan_has_one_scan_and_one_exchange(spark, data_root):
    report = reports.delay_report(with_flight_fields(reports.skip_first_lines(_lines(spark, data_root))))
    plan = _plan(report)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2 and "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    assert "ReadSchema: struct<line_no:int,line:string>" in plan


def test_only_user_function_jobs_run_python(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    native = [
        reports.delay_report(with_flight_fields(_lines(spark, data_root))),
        flights.audit_files(_lines(spark, data_root)),
        text.token_count(spark, tables_dir),
        flights.cogroup_by_key(spark, tables_dir),
    ]
    for df in native:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "ArrowEvalPython" in _plan(custom.udf_map(spark, tables_dir))
