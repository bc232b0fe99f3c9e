"""Parsing rules of flight lines, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.records import decode_utf8, split_fields, strict_date, strict_long, with_flight_fields
from tarmac.plans.custom import strict_int

INTEGER_CASES = [
    (" 12", 12),
    ("+5", 5),
    ("007", 7),
    ("-0", 0),
    ("12\r", 12),
    ("12\n", 12),
    (" -3 ", -3),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775808", None),
    ("99999999999999999999", None),
    ("", None),
    ("7.0", None),
    ("1_0", None),
    ("NA", None),
    ("null", None),
    ("١٢", None),
    ("+-5", None),
    ("1 2", None),
    ("\x0112", None),
    ("12\x00", None),
    ("\xa012", None),
    ("7.", None),
    (".5", None),
    ("+", None),
    ("-", None),
    ("\v+12\f", 12),
]


def test_strict_integers(spark):
    df = spark.createDataFrame([(s,) for s, _ in INTEGER_CASES], "s string")
    got = [r.v for r in df.select(strict_long("s").alias("v")).collect()]
    assert got == [v for _, v in INTEGER_CASES]


def test_python_twin_of_strict_integers():
    assert [strict_int(s) for s, _ in INTEGER_CASES] == [v for _, v in INTEGER_CASES]


def test_split_keeps_empty_fields_and_quotes(spark):
    rows = [("a,,b,",), ('"p,q",3',), ("",), ("x\r",)]
    df = spark.createDataFrame(rows, "line string").select(split_fields("line").alias("f"))
    assert [r.f for r in df.collect()] == [["a", "", "b", ""], ['"p', 'q"', "3"], [""], ["x\r"]]


def test_dates(spark):
    df = spark.createDataFrame([("2024-03-01",), ("2024-02-30",), ("2024-3-1",), ("x",)], "s string")
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-03-01", None, None, None]


def test_late_means_strictly_positive(spark):
    lines = [f"2024-03-01,1,1,JFK,LAX,1,1,1,{d},5,1,1" for d in (-1, 0, 1)]
    df = with_flight_fields(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.arr_delay for r in df.where(F.col("arr_delay") > 0).collect()] == [1]


def test_utf8_decoding_never_raises(spark):
    df = spark.createDataFrame([(b"ok\n",), (b"\xff\xfe",), (None,), (b"",)], "value binary")
    got = [r.t for r in df.select(decode_utf8("value").alias("t")).collect()]
    assert got == ["ok\n", None, None, ""]


@pytest.mark.parametrize("line,dest,delay", [("a,b,c,d,LAX,f,g,h,7.0", "LAX", None), ("a,b,c", None, None)])
def test_short_and_bad_lines_parse_to_null(spark, line, dest, delay):
    row = with_flight_fields(spark.createDataFrame([(line,)], "line string")).first()
    assert (row.dest, row.arr_delay) == (dest, delay)


def test_junk_in_unread_fields_does_not_matter(spark):
    from tarmac.plans.reports import delay_report

    lines = [
        ("2024-03-01,??,x,JFK,LAX,NA,?,-,5,NA,junk,z",),
        ("2024-03-01,1,1,JFK,LAX,1,1,1,7,60,100,2,extra free text, with commas",),
        ("2024-03-01,1,1,JFK,LAX,1,1,1,0,60,100,3",),
    ]
    report = delay_report(with_flight_fields(spark.createDataFrame(lines, "line string"))).collect()
    assert [tuple(r) for r in report] == [("LAX", 2, 12)]
