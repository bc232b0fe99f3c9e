"""Text files, table appends and topics, on files made up for the tests."""

import os

import pytest

from tarmac.sources import topic
from tarmac.sources.text import copy_text_lines, read_text_lines, read_text_lines_skip_first, write_text_lines
from tarmac.sources.warehouse import SchemaMismatch, append_to_table


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def landed(scratch):
    root = os.path.join(scratch, "landed")
    _write(root, "feed/dt=2024-03-01/a.csv", "h1,h2\nx,1\nh1,h2\n\ny\n")
    _write(root, "feed/dt=2024-03-02/b c.csv", "first\r\nsecond\r\n")
    _write(root, "feed/dt=2024-03-02/c+d.csv", "\nonly blank first\n")
    return root


def test_read_lines_strips_terminators_only(spark, landed):
    got = sorted((r.file_path, r.value) for r in read_text_lines(spark, landed).collect())
    assert got == sorted(
        [
            ("feed/dt=2024-03-01/a.csv", v) for v in ["h1,h2", "x,1", "h1,h2", "", "y"]
        ]
        + [("feed/dt=2024-03-02/b c.csv", "first"), ("feed/dt=2024-03-02/b c.csv", "second")]
        + [("feed/dt=2024-03-02/c+d.csv", ""), ("feed/dt=2024-03-02/c+d.csv", "only blank first")]
    )


def test_skip_first_drops_exactly_one_line_per_file(spark, landed):
    got = sorted((r.file_path, r.value) for r in read_text_lines_skip_first(spark, landed).collect())
    assert got == sorted(
        [("feed/dt=2024-03-01/a.csv", v) for v in ["x,1", "h1,h2", "", "y"]]
        + [("feed/dt=2024-03-02/b c.csv", "second"), ("feed/dt=2024-03-02/c+d.csv", "only blank first")]
    )


def test_skip_first_with_files_split_across_tasks(spark, scratch):
    root = os.path.join(scratch, "big")
    _write(root, "one.txt", "".join(f"line {i}\n" for i in range(200_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_text_lines_skip_first(spark, root)
        assert lines.rdd.getNumPartitions() > 1
        values = [r.value for r in lines.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(values) == 199_999 and "line 0" not in values and "line 1" in values


def test_copy_round_trip(spark, landed, scratch):
    out = "file://" + os.path.join(scratch, "copy")
    got = sorted(r.value for r in copy_text_lines(spark, "file://" + landed, out).collect())
    assert got == sorted(r.value for r in read_text_lines(spark, landed).collect())


def test_write_text_is_unquoted(spark, scratch):
    df = spark.createDataFrame([('a,"b"',), ("",), ("x\r",)], "value string")
    out = write_text_lines(df, os.path.join(scratch, "out"))
    assert sorted(r.value for r in read_text_lines(spark, out).collect()) == sorted(['a,"b"', "", "x"])


def test_append_twice_and_reject_mismatch(spark, scratch):
    table = "t_append_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows = spark.createDataFrame([("LAX", 1, 2)], "airport string, n bigint, m bigint")
    declared = "airport:STRING, n:INTEGER, m:INTEGER"
    location = os.path.join(scratch, "table")
    append_to_table(spark, rows, table, declared, location)
    append_to_table(spark, rows, table, declared, location)
    assert spark.table(table).count() == 2
    doubles = spark.createDataFrame([("LAX", 1, 2.5)], "airport string, n bigint, m double")
    extra = spark.createDataFrame([("LAX", 1, 2, 3)], "airport string, n bigint, m bigint, z bigint")
    renamed = spark.createDataFrame([("LAX", 1, 2)], "airport string, n bigint, minutes bigint")
    for bad in (doubles, extra, renamed):
        with pytest.raises(SchemaMismatch):
            append_to_table(spark, bad, table, declared, location)
    assert spark.table(table).count() == 2
    spark.sql(f"DROP TABLE {table}")


def test_publish_and_read_topic(spark, scratch):
    path = os.path.join(scratch, "topic")
    df = spark.createDataFrame([(bytearray(b"a\n"),), (bytearray(b""),)], "value binary")
    topic.publish(df, path)
    got = topic.read_topic(spark, path)
    assert sorted(bytes(r.value) for r in got.collect()) == [b"", b"a\n"]
    assert got.where("publish_time IS NULL").count() == 0


def test_literal_rows(spark):
    from tarmac.sources.literal import literal_rows

    pairs = literal_rows(spark, [("a", 1), ("b", 2), ("a", 3)], "name string, value bigint")
    scalars = literal_rows(spark, [1, 2, 3], "value bigint")
    assert sorted(tuple(r) for r in pairs.collect()) == [("a", 1), ("a", 3), ("b", 2)]
    assert sorted(r.value for r in scalars.collect()) == [1, 2, 3]
