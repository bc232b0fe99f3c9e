"""Merging landed lines into the current flights: order, repeats and interrupted runs."""

import datetime
import itertools

import pytest

from tarmac.plans.current_flights import current_flights, merge_landed_lines, rejected_lines
from tarmac.session import fresh_dir

# Made up for the test: corrections of one flight, one written twice, an invalid line, and flights of other days.
RECORDS = [
    ("2024-03-01,1,7,JFK,LAX,900,5,1100,12,120,900,1", 1),
    ("2024-03-01,1,07,JFK,LAX,900,5,1100,30,120,900,1", 3),
    ("2024-03-01,1,7,JFK,LAX,900,5,1100,12,120,900,1", 2),
    ("2024-03-01,1,7,JFK, LAX,900,5,1100,1,120,900,2", 1),
    ("2024-03-02,1,7,JFK,LAX,900,5,1100,2,120,900,1", 3),
    ("2024-03-02,1,7,JFK,LAX,900,5,1100,3,120,900,1", 3),
    ("2024-03-03,1,7,JFK,LAX,900,5,1100,,120,900,1", 3),
    ("2024-03-04,1,8,JFK,,900,5,1100,-4,120,900,1\r", 2),
]
LINES = [(i, "f.csv", i, line, datetime.datetime(2024, 3, day)) for i, (line, day) in enumerate(RECORDS)]
SCHEMA = "line_id bigint, file_path string, line_no int, line string, landed_at timestamp"
CURRENT = [(1, 1, " LAX"), (1, 30, "LAX"), (2, 3, "LAX"), (4, -4, "")]


def rows_of(table, spark):
    return sorted((r.flight_date.day, r.arr_delay, r.dest) for r in table.read(spark).collect())


def merge(spark, table, lines):
    folder = fresh_dir(spark, "classified")
    merge_landed_lines(spark.createDataFrame(lines, SCHEMA), table, folder)
    return folder


@pytest.mark.parametrize("runs", [[LINES], [LINES, LINES], [LINES[4:], LINES[:4]], [[line] for line in reversed(LINES)], [[], LINES[::2], LINES[1::2], LINES[:3]]])
def test_the_table_does_not_depend_on_runs(spark, scratch, runs):
    table = current_flights(f"{scratch}/flights")
    assert rows_of(table, spark) == []
    folders = [merge(spark, table, lines) for lines in runs]
    assert rows_of(table, spark) == CURRENT
    rejected = [r.line_id for folder, lines in zip(folders, runs, strict=True) if lines for r in rejected_lines(spark, folder).collect()]
    assert set(rejected) == {6}


def test_an_interrupted_merge_is_finished_by_the_next(spark, scratch, monkeypatch):
    table = current_flights(f"{scratch}/flights")
    merge(spark, table, LINES[:1])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(type(table), "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(spark, table, LINES[1:])
    assert rows_of(table, spark) == [(1, 12, "LAX")]
    merge(spark, table, LINES[:1])
    assert rows_of(table, spark) == CURRENT


def test_only_touched_days_are_written_again(spark, scratch):
    table = current_flights(f"{scratch}/flights")
    merge(spark, table, LINES)
    files = lambda: {f for f in table.read(spark).inputFiles()}
    before = files()
    merge(spark, table, LINES[4:5])
    kept = before & files()
    assert kept and all("flight_date=2024-03-02" in f for f in before - kept)
