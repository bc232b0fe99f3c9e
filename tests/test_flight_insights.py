"""Connections, usual delays, late-arrival chances, file copies and distinctive words, on rows made up for the tests."""

import datetime
import math
import os
import unicodedata

import pytest

from tarmac.plans import connections, file_copies, lateness

DAY = datetime.datetime(2024, 3, 1)


def flight(number, origin, dest, left, left_late, came, came_late, day="2024-03-01", airline=1):
    return f"{day},{airline},{number},{origin},{dest},{left},{left_late},{came},{came_late},60,500,1"


def lines_of(spark, lines):
    return spark.createDataFrame([(i, "a/b/c.csv", i, line, DAY) for i, line in enumerate(lines)], "line_id bigint, file_path string, line_no int, line string, landed_at timestamp")


@pytest.mark.parametrize(
    "came, came_late, left, left_late, expected",
    [
        (1000, 0, 1030, 0, (1, 0)),  # half an hour is just enough
        (1000, 0, 1029, 0, None),
        (1000, 0, 1300, 0, (1, 0)),
        (1000, 0, 1301, 0, None),
        (1001, 1, 1030, 0, (1, 1)),  # a minute late: planned for 10:00, 29 minutes are left
        (1001, 1, 1031, 1, (1, 0)),  # the onward flight waits a minute, too
        (2350, 0, 20, 0, None),  # the onward flight leaves on the morning before
    ],
)
def test_one_connection(spark, came, came_late, left, left_late, expected):
    rows = [flight(1, "AAA", "HUB", 800, 0, came, came_late), flight(2, "HUB", "BBB", left, left_late, 2000, 0), flight(3, "HUB", "BBB", 1100, 0, 2000, 0, airline=2)]
    got = [tuple(r) for r in connections.broken_connections(lines_of(spark, rows)).collect()]
    assert got == ([("HUB", *expected)] if expected else [])


def test_connections_past_midnight_and_odd_numbers(spark):
    rows = [
        flight(1, "AAA", "HUB", 2200, 0, 2350, 0),
        flight(2, "HUB", "BBB", 20, 0, 300, 0, day="2024-03-02"),
        flight(3, "AAA", "HUB", 2200, 0, 2400, 2**63 - 1),  # a delay that fits in 64 bits, but no sum with it does
        flight(4, "HUB", "BBB", 2460, 0, 300, 0),
        flight(5, "HUB", "BBB", 1200, -(2**63), 1300, 0, airline=9),
    ]
    assert connections.broken_connections(lines_of(spark, rows)).collect()[0].connecting_arrivals >= 1


def test_usual_delay_covers_its_share(spark):
    rows = [flight(i, "AAA", "HUB", 1, 0, 1, delay) for i, delay in enumerate([*range(1, 20), 500])] + [flight(1, "AAA", "NEW", 1, 0, 1, -3), "x,y"]
    got = {r.airport: r.usual_delay for r in lateness.usual_delays(lines_of(spark, rows)).collect()}
    assert got == {"HUB": 19, "NEW": -3}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_late_arrival_chances_beat_the_base_rate(spark, data_root, scale):
    got = lateness.predict_late_arrivals(spark, os.path.join(data_root, scale)).toPandas()
    share = got.late.mean()
    assert got.late_probability.between(0, 1).all()
    assert ((got.late_probability - got.late) ** 2).mean() < 0.8 * share * (1 - share)


def test_chances_use_only_what_is_known_at_departure(spark, scratch):
    learnt = [flight(i, "AAA", "HUB", 1, i % 40, 1, i % 40 - 9) for i in range(300)]
    lateness.learn_late_arrivals(lateness.valid_flights(lines_of(spark, learnt))).write.parquet(f"{scratch}/model")
    chances = []
    for came, late in ((1, 0), (2359, 99)):
        rows = [flight(i, "AAA", dest, 1, i, came, late) for i in range(0, 40, 5) for dest in ("HUB", "NEW")]
        scored = lateness.score_late_arrivals(lateness.valid_flights(lines_of(spark, rows)), f"{scratch}/model")
        chances.append({r.line_id: r.late_probability for r in scored.collect()})
    assert chances[0] == chances[1] and chances[0][0] < 0.2 and chances[0][14] > 0.8


def test_without_history_every_chance_is_even(spark, scratch):
    lateness.learn_late_arrivals(lateness.valid_flights(lines_of(spark, ["x"]))).write.parquet(f"{scratch}/model")
    scored = lateness.score_late_arrivals(lateness.valid_flights(lines_of(spark, [flight(1, "A", "B", 1, 2, 3, 4)])), f"{scratch}/model")
    assert [r.late_probability for r in scored.collect()] == [0.5]


def test_file_copies(spark):
    files = {
        "in/east/d1/a.csv": (2, ["x", "y"]), "in/west/d1/a.csv": (1, ["x", "y"]), "in/west/d2/a.csv": (1, ["x", "y"]),
        "in/east/d1/b.csv": (1, ["x", "y"]), "in/west/d1/b.csv": (2, ["y", "x"]), "in/north/d1/b.csv": (2, ["x", "y\r"]),
        "in/east/d1/c.csv": (1, ["same feed"]), "in/east/d2/c.csv": (2, ["same feed"]),
    }
    rows = [(path, i, line, DAY + datetime.timedelta(days=day)) for path, (day, lines) in files.items() for i, line in enumerate(lines)]
    got = file_copies.copied_files(spark.createDataFrame(rows, "file_path string, line_no int, line string, landed_at timestamp"))
    assert {(r.file_path, r.original_path, r.line_count) for r in got.collect()} == {
        ("in/east/d1/a.csv", "in/west/d1/a.csv", 2),
        ("in/west/d2/a.csv", "in/west/d1/a.csv", 2),
    }
