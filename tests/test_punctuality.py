"""Punctuality and topic-health reports against reference SQL and an exact computation."""

import os

import numpy as np
import pytest

from tarmac.plans import punctuality
from tarmac.sources import tables
from tests.compare import assert_same_bag, duckdb_rows, spark_rows


def _rounded(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_arrival_rate(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    got = spark_rows(punctuality.late_arrival_rate_per_airport(spark, tables_dir))
    assert_same_bag(_rounded(got), _rounded(duckdb_rows(tables_dir, punctuality.LATE_ARRIVAL_RATE_SQL)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_redelivery_rate(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    got = spark_rows(punctuality.redelivery_rate_per_minute(spark, tables_dir))
    assert_same_bag(got, duckdb_rows(tables_dir, punctuality.REDELIVERY_RATE_SQL))


def test_delivery_latency_close_to_exact_percentiles(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = {r.window_start: r for r in punctuality.delivery_latency_per_window(spark, tables_dir).collect()}
    rows = tables.flight_messages(spark, tables_dir).toPandas()
    rows = rows.sort_values(["received_time", "delivery_attempt"]).drop_duplicates("message_id")
    latency = (rows.received_time - rows.publish_time).dt.total_seconds() * 1000
    window = rows.publish_time.dt.floor("5s").dt.tz_localize(None)
    assert sum(r.messages for r in got.values()) == len(rows)
    for start, values in latency.groupby(window):
        r = got[start.to_pydatetime()]
        assert r.messages == len(values)
        assert r.max_latency_ms == pytest.approx(values.max())
        ordered = np.sort(values.to_numpy())
        rank = int(np.argmin(np.abs(ordered - r.p50_latency_ms)))
        assert abs(ordered[rank] - r.p50_latency_ms) < 1e-6
        assert abs((rank + 1) - 0.5 * len(ordered)) <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (punctuality.daily_delay_report, punctuality.DAILY_DELAYS_SQL),
        (punctuality.route_delay_report, punctuality.ROUTE_DELAYS_SQL),
    ],
)
def test_daily_and_route_reports(spark, data_root, scale, job, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))
