"""Jobs SQL cannot state, checked against a direct Python computation or a round trip."""

import os
from collections import Counter

import pytest

from tarmac.plans import custom
from tarmac.sources import tables
from tarmac.streaming import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_udf_map_matches_python(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    lines = tables.flight_file_lines(spark, tables_dir).select("line_id", "line").toPandas()
    expected = Counter((i, custom.normalise_destination(line)) for i, line in zip(lines.line_id, lines.line))
    got = Counter((r.line_id, r.dest_norm) for r in custom.udf_map(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_lines_round_trip(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    published = jobs.publish_table_to_topic(spark, tables_dir).collect()
    lines = [r.line for r in tables.flight_file_lines(spark, tables_dir).select("line").collect()]
    payloads = [bytes(r.value) for r in published]
    assert all(p.endswith(b"\n") for p in payloads)
    assert Counter(p[:-1].decode("utf-8") for p in payloads) == Counter(lines)
    assert all(r.publish_time is not None for r in published)
