"""Operators on small made-up inputs, including the odd cases."""

import pytest

from tarmac.functions.nested import flatten_nested, nest_record, unwrap_first
from tarmac.operators import core, udfs
from tarmac.plans.custom import late_flight_airports, normalise_destination
from tarmac.plans.text import keyword_counts, keyword_occurrences, tokens


def test_cogroup_keeps_nulls_repeats_and_one_sided_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "key string, value bigint")
    right = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "key string, value bigint")
    rows = core.cogroup_by_key({"l": left, "r": right}).collect()
    got = {r.key: (sorted(r.l, key=str), sorted(r.r, key=str)) for r in rows}
    assert got == {"a": ([1, 1], [10]), None: ([2], [40]), "b": ([None], []), "c": ([], [30])}


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("x",), ("y",)], "v string")
    assert core.union_all(a, a, a).count() == 6


def test_filter_in_list_is_exact_and_does_not_double(spark):
    lines = spark.createDataFrame([(1, "um Um um, um"), (2, ""), (3, "a  b")], "line_id bigint, line string")
    words = spark.createDataFrame([("k", "um"), ("k", "um"), ("k", None), ("j", "Um")], "list_name string, word string")
    got = sorted((r.line_id, r.position) for r in keyword_occurrences(lines, words, "k").collect())
    assert got == [(1, 0), (1, 3)]


def test_tokens_keep_empty_ones(spark):
    lines = spark.createDataFrame([(1, "a  b"), (2, "")], "line_id bigint, line string")
    got = sorted((r.line_id, r.position, r.token) for r in tokens(lines).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")]


def test_keyword_counts_include_zero(spark):
    lines = spark.createDataFrame([(1, "um dois um")], "line_id bigint, line string")
    words = spark.createDataFrame([("n", "um"), ("n", "cinco"), ("n", "um")], "list_name string, word string")
    got = {r.word: r.occurrences for r in keyword_counts(lines, words, "n").collect()}
    assert got == {"um": 2, "cinco": 0}


def test_flatten_last_leaf_wins_and_empty_struct_vanishes(spark):
    df = spark.sql("SELECT named_struct('b', 1) AS a, 2 AS a_b, named_struct('x', named_struct('y', array(1))) AS d")
    flat = flatten_nested(df)
    assert flat.columns == ["a_b", "d_x_y"]
    assert tuple(flat.first()) == (2, [1])


def test_nest_then_flatten(spark):
    df = spark.createDataFrame([("LAX", [4], [92])], "k string, Qtd_Atrasos array<bigint>, Tempo_Atrasos array<bigint>")
    nested = nest_record(df, "k", "airport", "lista", ["Qtd_Atrasos", "Tempo_Atrasos"])
    assert flatten_nested(nested).columns == ["airport", "lista_Qtd_Atrasos", "lista_Tempo_Atrasos"]


def test_unwrap_first(spark):
    df = spark.createDataFrame([("a", [1, 2]), ("b", [])], "k string, v array<bigint>")
    assert [r.v for r in unwrap_first(df, strict=False).orderBy("k").collect()] == [1, None]
    with pytest.raises(Exception, match="empty list"):
        unwrap_first(df, strict=True).collect()


def test_udf_map_filter_and_table_function(spark):
    lines = spark.createDataFrame(
        [(1, "d,o,f,JFK, lax ,x,x,x,5"), (2, "short"), (3, "d,o,f,A,B,x,x,x,0"), (4, None)], "line_id bigint, line string"
    )
    mapped = {r.line_id: r.d for r in udfs.map_rows(lines, normalise_destination, "string", ["line"], "d", keep=["line_id"]).collect()}
    assert mapped == {1: "LAX", 2: None, 3: "B", 4: None}
    toks = spark.createDataFrame([("um",), ("Um",), (None,)], "token string")
    assert [r.token for r in udfs.filter_rows(toks, lambda token: token == "um" or None, ["token"]).collect()] == ["um"]
    out = udfs.flat_map_rows(lines, late_flight_airports, "line_id bigint, role string, airport string", ["line_id", "line"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "dest", " lax "), (1, "origin", "JFK")]
