"""Python-literal rendering agrees with Python's own repr."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.render import python_string_literal, python_tuple_literal, report_text

SAMPLES = ["LAX", "T4\"", "it's", "both ' and \"", "back\\slash", "tab\tnew\nline\rcr", "\x00\x07\x7f", "café", " nbsp", "​zero", "emoji \U0001F600", ""]


def test_known_strings(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r.t for r in df.select(python_string_literal(F.col("s")).alias("t")).collect()]
    assert got == [repr(s) for s in SAMPLES]


# Characters already assigned in Unicode 3.2, so the JVM's and Python's
# character tables agree on whether they are printable.
ASSIGNED = st.characters(max_codepoint=0x2FFF, exclude_categories=("Cs", "Cn")).filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn"
)
TEXT = st.text(alphabet=ASSIGNED, max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_random_strings(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = [r.t for r in df.select(python_string_literal(F.col("s")).alias("t")).collect()]
    assert got == [repr(s) for s in strings]


def test_report_text(spark):
    df = spark.createDataFrame([("LAX", 4, 92)], "a string, c bigint, m bigint")
    assert df.select(report_text(F.col("a"), F.col("c"), F.col("m"))).first()[0] == "('LAX', {'Qtd_Atrasos': [4], 'Tempo_Atrasos': [92]})"


def test_tuple_of_one_and_nested_types(spark):
    df = spark.createDataFrame([("x", [1, 2], True)], "s string, a array<bigint>, b boolean")
    one = df.select(python_tuple_literal([(F.col("s"), T.StringType())])).first()[0]
    many = df.select(
        python_tuple_literal([(F.col("a"), T.ArrayType(T.LongType())), (F.col("b"), T.BooleanType())])
    ).first()[0]
    assert (one, many) == (repr(("x",)), repr(([1, 2], True)))


def test_render_records_of_any_columns(spark):
    from tarmac.functions.render import render_records

    df = spark.createDataFrame([("a'b", 3, [1, 2]), ("x", None, [])], "s string, n bigint, l array<bigint>")
    rows = render_records(df).collect()
    assert [r.text for r in rows] == [repr(("a'b", 3, [1, 2])), repr(("x", None, []))]
    assert [bytes(r.payload) for r in rows] == [r.text.encode("utf-8") for r in rows]
