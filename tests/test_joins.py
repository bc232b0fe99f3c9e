"""Word lists join the token stream without a forced plan: Spark broadcasts the small ones."""

import contextlib
import io

from tarmac.operators.core import filter_in_list


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_word_list_is_broadcast_and_large_one_shuffled(spark, scratch):
    tokens = spark.range(1000).selectExpr("cast(id % 50 AS string) AS token")
    spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "word string").write.parquet(f"{scratch}/words")
    words = spark.read.parquet(f"{scratch}/words")
    broadcast = filter_in_list(tokens, words)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert broadcast.count() == 40
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = filter_in_list(tokens, words)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert shuffled.count() == 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
