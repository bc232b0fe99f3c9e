"""Tables that jobs write on their way."""

from pathlib import Path

from tarmac.session import materialize, passing_tables


def test_passing_tables_go_and_kept_ones_stay(spark):
    def folder(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    before = materialize(spark.range(3), "before")
    with passing_tables(spark):
        outer = folder(materialize(spark.range(3), "outer"))
        with passing_tables(spark):
            first = materialize(spark.range(5), "first")
            inner = folder(first)
            kept = materialize(first.where("id > 2"), "kept", keep=True)
        assert outer.exists() and not inner.exists()
    assert not outer.exists()
    assert (before.count(), kept.count()) == (3, 2)
