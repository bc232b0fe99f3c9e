"""Each stage of the corpus pipeline on invented documents, odd ones among them."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import invent

SCHEMA = "doc_id long, text string, source string, size string"  # size clashes with a column of the result


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(1)
    item = invent(rng, 40)
    good, near = [invent(rng, 200) for _ in range(60)], invent(rng, 300)
    junk = [" ".join(["BUY", "NOW", "$$$"] * rng.randint(20, 60)) for _ in range(60)]
    rows = [(i, text, "ab"[i % 2], "x") for i, text in enumerate(good + junk)]
    rows += [(200, near, "a", "x"), (201, near + " end", "a", "x"), (202, good[0], "b", None), (203, f"{good[1][:300]} {item}", None, "x")]
    rows += [(None, invent(rng, 150), "a", "x"), (None, invent(rng, 150), "b", "x"), (300, invent(rng, 220), "a", "x")]
    rows += [rows[-1]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everything = set(ids(docs))
    gone = {name: everything - set(ids(stage(spark, docs, tables))) for name, stage in corpus_pipeline.STAGES[:4]}
    assert gone["quality classifier"] == set(range(60, 120))
    assert 202 in gone["exact dedup"] and not gone["exact dedup"] & {None, 300, 203}
    assert {201, 202} <= gone["n-gram Jaccard join"]
    assert gone["n-gram Jaccard join"] & {None, 0, 200, 203, 300} == set()
    assert gone["benchmark decontamination"] == {203}
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, tables).where("doc_id IS NULL").count() == 2
    mixed = corpus_pipeline.mix_to_targets(spark, docs, tables)
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    assert mixed.where("doc_id = 300").count() == 2 and mixed.where("doc_id < 0").count() <= 2


def test_stages_on_no_documents(spark, tables):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, nothing, tables).count() == 0
