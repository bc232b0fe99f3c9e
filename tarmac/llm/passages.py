"""Passages that occur more than once in a corpus, found by their windows.

A window is a run of ``MIN_WORDS`` words; it is repeated if an equal one stands
somewhere else.  Comparing all windows of a corpus would move eight bytes a
word, so each is first screened by its anchor: of the runs of ``ANCHOR`` words
in it, the one with the smallest hash.  Neighbouring windows mostly have the
same anchor, and equal windows always do.  So only windows whose anchor occurs
more than once are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.ids import fill_ids, given_id
from tarmac.llm.words import hash_texts, mix, ngram_hashes
from tarmac.session import materialize

MIN_WORDS = 50
ANCHOR = 20
_REACH = MIN_WORDS - ANCHOR  # words that a window can have before its anchor, at most
_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_anchors(grams: np.ndarray) -> np.ndarray:
    """Where the anchor of each window starts, by the hashes of a text's runs of ``ANCHOR`` words."""
    if len(grams) <= _REACH:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, _REACH + 1)
    parts = np.split(windows, range(4096, len(windows), 4096))
    return np.concatenate([part.argmin(axis=1) + i * 4096 + np.arange(len(part)) for i, part in enumerate(parts)])


def _window_hashes(grams: np.ndarray) -> np.ndarray:
    """Hash of each window, by three runs of ``ANCHOR`` words that cover it."""
    n = len(grams) - _REACH
    return mix((grams[:n] * _BASE + grams[ANCHOR : ANCHOR + n]) * _BASE + grams[_REACH:])


def _anchors(documents: DataFrame) -> DataFrame:
    """(doc_id, anchor, n): each document's anchors and at how many places they stand."""

    def choose(batches):
        for batch in batches:
            ids = batch["doc_id"]
            for first, hashes, bounds in hash_texts(batch["text"].to_pylist()):
                found = []
                for i in range(len(bounds) - 1):
                    grams = ngram_hashes(hashes[bounds[i] : bounds[i + 1]], ANCHOR)
                    found.append(np.unique(grams[np.unique(window_anchors(grams))], return_counts=True))
                owners = ids.take(pa.array(np.repeat(np.arange(first, first + len(found)), [len(keys) for keys, _ in found])))
                keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([owners, pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int32))], ["doc_id", "anchor", "n"])

    texts = documents.selectExpr("doc_id", "cast(text AS binary) AS text")
    return materialize(texts.mapInArrow(choose, "doc_id long, anchor long, n int"), "anchors")


def _windows(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """(doc_id, at, window): position and hash of the windows that have one of their document's ``anchors``."""

    def cut(batches):
        for batch in batches:
            ids, wanted = batch["doc_id"], batch["anchors"]
            for first, hashes, bounds in hash_texts(batch["text"].to_pylist()):
                for i in range(len(bounds) - 1):
                    grams = ngram_hashes(hashes[bounds[i] : bounds[i + 1]], ANCHOR)
                    chosen = window_anchors(grams)
                    if not len(chosen):
                        continue
                    keys = wanted[first + i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(grams[chosen], keys))
                    owners = ids.take(pa.array(np.full(len(at), first + i)))
                    columns = [owners, pa.array(at.astype(np.int32)), pa.array(_window_hashes(grams)[at].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "window"])

    texts = documents.selectExpr("doc_id", "cast(text AS binary) AS text").join(anchors, "doc_id")
    return materialize(texts.mapInArrow(cut, "doc_id long, at int, window long"), "windows")


def _join_up(batches):
    """Disjoint spans of the windows at each document's positions, and their words."""
    for batch in batches:
        spans, totals = [], []
        for places in batch["places"]:
            at = np.unique(places.values.to_numpy())
            gaps = np.flatnonzero(np.diff(at) > MIN_WORDS)
            starts, ends = at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)] + MIN_WORDS
            spans.append(np.stack([starts, ends], axis=1).tolist())
            totals.append(int((ends - starts).sum()))
        columns = [batch["doc_id"], pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(totals, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "n_repeated"])


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, spans, n_repeated) of documents with passages that occur elsewhere.

    ``spans`` are disjoint ranges [start, end) of word positions, each covered
    by passages of at least ``MIN_WORDS`` words that also stand somewhere else,
    in this document or another; ``n_repeated`` counts their words.  Case
    doesn't matter.  Documents without such passages, null and short texts
    have no row.  Rows that repeat a doc_id share one row, with the spans of all
    their texts; so do equal texts without doc_id, whose doc_id stays null.
    """
    documents = fill_ids(documents)
    anchors = _anchors(documents)
    # What is repeated is written first, so that Spark can split the joins where one phrase is very common.
    common = materialize(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "common")
    wanted = anchors.join(common, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    windows = _windows(documents, wanted)
    repeated = materialize(windows.groupBy("window").count().where("count > 1").select("window"), "repeated")
    places = windows.join(repeated, "window", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    spans = places.mapInArrow(_join_up, "doc_id long, spans array<array<int>>, n_repeated long")
    return spans.select(given_id(), "spans", "n_repeated")
