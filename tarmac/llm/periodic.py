"""Periodic runs inside single texts: the same words repeated over and over.

A run is a longest stretch of words in which words one period apart are equal,
for example a prompt that a model went on repeating.  Its first and second
period start two suffixes of the text that share all of the run but one period.

So the suffixes of a text are sorted, and neighbours in that order are united
by descending length of what they share, as Kruskal's algorithm joins edges.
Each class keeps its positions in order.  When two positions become neighbours
in a class and lie closer together than the length that they share, they start
a run.  Texts without any repeated stretch of ``_SHARED`` words are recognised
by hashes first and never sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.words import hash_texts, mix

MIN_LENGTH = 24  # words of a run
MIN_PERIODS = 3
_LEVEL = 4
_SHARED = 1 << _LEVEL  # a run's first two periods share two thirds of MIN_LENGTH words or more
_BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"


def repeating_texts(texts: list[bytes | None]) -> list[int]:
    """Indices of the texts in which some ``_SHARED`` words in a row occur twice."""
    found = []
    for first, hashes, bounds in hash_texts(texts, lower=False):
        if len(hashes) <= _SHARED:
            continue
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        windows = hashes
        for level in range(_LEVEL):
            step = 1 << level
            windows = mix(windows[:-step] * _BASE + windows[step:])
        inside = text_of[: len(windows)] == text_of[_SHARED - 1 :]
        owner = text_of[: len(windows)][inside]
        keys = windows[inside] ^ mix(owner.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        found += (first + np.unique(owner[order[twice]])).tolist()
    return found


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(order, close, ranks) of the suffixes of an array of word numbers.

    ``ranks[k]`` numbers the stretches of 2**k words from each position, with
    -1 behind the end.  ``close`` marks positions whose stretch of 2**k words,
    for some k, starts again less than 2**k words away: all others are in no run.
    """
    n = len(words)
    close = np.zeros(n, bool)
    order = np.argsort(words, kind="stable")
    keys, ranks = words, []
    while True:
        same = keys[order[1:]] == keys[order[:-1]]
        rank = np.full(n + 1, -1)
        rank[order] = np.concatenate([[0], np.cumsum(~same)])
        ranks.append(rank)
        if not same.any():
            return order, close, ranks
        step = 1 << (len(ranks) - 1)
        if step >= _SHARED:
            near = np.flatnonzero(same & (order[1:] - order[:-1] < step))
            close[order[near]] = close[order[near + 1]] = True
        keys = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + step, n)] + 1
        order = np.argsort(keys, kind="stable")


def shared_lengths(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the next one."""
    a, b = order[:-1].copy(), order[1:].copy()
    end = len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a, end)] == ranks[level][np.minimum(b, end)]
        a += same << level
        b += same << level
    return a - order[:-1]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    order, close, ranks = sort_suffixes(words)
    order = order[close[order]]
    if len(order) < 2:
        return []
    shared = shared_lengths(order, ranks)
    edges = np.argsort(-shared, kind="stable")
    edges = edges[shared[edges] >= _SHARED]
    classes = [[at] for at in order.tolist()]  # each root's positions in ascending order
    above = list(range(len(order)))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    runs = []
    for edge, length in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        large, small = root(edge), root(edge + 1)
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        above[small] = large
        merged, added = classes[large], classes[small]
        classes[small] = []
        for at in added:
            insort(merged, at)
        for i, at in enumerate(added):
            place = bisect_left(merged, at)
            pairs = []
            if place and not (i and merged[place - 1] == added[i - 1]):
                pairs.append((merged[place - 1], at))
            if place + 1 < len(merged) and not (i + 1 < len(added) and merged[place + 1] == added[i + 1]):
                pairs.append((at, merged[place + 1]))
            for start, again in pairs:
                period = again - start
                long_enough = length + period >= MIN_LENGTH and length >= (MIN_PERIODS - 1) * period
                if long_enough and (start == 0 or words[start - 1] != words[again - 1]):
                    runs.append((start, length + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _examine(text: bytes | None, repeats: bool) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """(words, runs, text with only the first period of each run)"""
    words = (text or b"").split()
    runs = []
    if repeats:
        numbers: dict[bytes, int] = {}
        runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words]))
    if not runs:
        return len(words), runs, b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return len(words), runs, b" ".join([words[i] for i in np.flatnonzero(kept)])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``documents``.

    ``runs`` lists start (number of its first word), length and period, in
    words, of every run of ``MIN_LENGTH`` words and ``MIN_PERIODS`` periods or
    more.  ``collapsed`` has the words outside runs and the first period of each
    run, one space between them.  Words are separated by ASCII white space and
    compared byte for byte.  Null and empty texts have no words.  Only doc_id
    and text are read; repeated and null ids give rows of their own.
    """

    def examine(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            repeating = set(repeating_texts(texts))
            rows = [_examine(text, i in repeating) for i, text in enumerate(texts)]
            sizes, runs, collapsed = zip(*rows, strict=True) if rows else ((), (), ())
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            entries = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)])
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(collapsed, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    found = documents.selectExpr("doc_id", "cast(text AS binary) AS text").mapInArrow(
        examine, f"doc_id long, n_words long, runs {RUNS}, collapsed binary"
    )
    return found.selectExpr("doc_id", "n_words", "runs", "cast(collapsed AS string) AS collapsed")
