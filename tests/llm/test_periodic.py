"""Periodic runs against a search of every period, on invented words."""

import random

import numpy as np

from tarmac.llm.periodic import find_periodic_runs, find_runs

SCHEMA = "doc_id long, text string, runs long, n_words string"  # the last two only clash with names of the result


def every_run(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start : start + length]
            smaller = any(part[:-p] == part[p:] for p in range(1, period))
            if end > start and length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def cyclic_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randint(1, 120))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(len(words)), rng.randint(1, 40)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_of_word_numbers():
    rng = random.Random(3)
    for _ in range(1500):
        words = cyclic_words(rng)
        assert find_runs(np.array([int(w) for w in words])) == every_run(words)


def test_runs_of_documents(spark):
    rng = random.Random(5)
    texts = [" ".join(cyclic_words(rng)) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "a\vb c " * 30, "A a " * 12, "x y " * 12, "spam " * 50_000]
    ids = [*range(len(texts) - 2), None, 0]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA).repartition(3)
    expected = []
    for i, text in zip(ids, texts, strict=True):
        words = (text or "").replace("\v", " ").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else every_run(words)
        cut = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i, len(words), runs, " ".join(w for at, w in enumerate(words) if at not in cut)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(rows).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
