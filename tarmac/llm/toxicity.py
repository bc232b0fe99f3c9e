"""Toxicity by weak supervision.

Many weak voters vote on documents: a lexicon of words that toxic texts
overuse, and patterns of one, two or three different words with the same
beginning, which catch inflected and compound forms.  A generative label model estimates how accurate each voter is and
how much voters repeat each other, and turns their votes into the probability
that a text is toxic.  A linear classifier over words and patterns is
trained on these probabilities and scores every document.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.linear import TRAINING_ROWS, fit_ftrl, sample_labelled, sigmoid

BUCKETS = 1 << 18
STEMS = (4, 5, 6, 7, 8)  # lengths in bytes of the word beginnings in patterns
LEVELS = 3  # different words with one beginning that are told apart
VOTERS = 400
MIN_SUPPORT = 8  # toxic texts a voter must occur in
MIN_PRECISION = 0.9

# Letters and digits of ASCII in lower case and all other bytes from 128; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def distinct_words(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(_WORD_BYTES).split())


def beginnings(word: bytes) -> list[bytes]:
    return [word[:n] for n in STEMS if len(word) >= n]


def keys_of(text: bytes | None) -> list[bytes]:
    """A text's words, and ``stem*`` for each beginning, ``stem**`` for one of two words, ..."""
    words = distinct_words(text)
    families = Counter(stem for word in words for stem in beginnings(word))
    return [*words, *(stem + b"*" * level for stem, n in families.items() for level in range(1, min(n, LEVELS) + 1))]


def find_voters(sample: DataFrame) -> dict[bytes, int]:
    """Words and patterns that are much likelier in toxic texts, numbered."""

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                seen[label].update(keys_of(text))
        keys = list(seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([seen[1][k] for k in keys], pa.int64()), pa.array([0] * len(keys), pa.int64())],
            ["key", "toxic", "clean"],
        )
        keys = list(seen[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([0] * len(keys), pa.int64()), pa.array([seen[0][k] for k in keys], pa.int64())],
            ["key", "toxic", "clean"],
        )

    best = (
        sample.mapInArrow(count, "key binary, toxic long, clean long")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_SUPPORT) & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean"))))
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "key")
        .limit(VOTERS)
        .collect()
    )
    return {bytes(r.key): i for i, r in enumerate(best)}


def label_posteriors(votes: np.ndarray, silent: float = 0.02, rounds: int = 10) -> np.ndarray:
    """P(toxic) of each row from a 0/1 matrix of votes (rows by voters).

    Expectation-maximisation over a two-class model: each voter fires with one
    rate on toxic and another on clean texts, and abstains otherwise.  Voters
    that fire together more often than the classes explain share one vote,
    by their correlations.  ``silent`` is the probability where nobody votes.
    """
    base = np.log(silent / (1 - silent))
    p = np.where(votes.any(axis=1), 0.9, silent)
    for _ in range(rounds if votes.shape[1] else 0):
        on_toxic = (p @ votes + 0.5) / (p.sum() + 1)
        on_clean = ((1 - p) @ votes + 0.05) / ((1 - p).sum() + 1)
        rest = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_clean)
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        echoes = np.maximum(votes @ together, 1)  # votes in the row that say the same, the vote itself included
        p = sigmoid(base + (votes / echoes) @ np.log(on_toxic / on_clean))
    return p


def _bucket(key: bytes) -> int:
    return 1 + zlib.crc32(key) % (BUCKETS - 1)


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Feature weights learned from labelled documents (labels: doc_id, label 0/1).

    Labels pick the voters; the classifier itself learns from the label
    model's probabilities.  Trains on at most about ``rows`` labelled rows.
    Without toxic rows there are no voters and all texts score low.
    """
    sample = sample_labelled(documents, labels, rows)
    voters = find_voters(sample)

    def inspect(batches):
        for batch in batches:
            keys = [keys_of(t) for t in batch["text"].to_pylist()]
            votes = [[voters[k] for k in ks if k in voters] for ks in keys]
            found = [sorted({_bucket(k) for k in ks}) for ks in keys]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(votes, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "votes", "features"]
            )

    table = sample.mapInArrow(inspect, "doc_id long, votes array<int>, features array<int>").toArrow().sort_by("doc_id")
    votes = np.zeros((len(table), len(voters)), np.float32)
    for row, fired in enumerate(table["votes"].combine_chunks()):
        votes[row, np.asarray(fired.values, dtype=np.int64)] = 1
    posteriors = label_posteriors(votes)
    found = [x.values.to_numpy() for x in table["features"].combine_chunks()]
    return fit_ftrl(found, posteriors, BUCKETS, alpha=0.2, l1=2.0)


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every document: 0 to 1, higher is likelier toxic.

    The score is the dot product of the weights and the text's words and
    patterns.  Null and empty texts get the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches):
        w = shared.value
        known: dict[bytes, tuple[float, list[bytes]]] = {}  # by word: its weight, and the beginnings that have weights

        def look_up(word):
            if len(known) > 500_000:
                known.clear()
            stems = [s for s in beginnings(word) if any(w[_bucket(s + b"*" * n)] for n in range(1, LEVELS + 1))]
            known[word] = found = (float(w[_bucket(word)]), stems)
            return found

        def total(text):
            out, families = float(w[0]), Counter()
            for word in distinct_words(text):
                weight, stems = known.get(word) or look_up(word)
                out += weight
                for stem in stems:
                    families[stem] += 1
            return out + sum(float(w[_bucket(s + b"*" * n)]) for s, count in families.items() for n in range(1, min(count, LEVELS) + 1))

        for batch in batches:
            sums = np.array([total(t) for t in batch["text"].to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sigmoid(sums))], ["doc_id", "score"])

    texts = documents.selectExpr("doc_id", "cast(text AS binary) AS text")
    return texts.mapInArrow(score, "doc_id long, score double")
