"""Text quality: hashed word n-gram logistic regression.

Features are the n-grams of words and of word shapes, hashed into a fixed
number of buckets.  A shape keeps what kind of characters a word has
(``Hello!!`` is ``Aa!``), and a word repeated at once has a shape of its own,
so shouting, markup debris and stuttering are seen in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.linear import TRAINING_ROWS, fit_ftrl, sample_labelled, sigmoid
from tarmac.llm.words import hash_texts, ngram_hashes

BUCKETS = 1 << 18
WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)

_REPEATED = np.uint64(0x5851F42D4C957F2D)
_KIND = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else 32 if b in b" \t\n\x0b\x0c\r" else b
    for b in range(256)
)


def _shape(text: bytes | None) -> bytes:
    kinds = np.frombuffer((text or b"").translate(_KIND), np.uint8)
    return kinds[np.diff(kinds, prepend=0) != 0].tobytes()


def ngram_features(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Distinct feature buckets (1 and up) of each text, in order."""
    shape_runs = hash_texts([_shape(t) for t in texts], lower=False)
    shape_rows = (h[b[i] : b[i + 1]] for _, h, b in shape_runs for i in range(len(b) - 1))
    for _, hashes, bounds in hash_texts(texts):
        for i in range(len(bounds) - 1):
            words, shape = hashes[bounds[i] : bounds[i + 1]], next(shape_rows)
            shape = np.where(np.append(False, words[1:] == words[:-1])[: len(words)], _REPEATED, shape)
            grams = [ngram_hashes(words, n) for n in WORD_ORDERS] + [ngram_hashes(shape ^ _REPEATED, n) for n in SHAPE_ORDERS]
            yield np.unique(np.concatenate(grams) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Feature weights learned from labelled documents (labels: doc_id, label 0/1).

    Trains on at most about ``rows`` labelled rows; only their features
    reach the process that fits the model.  Without any labelled row every
    weight is zero and every score 0.5.
    """

    def features(batches):
        for batch in batches:
            found = list(ngram_features(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.int32())), batch["label"]], ["doc_id", "features", "label"]
            )

    sample = sample_labelled(documents, labels, rows)
    table = sample.mapInArrow(features, "doc_id long, features array<int>, label int").toArrow().sort_by("doc_id")
    found = [x.values.to_numpy() for x in table["features"].combine_chunks()]
    return fit_ftrl(found, table["label"].to_numpy(), BUCKETS)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every document: 0 to 1, higher is likelier good text.

    The score is the sparse dot product of the text's features and the
    weights.  Null and empty texts have no features and get the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches):
        w = shared.value
        for batch in batches:
            sums = [float(w[0] + w[i].sum()) for i in ngram_features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sigmoid(np.array(sums, float)))], ["doc_id", "score"])

    texts = documents.selectExpr("doc_id", "cast(text AS binary) AS text")
    return texts.mapInArrow(score, "doc_id long, score double")
