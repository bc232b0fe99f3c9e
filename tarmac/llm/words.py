"""Words of UTF-8 texts as 64-bit hashes, computed with numpy over whole batches.

Texts arrive as bytes (``col.cast("binary")``), so nothing is decoded.  A
word is a run of bytes that are no ASCII white space; A-Z count as a-z unless
the caller asks for the raw bytes.  Equal words have equal hashes
everywhere, on every executor and in every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = bytes([0x20, *range(0x09, 0x0E)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bytes hashed at once: the working arrays take about 40 times as much memory.
CHUNK_BYTES = 1 << 20

_IS_WORD_BYTE = np.array([b not in SPACE for b in range(256)])
_AFTER_WORD = re.compile(rb"[\x20\x09-\x0d]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start byte) of every word in one run of bytes."""
    inside = _IS_WORD_BYTE[data]
    edges = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first)), starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text after white space into pieces of about ``CHUNK_BYTES``."""
    at = 0
    while len(text) - at > CHUNK_BYTES:
        found = _AFTER_WORD.search(text, at + CHUNK_BYTES)
        if not found:
            break
        yield text[at : found.end()]
        at = found.end()
    yield text[at:]


def hash_texts(texts: list[bytes | None], lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word bounds) for runs of texts.

    Text ``first + i`` of a run has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    Null counts as empty.  Runs hold about ``CHUNK_BYTES`` or one longer text.
    """
    first = 0
    while first < len(texts):
        last, total = first, 0
        while last < len(texts) and (last == first or total + len(texts[last] or b"") <= CHUNK_BYTES):
            total += len(texts[last] or b"") + 1
            last += 1
        run = [t or b"" for t in texts[first:last]]
        if len(run) == 1:
            parts = [_hash_words(np.frombuffer(p.translate(LOWER) if lower else p, np.uint8))[0] for p in _pieces(run[0])]
            hashes = np.concatenate(parts)
            bounds = np.array([0, len(hashes)])
        else:
            blob = b" ".join(run)
            hashes, starts = _hash_words(np.frombuffer(blob.translate(LOWER) if lower else blob, np.uint8))
            ends = np.cumsum([len(t) + 1 for t in run])
            bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
        yield first, hashes, bounds
        first = last


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words in one array of word hashes."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i : len(words) - n + 1 + i]
    return mix(out)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of all ``n``-word shingles; a shorter text is one shingle."""
    return np.unique(ngram_hashes(words, min(n, max(1, len(words)))))
