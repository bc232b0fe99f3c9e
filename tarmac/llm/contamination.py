"""Benchmark passages in training documents, found with a suffix automaton.

The automaton accepts every run of words that occurs in any test item.
Reading a document word by word, it knows at each word the longest run ending
there that some item contains.  A run of ``window`` words or more, or a whole
shorter item, is a hit.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

WINDOW = 13
ONE_WORD_IN = 20  # a document is contaminated if at least one word in this many is hit
# Words of test items per automaton; a larger test set is searched in blocks.
BLOCK_WORDS = 1_000_000

# Digits, a-z (A-Z in lower case) and bytes from 128 make words; the rest separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of the word sequences of numbered test items."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # A state's items: those with a window ending there, and shorter ones that end there as a whole.
        self.windows: dict[int, set[int]] = {}
        self.wholes: dict[int, list[tuple[int, int]]] = {}
        for item, words in items:
            at = 0
            for n, word in enumerate(words, 1):
                at = self.next[at][word]
                if n >= window:
                    self.windows.setdefault(self._shortest(at, window), set()).add(item)
            if 0 < len(words) < window:
                self.wholes.setdefault(self._shortest(at, len(words)), []).append((len(words), item))

    def _shortest(self, state: int, words: int) -> int:
        """The state of the last ``words`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= words:
            state = self.link[state]
        return state

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The target of ``word`` from ``parent``, split off if longer runs also end there."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        twin = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """(disjoint word ranges [start, end) that are hit, items with a hit)"""
        spans: list[list[int]] = []
        found: set[int] = set()
        state = length = 0
        following, link, lengths, window = self.next, self.link, self.length, self.window
        for end, word in enumerate(words, 1):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                length = lengths[state]
                target = following[state].get(word)
            if target is None:
                continue
            state, length = target, length + 1
            hit = 0
            if length >= window:
                hit = length
                found |= self.windows[self._shortest(state, window)]
            if self.wholes:
                at = state
                while at > 0:
                    for size, item in self.wholes.get(at, ()):
                        if size <= length:
                            hit = max(hit, size)
                            found.add(item)
                    at = link[at]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return spans, found


def _blocks(items: DataFrame, block_words: int) -> list[DataFrame]:
    """Test items in blocks of about ``block_words`` words."""
    size = F.length("text")
    total = items.agg(F.sum(size)).first()[0] or 0
    count = 1 + total // (6 * block_words)
    if count == 1:
        return [items]
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i) for i in range(count)]


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, spans, n_hit, item_ids, clean_text.

    ``spans`` are the disjoint ranges of word positions that test items share
    with the document, ``n_hit`` the words in them and ``item_ids`` the items.
    ``clean_text`` is the text without the spans, null where there are none.
    Null and empty texts have no words; items without words or id find nothing.
    ``items`` is read in blocks of bounded size, each searched in all documents.
    """
    items = items.where("item_id IS NOT NULL").selectExpr("item_id", "cast(text AS binary) AS text")
    spark = documents.sparkSession
    schema = "doc_id long, n_words long, spans array<array<int>>, item_ids array<long>, text binary"
    found = documents.selectExpr(
        "doc_id", "0L AS n_words", "cast(array() AS array<array<int>>) AS spans", "cast(array() AS array<long>) AS item_ids", "cast(text AS binary) AS text"
    )
    blocks = _blocks(items, block_words)
    for n, block in enumerate(blocks):
        automaton = ItemAutomaton([(r.item_id, words_of(r.text)) for r in block.collect()], window)
        shared = spark.sparkContext.broadcast(vars(automaton))  # plain data: executors needn't have this package
        last = n + 1 == len(blocks)

        def search(batches, shared=shared, last=last):
            automaton = ItemAutomaton([])
            vars(automaton).update(shared.value)
            for batch in batches:
                rows = []
                for text, known, before in zip(*(batch[c].to_pylist() for c in ("text", "spans", "item_ids")), strict=True):
                    words = words_of(text)
                    spans, ids = automaton.find(words)
                    spans = _union(known + spans) if known else spans
                    # Only the last block's texts are results; until then they go on to the next search.
                    text = (cut_spans(text, spans) if spans else None) if last else text
                    rows.append((len(words), spans, sorted(ids.union(before)), text))
                sizes, spans, ids, texts = zip(*rows, strict=True) if rows else ((), (), (), ())
                columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32())))]
                columns += [pa.array(ids, pa.list_(pa.int64())), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans", "item_ids", "text"])

        found = found.mapInArrow(search, schema)
        if not last:
            found = materialize(found, "contamination")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select("doc_id", "n_words", "spans", hit.alias("n_hit"), "item_ids", F.col("text").cast("string").alias("clean_text"))


def _union(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def is_contaminated(one_word_in: int = ONE_WORD_IN):
    """Condition on the rows of ``find_contamination``: enough of the words are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_word_in >= F.col("n_words"))


def cut_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, text[at:]])
