"""Token counts by greedy longest match, in time linear in the text.

A word's last byte is a symbol of its own, so pieces that end words match only
there, and the others only before it.  The vocabulary's trie has a failure link at each node: where to go on when the
next symbol doesn't fit, and how many finished pieces that leaves behind.  So
a word's pieces are counted in one pass without building any of them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_KNOWN_WORDS = 500_000
_WORD_END = "</w>"
_LAST = 256  # added to the last byte of a word


class WordRule(NamedTuple):
    """How texts are cut into words before words are cut into pieces."""

    pattern: str = r"\w+|[^\w\s]"
    form: str | None = None  # Unicode normal form
    lower: bool = True

    def split(self, text: str) -> list[str]:
        if self.form:
            text = unicodedata.normalize(self.form, text)
        if self.lower:
            text = text.replace("\u03a3", "\u03c3").lower()  # a sigma is the same letter at the end of a word
        return regex.findall(self.pattern, text)


def _read(path: str | None) -> dict:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return json.load(file)


def load_word_rule(path: str | None = None) -> WordRule:
    """The word rule of a ``tokenizers`` file whose pattern says what words are; the default file is that of ``load_pieces``."""
    model = _read(path)

    def steps(part: dict | None) -> dict[str, dict]:
        part = part or {}
        parts = part.get("normalizers") or part.get("pretokenizers") or [part]
        return {p.get("type"): p for p in parts}

    changes, cuts = steps(model.get("normalizer")), steps(model.get("pre_tokenizer"))
    # Without "invert", a pattern says what lies between words.
    if not cuts.get("Split", {}).get("invert"):
        raise ValueError("the file has no pattern for words")
    form = next((f for f in ("NFC", "NFD", "NFKC", "NFKD") if f in changes), None)
    return WordRule(cuts["Split"]["pattern"]["Regex"], form, "Lowercase" in changes)


def load_pieces(path: str | None = None) -> list[tuple[int, ...]]:
    """The pieces of a byte-level ``tokenizers`` file with word ends, as symbols.

    Defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    Symbols are bytes; where a piece ends a word, its last one is 256 higher.
    """
    model = _read(path)
    special = {t["content"] for t in model.get("added_tokens", ())}
    # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = set()
    for name in model["model"]["vocab"].keys() - special:
        piece = [byte_of[c] for c in name.removesuffix(_WORD_END)]
        if piece and name.endswith(_WORD_END):
            piece[-1] += _LAST
        pieces.add(tuple(piece))
    return sorted(pieces - {()})


class PieceCounter:
    """Counts the greedy longest-match pieces of single words.

    If no piece is marked as ending a word, all may stand anywhere.
    """

    def __init__(self, pieces: list[bytes] | list[tuple[int, ...]]):
        self.last = _LAST if any(piece[-1] >= _LAST for piece in pieces) else 0
        self.edges: dict[int, int] = {}  # node * 512 + symbol: next node
        ends, order, nodes = set(), [], 1
        for piece in pieces:
            at = 0
            for symbol in piece:
                step = at << 9 | symbol
                if step not in self.edges:
                    self.edges[step] = nodes
                    order.append((len(order), at, symbol, nodes))
                    nodes += 1
                at = self.edges[step]
            ends.add(at)
        self.fail, self.popped = [-1] * nodes, [0] * nodes
        depth = [0] * nodes
        for _, parent, _, node in order:
            depth[node] = depth[parent] + 1
        for _, parent, symbol, node in sorted(order, key=lambda x: depth[x[3]]):
            if node in ends:
                self.fail[node], self.popped[node] = 0, 1
                continue
            back, popped = self.fail[parent], self.popped[parent]
            while back >= 0 and back << 9 | symbol not in self.edges:
                popped += self.popped[back]
                back = self.fail[back]
            if back >= 0:
                self.fail[node], self.popped[node] = self.edges[back << 9 | symbol], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 if the vocabulary can't spell it."""
        at = total = 0
        for symbol in (*word[:-1], word[-1] + self.last):
            while at << 9 | symbol not in self.edges:
                if self.fail[at] < 0:
                    return 1
                total += self.popped[at]
                at = self.fail[at]
            at = self.edges[at << 9 | symbol]
        while at:
            if self.fail[at] < 0:
                return 1
            total += self.popped[at]
            at = self.fail[at]
        return total


def count_tokens(documents: DataFrame, pieces: list[bytes] | list[tuple[int, ...]], words: WordRule = WordRule()) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row's whole text, also of rows that lack or repeat a doc_id.

    Without a rule of the vocabulary's own, words are runs of letters, digits
    and underscores in lower case, and every other visible character by itself.
    Null and empty texts count 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(PieceCounter(pieces)))

    def count(batches):
        counter = PieceCounter([])
        vars(counter).update(shared.value)

        class Known(dict):
            def __missing__(self, word):
                if len(self) > _KNOWN_WORDS:
                    self.clear()
                self[word] = n = counter.count(word.encode("utf-8", "surrogatepass"))
                return n

        known = Known()
        for batch in batches:
            split = (words.split(t or "") for t in batch["text"].to_pylist())
            sizes = [(len(ws), sum(map(known.__getitem__, ws))) for ws in split]
            columns = [batch["doc_id"], pa.array([a for a, _ in sizes], pa.int64()), pa.array([b for _, b in sizes], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
