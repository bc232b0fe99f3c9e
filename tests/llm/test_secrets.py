"""Secret scans on invented texts.  All credentials here are made up for the test."""

import random
import re
import string

from tarmac.llm.secrets import KINDS, find_secrets

SCHEMA = "doc_id long, text string, row string, kind int"  # row and kind only clash with names used inside
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    "access": (r"AKIA[A-Z0-9]+", 16, 0),
    "hex": (r"[0-9a-f]+", 32, 0),
}
ODD = [
    None, "", " ", "token=secret:abcdefgh1", "TOKEN : 'abcdefgh'  é💥 api_key==x1234567", "AKIAAKIA12 AKIA0123456789AB", "a" * 31 + " " + "b" * 32,
    "passwd=short passwd=longer-value password", '"password": "x.y.z/abc"', "💥" * 3 + "0123456789abcdef" * 2 + "0123456789abcdef", "token " * 3000 + "token=abcdefghij",
]


def known_spans(text):
    found = []
    for kind, (pattern, length, group) in KNOWN.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= length]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def test_known_forms(spark):
    rng = random.Random(11)
    parts = ["token", "Secret", "=", ":", " ", '"', "AKIA", "AKIA99", "0123456789ABCDEF", "deadbeef", "cafe0123", "é", "💥", "\n", "x", "_", "api_key", "apikey"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)] + ODD
    rows = [(None if i == 7 else i % 390, text, "x", 1) for i, text in enumerate(texts)]
    got = find_secrets(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    spans = [(r.doc_id, [tuple(s) for s in r.spans if s.kind != "random"]) for r in got]
    assert sorted(spans, key=repr) == sorted(((i, known_spans(text)) for i, text, *_ in rows), key=repr)


def test_random_tokens_stand_out(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoinshrdlucmfw", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2, 2, 2], k=rng.randint(3, 9)))
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=rng.randint(24, 44))) for _ in range(60)]
    ordinary = ["".join(word() for _ in range(5)) for _ in range(100)] + ["-".join(word() for _ in range(5)) for _ in range(60)]
    ordinary += ["/".join(word() for _ in range(5)) for _ in range(60)] + ["abcdefghijklmnopqrstuvwxyz0123456789", "A" * 40, "4111111111111111", "=" * 30]
    rows = [(i, f"{word()} {token} {word()}", "x", 1) for i, token in enumerate(keys + ordinary)]
    found = {r.doc_id: {rows[r.doc_id][1][s.start : s.end] for s in r.spans if s.kind == "random"} for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[i] == {key} for i, key in enumerate(keys)) >= 0.9 * len(keys)
    assert sum(bool(found[i]) for i in range(len(keys), len(rows))) <= 2


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
