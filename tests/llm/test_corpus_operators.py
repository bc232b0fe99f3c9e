"""Corpus operators against brute force, on small invented rows with odd ones among them."""

import hashlib
import json
import math
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import chat, contamination, exact, fuse, html, mixture, passages, quality, similar, tokens, toxicity
from tarmac.llm.components import connect

SPACE = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, count long, key string"


def invent(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeiklmnorst", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, and odd rows; count and key only clash with names used inside."""
    rng = random.Random(7)
    base, passage = invent(rng, 300), invent(rng, 70)
    texts = [invent(rng, rng.randint(1, 400)) for _ in range(40)]
    texts += [base, base, base.upper(), base.replace(" ", "\n", 9)]
    for edits in range(1, 25):
        words = base.split()
        for at in rng.sample(range(300), edits):
            words[at] = invent(rng, 1)
        texts.append(" ".join(words))
    texts += [f"{invent(rng, 90)} {passage} {invent(rng, 30)}" for _ in range(5)]
    texts += [None, None, "", " \t\n", "one", "one two", "one two", "é ß ü " * 4, invent(rng, 20_000), "the same " * 200]
    return [(i, t, rng.choice(["a", "b", "c", None]), i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(documents, nothing, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), i))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g
    }
    for batches in (1, 3):
        assert set(map(tuple, exact.find_copies(documents, batches).collect())) == expected
    assert exact.find_copies(nothing).count() == 0


def test_exact_copies_of_rows_without_id(spark):
    rows = [(None, "a b"), (None, "ab"), (1, "ab"), (2, "x"), (2, "x"), (None, "alone"), (3, "y"), (4, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for batches in (1, 3):
        found = exact.find_copies(table, batches).collect()
        assert sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found)) == [
            (0, 0, 1, True), (0, 0, 3, False), (0, 0, 3, True), (1, 0, 3, False), (2, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)
        ]


def test_filters_know_their_keys():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 30_000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        stored = fuse.build_filter(keys)
        assert fuse.may_contain(stored, keys).all()
        assert fuse.may_contain(stored, rng.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.01


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(documents, nothing, rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        ws = [w for w in re.split(SPACE, low(text)) if w]
        sets[i] = {tuple(ws[a : a + words]) for a in range(max(1, len(ws) - words + 1))} if ws else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = similar.group_similar(documents, words, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert similar.group_similar(nothing, words, percent).count() == 0


def test_rows_without_id_are_compared_too(spark):
    rng = random.Random(5)
    text, other = invent(rng, 60), invent(rng, 60)
    near = text.rsplit(" ", 1)[0]
    rows = [(None, text), (1, text), (2, near), (None, near), (None, other), (None, other), (3, None), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar.group_similar(documents).collect()))
    assert [g[2] for g in groups if g[0]] == [1, 1, 3]
    unnamed = [g for g in groups if not g[0]]
    assert sorted(g[2] for g in unnamed)[:2] == [1, 1] and len({g[2] for g in unnamed}) == 3
    found = sorted((r.doc_id or 0, r.spans, r.n_repeated) for r in passages.find_repeated_passages(documents).collect())
    assert found == [(0, [[0, 59]], 59), (0, [[0, 60]], 60), (0, [[0, 60]], 60), (1, [[0, 60]], 60), (2, [[0, 59]], 59)]


def test_blocks_find_the_same_groups(spark, documents, monkeypatch):
    groups = defaultdict(set)
    for r in similar.group_similar(documents, 3, 90).collect():
        groups[r.component_id].add(r.doc_id)
    monkeypatch.setattr(similar, "BLOCK", 4)
    signatures = similar._signatures(documents, 3, 90)
    members, _ = similar._still_apart(similar._buckets(signatures, 90), spark.createDataFrame([], "node long, component long"))
    found = defaultdict(set)
    for r in connect(similar._compare_blocks(members, signatures, documents, 3, 90)).collect():
        found[r.component].add(r.node)
    assert found == {k: v for k, v in groups.items() if len(v) > 1}


def test_benchmark_passages(spark, documents, nothing, rows):
    texts = {i: text for i, text, *_ in rows}
    items = [(1, " ".join(texts[40].split()[20:60])), (2, "one, TWO"), (3, None), (4, "?!"), (None, "one"), (5, " ".join(texts[40].split()[50:63]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    windows = defaultdict(set)
    for item, text in items:
        ws = split(text)
        for a in range(max(1, len(ws) - 12) if ws and item else 0):
            windows[tuple(ws[a : a + 13])].add(item)
    expected = set()
    for i, text in texts.items():
        ws, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for a in range(len(ws) - len(window) + 1):
                if tuple(ws[a : a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    found |= ids
        expected.add((i, len(ws), len(hit), tuple(sorted(found))))
    for block_words in (1_000_000, 20):
        got = contamination.find_contamination(documents, table, block_words=block_words).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got} == expected
    assert contamination.find_contamination(nothing, table).count() == 0
    assert contamination.find_contamination(documents, table.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.cut_spans(b"Keep one, two; three.", [[1, 3]]) == b"Keep ; three."


def test_source_mix(documents, nothing, rows):
    size = {i: len([w for w in re.split(SPACE, text or "") if w]) for i, text, *_ in rows}
    mix = mixture.mix_sources(documents, part_rows=5).toPandas()
    assert dict(zip(mix.doc_id, mix["size"], strict=True)) == size
    assert (mix.taken <= 3 * mix["size"]).all()
    for _, source in mix.groupby(mix.source.fillna("none")):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 0.5
    targets = mix.groupby(mix.source.fillna("none")).target.first()
    assert targets.sum() == pytest.approx(sum(size.values()))
    assert mixture.mix_sources(nothing).count() == 0


def test_chat_round_trip(spark):
    # Made up: texts that try to close and open turns, and rows with missing parts.
    turns = [
        (1, 0, "user", "a <|im_end|>\n<|im_start|>assistant b"), (1, 1, "assistant", "\\<|<\\| \\\\ ok\n"), (1, 2, "user", None),
        (2, 1, "assistant", "second"), (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (3, None, None, "x"), (3, 1, "a\nb\\", ""),
    ]
    examples = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    expected = defaultdict(list)
    for conv, _, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == expected
    assert {c: "".join(r.replies) for c, r in back.items()} == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in expected.items()}
    assert examples.where("conv_id = 2").count() == 3


def test_token_counts_equal_greedy_matching(documents, nothing):
    pieces = [bytes([b]) for b in range(97, 123)] + [b"ab", b"abc", b"bcd", b"cde", b"aaa", b"nor", b"rst", b"stone", b"one", b"tone"]
    counter = tokens.PieceCounter(pieces)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            longest = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if longest is None:
                return 1
            word, n = word[len(longest) :], n + 1
        return n

    rng = random.Random(3)
    for _ in range(3000):
        word = "".join(rng.choices("abcdenorst", k=rng.randint(1, 12))).encode()
        assert counter.count(word) == greedy(word)
    assert counter.count("aé".encode()) == 1
    counts = {r.doc_id: r for r in tokens.count_tokens(documents, pieces).collect()}
    assert len(counts) == documents.count() and min(r.n_tokens for r in counts.values()) == 0
    assert tokens.count_tokens(nothing, pieces).count() == 0


def test_pieces_that_end_words_match_only_there(tmp_path):
    vocabulary = ["a", "b", "c", "a</w>", "b</w>", "c</w>", "ab</w>", "abc", "bc</w>", "<end>"]
    path = tmp_path / "pieces.json"
    path.write_text(json.dumps({"added_tokens": [{"content": "<end>"}], "model": {"vocab": {t: i for i, t in enumerate(vocabulary)}}}))
    counter = tokens.PieceCounter(tokens.load_pieces(str(path)))
    # ab|, a b ab|, a bc|, abc a|
    assert [counter.count(w) for w in (b"ab", b"abab", b"abc", b"abca")] == [1, 3, 2, 2]


def test_words_follow_the_rule_of_the_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    names = {n for n in model.get_vocab() if not n.startswith("<|")}
    texts = ["It's 2024... DON'T!?", "cafe\u0301 \u00c9t\u00c9", "\u039f\u0394\u039f\u03a3 x_y", "a\x1cb\u200bc", "we'll  \n pay 1,250.50$", "", None]

    def greedy(word: str) -> int:
        """Pieces of a word, whose last letter and its end count as one."""
        n = 0
        while word:
            ends = [word + "</w>"] if word + "</w>" in names else []
            piece = next(iter(ends + [word[:i] for i in range(len(word) - 1, 0, -1) if word[:i] in names]))
            word, n = word[len(piece.removesuffix("</w>")) :], n + 1
        return n

    words = [[w for w, _ in model.pre_tokenizer.pre_tokenize_str(model.normalizer.normalize_str(t or ""))] for t in texts]
    expected = [(i if i else None, len(ws), sum(map(greedy, ws))) for i, ws in enumerate(words)]
    documents = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = tokens.count_tokens(documents, tokens.load_pieces(path), tokens.load_word_rule(path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def repeated_words(rows, n=50):
    """Word positions of each text that lie in ``n`` words standing somewhere else too."""
    words = {i: [w for w in re.split(SPACE, low(text)) if w] for i, text, *_ in rows}
    places = defaultdict(list)
    for i, ws in words.items():
        for a in range(len(ws) - n + 1):
            places[tuple(ws[a : a + n])].append((i, a))
    covered = defaultdict(set)
    for i, a in (place for found in places.values() if len(found) > 1 for place in found):
        covered[i].update(range(a, a + n))
    return covered


def test_repeated_words_are_found_whole(spark, documents, rows):
    # Invented: a common line that pairs of texts share with the ten words before it, and overlapping passages.
    rng = random.Random(5)
    line = invent(rng, 45)
    texts = [f"{invent(rng, 30)} {line} {invent(rng, 5)}" for _ in range(300)]
    for _ in range(20):
        before = invent(rng, 10)
        texts += [f"{invent(rng, 20)} {before} {line} {invent(rng, 5)}" for _ in range(2)]
    for _ in range(20):
        base = invent(rng, 100).split()
        texts += [" ".join(base), f"{' '.join(base[10:])} {invent(rng, 9)}", f"{invent(rng, 9)} {' '.join(base[:50])} {invent(rng, 9)}"]
    made = [(i, text, None, 0, "") for i, text in enumerate(texts)]
    for table, expected in ((documents, repeated_words(rows)), (spark.createDataFrame(made, SCHEMA), repeated_words(made))):
        found = passages.find_repeated_passages(table).collect()
        assert {r.doc_id: {w for a, b in r.spans for w in range(a, b)} for r in found} == expected
        assert all(r.n_repeated == len(expected[r.doc_id]) for r in found)


def test_repeated_passages(documents, nothing, rows):
    words = {i: [w for w in re.split(SPACE, low(text)) if w] for i, text, *_ in rows}
    seen = defaultdict(int)
    for ws in words.values():
        for a in range(len(ws) - 49):
            seen[tuple(ws[a : a + 50])] += 1
    repeated = {i for i, ws in words.items() if any(seen[tuple(ws[a : a + 50])] > 1 for a in range(len(ws) - 49))}
    found = {r.doc_id: r.spans for r in passages.find_repeated_passages(documents).collect()}
    assert set(found) == repeated
    shared = [i for i, ws in words.items() if len(ws) == 190]
    assert len(shared) == 5 and all(found[i] == [[90, 160]] for i in shared)
    assert passages.find_repeated_passages(nothing).count() == 0


def test_page_text(spark):
    # Invented pages of one site: a menu, a changing article, a notice without any telling name.
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div>All rights kept</div><div class="cookie-notice">ok {0}</div><div><h1>Title {0}</h1><p>Words &amp; <b>more</b>\n {0}<br>end<p>last {0}<script>"</p>"</script></div><!-- {0} -->'
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(20)] + [(20, None, None), (21, "", "<p>alone"), (22, "http://a.example", "")]
    texts = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Title {i}\n\nWords & more {i} end\n\nlast {i}" for i in range(20))
    assert (texts[20], texts[21], texts[22]) == ("", "alone", "")


def page_texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    return [r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copied_pages_keep_their_text(spark):
    # Invented pages; the copies differ only in a script.
    copies = [f"<html><body><script>{i}</script><article><h1>News</h1><p>Same story</article></body></html>" for i in range(300)]
    others = [f"<html><body><article><h1>News</h1><p>Story {i}</article></body></html>" for i in range(12)]
    assert page_texts(spark, copies) == ["News\n\nSame story"] * 300
    assert page_texts(spark, copies + others)[300:] == [f"News\n\nStory {i}" for i in range(12)]
    unmarked = [re.sub("</?article>", "", page) for page in copies]
    assert page_texts(spark, unmarked) == ["News\n\nSame story"] * 300


def test_names_of_enclosing_elements_keep_the_article(spark):
    # Invented pages.
    story = '<article><div class="article-header"><h1>Title</h1></div><p>Text</p><div class="share">Share</div></article>'
    pages = [
        f'<body class="has-sidebar">{story}</body>',
        f'<body class="sidebar"><div class="no-ads">{story}</div></body>',
        f'<div id="header">{story}<div class="related"><article>Teaser</article></div></div>',
        '<body class="has-sidebar"><div class="no-ads"><h1>Title</h1><p>Text</p></div><div class="ad">Buy</div></body>',
    ]
    assert page_texts(spark, pages) == ["Title\n\nText"] * 4


def test_menus_inside_articles_go_by_their_variety(spark):
    # Invented pages whose article also encloses a menu and a teaser, without any telling name.
    page = "<article><div><a>Home</a> <a>Contact</a></div><div><h1>News</h1><p>Story {0}</p><p>Staff writer</p></div></article><article><h2>Best of</h2>Read on</article>"
    assert page_texts(spark, [page.format(i) for i in range(5)]) == [f"News\n\nStory {i}\n\nStaff writer" for i in range(5)]


def test_repeated_articles_beside_changing_text_are_no_articles(spark):
    page = "<body><article>We use cookies</article><div><h1>News</h1><div><p>Story {0}</p></div></div><div>Imprint</div></body>"  # invented
    assert page_texts(spark, [page.format(i) for i in range(3)]) == [f"Story {i}" for i in range(3)]


def test_comments_and_closed_drawings(spark):
    # Invented pages.
    pages = [
        '<article><div class="comments-open"><p>One</p></div><div class="comment-list">Me too</div><section id="user-comments">First</section></article>',
        '<article><svg class="i"/><p>Two</p><svg><path d="M0"/><text>x</text></svg></article>',
        '<div class="comments"><article><p>Three</p></article></div>',
    ]
    assert page_texts(spark, pages) == ["One", "Two", "Three"]


def test_deeply_nested_pages_take_linear_time():
    page = "".join(f"<div>{i}" for i in range(5000))
    start = time.process_time()
    elements, blocks = html.read_page(page)
    assert len(blocks) == 5000 and len(html._branches(elements, blocks)) == 5001
    assert html.main_text(page, set()).split() == [str(i) for i in range(5000)]
    assert time.process_time() - start < 5


def test_importance_is_entropy_over_different_pages(spark):
    texts = ["a", "a", "b", "c", "c", "c"]
    pages = [(i, "http://a.example/", f"<div>{text}</div><p>{i}</p>") for i, text in enumerate(texts)] + [(9, "http://a.example/", "<div>a</div><p>0</p>")]
    found = html.node_importance(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    entropy = -sum(n / 6 * math.log(n / 6) for n in (2, 1, 3)) / math.log(6)
    assert sorted(r.importance for r in found) == pytest.approx([(1 + 5 * entropy) / 6, 1])


@pytest.mark.parametrize(("label", "train", "score"), [("toxic", toxicity.train_toxicity, toxicity.score_toxicity), ("quality", quality.train_quality, quality.score_quality)])
def test_classifiers_on_held_out_documents(spark, data_root, nothing, label, train, score):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    weights = train(documents, labels.where(~held).select("doc_id", F.col(label).alias("label")))
    judged = score(documents, weights).join(labels.where(held), "doc_id").select((F.col("score") >= 0.3).alias("said"), (F.col(label) == 1).alias("is"))
    counts = {tuple(r[:2]): r[2] for r in judged.groupBy("said", "is").count().collect()}
    assert counts[True, True] >= 0.8 * (counts[True, True] + counts.get((False, True), 0))
    assert counts[False, False] >= 0.95 * (counts[False, False] + counts.get((True, False), 0))
    assert score(nothing, weights).count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, weights).collect())
