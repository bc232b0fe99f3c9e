"""Conversation tries against nodes listed one by one, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm.prefix_trie import SlotTable, build_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, high string"  # the last two only clash with names used inside


def every_node(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node, ids: hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest(node, ids))
        for node, ids in members.items()
    )


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    said = [("user", "hi"), ("user", "hé 💥"), ("assistant", "hi"), (None, None), ("assistant", None), ("", "hi there")]
    rows = [(i * 7 - 90, turn, *rng.choice(said[: 1 + turn])) for i in range(120) for turn in range(rng.randint(1, 5))]
    rows += [(5000, turn, *said[turn % 2]) for turn in range(300)] + [(5001, turn, *said[turn % 2]) for turn in range(290)]
    rows += [(6000, None, "user", "first"), (6000, 1, "user", "same"), (6000, 1, "user", "same"), (None, 0, "user", "nobody's")]
    return [(*row, 1, "x") for row in rows]


@pytest.mark.parametrize("table_rows", [1, 2, 37, 200_000])
def test_nodes(spark, turns, table_rows):
    conversations = defaultdict(list)
    for conversation, _, role, text, *_ in turns:
        if conversation is not None:
            conversations[conversation].append((role or "", text or ""))
    conversations |= {-1000: [], 7000: []}
    silent = spark.createDataFrame([(-1000,), (7000,), (5000,), (None,)], "conv_id long")
    rows = spark.createDataFrame(turns, SCHEMA).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(table_rows, 10_000))
    try:
        got = build_trie(rows, silent, table_rows=table_rows).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got)) == every_node(conversations)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_dense_and_checked():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 50_000)).astype(np.uint64)
    table = SlotTable(*np.concatenate([keys, keys[:, :100]], axis=1))
    assert sorted(table.find(*keys)) == list(range(50_000))
    assert (table.find(keys[0], keys[1] + np.uint64(1)) == -1).all()
