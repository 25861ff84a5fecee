"""The trie of conversation prefixes equals one built by plain loops."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattgrid.llm.jobs import conversation_prefixes
from wattgrid.llm.prefix_trie import in_order, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, part int"


def conversations():
    """Made-up chats: common first turns, copies, repeated turns, nulls, and one that holds half of all turns."""
    draw = random.Random(5)
    rows = []
    for i in range(150):
        said = ["hello" if i % 3 else "salut", *draw.choices(["a", "bb", "ééé", None, ""], k=draw.randint(0, 5))]
        rows += [(i * 2, k, draw.choice(["user", "user", None]) if k > 2 else "user", text) for k, text in enumerate(said)]
    rows += [(i, k, r, t) for i, (_, k, r, t) in zip([400] * 9, rows[:9])]     # repeated turn numbers
    rows += [(1, k, "user", "hello" if k == 0 else f"t{k % 7}") for k in range(600)]
    rows += [(900, k, "user", "hello" if k == 0 else f"t{k % 7}") for k in range(450)]
    rows += [(401, None, "user", "b"), (401, 0, "user", "a"), (401, None, None, "c"), (None, 0, "user", "x")]
    return [(*row, "x", 1) for row in rows]


def expected_nodes(rows, ids=()):
    own = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id in sorted(own):
        said = tuple(turn[2:] for turn in sorted(own[conv_id]))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
        ends[said].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            for total in (leaves, saved):
                total[node[:-1]] += total[node]
            children[node[:-1]] += 1
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture()
def many_parts(spark):
    """Keep the ranges of small sorted tables apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_one_conversation_in_several_parts(spark, many_parts):
    turns = spark.createDataFrame([(i % 9 == 0, 999 - i) for i in range(1000)], "conv_id boolean, turn int")
    rows = in_order(turns.selectExpr("int(conv_id) conv_id", "turn"), ["turn"], F.col("turn")).collect()
    assert len({r.part for r in rows if r.conv_id == 0}) > 1
    for conv_id in (0, 1):
        own = sorted((r.turn, r.depth) for r in rows if r.conv_id == conv_id)
        assert [depth for _, depth in own] == list(range(1, len(own) + 1))


def test_equals_plain_loops(spark, many_parts):
    rows, ids = conversations(), [3, 0, 5]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    names = spark.createDataFrame([(i,) for i in [*ids, 3, None]], "conv_id int")
    got = sorted(tuple(r) for r in conversation_prefixes(turns, names).collect())
    assert got == expected_nodes(rows, ids)


def test_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie(none)
    assert (nodes.count(), ends.count()) == (0, 0)
    ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert [tuple(r) for r in conversation_prefixes(none, ids).collect()] == expected_nodes([], [4, 2])
