"""The conversation trie against nodes counted one by one."""
import hashlib
import random

import pytest

from hiresight.llm.conversation_trie import conversation_trie
from hiresight.session import ship_package

TURNS = "conv_id long, turn long, role string, text string, depth int, head string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, conversations, limit, others=None):
    ship_package(spark)
    rows = [(c, i, role or None, text or None, 7, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversation_trie(spark.createDataFrame(rows, TURNS), others, limit)
    assert found.columns == COLUMNS
    return sorted([tuple(r) for r in found.collect()], key=str)


@pytest.mark.parametrize("limit", [1, 4, 10_000])
def test_nodes_equal_those_counted_one_by_one(spark, limit):
    """Most conversations share their first turn, a third are the same, and one is long."""
    draw = random.Random(limit)
    words = ["", "a", "é", "hello there"]  # made up for the test
    conversations = {}
    for conv in range(120):
        turns = [("user", "hello")] * (draw.random() < 0.7)
        turns += [(draw.choice(["user", ""]), draw.choice(words)) for _ in range(draw.randint(1, 4))]
        conversations[conv * 700] = [("user", "hello"), ("", "")] if conv % 3 == 0 else turns
    conversations[5] = [("user", "hello")] + [("user", "again")] * 300
    empty = spark.createDataFrame([(3,), (5,), (3,)], "conv_id long")
    assert trie(spark, conversations, limit, empty) == brute(conversations | {3: []})


def test_order_of_turns_and_rows_without_a_conversation(spark):
    ship_package(spark)
    rows = [(1, None, "user", "first"), (1, 2, "user", "third"), (1, 1, None, "second"), (None, 1, "user", "no one's")]
    found = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = brute({1: [("user", "first"), ("", "second"), ("user", "third")]})
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
