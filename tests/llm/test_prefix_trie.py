"""The prefix trie against one built node by node."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hourglass.llm.prefix_trie import Parentheses, prefix_trie


@pytest.mark.parametrize("pairs", [1, 3, 50, 5000])
def test_closing_parentheses_are_found(pairs):
    draw, opens, stack, closed_at = random.Random(pairs), [], [], {}
    while pairs or stack:
        opens.append(bool(pairs) and (not stack or draw.random() < 0.55))
        if opens[-1]:
            pairs -= 1
            stack.append(len(opens) - 1)
        else:
            closed_at[stack.pop()] = len(opens) - 1
    places = np.flatnonzero(opens)
    assert Parentheses(np.array(opens)).find_close(places).tolist() == [closed_at[place] for place in places.tolist()]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, below, found = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        parts = [found[min(members[child]), len(child)] for child in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ends = sorted(conv_id for conv_id in members[node] if len(conversations[conv_id]) == len(node))
        found[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(parts), sum(part[3] for part in parts) or 1,
            saved + sum(part[4] for part in parts), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


@pytest.mark.parametrize("shard_turns", [40, 500_000])
def test_nodes_match_a_plain_trie(spark, shard_turns):
    # Invented turns: few distinct texts, a third of the conversations alike, some very long and some without turns.
    draw = random.Random(1)
    talks = {n: [(draw.choice("ua"), draw.choice(["", "yy", "zzz"])) for _ in range(draw.choice([0, 1, 2, 3, 4, 5, 30]))] for n in range(3000)}
    talks |= {n: talks[7] for n in range(1000)} | {5000: [("u", "again")] * 3000}
    rows = [(n, turn, role, text, 0, 0) for n, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int, depth int")
    ids = spark.createDataFrame([(n,) for n in talks], "conv_id long")
    found = prefix_trie(turns, ids, shard_turns).collect()
    assert len(found) == len({row[:2] for row in found})
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == plain_trie(talks)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Null turns come first, null texts are empty, repeated rows are turns of their own, rows without conv_id are ignored.
    rows = [(1, 0, "u", "b"), (1, None, None, None), (2, 1, "", ""), (2, 2, "u", "b"), (2, 2, "u", "b"), (None, 0, "u", "b")]
    found = {(row.conv_id, row.depth): row.n_convs for row in prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
