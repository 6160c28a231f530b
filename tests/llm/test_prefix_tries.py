"""The trie equals one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from panelcast.llm import prefix_tries
from panelcast.llm.prefix_tries import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(conversations: dict[int, list[tuple[str, str]]]):
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("piece", [65_536, 7])
def test_equals_a_trie_in_memory(spark, monkeypatch, piece):
    # Made-up turns from a few texts, so that beginnings repeat; one conversation is long.
    monkeypatch.setattr(prefix_tries, "IDS_IN_A_PIECE", piece)
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "what now"), ("assistant", "hi"), ("", ""), ("user", "a  b c\n")]
    conversations = {c * 3: [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 4, 6, 9]))] for c in range(60)}
    conversations |= {c: conversations[0] + [turns[0]] * 20 for c in (1000, 1001, 7)} | {2000: [], 2001: []}
    rows = [(c, t, *turn, "x") for c, said in conversations.items() for t, turn in enumerate(said)]
    rng.shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == brute(conversations)


def test_nodes_with_many_children(spark):
    # Ten thousand conversations (made up) begin alike and go on differently.
    rows = [(c, t, "user", "hello" if t == 0 else str(c), "") for c in range(10_000) for t in (0, 1)]
    got = {(r["depth"], r["conv_id"]): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 10_002 and got[1, 0]["n_children"] == got[0, 0]["n_leaves"] == 10_000
    assert got[0, 0]["saved_tokens"] == 9_999 and got[2, 77]["parent_conv_id"] == 0


def test_odd_turns(spark):
    rows = [(None, 1, "user", "no id", ""), (4, None, None, None, ""), (4, 1, "user", "b", ""), (4, 1, "user", "b", ""), (5, 2, "", "", "")]
    want = brute({4: [("", ""), ("user", "b"), ("user", "b")], 5: [("", "")]})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == want
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
