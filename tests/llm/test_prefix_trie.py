"""The prefix trie equals one built by a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from axlerate.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>"


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        if prefix:
            children[prefix[:-1]].append(prefix)
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
    return {
        (
            min(m),
            len(p),
            min(members[p[:-1]]) if p else None,
            len(m),
            len(children[p]),
            leaves[p],
            saved[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def found(spark, conversations):
    rows = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(conversations, SCHEMA)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations(spark, monkeypatch, seed):
    """A few texts make many shared starts; small blocks of ids make groups of several rows."""
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 10)
    rng = random.Random(seed)
    texts = ["", None, "a", "longer text", "日本"]
    made_up = [(k, [(rng.choice(["user", None]), rng.choice(texts)) for _ in range(rng.randrange(5))]) for k in rng.sample(range(-200, 2000), 300)]
    made_up += [(5000 + k, [("user", "the same"), ("assistant", "turns")]) for k in range(100)]
    assert found(spark, made_up) == plain_trie(made_up)


def test_ranges_that_cut_long_chains(spark):
    chain = [("user", str(k)) for k in range(60)]
    conversations = [(k, chain[:k]) for k in range(60)] + [(100 + k, chain[:k] + [("user", "other")]) for k in range(60)]
    assert found(spark, conversations) == plain_trie(conversations)


def test_few_conversations(spark):
    assert found(spark, []) == set()
    assert found(spark, [(7, None)]) == plain_trie([(7, [])])
    assert found(spark, [(7, [("user", "x" * 100_000)])]) == plain_trie([(7, [("user", "x" * 100_000)])])


def test_turns_in_order(spark):
    """Turns without a number come first, equal numbers by role and text, and repeated rows stay."""
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 1, "b", None), (1, 1, "a", "z"), (1, 1, "a", "z"), (None, 1, "a", "lost")]
    got = trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", "first"), ("a", "z"), ("a", "z"), ("b", ""), ("b", "late")])]
