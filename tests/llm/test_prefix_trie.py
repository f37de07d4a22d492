"""The trie of shared openings against one built in a dictionary."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from probity.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a int"


def plain(turns, more=()):
    paths = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(p)) for c, p in paths.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    ends = {n: ",".join(str(c) for c in convs if paths[c] == n) for n, convs in members.items()}
    return sorted((convs[0], len(n), members[n[:-1]][0] if n else -1, len(convs), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, convs in members.items())


def made_up_turns():
    """Invented chat turns from few words, so that openings of any length are shared."""
    draw = random.Random(4)
    turns = [(conv, turn, draw.choice(["user", "user", None]), draw.choice(["yes", "no no", "", None]))
             for conv in range(-5, 150) for turn in range(draw.randint(1, 6))]
    turns += [(conv, turn, "user", f"copy {turn}") for conv in range(1000, 1300) for turn in range(3)]
    turns += [(2000, turn, "user", f"word {turn}") for turn in range(500)]
    return turns + [(3000, None, "a", "first"), (3000, 1, "b", "tie"), (3000, 1, "a", "tie"), (3000, 1, "a", "tie"), (None, 0, "a", "x")]


@pytest.mark.parametrize("counters", [prefix_trie.MOST_COUNTERS, 1024])
def test_equals_plain_trie(spark, monkeypatch, counters):
    """With 1024 counters many estimates are too high."""
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", counters)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    turns = made_up_turns()
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA).repartition(4)
    more = spark.createDataFrame([(5000,), (5001,), (3,)], "conv_id long")
    got = sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in prefix_trie.trie(frame, more).collect())
    assert got == plain(turns, [5000, 5001])


def test_empty_table(spark):
    assert prefix_trie.trie(spark.createDataFrame([], SCHEMA)).collect() == []
