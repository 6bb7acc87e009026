import hashlib
import random
from collections import defaultdict

import pytest

from faresight.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, conv long"


def nodes_by_hand(rows, members=()):
    """Every beginning of every conversation in a dictionary."""
    turns = {c: [] for c in members}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    held, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for d in range(len(path) + 1):
            held[path[:d]].append(conv)
    for p in held:
        if p:
            below[p[:-1]].append(p)
    leaves, spared = {}, {}
    for p in sorted(held, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in below[p]) or 1
        spared[p] = sum(spared[q] for q in below[p]) + ((len(held[p]) - 1) * len(p[-1][1]) if p else 0)
    return sorted((held[p][0], len(p), held[p[:-1]][0] if p else -1, len(held[p]), len(below[p]), leaves[p], spared[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in held)


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def chats(seed, convs):
    """Made-up chats of few different turns, so that many begin alike; a third are copies of one."""
    rng = random.Random(seed)
    rows = []
    for conv in range(convs):
        turns = ["a", "b", "a"] if conv % 3 == 0 else rng.choices(["a", "b", "é🙂", ""], k=rng.randint(1, 6))
        rows += [(conv, k, "user" if k % 2 == 0 else "assistant", t, "clash", 1) for k, t in enumerate(turns)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("last, shard", [(2000, 100_000), (8, 40)])
def test_trie_equals_beginnings_counted_by_hand(spark, monkeypatch, last, shard):
    monkeypatch.setattr(prefix_trie, "LAST_PATHS", last)  # the second case makes many shards and several rounds
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rows = chats(1, 400)
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == nodes_by_hand(rows)


def test_odd_rows_and_conversations_without_turns(spark):
    rows = [(1, None, None, None, "", 0), (1, None, None, None, "", 0), (1, 0, "user", "x", "", 0), (2, None, "", "", "", 0), (None, 0, "user", "x", "", 0), (3, 1, "user", "x" * 100_000, "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    members = spark.createDataFrame([(2,), (7,), (7,), (None,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, members=members)) == nodes_by_hand(rows, [2, 7])
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    assert found(prefix_trie.prefix_trie(turns.limit(0), members=members)) == nodes_by_hand([], [2, 7])
