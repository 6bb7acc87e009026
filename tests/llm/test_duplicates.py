import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from faresight.llm.graph import components
from faresight.llm.line_dedup import line_digests
from faresight.llm.ngram_join import differing_bits, near_duplicates, parity_sketches
from tests.llm.texts import ODD, documents, empty, lower_ascii, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = WORD.findall(lower_ascii(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(vertices, linked):
    low = {v: v for v in vertices}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            best = min(low[a], low[b])
            moved |= low[a] != best or low[b] != best
            low[a] = low[b] = best
    return low


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    shared = sentence(rng, 40)
    for _ in range(12):
        base = sentence(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy) + (" " + shared if rng.random() < 0.4 else ""))
    texts += [texts[-1], texts[-1].upper(), "a"]
    sets = [grams(t) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    low = smallest_reachable(range(len(texts)), linked)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {k: (len(s), low[k]) for k, s in enumerate(sets)}
    assert sum(low[k] != k for k in low) > 10


def test_near_duplicates_without_ids_and_of_an_empty_table(spark):
    assert near_duplicates(empty(spark)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(rows).collect()) == [(0, 0), (2, 2), (3, 2), (3, 2)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r["x"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_lines_found_in_ten_documents_go(spark):
    rng = random.Random(2)
    common, rare = "Shared LINE é", "Often É"
    texts = ODD + [f"{sentence(rng, 5)}\n  {common.upper() if k % 2 else common}\t\n\n{rare if k < 9 else ''}\n{common}" for k in range(12)]
    where = defaultdict(set)
    key = lambda line: lower_ascii(line).strip(" \t\n\x0b\x0c\r")
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            where[key(line)].add(k)
    expected = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(where[key(line)]) < 10]
        expected[k] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in line_digests(documents(spark, texts)).collect()}
    assert found == expected
    assert line_digests(empty(spark)).count() == 0


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(9)
    for size in (0, 3, 63, 64, 65, 500, 1100):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.union1d(a[size // 8 :], rng.integers(0, 1 << 63, size // 3).astype(np.uint64))
        one, other = parity_sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert differing_bits(one, other) <= len(np.setxor1d(a, b)) and differing_bits(one, one) == 0
