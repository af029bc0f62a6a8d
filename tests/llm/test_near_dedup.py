"""Near-duplicate groups against all pairs compared one by one, on made-up documents."""

import re

import numpy as np
import pytest

from payrisk.llm import near_dedup
from payrisk.llm.shingles import run_hashes
from payrisk.operators.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size):
    """Smallest reachable id of each document, by comparing all pairs."""
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]
    found = ["", None, "one", "ONE", "two words", "Two  words", "x " * 20_000]
    for size in (1, 2, 5, 40, 60):
        base = list(random.choice(words, 200))
        for _ in range(size):
            copy = list(base)
            for place in random.choice(200, random.integers(0, 16), replace=False):
                copy[place] = str(random.choice(words))
            found.append(" ".join(copy))
    return found


@pytest.mark.parametrize("node_rows", [512, 8])
def test_groups_equal_those_of_all_pairs(spark, texts, node_rows, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_ROWS", node_rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, size int")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle_words=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == groups(texts, 2)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 2)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_pairs_in_large_nodes_stay_together(spark, monkeypatch):
    """Pairs of similarity 0.8 that share a template with many others still meet on the last level."""
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 1)  # no node is small enough before the last level
    random, pairs = np.random.default_rng(6), 4000
    first = random.integers(0, 1 << 31, (pairs, 128))
    second = np.where(random.random(first.shape) < 0.8, first, random.integers(0, 1 << 31, first.shape))
    rows = [(2 * i + side, lowest[i].tolist()) for side, lowest in enumerate((first, second)) for i in range(pairs)]
    unlinked = spark.createDataFrame([], "doc_id long, component long")
    leaves, _ = near_dedup.tree_leaves(spark.createDataFrame(rows, "doc_id long, lowest array<int>"), lambda large: unlinked)
    met = leaves.where("size > 1").selectExpr("node", "doc_id div 2 AS pair").groupBy("node", "pair").count().where("count = 2")
    assert met.select("pair").distinct().count() >= 0.99 * pairs


def test_large_groups_of_copies_do_not_multiply(spark, monkeypatch):
    random = np.random.default_rng(9)
    base, rows, members = [f"w{i}" for i in range(120)], [], []
    for i in range(3000):
        copy = list(base)
        for place in random.choice(120, 3, replace=False):
            copy[place] = f"v{random.integers(1 << 30)}"
        rows.append((i, " ".join(copy)))
    leaves = near_dedup.tree_leaves
    monkeypatch.setattr(near_dedup, "tree_leaves", lambda *given: members.append(leaves(*given)) or members[-1])
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert [r.component_id for r in got.select("component_id").distinct().collect()] == [0]
    assert members[0][0].count() < 20 * len(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text + " more", "b"), (None, text, "c"), (3, None, None)],
                                 "doc_id long, text string, class string")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3]
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_run_hashes_depend_on_their_words_alone():
    words = np.random.default_rng(1).integers(0, 1 << 62, 50, dtype=np.uint64)
    for length in (1, 2, 3, 5, 10, 20):
        runs = run_hashes(words, length)
        assert len(runs) == 51 - length and len(set(runs.tolist())) == len(runs)
        for start in (0, 7, 50 - length):
            assert run_hashes(words[start:start + length], length).tolist() == [runs[start]]
