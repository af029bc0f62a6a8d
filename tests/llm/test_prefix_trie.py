"""The conversation trie against one built from whole rebuilt conversations."""

import hashlib

import pytest

from payrisk.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, length string"


def brute(rows, heads):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [(role, text) for *_, role, text in sorted(mine)] for conv, mine in turns.items()}
    plan = {conv: (base, head) for conv, base, head in heads}
    rebuilt = {}
    for conv, mine in own.items():
        base, head = plan.get(conv, (None, 0))
        rebuilt[conv] = own.get(base, [])[:head] + mine[head:]
    nodes = {}
    for conv, mine in rebuilt.items():
        for depth in range(len(mine) + 1):
            nodes.setdefault(tuple(mine[:depth]), []).append(conv)
    out = []
    for path, convs in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(path))))
        out.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


# Chat turns made up for this test: shared starts, a repeated turn number, nulls, a long conversation.
ROWS = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (1, 2, "user", "bye"), (2, 0, "user", "hi"), (2, 1, "bot", "hello"),
        (2, 1, "bot", "é"), (3, 0, "user", "hi"), (3, None, None, None), (4, 0, "user", "hi"), (4, 1, "bot", "hello"),
        (4, 2, "user", "bye"), (5, 7, "user", ""), (-6, 0, "use", "rhi"), (None, 0, "user", "lost"),
        *[(7, i, "user", "x" * (i % 3)) for i in range(40)], *[(8, i, "user", "x" * (i % 3)) for i in range(43)]]
HEADS = [(2, 1, 2), (3, 7, 5), (4, 99, 1), (5, 1, 1), (8, 8, 4), (7, 1, 9), (-6, 2, 0), (1, 5, 3)]


@pytest.fixture
def narrow_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def trie(spark, rows, heads, **options):
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    got = prefix_trie.prefix_trie(frame, spark.createDataFrame(heads, "conv_id long, base_id long, head long"), **options)
    return sorted(map(tuple, got.collect()), key=str)


def test_trie_equals_that_of_rebuilt_texts(spark, narrow_ranges):
    assert trie(spark, ROWS, HEADS) == brute(ROWS, HEADS)
    assert trie(spark, ROWS, []) == brute(ROWS, [])


def test_no_conversation_has_no_root(spark):
    assert trie(spark, [], []) == trie(spark, [(None, 1, "user", "lost")], []) == []


def test_a_conversation_may_end_up_without_turns(spark):
    rows, heads = [(1, 0, "user", "a")], [(1, 9, 4)]
    assert trie(spark, rows, heads) == brute(rows, heads)


def test_a_factor_that_mixes_up_prefixes_is_replaced(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "c"), (2, 1, "user", "b")]
    assert trie(spark, rows, [], factors=(0, prefix_trie.FACTORS[0])) == brute(rows, [])
    with pytest.raises(RuntimeError):
        trie(spark, rows, [], factors=(0,))


def test_long_conversations_are_summed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "DEPTHS", 7)
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 2)
    rows = ROWS + [(conv, i, "user", "x" * (i % 3)) for conv in range(20, 27) for i in range(30)]
    assert trie(spark, rows, HEADS) == brute(rows, HEADS)
