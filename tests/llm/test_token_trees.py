"""Token counts after edits against counting the edited text anew; all edits are made up."""

import numpy as np

from payrisk.llm.token_trees import apply_edits, count_tokens
from payrisk.llm.tokens import ChunkEncoder, read_vocabulary


def edited(text, edits):
    for start, removed, inserted in edits or []:
        text = (text or "")
        text = text[:start] + (inserted or "") + text[start + removed:]
    return text


def test_counts_follow_edits(spark):
    random = np.random.default_rng(2)
    words = ["alpha", "Béta", "don't", "x", "12", "gamma,\n", "<|endoftext|>"]
    rows = [(0, None, None), (1, "", [(0, 0, "new words")]), (2, "a" * 3000, [(1500, 10, " ")])]
    for i in range(3, 60):
        text = " ".join(random.choice(words, int(random.integers(1, 900))))
        edits = []
        for _ in range(5):
            start = int(random.choice([0, 400, 401, 800, len(text), random.integers(0, len(text) + 1)]))
            edits.append((start, int(random.choice([0, 1, 3, 900])), str(random.choice(["", "ta", " ", "word wo", "long " * 300]))))
        rows.append((i, text, edits))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    encoder = ChunkEncoder(read_vocabulary())
    before = count_tokens(docs)
    assert {r.doc_id: r.sums[1] for r in before.collect()} == {
        i: len(encoder.encode([text])[0]) // 4 for i, text, _ in rows}
    after = {r.doc_id: r for r in apply_edits(before).collect()}
    for i, text, edits in rows:
        assert (after[i].text or "") == (edited(text, edits) or "")
        assert after[i].sums[1] == len(encoder.encode([after[i].text])[0]) // 4 == sum(after[i].sums[len(after[i].sums) // 2:])
        assert sum(after[i].leaf_chars) == len(after[i].text or "")
    again = {r.doc_id: r for r in apply_edits(apply_edits(before)).collect()}
    assert all(r.sums[1] == len(encoder.encode([r.text])[0]) // 4 for r in again.values())


def test_small_edits_encode_little(spark):
    docs = spark.createDataFrame([(1, "word " * 20_000, [(50_000, 4, "other")])],
                                 "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    got = apply_edits(count_tokens(docs)).first()
    assert got.sums[1] == 20_000 and 0 < got.encoded_chars < 1500
    assert count_tokens(docs.limit(0)).count() == 0


def test_texts_that_grow_get_more_leaves(spark):
    # Made-up edits: one word grows to 100,000 characters, then single letters change.
    edits = "array(named_struct('start', {}, 'removed', 0, 'inserted', {})) AS edits"
    for joint in (" ", "\n", "\t"):
        docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
        grown = apply_edits(count_tokens(docs).selectExpr("*", edits.format(4, f"repeat('{joint}word', 20000)")))
        got = apply_edits(grown.drop("edits").selectExpr("*", edits.format(50_000, "' '"))).first()
        assert got.encoded_chars < 1500 and len(got.leaf_chars) > 200 and sum(got.leaf_chars) == len(got.text) == 100_005
        assert got.sums[1] == sum(got.sums[len(got.sums) // 2:]) == len(ChunkEncoder(read_vocabulary()).encode([got.text])[0]) // 4
