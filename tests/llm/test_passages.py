"""Repeated passages against a dictionary of all word runs, on made-up documents."""

import hashlib
import re

import numpy as np

from payrisk.llm import passages


def brute_force(texts):
    """(words, removed, kept text) of each text, ids being positions."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for doc, words in enumerate(split):
        for start in range(len(words) - 19):
            run = tuple(words[start:start + 20])
            if run in seen:
                gone[doc].update(range(start, start + 20))
            seen.add(run)
    return [(len(w), len(g), " ".join(x for i, x in enumerate(w) if i not in g)) for w, g in zip(split, gone, strict=True)]


def test_removed_words_equal_those_of_all_runs(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(900)] + ["É", "ß."]
    make = lambda n: list(map(str, random.choice(words, n)))
    common, long = make(35), make(120)
    texts = ["", None, "short text", " ".join(make(19)), " ".join(["same"] * 70), "\t".join(long), " ".join(long).upper()]
    for i in range(60):
        place = int(random.integers(0, 100))
        texts.append(" ".join(make(30) + [common, common[:20], common[:19], long[place:place + 40]][i % 4] + make(5)
                              + (long[10:45] if i % 5 == 0 else []) + (common if i % 7 == 0 else []) + make(3)))
    texts += [texts[10], texts[10], " ".join(long[:60] + make(1) + long[61:])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, edge string").repartition(4)
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert [(got[i].n_words, got[i].n_removed, got[i].kept_text) for i in range(len(texts))] == brute_force(texts)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in got.values())


def test_odd_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeats(docs, keep_text=False).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 30)]
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_passages_that_stand_apart_in_the_owner_all_go(spark):
    def run(name, n=30):
        return " ".join(f"{name}{i}" for i in range(n))

    p, q, r = run("p"), run("q"), run("r", 200)
    texts = [" ".join((p, q, p, r)), " ".join((p, r)), " ".join((r, p, q))]
    got = passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(x.n_words, x.n_removed, x.kept_text) for x in sorted(got)] == brute_force(texts)
    assert sorted(got)[1].n_removed == 230


def test_texts_under_one_id_are_separate_owners(spark):
    words = [f"w{i}" for i in range(60)]
    halves = [" ".join(words[:40]), " ".join(["x"] * 21 + words[21:])]  # both at their own places in the whole
    docs = spark.createDataFrame([(1, halves[0]), (1, halves[1]), (2, " ".join(words))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in passages.remove_repeats(docs).collect()}
    assert got[2] == 60
