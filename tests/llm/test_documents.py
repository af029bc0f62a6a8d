"""Corpus operators against brute-force versions on small made-up documents."""

import base64
import hashlib
import json
import re
import time
import zlib

import numpy as np
import pytest

from payrisk.llm import exact_dedup, fingerprints, language, mixing, packing, quality, secret_scan, tokens
from payrisk.llm.tokens import ChunkEncoder, read_vocabulary

SCHEMA = "doc_id long, text string, source string, size string, label string, block int"
# Made up for these tests: copies that differ in case, odd white space, an empty and a null text, a very long one.
TEXTS = ["Alpha beta gamma delta", "ALPHA beta gamma delta", "alpha BETA gamma delta", "Éa éa", "éa éa", "", None,
         "  one\ttwo\x0b three\n", "one two \x1c x", "word " * 30_000, "don't 12345 <|endoftext|> ok", "z",
         "the quick brown fox jumps over the lazy dog and runs away from the angry bear " * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 3, text, ("a", "b", None)[i % 3], "x", None, 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, repeated and null ids."""
    return spark.createDataFrame([(1, "a b", "s", "x", None, 1)] * 2 + [(None, "a b", None, "x", None, 1),
                                 (None, None, None, None, None, None), (1, "other", "s", "x", None, 1)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_are_labelled_like_a_dictionary_of_texts(docs):
    groups = {}
    for row in docs.collect():
        groups.setdefault(lower(row.text), []).append(row.doc_id)
    got = exact_dedup.label_copies(docs).collect()
    assert len(got) == len(TEXTS)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_one_row_of_each_text_stays_with_all_columns(docs, odd):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    kept = [r.doc_id for r in exact_dedup.label_copies(docs).where("kept").collect()]
    assert sorted(r.doc_id for r in left.collect()) == sorted(kept)
    assert sorted(lower(r.text) for r in exact_dedup.drop_copies(odd).collect()) == ["", "a b", "other"]
    assert exact_dedup.drop_copies(odd.limit(0)).count() == exact_dedup.label_copies(odd.limit(0)).count() == 0


@pytest.mark.parametrize("cached", [tokens.CACHED, 5])
def test_ids_equal_those_of_the_tokenizer(monkeypatch, cached):
    monkeypatch.setattr(tokens, "CACHED", cached)
    encoder = ChunkEncoder(read_vocabulary())
    whole = encoder._tokenizer
    random = np.random.default_rng(7)
    signs = [*"ab'sSreΣσςİıßÉéñ½²٣7_-!\"\t\n\r\v\x00\x1c\x1d\x85\xa0\u2028\u200b\u0301\u0345中文🙂\ufffd  ", "e\u0301", "'LL", "'re", "</w>", "<|", "endoftext|>"]
    for texts in [TEXTS, *(["".join(random.choice(signs, random.integers(1, 30))) for _ in range(40)] for _ in range(50))]:
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_pieces_rebuild_every_document(docs):
    encoder = ChunkEncoder(read_vocabulary())
    rows = docs.collect()
    want = {r.doc_id: ids + b"\1\0\0\0" for r, ids in zip(rows, encoder.encode([r.text for r in rows]), strict=True)}
    pieces = packing.pack_documents(docs, limit=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.ids) == 4 * p.length for p in pieces)
    for doc_id, ids in want.items():
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in mine) == ids and {p.doc_tokens for p in mine} == {len(ids) // 4}
        assert [p.start for p in mine] == [sum(q.length for q in mine[:i]) for i in range(len(mine))]


def test_sequences_lie_in_folders_of_one_length(docs, tmp_path):
    sequences = packing.pack_documents(docs, limit=64)
    back = packing.bucketed(sequences, str(tmp_path / "packed"))
    assert back.columns == sequences.columns
    assert sorted(back.drop("sequence_id").collect()) == sorted(sequences.drop("sequence_id").collect())
    lengths = {row.length for row in back.select("length").distinct().collect()}
    assert {f"length={n}" for n in lengths} == {path.name for path in (tmp_path / "packed").glob("length=*")}


def test_edited_texts_and_likeness(docs, odd):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert len(got) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1], strict=True):
        text, follow = row.text or "", after.text or ""
        cut = len(text) // 4
        assert got[row.doc_id].edited == text[:len(text) - cut] + follow[:cut]
        assert got[row.doc_id].n_chars == len(text)
        assert (got[row.doc_id].fingerprint == "") == (not text.strip(" \t\n\x0b\x0c\r"))
    last = got[rows[-1].doc_id]
    assert last.near_edited > 0.4 > last.near_next
    assert fingerprints.fingerprint_edits(odd).count() == 5
    assert fingerprints.fingerprint_edits(odd.limit(0)).count() == 0


def test_identifiers_may_lie_far_apart(spark):
    ids = [None, -(1 << 63), -5, 0, 7, (1 << 63) - 1]
    frame = spark.createDataFrame([(i, "abcd"[n % 4] * 8) for n, i in enumerate(ids)], "doc_id long, text string")
    got = {r.doc_id: r.edited for r in fingerprints.fingerprint_edits(frame).collect()}
    assert got == {i: "abcd"[n % 4] * 6 + "abcd"[(n + 1) % len(ids) % 4] * 2 for n, i in enumerate(ids)}


def test_every_window_keeps_its_rightmost_smallest_hash(spark):
    text = "a b a b a b c d e a b a b x y z a b a b a b c d e"
    frame = spark.createDataFrame([(text,)], "text string")
    kept = fingerprints.with_fingerprint(frame, "text", "marks").select(fingerprints.as_text("marks")).first()[0]
    words = text.split()
    pairs = [tuple(map(int, x.split(":"))) for x in kept.split()]
    assert [p for _, p in pairs] == sorted({p for _, p in pairs})
    # Equal word runs have equal hashes, and no window of four runs is without a kept one.
    by_run = {}
    for value, place in pairs:
        assert by_run.setdefault(tuple(words[place:place + 3]), value) == value
    places = [p for _, p in pairs]
    assert all(any(start <= p < start + 4 for p in places) for start in range(len(words) - 3))


def test_mix_meets_each_target_exactly(docs, odd):
    got = mixing.mix_sources(docs).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in got} == sizes
    by_source = {}
    for row in got:
        by_source.setdefault(row.source, []).append(row)
        assert 0 <= row.taken <= 2 * row["size"]
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.5
        assert rows[0].source_size == sum(r["size"] for r in rows) and rows[0].target <= 2 * rows[0].source_size + 1e-6
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(odd).count() == 5 and mixing.mix_sources(odd.limit(0)).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, 1.5, (5.0, 2.0, 1.0), 2).collect()}
    assert got == {"a": 20.0, "c": pytest.approx(200.0), None: pytest.approx(180.0), "b": pytest.approx(1400.0)}


def test_secrets_are_found_and_confirmed(spark):
    # All keys and tokens below are made up for this test.
    def der(tag, body):
        size = len(body)
        return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body

    number = der(2, b"\x01" * 100)
    private = der(0x30, der(2, b"\0") + number * 8)
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (
        json.dumps({"alg": "HS256"}).encode(), b'{"sub": "made up"}', b"signature"))
    wrapped = "\n".join(re.findall(".{1,64}", base64.b64encode(private).decode()))
    texts = ["é password = hunter2hunter2, Token:short", f"key\n{wrapped}\nThe end", private.hex(), f"see {token} now",
             "AKIA" + "ABCD1234" * 2, base64.b64encode(private[:-5]).decode(), "", None, "0" * 31, "eyJhbGciOiJ4In0"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found]
           for r in secret_scan.find_secrets(frame).collect()}
    assert got[0] == [("assign", "password = hunter2hunter2")]
    assert ("private_key", wrapped) in got[1]
    assert {kind for kind, _ in got[2]} == {"hex", "private_key"}
    assert got[3] == [("signed_token", token)]
    assert got[4] == [("access", texts[4])]
    assert got[5] == got[6] == got[7] == got[8] == got[9] == []


@pytest.mark.parametrize("filler", [100, 101, 102])  # with and without padding at the end
def test_keys_in_strings_and_indented_blocks_are_found(filler):
    # The key is made up for this test.
    private = b"\x30\x82" + (filler + 7).to_bytes(2, "big") + b"\x02\x01\x00\x30\x00\x04" + bytes([filler]) + b"\x07" * filler
    lines = re.findall(".{1,64}", base64.b64encode(private).decode())
    pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
    string = json.dumps({"private_key": pem})
    for text, joint in ((string, r"\n"), (json.dumps(string), r"\\n"), (json.dumps(pem.replace("\n", "\r\n")), r"\r\n"),
                        ("key: |\n" + re.sub("^", "    ", pem, flags=re.M), "\n    "),
                        ("key:\r\n\t" + "\r\n\t".join(lines) + "\r\nother: value", "\r\n\t"),
                        (r"key\n" + r"\n".join(lines) + r"\nThe end", r"\n")):
        found = [(kind, text[start:end]) for start, end, kind in secret_scan.confirmed_spans(text)]
        assert found == [("private_key", joint.join(lines))]


def test_every_line_may_begin_a_key():
    # Keys and tokens are made up for this test.
    def key(filler):
        return base64.b64encode(b"\x30" + bytes([filler + 7]) + b"\x02\x01\x00\x30\x00\x04" + bytes([filler]) + b"\x07" * filler).decode()

    keys = [key(filler) for filler in (39, 51, 90)]
    assert not any(k.endswith("=") for k in keys)
    wrapped = "\n".join(re.findall(".{1,64}", keys[2]))
    for lines in (keys, ["a1" * 20, *keys[:2]], ["word", "b2" * 30, keys[0], wrapped, "The end"]):
        text = "\n".join(lines)
        found = [text[start:end] for start, end, kind in secret_scan.confirmed_spans(text) if kind == "private_key"]
        assert found == [line for line in lines if line in (*keys, wrapped)]
    header = base64.urlsafe_b64encode(json.dumps({"alg": "x"}).encode()).decode().rstrip("=")
    text = f"www.site.{header}.body.sig and x{header}.body. end"
    assert [text[start:end] for start, end, _ in secret_scan.confirmed_spans(text)] == [f"{header}.body.sig", f"{header}.body."]


@pytest.mark.parametrize("part", ["eyJ", "eyJ.", "MIIB" + "A" * 60 + "\n", "M" * 64 + "\n", "b3BlbnNz" * 8 + "\n"])
def test_long_runs_take_time_in_proportion(part):
    def seconds(repeats):
        start = time.process_time()
        secret_scan.confirmed_spans(part * repeats)
        return time.process_time() - start

    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)


def test_sampling_a_class_leaves_the_meaning_of_a_score(spark):
    random = np.random.default_rng(4)
    # Made-up texts that say nothing about their label: the best score is the share of good ones.
    rows = [(i, " ".join(random.choice(["ab", "cd", "ef"], 8)), "1" if random.random() < 0.85 else "0") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    for most in (200, 4000):
        model = quality.fit_quality_model(table, rows_per_class=most)
        assert 0.75 < np.mean([model.score(text) for _, text, _ in rows]) < 0.93


def made_up_corpus(spark, n=400):
    """Two languages of invented syllables; every fourth text repeats or shouts."""
    random = np.random.default_rng(3)
    parts = {"aa": ["tha", "ing", "er", "wo"], "bb": ["öst", "que", "lla", "ño"]}
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(random.choice(parts[lang], 3)) for _ in range(30)]
        text = " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words)
        rows.append((i, text, lang, str(int(i % 4 > 0))))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")


def test_language_and_quality_of_unseen_texts(spark):
    corpus = made_up_corpus(spark)
    seen, unseen = corpus.where("doc_id < 300"), corpus.where("doc_id >= 300")
    model = language.fit_language_model(seen.selectExpr("doc_id", "text", "lang AS label"))
    got = language.identify_languages(unseen, model).join(unseen, "doc_id").collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    assert model.predict("12 34!") == model.predict("") == model.predict(None) == ("und", 0.0)
    rated = quality.fit_quality_model(seen.selectExpr("doc_id", "text", "quality AS label"))
    scored = quality.score_quality(unseen, rated)
    assert scored.columns == [*unseen.columns, "quality_score"]
    assert all((r.quality_score >= 0.5) == (r.quality == "1") for r in scored.collect())
    assert 0 <= rated.score(None) == rated.score("") <= 1
    none = seen.limit(0).selectExpr("doc_id", "text", "lang AS label")
    assert language.fit_language_model(none).predict("text") == ("und", 0.0)
    assert quality.fit_quality_model(none).score("text") == 0.5


def test_identifier_folds_follow_the_checksum(spark):
    from payrisk.llm.common import id_fold
    frame = spark.range(50)
    got = {r.id: r.fold for r in frame.select("id", id_fold(frame.id, 4).alias("fold")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 4 for i in range(50)}
