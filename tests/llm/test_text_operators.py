"""Text operators on small made-up rows: brute-force versions, exact round trips and odd input."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import jobs, language, lines, pieces, quality, simhash
from marketlens.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  blanks ", "tab\tand\r\nreturn", "▁ mark \0 nul", "😀 \U0001f9ff", "x" * 70_000, "word " * 20_000]


def _groups(n, linked):
    parent = list(range(n))
    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return [top(i) for i in range(n)]


# SimHash

def _slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if runs else 0


def test_fingerprint_matches_bit_by_bit_version():
    for text in [*ODD_TEXTS, "The cat SAT on the mat", "Ünder ÉCOLE école", "one two"]:
        assert simhash.simhash(text) % 2 ** 64 == _slow_simhash(text)


def test_fingerprint_links_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    prints = []
    for _ in range(60):
        prints.append(base := rng.getrandbits(64))
        for _ in range(rng.randint(0, 12)):
            prints.append(base := base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted({p - 2 ** 64 if p >> 63 else p for p in prints})
    monkeypatch.setattr(simhash, "BLOCK", 5)  # so that groups are split into blocks
    found = {r.node: r.root for r in connected_components(simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"))).collect()}
    expect = _groups(len(prints), lambda i, j: ((prints[i] ^ prints[j]) % 2 ** 64).bit_count() <= 3)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in expect]


def test_near_duplicates_with_odd_rows(docs):
    rows = [(i + 1, t) for i, t in enumerate(ODD_TEXTS)] + [(1, None), (None, "a"), (50, "A")]
    found = simhash.near_duplicates(docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r.component for r in found if r.fp == 0} == {1}  # null, empty and blank texts
    assert {r.component for r in found if r.doc_id in (5, 50, None)} == {5}
    assert simhash.near_duplicates(docs([])).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1400)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(1000, 1400))}


# Lines

def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _changed(rng, text, most):
    out = list(text)
    for _ in range(rng.randint(0, most)):
        i = rng.randint(0, len(out))
        out[i:i + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
    return "".join(out)


def test_edit_distance_matches_full_table():
    rng = random.Random(2)
    for _ in range(3000):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(0, 14)))
        b = _changed(rng, a, 5)
        assert [lines.within_edits(a, b, k) for k in range(4)] == [_edits(a, b) <= k for k in range(4)]


def test_near_lines_match_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    texts = []
    for _ in range(25):
        base = "".join(rng.choice("abcdefgh é") for _ in range(rng.randint(12, 40)))
        texts += [base] + [base := _changed(rng, base, 4) for _ in range(rng.randint(0, 6))]
    texts = sorted(set(texts))
    monkeypatch.setattr(lines, "BLOCK", 3)
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "id long, line string")
    found = {r.node: r.root for r in connected_components(lines.near_lines(rows, 2)).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == _groups(len(texts), lambda i, j: _edits(texts[i], texts[j]) <= 2)


def test_first_of_equal_and_near_lines_stays(docs):
    long = "This notice of sixty and more characters stands at the end of every page."
    rows = [(3, f"own text of the third one\n{long}"), (1, f"{long}\nshort\n  own text of the first one"), (2, f"short\n{long[:-1]}!!"),
            (4, long + "\n" + long), (5, None), (6, ""), (7, "own text of the third one")]
    out = {r.doc_id: (r.text, r.dropped) for r in lines.dedup_lines(docs(rows)).collect()}
    assert out[1] == (rows[1][1], []) and out[5] == (None, []) and out[6] == ("", [])
    assert out[2] == ("short", [1]) and out[3] == ("own text of the third one", [1])
    assert out[4] == ("", [0, 1]) and out[7] == ("", [0])
    assert lines.dedup_lines(docs([])).count() == 0


def test_near_lines_of_the_least_length_repeat(docs):
    rows = [(1, "All rights kept 2019"), (2, "All rights kept 2020"), (3, "All rights kept, 2019."), (4, "All rights sold 2019")]
    assert {r.doc_id: r.dropped for r in lines.dedup_lines(docs(rows)).collect()} == {1: [], 2: [0], 3: [0], 4: []}


def test_repeats_name_their_class_and_first_document(spark, tmp_path):
    one, two = "the first line that several documents hold", "quite another sentence, also in more than one"
    texts = {1: f"{one}\nShare", 2: f"Share\n{two}", 3: f"{one}!\nShare\n{two}", 4: f"Share\n{two}\nalone in the whole of the table", 5: "Share", 6: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in jobs.repeated_document_lines(spark, str(tmp_path)).collect()}
    assert {i: r.repeated_lines for i, r in out.items()} == {1: [], 2: [], 3: [0, 1, 2], 4: [0, 1], 5: [], 6: []}
    assert {i: [(x.place, x.kept_in) for x in r.repeats] for i, r in out.items()} == {
        1: [(0, 1), (1, 1)], 2: [(0, 2), (1, 2)], 3: [(0, 1), (1, 1), (2, 2)], 4: [(0, 2), (1, 2)], 5: [], 6: []}
    classes = {i: [x["class"] for x in r.repeats] for i, r in out.items()}
    assert classes[3] == [*classes[1], classes[2][1]] and classes[4] == classes[2] and len({*classes[1], *classes[2]}) == 4


# Pieces

@pytest.fixture(scope="module")
def vocabulary():
    return jobs.default_vocabulary()


def test_encoding_and_back_is_exact(docs, vocabulary):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, "An ordinary sentence, with Größe und garçon."])]
    ids = docs(rows).select("doc_id", "text", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    for r in ids.select("*", pieces.decode(F.col("ids"), vocabulary).alias("back")).collect():
        assert r.back == r.text and (r.ids is None) == (r.text is None)


def test_best_cut_scores_as_high_as_any(spark):
    rng = np.random.default_rng(1)
    inner = ["a", "b", "ab", "ba", "aba", "bab", "abab", "▁", "▁a", "▁ab", "▁▁"]
    vocab = pieces.vocabulary([("<unk>", 0.0), *[(p, float(s)) for p, s in zip(inner, -rng.uniform(1, 9, len(inner)))]])
    table = pieces.WordTable(vocab)

    def best(text):
        top = [0.0] + [-np.inf] * len(text)
        for j in range(1, len(text) + 1):
            for i in range(j):
                if (piece := text[i:j].replace(" ", "▁")) in inner:
                    top[j] = max(top[j], top[i] + vocab.scores[inner.index(piece) + 1])
            if text[j - 1] not in "ab ":
                top[j] = top[j - 1]
        return top[-1]

    for _ in range(300):
        text = "".join(rng.choice(list("ab ")) for _ in range(rng.integers(1, 15)))
        ids, _ = table.encode([text])
        assert vocab.scores[ids].sum() == pytest.approx(best(" " + text))
    assert table.encode(["azb"])[0].tolist().count(0) == 1  # no byte pieces: the unknown piece


# Classifiers

def test_language_profiles_on_odd_and_plain_text(spark, docs):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([
        ("the cat and the dog ran over the hill with their friends", "en"), ("der Hund und die Katze liefen über den Hügel", "de"),
        (None, "en"), ("the other", None)] * 3)]
    profiles = language.learn_profiles(docs(rows), language="source")
    assert profiles.languages == ["de", "en"]
    asked = docs([(1, "the friends and the other dog"), (2, "die Katze und der Hügel"), *[(9, t) for t in [None, "", "12 + 3", "\n"]]])
    found = asked.select("doc_id", language.identify(F.col("text"), profiles).alias("f")).collect()
    assert [(r.doc_id, r.f.language) for r in found] == [(1, "en"), (2, "de"), *[(9, "und")] * 4]
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = language.learn_profiles(docs([]), language="source")
    assert asked.select(language.identify(F.col("text"), nothing)["language"].alias("x")).distinct().collect()[0].x == "und"


def test_rare_language_keeps_its_profile(spark, monkeypatch):
    monkeypatch.setattr(jobs, "PROFILE_DOCUMENTS", 20)
    rows = [(i, "the cat and the dog", "en") for i in range(4000)] + [(i, "der Hund und die Katze", "de") for i in range(4000, 4004)]
    rows += [(i, "12", "fr") for i in range(5000, 6000)] + [(i, "le chat et le chien", "fr") for i in range(6000, 6004)]
    profiles = jobs.language_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles.languages == ["de", "en", "fr"]


def test_ngram_counts_in_pieces_match_whole(monkeypatch):
    text = "Größe, 12 words; and some more of them " * 5
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "PIECE", 7)
    for a, b in zip(whole, language.ngram_counts(text)):
        assert np.array_equal(a, b)


def test_quality_model_without_examples_and_on_odd_text(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality.train_quality(docs([(1, "a")]), labels)
    scores = docs([(i, t) for i, t in enumerate(ODD_TEXTS)]).select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert {r.s for r in scores} == {0.5}


def test_held_out_accuracy(spark, large):
    found = jobs.document_languages(spark, large).where("held_out").join(spark.read.parquet(f"{large}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    scored = jobs.document_quality(spark, large).where("held_out").join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id")
    right = scored.where("quality is not null").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("r"))
    assert all(r.r > 0.85 for r in right.collect())


@pytest.fixture(scope="module")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
