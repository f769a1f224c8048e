"""Repeated passages, lexical search and conversation repair against plain versions on small made-up rows."""

from __future__ import annotations

import heapq
import math
import random
import re
from collections import Counter

import pytest

from marketlens.llm import jobs, lexical, turns
from marketlens.llm.passages import cut_repeated_passages

# Passages


def _cut(rows):
    words = [(key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, w in words:
        for i in range(len(w) - 12):
            window = tuple(w[i:i + 13])
            first[window] = min(key, first.get(window, key))
    out = []
    for key, w in words:
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < key for j in range(i, i + 13)}
        out.append((key, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out)


def test_passages_match_a_plain_search(docs):
    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdé") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(str(rng.randrange(10 ** 6)) for _ in range(rng.randint(0, 15))) for _ in range(5)]
        rows.append((i, rng.choice([" ", "\n", "  ", "\t"]).join(parts)))
    rows += [(200, rows[0][1]), (201, rows[0][1] * 3), (202, ""), (203, None), (204, "x " * 3000), (205, "x " * 12), (206, "x y " * 13)]
    rows += [(7, " ".join(["again"] * 20)), (7, " ".join(["again"] * 20))]  # equal keys take nothing from each other
    found = cut_repeated_passages(docs(rows))
    assert found.columns == ["doc_id", "source", "size", "position", "text", "cut"]
    got = sorted((r.doc_id, r.cut.n_words, r.cut.n_removed, r.cut.text or "") for r in found.collect())
    assert got == _cut(rows)
    assert cut_repeated_passages(docs([])).count() == 0


def test_passages_name_their_first_document(docs):
    one, two = (" ".join(f"{x}{i}" for i in range(15)) for x in "ab")
    found = {r.doc_id: r.cut for r in cut_repeated_passages(docs([(1, one), (2, two), (3, f"start {one} {two} end"), (None, one)])).collect()}
    assert [tuple(p) for p in found[3].passages] == [(1, 15, 1), (16, 15, 2)] and found[3].text == "start end"
    assert [tuple(p) for p in found[None].passages] == [(0, 15, 1)] and found[1].passages == []


# Search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _ranks(docs, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: TERM.findall((text or "").translate(lower))
    counts = [(key, Counter(split(text))) for key, text in docs if split(text)]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 75 + 25 * sum(c.values()) * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in split(text) if t in c), key))
        out += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k]) if score]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 4])
def test_search_matches_scoring_every_document(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK", block)
    rng = random.Random(4)
    words = ["the", "The", "straße", "ÉTÉ", "x1", "don't", "漢字", *[f"w{i}" for i in range(60)]]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(words[min(int(rng.expovariate(0.08)), 66)] for _ in range(n))
    rows = [(i, text(rng.choice([0, 1, 3, 8, 8, 8, 30, 200]))) for i in range(300)]
    rows += [(1000 + i, rows[5][1] + " w1") for i in range(40)] + [(2000, None), (2001, "!?")]
    items = [(i, text(rng.randint(1, 12))) for i in range(20)] + [(50, "nowhere"), (51, ""), (52, None), (53, "w1 w1 W1")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")  # an equal row counts once
    assert sorted(tuple(r) for r in lexical.ranked_search(docs(rows), asked, 7).collect()) == _ranks(rows, items, 7)
    assert lexical.ranked_search(docs([]), asked, 7).count() == 0 and lexical.ranked_search(docs(rows), asked.limit(0), 7).count() == 0


# Turns


def _cheapest(codes):
    """All edits in order of cost and letters, tried on the roles they leave."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, place, roles = heapq.heappop(heap)
        if place == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (place, roles[-1:]) in done:
            continue
        done.add((place, roles[-1:]))
        edits = [("I", 0, role, 2) for role in "ua"]
        if place < len(codes):
            edits.append(("D", 1, "", 3))
            if (code := codes[place]) != "x":
                more = int(code.isupper())
                edits += [("K", 1, code.lower(), more), *[("R", 1, role, 2 + more) for role in "ua"]]
        for letter, passed, role, more in edits:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, letters + letter, place + passed, roles + role))


def test_repairs_are_the_cheapest_and_first_by_letters():
    rng = random.Random(5)
    for _ in range(1500):
        codes = "".join(rng.choice(rng.choice(["ua", "suaSUAoOx"])) for _ in range(rng.randint(0, 9)))
        assert turns.cheapest_edits(codes) == _cheapest(codes)
    assert turns.cheapest_edits("ua" * 20_000) == (0, "K" * 40_000)


def test_faults_and_repair_of_made_up_chats(spark):
    chats = [  # invented for this test
        (1, 0, "system", "Be short."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "What is it?"), (2, 3, "user", "What is it?"), (2, 4, "assistant", "It is"),
        (3, None, "user", None), (3, 5, None, "Who?"), (4, 1, "assistant", "Yes."), (None, 1, "user", "No id."), (None, 2, "assistant", "Right.")]
    rows = spark.createDataFrame([(*r, "x") for r in chats], "conv_id long, turn long, role string, text string, place string")
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in jobs.conversation_repairs(rows, asked).collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    faults = turns.find_faults(rows)
    left = turns.repaired_turns(faults, turns.plan_repairs(faults)).where("conversation.key = 4").orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in left] == [("I", None, "user", ""), ("K", 1, "assistant", "Yes.")]
    assert turns.plan_repairs(turns.find_faults(rows.limit(0))).count() == 0
