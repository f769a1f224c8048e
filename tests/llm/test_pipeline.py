"""The stages of the corpus pipeline on small made-up documents, and the whole of it on tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def _text(seed: int) -> str:
    return " ".join(f"word{seed * 7919 * i % 1009}" for i in range(1, 80))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, _text(1)), (5, _text(1)), (5, _text(1)), (5, _text(2)), (7, _text(3)), (7, _text(3)), (None, _text(3)),
            (None, _text(4)), (None, _text(4)), (8, ""), (9, None), (6, _text(5))]
    docs = spark.createDataFrame([(i, t, "a", "en", 1) for i, t in rows], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, _text(1)), (5, _text(2)), (7, _text(3)), (None, _text(4)), (8, ""), (6, _text(5))], key=str)
    assert pipeline.drop_near_duplicates(spark, docs.where("false"), "").count() == 0


def test_repeated_lines_go_and_clean_documents_stay(spark):
    line = "this line stands in more than one document of the table"
    docs = spark.createDataFrame([(1, f"{line}\nfirst", "a", "en", 1), (2, f"{line}\nsecond", "a", "en", 1), (3, line, "a", "en", 1),
                                  (4, "", "a", "en", 0), (5, None, "a", "en", None)], SCHEMA)
    kept = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: (f"{line}\nfirst", len(line) + 6), 2: ("second", 6), 4: ("", 0), 5: (None, None)}


def test_copies_with_short_lines_go_whole(spark):
    text = "Title\n\nthe first long line of a text that is copied\nShort.\n\nEnd\nanother long line of the text that is copied\nBye"
    own = text.replace("Short.", "Own.").replace("Bye", "Bye\nMine")
    docs = spark.createDataFrame([(i, t, "a", "en", 1) for i, t in [(1, text), (2, text), (3, own), (4, "Title\nShort."), (5, "Title\nShort.")]], SCHEMA)
    kept = {r.doc_id: r.text for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept.keys() == {1, 3, 4, 5} and kept[1] == text and kept[4] == kept[5] == "Title\nShort."
    assert kept[3].split() == ["Own.", "Mine"]


def test_near_copies_go_whole_and_shared_footers_stay(spark):
    line = lambda doc, i: " ".join(f"w{random.Random(1000 * doc + i + j / 10).randrange(10 ** 6)}" for j in range(8))
    footer = [line(999, i) for i in range(6)]
    texts = {doc: [line(doc, i) for i in range(40)] for doc in range(30)}
    texts |= {100 + doc: [*lines[:doc], lines[doc].replace("w", "other", 1), *lines[doc + 1:]] for doc, lines in texts.items()}
    texts |= {200 + doc: [*(line(200 + doc, i) for i in range(4)), *footer] for doc in range(10)}
    docs = spark.createDataFrame([(i, "\n".join(t), "a", "en", 1) for i, t in texts.items()], SCHEMA)
    kept = {r.doc_id: r.text.split("\n") for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept.keys() == {*range(30), *range(200, 210)}
    assert all(kept[i] == texts[i] for i in [*range(30), 200]) and all(kept[i] == texts[i][:4] for i in range(201, 210))


def test_any_column_name_passes_through(spark):
    names = ["gone", "again", "_found", "found", "mix", "dropped", "repeats", "rest", "time", "before", "a.b"]
    text = "the cat and the dog ran over the hill with their friends"
    docs = spark.createDataFrame([(i, f"{text} {_text(i % 2)}", "a", "en", 1) for i in (1, 2, 3, 3)], SCHEMA)
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    for _, stage in pipeline.STAGES[:4]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r)[5:] for r in out.collect()} == {tuple(names)}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_whole_pipeline(spark, odd, name):
    folder = odd.removesuffix("odd") + name
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "source", "lang", "token_ids", "token_count"]
    assert out.where(F.col("token_count") != F.coalesce(F.size("token_ids"), F.lit(0))).count() == 0
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
