"""Question search over document chunks, and the table of scraped quotes."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import data_dir

from marketlens.operators import scraped, search
from marketlens.sources.html import parse_tables
from marketlens.sources.tables import SCHEMAS


def test_equal_chunks_rank_by_place_and_others_are_left_out(spark):
    rows = [(3, "a", "red fox"), (1, "a", "Red FOX"), (2, "b", "blue"), (4, None, None)]
    uploads = spark.createDataFrame(rows, "upload_id long, filename string, data string")
    found = search.document_question_search(uploads, ["fox fox", "...", "unseen"]).collect()
    assert sorted((r.question, r.rank, r.upload_id, r.chunk) for r in found) == [("fox fox", 1, 1, "# a\n\nRed FOX"), ("fox fox", 2, 3, "# a\n\nred fox")]


DAY, LATER = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
HEAD = [" DATE ", "", "품목", "거래단위", "품목", "평균가격"]  # made-up tables; a blank header names no cell


def test_quotes_count_once_and_unreadable_rows_are_kept_apart(spark):
    good = ["2024-04-30", "감자 ", "5kg", "ignored", "12,500"]
    dumps = [(1, 0, HEAD, [good, [" ", "", None], ["2024-04-30", "감자", "box", "", "12,500"]], LATER), (2, 0, HEAD, [good, []], DAY),
             (3, 0, [], [["x"]], DAY)]
    cells = "".join(f"<td>{c}</td>" for c in good)
    page = f"<table><tr>{''.join(f'<th>{h}</th>' for h in HEAD)}</tr><tr>{cells}</tr></table>"
    rows = scraped.scraped_rows(spark.createDataFrame(dumps, SCHEMAS["quote_dumps"]),
                                spark.createDataFrame([(9, "u", LATER, page)], SCHEMAS["quote_pages"]))
    read = scraped.read_quotes(rows).cache()
    assert [tuple(r) for r in scraped.distinct_quotes(read).collect()] == [
        (dt.date(2024, 4, 30), "감자", None, None, 5.0, 12500.0, None, None, 2500.0, DAY)]
    assert {(r.source, r.source_id, r.row_index) for r in scraped.unread_rows(read).collect()} == {("dump", 1, 2), ("dump", 3, 0)}
