"""Page tables and table dumps: hand-made pages, an exact round trip, and reference SQL."""

from __future__ import annotations

import html as htmllib

import pytest
from oracle import data_dir
from marketlens.sources import html

# A made-up page for the test, with header cells in thead, markup inside cells, entities,
# an empty row, a table without data rows and price blocks.
PAGE = """<html><body>
<table><thead><tr><td> Day </td><td>Item</td></tr></thead>
<tbody><tr><td> 2024-01-02 </td><td><b>Apple</b> &amp; pear</td></tr><tr></tr>
<tr><td>2024-01-03</td><td>  </td></tr></tbody></table>
<table><tr><th>only</th></tr></table>
<div class="price-block"> 1,000 </div><div class="price-block">  </div><div class="ad">x</div>
</body></html>"""


def test_hand_made_page():
    tables = html.parse_tables(PAGE)
    assert tables[0] == (["Day", "Item"], [["2024-01-02", "Apple & pear"], ["2024-01-03", ""]])
    assert tables[1] == (["only"], [])
    assert html.parse_blocks(PAGE, "price-block") == [(0, "1,000")]


def test_end_tags_may_be_missing():
    """Made-up markup as browsers accept it: cells, rows and sections end where the next begins."""
    page = "<table><thead><tr><th>Day<th>Price<tbody><tr><td>1<td>2<tr><td>3<td>4</table>"
    assert html.parse_tables(page) == [(["Day", "Price"], [["1", "2"], ["3", "4"]])]
    assert html.parse_tables("<table><thead><tr><td>a<tbody><tr><td>b") == [(["a"], [["b"]])]
    assert html.parse_tables("<table><td>loose</td></table>") == [([], [["loose"]])]


def test_nested_tables_keep_their_own_cells():
    page = ("<table><tr><th>h</th></tr><tr><td>a <table><tr><td>inner</td></tr></table> b</td><td>c</td></tr>"
            "<tr><td>d</td></tr></table>")
    assert html.parse_tables(page) == [(["h"], [["a inner b", "c"], ["d"]]), ([], [["inner"]])]


def test_block_positions_count_empty_blocks():
    page = "<div class='price-block'> </div><div class='x price-block'>1<div>2</div></div>3<div class='price-block'>4</div>"
    assert html.parse_blocks(page, "price-block") == [(1, "12"), (2, "4")]


def test_round_trip_of_rendered_tables(spark):
    rows = [["2024-01-0%d" % i, "무 <%d>" % i, "1,%03d" % i] for i in range(1, 6)]
    body = "".join("<tr>" + "".join(f"<td> {htmllib.escape(c)} </td>" for c in r) + "</tr>" for r in rows)
    page = f"<table><tr><th>DATE</th><th>품목</th><th>가격</th></tr>{body}</table>"
    df = spark.createDataFrame([(7, page)], "page_id long, html string")
    got = sorted((r.row_index, r.cells, r.headers) for r in html.extract_html_tables(df).collect())
    assert got == [(i, r, ["DATE", "품목", "가격"]) for i, r in enumerate(rows)]


def test_dump_records_keep_the_last_repeated_header(spark):
    df = spark.createDataFrame([(1, 0, ["a", "", "a"], [["1", "2", "3"], ["x"], []])],
                               "dump_id long, table_index int, headers array<string>, data array<array<string>>")
    got = {r.row_index: (r.cells, r.record) for r in html.flatten_table_dump(df).collect()}
    assert got[0] == (["1", "2", "3"], {"a": "3", "": "2"})
    assert got[1] == (["x"], None)
    assert got[2] == ([], None)
