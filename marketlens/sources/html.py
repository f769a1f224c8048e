"""Tables and price blocks extracted from stored web pages.

Pages are parsed with the standard library's ``html.parser`` inside ``mapInPandas``: each
page is parsed once, on the executor that holds it. Only pages whose text mentions a table
or a price block reach Python at all; the rest are filtered out in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("table_index", T.IntegerType()),
    T.StructField("row_index", T.IntegerType()), T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

BLOCK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


class _Table:
    """One table element while its page is read: the open row and cell, and what is complete."""

    def __init__(self):
        self.th: list[str] = []
        self.head_td: list[str] = []
        self.rows: list[list[str]] = []
        self.in_head = False
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.cell_tag = "td"

    def end_cell(self) -> None:
        if self.cell is not None:
            into = self.th if self.cell_tag == "th" else self.head_td if self.in_head else self.row
            into.append("".join(self.cell).strip())
            self.cell = None

    def end_row(self) -> None:
        self.end_cell()
        if self.row:
            self.rows.append(self.row)
        self.row = None


class _PageParser(HTMLParser):
    """Collects every table and the texts of the divs of one class.

    End tags of cells, rows and sections may be missing: the next one's start, or the
    table's end, ends them. A table inside a cell is a table of its own; its text
    also belongs to that cell.
    """

    def __init__(self, div_class: str | None = None):
        super().__init__(convert_charrefs=True)
        self.div_class = div_class
        self.tables: list[_Table] = []
        self.open_tables: list[_Table] = []
        self.divs: list[list[str]] = []
        self.open_divs: list[list[str] | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(_Table())
            self.open_tables.append(self.tables[-1])
        elif tag == "div":
            wanted = self.div_class in (dict(attrs).get("class") or "").split()
            self.open_divs.append([] if wanted else None)
            if wanted:
                self.divs.append(self.open_divs[-1])
        elif self.open_tables:
            table = self.open_tables[-1]
            if tag in ("thead", "tbody", "tfoot"):
                table.end_row()
                table.in_head = tag == "thead"
            elif tag == "tr":
                table.end_row()
                table.row = []
            elif tag in ("td", "th"):
                table.end_cell()
                table.row = [] if table.row is None else table.row
                table.cell, table.cell_tag = [], tag

    def handle_endtag(self, tag):
        if tag == "div" and self.open_divs:
            self.open_divs.pop()
        elif self.open_tables:
            table = self.open_tables[-1]
            if tag in ("td", "th"):
                table.end_cell()
            elif tag in ("tr", "thead", "tbody", "tfoot", "table"):
                table.end_row()
                table.in_head &= tag == "tr"
            if tag == "table":
                self.open_tables.pop()

    def handle_data(self, data):
        for text in [t.cell for t in self.open_tables] + self.open_divs:
            if text is not None:
                text.append(data)

    def close(self):
        super().close()
        for table in self.open_tables:
            table.end_row()


def _parse(html: str | None, div_class: str | None = None) -> _PageParser:
    page = _PageParser(div_class)
    page.feed(html or "")
    page.close()
    return page


def parse_tables(html: str | None) -> list[tuple[list[str], list[list[str]]]]:
    """(headers, rows) of every table of a page in document order."""
    return [(t.th or t.head_td, t.rows) for t in _parse(html).tables]


def parse_blocks(html: str | None, div_class: str) -> list[tuple[int, str]]:
    """Position and trimmed text of the non-empty divs of a class; empty ones count in the positions."""
    texts = ("".join(d).strip() for d in _parse(html, div_class).divs)
    return [(i, text) for i, text in enumerate(texts) if text]


def _tables_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for ti, (headers, rows) in enumerate(parse_tables(html)):
                for ri, cells in enumerate(rows):
                    out.append((page_id, ti, ri, headers, cells))
        yield pd.DataFrame(out, columns=[f.name for f in TABLE_SCHEMA.fields])


def extract_html_tables(pages: DataFrame) -> DataFrame:
    """One row per data row of every table: page_id, table_index, row_index, headers, cells."""
    candidates = pages.where(F.lower(F.col("html")).contains("<table")).select("page_id", "html")
    return candidates.mapInPandas(_tables_of, TABLE_SCHEMA)


def extract_html_blocks(pages: DataFrame, div_class: str = "price-block") -> DataFrame:
    """For pages without a table: position and trimmed text of each non-empty div of a class."""
    lower = F.lower(F.col("html"))
    candidates = pages.where(~lower.contains("<table") & lower.contains(div_class.lower())).select("page_id", "html")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [(pid, i, text) for pid, html in zip(pdf["page_id"], pdf["html"])
                   for i, text in parse_blocks(html, div_class)]
            yield pd.DataFrame(out, columns=[f.name for f in BLOCK_SCHEMA.fields])

    return candidates.mapInPandas(blocks, BLOCK_SCHEMA)


def flatten_table_dump(dumps: DataFrame) -> DataFrame:
    """One row per stored data row; cells named by header only when the counts match.

    When a header repeats, the map keeps the cell of its last occurrence.
    """
    rows = dumps.select("dump_id", "table_index", "headers", F.posexplode("data").alias("row_index", "cells"))
    n = F.size("headers")
    entries = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
        F.element_at("headers", i).alias("key"), F.element_at("cells", i).alias("value"), i.alias("pos")))
    # Keep an entry only at the last position of its header.
    last = F.filter(entries, lambda e: (n + 1 - F.array_position(F.reverse("headers"), e["key"])) == e["pos"])
    record = F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))
    empty = F.create_map().cast("map<string,string>")
    record = F.when(n == 0, empty).otherwise(record)
    return rows.select("dump_id", "table_index", F.col("row_index").cast("int").alias("row_index"), "cells",
                       F.when(n == F.size("cells"), record).alias("record"))


FLATTEN_TABLE_DUMP_SQL = """WITH r AS (SELECT dump_id, table_index, headers, unnest(data) AS cells,
    generate_subscripts(data, 1) - 1 AS row_index FROM quote_dumps)
SELECT dump_id, table_index, CAST(row_index AS INT) AS row_index, cells,
  CASE WHEN len(headers) = len(cells) THEN map_from_entries(list_transform(list_filter(
    list_transform(range(1, len(headers) + 1), lambda i: {'k': headers[i], 'v': cells[i], 'p': i}),
    lambda e: len(headers) + 1 - list_position(list_reverse(headers), e.k) = e.p), lambda e: {'k': e.k, 'v': e.v})) END AS record
FROM r"""
