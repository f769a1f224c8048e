"""One clean table of produce quotes from everything the price scraper stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.prices import price_number, quote_day, weight_kg
from marketlens.sources.html import extract_html_tables

# The scraped tables' headers: date, item, variety, trading unit, grade, average price, price a day and a year earlier.
HEADERS = {"day": "DATE", "item": "품목", "variety": "품종", "unit": "거래단위", "grade": "등급", "price": "평균가격",
           "prev_day": "전일", "prev_year": "전년"}
QUOTE = ["quote_day", "item", "variety", "grade", "weight_kg", "price", "prev_day_price", "prev_year_price", "price_per_kg"]


def _filled(texts: str) -> Column:
    """The texts without white space at their ends; blank ones are null."""
    return F.transform(texts, lambda x: F.nullif(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""), F.lit("")))


def scraped_rows(dumps: DataFrame, pages: DataFrame) -> DataFrame:
    """Every data row of stored table dumps and pages: where and when it was found, its headers and its cells."""
    place = ["table_index", "row_index", "headers", "cells", "fetched_at"]
    dumped = dumps.select("dump_id", "table_index", "headers", "fetched_at", F.posexplode("data").alias("row_index", "cells"))
    found = extract_html_tables(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    return (dumped.select(F.lit("dump").alias("source"), F.col("dump_id").alias("source_id"), *place)
            .unionByName(found.select(F.lit("page").alias("source"), F.col("page_id").alias("source_id"), *place)))


def read_quotes(rows: DataFrame) -> DataFrame:
    """Scraped rows with their quote's columns and ``is_quote``; rows of blank cells alone are left out.

    A row's cells are named in order by the headers that are not blank; of a repeated header the first counts.
    """
    named = rows.withColumn("texts", _filled("cells")).where(F.exists("texts", lambda x: x.isNotNull()))
    named = named.withColumn("names", F.filter(_filled("headers"), lambda x: x.isNotNull()))
    cell = lambda header: F.get("texts", F.nullif(F.array_position("names", header), F.lit(0)).cast("int") - 1)
    named = named.select(*rows.columns, *[cell(header).alias(f"{name}_text") for name, header in HEADERS.items()])
    read = named.select(*rows.columns, quote_day("day_text").alias("quote_day"), F.col("item_text").alias("item"), F.col("variety_text").alias("variety"),
                        F.col("grade_text").alias("grade"), weight_kg("unit_text").alias("weight_kg"), price_number("price_text").alias("price"),
                        price_number("prev_day_text").alias("prev_day_price"), price_number("prev_year_text").alias("prev_year_price"))
    whole = F.col("quote_day").isNotNull() & F.col("item").isNotNull() & F.col("price").isNotNull() & (F.col("weight_kg") > 0)
    return read.select("*", F.try_divide("price", "weight_kg").alias("price_per_kg"), F.coalesce(whole, F.lit(False)).alias("is_quote"))


def distinct_quotes(read: DataFrame) -> DataFrame:
    """One row per distinct quote with the time it was first seen, however often and wherever it was scraped."""
    return read.where("is_quote").groupBy(*QUOTE).agg(F.min("fetched_at").alias("first_seen"))


def unread_rows(read: DataFrame) -> DataFrame:
    """The rows that are no quote, with their cells and source."""
    return read.where("NOT is_quote").select("source", "source_id", "table_index", "row_index", "headers", "cells", "fetched_at")
