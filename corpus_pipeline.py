"""From raw documents to token ids: the corpus operators in the order a training set is made.

Each stage takes the session, the documents its predecessor kept, and the folder of tables. ``run``
writes every stage's result to the shared work folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jobs
from marketlens.llm.common import broadcast_if_small, long_texts, table, word_count
from marketlens.llm.language import UNDETERMINED, identify
from marketlens.llm.lines import dedup_lines
from marketlens.llm.mixing import mix_sources
from marketlens.llm.pieces import encode
from marketlens.llm.simhash import near_duplicates
from marketlens.session import new_work_dir

READ = ["doc_id", "text", "source"]  # the columns that stages read
COPIED_SHARE = 0.8  # a document is a near copy if so much of it stays in another one
LEAST_COPIED_LINES = 3  # fewer repeated lines are a shared notice, not a copy
LEAST_LANGUAGE_SCORE = 0.3  # text in none of the known languages scores near 0


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads in one, ``rest``, so that no name can clash with a stage's own."""
    return docs.select(*READ, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in READ]).alias("rest"))


def _together(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    return found.select(*[changed.get(c, F.col(c) if c in READ else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found."""
    found = _apart(long_texts(docs)).withColumn("found", identify(F.col("text"), jobs.language_profiles(docs)))
    kept = found.where((F.col("found.language") != UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return _together(kept, docs, lang=F.col("found.language"))


def _most_from_one(repeats: Column, own: Column) -> Column:
    """How many of a document's repeated lines stay in the same other document."""
    elsewhere = F.filter(repeats, lambda x: ~x["kept_in"].eqNullSafe(own))
    start = F.struct(F.lit(None).cast("long").alias("doc"), F.lit(0).alias("run"), F.lit(0).alias("most"))

    def count(seen: Column, doc: Column) -> Column:
        run = F.when(doc.eqNullSafe(seen["doc"]), seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(doc.alias("doc"), run.alias("run"), F.greatest(run, seen["most"]).alias("most"))

    return F.aggregate(F.array_sort(F.transform(elsewhere, lambda x: x["kept_in"])), start, count)["most"]


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents that are hardly more than a copy.

    A document goes whole if nothing but repeated lines was in it, or if one other document keeps nearly all its lines and text,
    ``LEAST_COPIED_LINES`` at least: the scrap of a near copy says nothing by itself.
    """
    found = dedup_lines(_apart(docs).withColumn("before", F.char_length("text")))
    copied = F.size("dropped")
    empty = (copied > 0) & (F.btrim("text", F.lit(" \n")) == "")
    left = F.size(F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" ")) != ""))
    scrap = ((copied >= LEAST_COPIED_LINES) & (F.char_length("text") <= (1 - COPIED_SHARE) * F.col("before"))
             & (_most_from_one(F.col("repeats"), F.col("doc_id")) >= COPIED_SHARE * (copied + left)))
    return _together(found.where(~F.coalesce(empty | scrap, F.lit(False))), docs, n_chars=F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id, null ids last.

    Documents that share an id are told apart by their texts; of rows alike in both, one stays.
    """
    document = F.xxhash64("doc_id", "text")
    at = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", document.alias("document"))
    groups = near_duplicates(docs.select(at.alias("at"), "text"), key="at")
    rows = groups.groupBy("at", "component").count()
    gone = rows.where(F.col("at") != F.col("component")).select(F.col("at.document").alias("gone"))
    again = rows.where((F.col("at") == F.col("component")) & (F.col("count") > 1)).select(F.col("at.document").alias("again"))
    kept = _apart(docs).join(broadcast_if_small(gone, 1_000_000), document == F.col("gone"), "left_anti")
    again = broadcast_if_small(again, 1_000_000)
    if again.isEmpty():
        return _together(kept, docs)
    once = kept.join(again, document == F.col("again")).dropDuplicates(["again"])
    return _together(kept.join(again, document == F.col("again"), "left_anti").union(once.drop("again")), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target shares: documents are left out, or repeated up to three times."""
    mixed = mix_sources(_apart(docs), jobs.source_weights(docs), word_count(F.col("text")), F.col("doc_id"))
    return _together(mixed.select("*", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))).alias("time")), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    ids = long_texts(docs).select("doc_id", "source", "lang", encode(F.col("text"), jobs.default_vocabulary()).alias("token_ids"))
    return ids.withColumn("token_count", F.coalesce(F.size("token_ids"), F.lit(0)))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
