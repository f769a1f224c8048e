"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and the folder and returns a DataFrame. Held-out rows are set by
a checksum of the document's id, so that models can be judged on rows they have not seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import warc
from marketlens.llm.common import broadcast_if_small, long_texts, sample_each, table, word_count
from marketlens.llm.hashing import nearest
from marketlens.llm.language import Profiles, identify, learn_profiles
from marketlens.llm.lexical import ranked_search
from marketlens.llm.lines import dedup_lines
from marketlens.llm.mixing import mix_sources
from marketlens.llm.passages import cut_repeated_passages
from marketlens.llm.pieces import Vocabulary, decode, encode, load_vocabulary
from marketlens.llm.quality import quality_score, train_quality
from marketlens.llm.sharding import shard_by_bytes
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.topk import exact_top_k
from marketlens.llm.turns import find_faults, plan_repairs, repaired_turns
from marketlens.llm.vectors import usable_vectors
from marketlens.session import new_work_dir

PROFILE_DOCUMENTS = 5_000  # each language's profile is learned from about so many of its documents, or all if it has fewer
QUALITY_CUT = 0.3


def _remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def default_vocabulary() -> Vocabulary:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and the text that decoding them gives."""
    v = default_vocabulary()
    ids = long_texts(table(spark, data_dir, "documents")).select("doc_id", encode(F.col("text"), v).alias("token_ids"))
    return ids.select("doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("token_count"),
                      decode(F.col("token_ids"), v).alias("decoded"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being labelled good; a fifth of the ids is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = _remainder(5) == 0
    model = train_quality(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others, components in 256ths."""
    rows = usable_vectors(table(spark, data_dir, "embeddings"))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))
    found = exact_top_k(rows.where(F.col("id") % 50 == 0), rows, 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def language_profiles(docs: DataFrame) -> Profiles:
    """Profiles of all languages among the labelled documents that are not held out.

    At most about ``PROFILE_DOCUMENTS`` documents with a letter are read for each language, so a rare
    one keeps its profile however large the table is.
    """
    known = docs.where((_remainder(4) != 2) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    return learn_profiles(sample_each(known, "lang", F.xxhash64("doc_id", "text"), PROFILE_DOCUMENTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the ids is held out of the profiles."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"),
                        identify(F.col("text"), language_profiles(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the places of its lines that repeat an earlier line of the corpus within two edits.

    ``repeats`` has each line that is repeated anywhere, with its class and the document that keeps the first of it.
    """
    return dedup_lines(table(spark, data_dir, "documents")).select("doc_id", F.col("dropped").alias("repeated_lines"), "repeats")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 highest inner products of every 20th vector with all others."""
    rows = usable_vectors(table(spark, data_dir, "embeddings"))
    return nearest(rows.where(F.col("id") % 20 == 0), rows, 20)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    return docs.groupBy("source").count().select("source", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix as large as the corpus takes from every document, sources weighted 1, 2, 3 in turn."""
    docs = table(spark, data_dir, "documents")
    mixed = mix_sources(docs, source_weights(docs), word_count(F.col("text")), F.col("doc_id"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, equal pages once, and read the archives back.

    Of equal pages the one with the smallest id is stored whole; the others become records
    that refer to it. Payloads are read, and checked against their digests, only where stored.
    """
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    equal = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    equal = broadcast_if_small(equal.where("n > 1").select("digest", "first"), 500_000)
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = pages.withColumn("sha1", digest).join(equal, F.col("sha1") == F.col("digest"), "left").select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, name("first")).alias("refers_to"), "payload")
    warc.register(spark)
    path = new_work_dir(spark, "archive")
    records.write.format("warc").mode("append").save(path)

    archive = spark.read.format("warc").option("path", path)
    stored = archive.option("payload", "true").load().where(F.col("record_type") == "response")
    referring = archive.option("payload", "false").load().where(F.col("record_type") == "revisit")
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return stored.drop("payload").unionByName(referring.drop("payload")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes, each with 16 bytes of overhead.

    The order is by checksum of the text, which scatters documents but keeps equal texts together.
    """
    docs = table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length("text").alias("bytes"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed = shard_by_bytes(docs, 40, F.coalesce("bytes", F.lit(0)) + 16, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one already says, 13 or more in a row, and a checksum of the rest."""
    cut = cut_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.coalesce("cut.text", F.lit("")), 256).alias("kept_sha256"), "cut.passages")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item, to judge what a corpus knows of it."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 20)


def _checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read turn by turn, so that its length doesn't matter."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            found = []
            for of, role, text in zip(*(batch[c].to_pylist() for c in ("conversation", "role", "text"))):
                if of != now:
                    found += [(now, sha.hexdigest())] if sha else []
                    now, sha = of, sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conversation").type
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], kind), pa.array([x for _, x in found], pa.string())], ["of", "sha"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([sha.hexdigest()])], ["of", "sha"])

    kind = turns.schema["conversation"].dataType.simpleString()
    ordered = turns.select("conversation", "step", "role", "text").repartition("conversation").sortWithinPartitions("conversation", "step")
    return ordered.mapInArrow(digest, f"of {kind}, sha string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations``, its cheapest repair, and a checksum of the repaired turns.

    ``audit`` has one letter for each edit, see ``plan_repairs``. Conversations without turns have no faults and an empty repair.
    """
    faults = find_faults(turns)
    plan = plan_repairs(faults)
    sums = _checksums(repaired_turns(faults, plan))
    asked = conversations.select(F.struct(F.col("conv_id").alias("key")).alias("asked")).distinct()
    found = asked.join(plan, F.col("asked") == F.col("conversation"), "left").join(sums, F.col("asked") == F.col("of"), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    audit = F.coalesce(F.array_join("edits.edit", ""), F.lit(""))
    return found.select(F.col("asked.key").alias("conv_id"), *counts, audit.alias("audit"), F.coalesce("sha", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
