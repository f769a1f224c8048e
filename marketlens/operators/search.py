"""Search of document chunks by question: BM25 scores and the best passages of each question."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize
from marketlens.operators.text import document_chunks, tokens

QUESTIONS = ["return a damaged package", "harvest price forecast", "시장 가격", "Café customer service", "weekly demand trend"]


def document_question_search(uploads: DataFrame, questions: Sequence[str] = QUESTIONS, k: int = 5,
                             saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """The ``k`` chunks of all uploads that best match each question; chunks without any of its words are never listed.

    Words are counted inside each chunk's own row, and only words that some question holds leave it. Texts are tokenised once.
    The best chunks are chosen by their keys; only then are their texts fetched.
    """
    spark = uploads.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    asked = asked.select("question", F.explode(F.array_distinct(tokens("question"))).alias("word"))
    wanted = F.lit([r.word for r in asked.select("word").distinct().collect()]).cast("array<string>")  # the words of the questions alone

    words = document_chunks(uploads).select("upload_id", "chunk_index", tokens("chunk").alias("t"))
    found = F.transform(F.array_intersect("t", wanted), lambda w: F.struct(
        w.alias("word"), F.size(F.filter("t", lambda x: x == w)).alias("f")))
    chunks = materialize(words.select("upload_id", "chunk_index", F.size("t").alias("length"), found.alias("found")))
    whole = chunks.agg(F.struct(F.count("*").alias("chunks"), F.avg("length").alias("mean_length"))).scalar()
    hits = chunks.select("upload_id", "chunk_index", "length", F.inline("found"))
    rarity = hits.groupBy("word").agg(F.count("*").alias("n")).join(asked, "word")  # a row for each word of a question
    n, f = F.col("n"), F.col("f")
    gain = (F.log(1 + (whole["chunks"] - n + 0.5) / (n + 0.5)) * (saturation + 1) * f
            / (f + saturation * (1 - length_weight + length_weight * F.col("length") / whole["mean_length"])))
    scored = hits.join(F.broadcast(rarity), "word").groupBy("question", "upload_id", "chunk_index").agg(F.round(F.sum(gain), 6).alias("score"))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "upload_id", "chunk_index")
    best = materialize(scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    few = F.broadcast(best)  # k rows a question
    texts = document_chunks(uploads.join(few.select("upload_id").distinct(), "upload_id", "left_semi"))
    return texts.join(few, ["upload_id", "chunk_index"]).select("question", "rank", "upload_id", "chunk_index", "score", "chunk")


DOCUMENT_QUESTION_SEARCH_SQL = """WITH m AS (SELECT upload_id, '# ' || coalesce(nullif(filename, ''), 'document') || chr(10) || chr(10) || coalesce(data, '') AS md FROM uploads),
  s AS (SELECT upload_id, md, unnest(range(0, length(md), 800)) AS start FROM m WHERE length(md) > 0),
  c AS (SELECT upload_id, CAST(start / 800 AS INT) AS chunk_index, substring(md, start + 1, 1000) AS chunk FROM s),
  t AS (SELECT *, regexp_extract_all(lower(chunk), '[\\p{L}\\p{N}_]+') AS t FROM c),
  a AS (SELECT count(*) AS total, avg(len(t)) AS mean FROM t),
  w AS (SELECT upload_id, chunk_index, len(t) AS l, unnest(t) AS word FROM t),
  f AS (SELECT upload_id, chunk_index, l, word, count(*) AS f FROM w GROUP BY ALL),
  n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
  q AS (SELECT DISTINCT question, unnest(regexp_extract_all(lower(question), '[\\p{L}\\p{N}_]+')) AS word FROM (VALUES
    ('return a damaged package'), ('harvest price forecast'), ('시장 가격'), ('Café customer service'), ('weekly demand trend')) v(question)),
  r AS (SELECT question, upload_id, chunk_index,
    round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
    FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY 1, 2, 3),
  k AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY score DESC, upload_id, chunk_index) AS rank FROM r)
SELECT question, CAST(rank AS INT) AS rank, upload_id, chunk_index, score, chunk FROM k JOIN c USING (upload_id, chunk_index) WHERE rank <= 5"""
