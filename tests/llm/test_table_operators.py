"""Sharding, mixing, vector search and web archives against plain Python on small made-up rows."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hashing, jobs, mixing, sharding, topk, vectors, warc
from marketlens.session import new_work_dir


def test_shards_are_contiguous_balanced_and_gapless(docs):
    rows = [(i % 997, "x" * (i * 37 % 400) if i % 50 else None) for i in range(3000)]
    out = sharding.shard_by_bytes(docs(rows), 7, F.octet_length("text") + 1, ["doc_id"], keep=["position"]).collect()
    assert len(out) == 3000
    sizes = [sum(r["size"] for r in out if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 401
    for s in range(7):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(sum(r.shard == s for r in out)))
    placed = [(r.shard, r.slot, r.doc_id) for r in out]
    assert [p[2] for p in sorted(placed)] == sorted(p[2] for p in placed)
    assert sharding.shard_by_bytes(docs([]), 7, F.lit(1), ["doc_id"]).count() == 0
    assert sharding.shard_by_bytes(docs([(None, None)]), 7, F.lit(None), ["doc_id"]).count() == 1


def _targets(sizes, weights, budget, most):
    capped = {}
    while True:
        rest = {s for s in sizes if s not in capped}
        share = (budget - sum(capped.values())) / (sum(weights[s] for s in rest) or 1)
        over = {s: sizes[s] * most for s in rest if share * weights[s] > sizes[s] * most}
        if not over:
            return capped | {s: share * weights[s] for s in rest}
        capped |= over


def test_mix_reaches_targets_and_repeats_agree(spark, docs):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 9)), s) for i, s in enumerate(["hot"] * 1500 + ["a"] * 60 + [None] * 400 + ["b"] * 300)]
    table = docs(rows)
    mix = lambda: {r.doc_id: r.mix for r in mixing.mix_sources(table, jobs.source_weights(table), jobs.word_count(F.col("text")), F.col("doc_id")).collect()}
    first = mix()
    assert first == mix() and len(first) == len(rows)
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", "hot", None)}
    targets = _targets(sizes, {"a": 1, "b": 2, "hot": 3, None: 1}, sum(sizes.values()), 3)
    for s in sizes:
        mine = [first[i] for i, _, x in rows if x == s]
        assert mine[0].target == pytest.approx(targets[s]) and mine[0].source_size == sizes[s]
        assert sum(m["size"] * m.copies for m in mine) == pytest.approx(targets[s], abs=12)
        assert max(m.copies for m in mine) <= 3
    assert mixing.mix_sources(docs([]), jobs.source_weights(docs([])), F.lit(1), F.col("doc_id")).count() == 0
    assert mixing.mix_sources(docs([(1, None, "a")]), jobs.source_weights(docs([(1, None, "a")])), F.lit(None), F.col("doc_id")).count() == 1


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(900, 12)) * rng.lognormal(0, 0.7, (900, 1)) * np.linspace(2, 0.2, 12)
    base[100:140] = base[100]  # ties
    data = [(i, v.tolist()) for i, v in enumerate(base)]
    data += [(2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12), (2004, []), (2005, [1.0])]
    return base, spark.createDataFrame(data, "vec_id long, embedding array<double>")


def _brute(base, every, k):
    out = set()
    for i in range(0, len(base), every):
        score = np.einsum("ij,j->i", base, base[i])
        score[i] = -np.inf
        out |= {(i, r + 1, int(j)) for r, j in enumerate(np.lexsort((np.arange(len(base)), -score))[:k])}
    return out


def test_exact_search_matches_all_pairs(rows, monkeypatch):
    base, table = rows
    for name, value in (("SLICE", 100), ("STEP", 30)):
        monkeypatch.setattr(topk, name, value)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    usable = vectors.usable_vectors(table).withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))
    found = topk.exact_top_k(usable.where("id % 10 = 0"), usable, 5).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == _brute(np.floor(base * 256), 10, 5)
    few = usable.where("id < 4")
    assert topk.exact_top_k(few, few, 5).count() == 12
    assert topk.exact_top_k(few.where("false"), few.where("false"), 5).count() == 0


def test_hashed_search_finds_nearly_all(rows):
    base, table = rows
    usable = vectors.usable_vectors(table)
    found = hashing.nearest(usable.where("id % 10 = 0"), usable, 20).collect()
    expect = {(q, v) for q, _, v in _brute(base, 10, 20)}
    assert len({(r.query_id, r.vec_id) for r in found} & expect) >= 0.9 * len(expect)
    assert all(r.score == pytest.approx(base[r.query_id] @ base[r.vec_id]) for r in found)
    few = usable.where("id < 4")
    assert hashing.nearest(few, few, 20).count() == 12
    assert hashing.nearest(few.where("false"), few.where("false"), 20).count() == 0


def test_probing_misses_no_code_within_the_radius():
    rng = np.random.default_rng(0)
    q, c = rng.integers(0, 256, (40, 8), np.uint8), rng.integers(0, 256, (300, 8), np.uint8)
    apart = np.bitwise_count(q[:, None] ^ c).sum(2)
    for radius in (10, 20, 28):
        found = np.unpackbits(hashing.probe(q, c, radius), axis=1, count=len(c)).astype(bool)
        assert found[apart <= radius].all()


def test_archive_round_trip_and_pushed_filters(spark):
    warc.register(spark)
    payloads = [b"", None, b"<p>one</p>", "é\r\n\r\n😀".encode(), b"x" * 300_000]
    written = [(f"<urn:page:{i}>", "response", "http://a.example/\r\nX: y" if i else None, None, p) for i, p in enumerate(payloads)]
    written.append(("<urn:page:9>", "revisit", "http://b.example/", "<urn:page:4>", payloads[4]))
    path = new_work_dir(spark, "archive-test")
    schema = "record_id string, record_type string, target_uri string, refers_to string, payload binary"
    spark.createDataFrame(written, schema).repartition(3).write.format("warc").option("max_file_bytes", 100).mode("append").save(path)
    read = lambda **o: spark.read.format("warc").options(path=path, **o).load()
    out = {r.record_id: r for r in read().collect()}
    for name, kind, uri, refers, payload in written:
        r, size = out[name], len(payload or b"")
        assert (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) == (kind, refers, size, warc.sha1_base32(payload or b""))
        assert r.payload == (None if kind == "revisit" else payload or b"")
        assert (r.target_uri is None) == (uri is None) and "\n" not in (r.target_uri or "")
    assert [r.record_id for r in read().where("record_type = 'revisit'").collect()] == ["<urn:page:9>"]
    skipped = read(payload="false").where(F.col("record_id").isin("<urn:page:2>", "<urn:page:4>")).collect()
    assert sorted((r.payload_bytes, r.payload) for r in skipped) == [(10, None), (300_000, None)]
    assert read().where("target_uri is null").count() == 1


def test_foreign_archives_are_read(spark, tmp_path):
    """Plain files, and gzip members without a length field, as other programs write them."""
    def record(i, body):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{i}>\r\nContent-Length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    records = [record(i, b"z" * n) for i, n in enumerate((0, 10, 9000, 70_000))]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "_hidden.warc").write_bytes(b"junk")
    warc.register(spark)
    read = spark.read.format("warc").option("path", str(tmp_path)).load()
    assert sorted(r.payload_bytes for r in read.collect()) == [0, 0, 10, 10, 9000, 9000, 70_000, 70_000]
    assert sorted(len(r.payload) for r in read.where("record_id = '<r3>'").collect()) == [70_000, 70_000]


def test_member_is_ordinary_gzip():
    data = b"some record" * 100
    assert gzip.decompress(warc.member(data)) == data
    assert zlib.decompressobj(31).decompress(warc.member(data) * 2) == data


def test_rows_are_copied_only_to_queries_that_reach_them(spark, monkeypatch):
    """Of 64 slices, most queries reach one; a single far one gets a block of its own."""
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 10)
    queries = spark.range(101).select("id", F.lit(0).alias("first_slice"), F.when(F.col("id") == 100, 40).otherwise(0).alias("reach"))
    asked = vectors.query_blocks(queries, F.col("reach"))
    rows = spark.range(6400).select((F.col("id") % 64).cast("int").alias("slice"), F.lit("x").alias("v"))
    copies = {r.slice: r["count"] for r in vectors.offered_rows(asked, rows).groupBy("slice").count().collect()}
    assert asked.count() == 101 and copies == {0: 1100, **{s: 100 for s in range(1, 41)}}
