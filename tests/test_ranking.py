"""Distributed positions and exact quantiles against plain Python on data with ties, nulls and skew."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.ranking import quantiles_long, quantiles_wide, with_position


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g, n in (("hot", 3000), ("warm", 400), ("cold", 7)):
        vals = np.round(rng.lognormal(3, 1, n), 1)
        vals[: n // 3] = 5.0
        for i, v in enumerate(vals):
            rows.append((g, i, float(v) if i % 50 else None))
    return spark.createDataFrame(rows, "g string, id long, v double")


def _numpy(values, p):
    return float(np.quantile(np.array(values), p, method="linear"))


def test_grouped_quantiles_match_numpy(skewed):
    probs = [0.0, 0.2, 1 / 3, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, round(r.p, 9)): r.q for r in quantiles_long(skewed, "v", probs, by=["g"]).collect()}
    data = {}
    for r in skewed.collect():
        if r.v is not None:
            data.setdefault(r.g, []).append(r.v)
    for g, vals in data.items():
        for p in probs:
            assert got[(g, round(p, 9))] == pytest.approx(_numpy(vals, p), rel=1e-12, abs=1e-12)


def test_global_quantiles_by_buckets(skewed):
    q = quantiles_wide(skewed, "v", {"a": 0.1, "b": 0.9}, buckets=4).first()
    vals = [r.v for r in skewed.collect() if r.v is not None]
    assert q.a == pytest.approx(_numpy(vals, 0.1))
    assert q.b == pytest.approx(_numpy(vals, 0.9))


def test_positions_and_running_sums(skewed):
    df = skewed.where(F.col("v").isNotNull())
    out = with_position(df, [F.col("v").desc(), F.col("id").asc()], by=["g"], running={"run": "v"}, buckets=5)
    for g in ("hot", "warm", "cold"):
        rows = sorted((r for r in out.where(F.col("g") == g).collect()), key=lambda r: r.position)
        expect = sorted((r for r in df.where(F.col("g") == g).collect()), key=lambda r: (-r.v, r.id))
        assert [r.id for r in rows] == [r.id for r in expect]
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert [r.run for r in rows] == pytest.approx(list(np.cumsum([r.v for r in expect])))


def test_positions_stay_gapless_with_extra_columns(spark):
    """Columns beyond the sort key must not give offsets and positions different ranges."""
    df = spark.range(0, 20_000, 1, 16).select(
        (F.col("id") * 7919 % 20_011).alias("id"), (F.col("id") % 9).alias("freq"),
        F.when(F.col("id") % 3 > 0, F.lit("g")).alias("g"), F.repeat(F.lit("x"), 50).alias("payload"))
    out = with_position(df, ["freq", "id"], buckets=8).select("freq", "id", "position", "payload").collect()
    expect = sorted((r.freq, r.id) for r in df.collect())
    assert [(r.freq, r.id) for r in sorted(out, key=lambda r: r.position)] == expect
    assert sorted(r.position for r in out) == list(range(1, 20_001))
    by_null = with_position(df, ["freq", "id"], by=["g"], buckets=8).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert len(by_null) == 2 and all(r.n == r.d == r.m for r in by_null)
