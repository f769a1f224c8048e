"""Statistical tests against hand computations and known tail probabilities."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.stats import chi2_upper_tail, t_two_sided
from marketlens.operators import churn
from marketlens.sources.tables import SCHEMAS


def test_tail_probabilities(spark):
    row = spark.range(1).select(
        chi2_upper_tail(F.lit(3.841458820694124), F.lit(1)).alias("c1"),
        chi2_upper_tail(F.lit(5.991464547107979), F.lit(2)).alias("c2"),
        t_two_sided(F.lit(2.228138851986274), F.lit(10)).alias("t10")).first()
    assert row.c1 == pytest.approx(0.05, rel=1e-9)
    assert row.c2 == pytest.approx(0.05, rel=1e-9)
    assert row.t10 == pytest.approx(0.05, rel=1e-9)


def _chi2(table: np.ndarray, yates: bool) -> float:
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    d = np.abs(table - e)
    if yates:
        d = np.maximum(d - 0.5, 0)
    return float((d ** 2 / e).sum())


def test_chi_square_counts_unseen_cells_and_applies_yates(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 5 + [("b", 0)] * 7 + [("c", 1)] * 4 + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "v string, is_churned int")
    got = churn.chi_square(df, "v").first()
    assert got.dof == 2
    assert got.statistic == pytest.approx(_chi2(np.array([[10, 5], [7, 0], [0, 4]]), False), rel=1e-12)
    two = spark.createDataFrame([("m", 0)] * 12 + [("m", 1)] * 3 + [("f", 0)] * 5 + [("f", 1)] * 6, "v string, is_churned int")
    got2 = churn.chi_square(two, "v").first()
    assert got2.dof == 1
    assert got2.statistic == pytest.approx(_chi2(np.array([[5, 6], [12, 3]]), True), rel=1e-12)


def test_pooled_t_matches_hand_computation(spark):
    a = np.array([31.0, 44.0, 26.0, 58.0, 40.0])
    b = np.array([22.0, 25.0, 30.0, 19.0, 35.0, 28.0])
    s2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / np.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    rows = [(i, int(v), 1) for i, v in enumerate(a)] + [(100 + i, int(v), 0) for i, v in enumerate(b)]
    cust = spark.createDataFrame(rows, "customer_id long, age int, is_churned int")
    purchases = spark.read.schema(SCHEMAS["purchases"]).parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "purchases.parquet")).limit(0)
    got = {r.metric: r for r in churn.t_test(cust, purchases, metrics=["age"]).collect()}["age"]
    assert (got.n_churned, got.n_active, got.dof) == (5, 6, 9)
    assert got.t_stat == pytest.approx(t, rel=1e-12)
    assert 0 < got.p_value < 0.05
