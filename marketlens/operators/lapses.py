"""Customers who stop buying: runs of purchases, the lapses between them, and a forecast of who lapses next.

A run is a stretch of one customer's sales without a pause of ``away`` days or more. Runs can be merged in any order and any
number of times: a late sale lengthens a run, joins two or starts a new one. So a table of runs, a few rows for each
customer, stands for all sales, and a job can keep it current without reading old sales again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import materialize

AWAY = 91  # whole days without a sale that make a lapse


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole periods of 24 hours between two zone-free timestamps, rounded down."""
    return F.extract(F.lit("DAY"), end - start).cast("int")


def purchase_runs(purchases: DataFrame, away: int = AWAY) -> DataFrame:
    """The runs of each customer's sales: customer_id, first_purchase, last_purchase. Sales without customer or time are left out.

    Each day is reduced to its first and last sale before the customer's days meet in one task.
    """
    sales = purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = sales.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(
        F.min("transaction_date").alias("first_purchase"), F.max("transaction_date").alias("last_purchase"))
    return merged_runs(days.drop("day"), away)


def merged_runs(runs: DataFrame, away: int = AWAY) -> DataFrame:
    """Runs joined wherever less than ``away`` days lie between them."""
    order = Window.partitionBy("customer_id").orderBy("first_purchase", "last_purchase")
    before = F.max("last_purchase").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(elapsed_days(before, F.col("first_purchase")) >= away, F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy("customer_id", "run").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")).drop("run")


def lapses(runs: DataFrame, away: int = AWAY) -> DataFrame:
    """A row for each pause of ``away`` days or more: after every run but a customer's last, and after that if it ended so long before the latest sale of all."""
    now = runs.agg(F.max("last_purchase")).scalar()
    back = F.lead("first_purchase").over(Window.partitionBy("customer_id").orderBy("first_purchase"))
    last = F.col("last_purchase")
    found = runs.withColumn("returned_at", back).withColumn("days_away", elapsed_days(last, F.coalesce("returned_at", now)))
    return found.where(F.col("days_away") >= away).select(
        "customer_id", "last_purchase", (last + F.make_dt_interval(F.lit(away))).alias("alert_at"), "returned_at", "days_away")


LAPSES_SQL = """WITH s AS (SELECT DISTINCT customer_id, transaction_date AS t FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
  g AS (SELECT customer_id, t, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS back, (SELECT max(t) FROM s) AS latest FROM s),
  d AS (SELECT *, CAST(floor(epoch_us(coalesce(back, latest) - t) / 86400000000) AS INT) AS days_away FROM g)
SELECT customer_id, t AS last_purchase, t + INTERVAL 91 DAY AS alert_at, back AS returned_at, days_away FROM d WHERE days_away > 90"""


QUARTERS = [dt.date(2024, month, 1) for month in (1, 4, 7, 10)]
HABITS = ["pause", "days_30", "days_90", "days_180", "days_365", "known_days"]


def _customer_states(purchases: DataFrame, moments: dict[tuple[dt.date, int], dt.date], window: int) -> DataFrame:
    """What was known of every active customer at each moment, and whether they then lapsed.

    A customer's sales are first reduced to days, so repeated rows change nothing and a busy customer stays small. The days
    then meet by customer, so a task holds the states of its own customers only, not of all.
    """
    sales = purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = sales.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(F.max("transaction_date").alias("last_sale")).repartition("customer_id")
    points = F.array(*[F.struct(F.lit(cutoff).alias("cutoff"), F.lit(steps).alias("steps_back"), F.lit(at).alias("at"))
                       for (cutoff, steps), at in moments.items()])
    seen = days.select("customer_id", "day", "last_sale", F.inline(F.filter(points, lambda p: F.date_diff("day", p["at"]) < window)))
    back = F.date_diff("at", "day")
    within = lambda n: F.count_if((back > 0) & (back <= n))
    states = seen.groupBy("cutoff", "steps_back", "at", "customer_id").agg(
        F.max(F.when(back > 0, F.col("last_sale"))).alias("last_sale"), (within(window) > 0).alias("active"), (F.count_if(back <= 0) == 0).alias("lapsed"),
        *[F.log1p(within(n)).alias(f"days_{n}") for n in (30, 90, 180, 365)], F.log1p(F.max(back)).alias("known_days"))
    pause = elapsed_days(F.col("last_sale"), F.col("at").cast("timestamp_ntz"))
    return states.where("active").withColumn("days_since_last", pause).withColumn("pause", F.log1p("days_since_last"))


def churn_walk_forward(purchases: DataFrame, cutoffs: Sequence[dt.date] = QUARTERS, window: int = 90, lessons: int = 4) -> DataFrame:
    """The chance, foretold at each cutoff, that a customer active in the ``window`` days before buys nothing in as many days after it.

    Each cutoff has a model of its own, a logistic regression on how often and how lately a customer bought. It learns from
    ``lessons`` earlier moments, the last of them ``window`` days before the cutoff, so that every outcome it sees was
    known by then. Where those moments show only one outcome, or none, all customers get the share that lapsed, smoothed.
    """
    moments = {(c, step): c - dt.timedelta(days=window * step) for c in cutoffs for step in range(lessons + 1)}
    states = materialize(VectorAssembler(inputCols=HABITS, outputCol="features").transform(_customer_states(purchases, moments, window)))
    past = states.where("steps_back > 0").withColumn("label", F.col("lapsed").cast("double"))
    counts = {r.cutoff: r for r in past.groupBy("cutoff").agg(F.count("*").alias("n"), F.sum("label").alias("lapsed")).collect()}
    scored = []
    for cutoff in cutoffs:
        now, seen = states.where((F.col("steps_back") == 0) & (F.col("cutoff") == F.lit(cutoff))), counts.get(cutoff)
        if seen and 0 < seen.lapsed < seen.n:
            model = LogisticRegression(regParam=0.01, maxIter=50).fit(past.where(F.col("cutoff") == F.lit(cutoff)))
            chance = vector_to_array("probability")[1]
            now = model.transform(now)
        else:
            chance = F.lit((seen.lapsed + 1) / (seen.n + 2) if seen else 0.5)
        scored.append(now.select("cutoff", "customer_id", "days_since_last", "lapsed", chance.alias("lapse_probability")))
    out = scored[0]
    for part in scored[1:]:
        out = out.union(part)
    return out


CHURN_OUTCOMES_SQL = """WITH c AS (SELECT unnest([DATE '2024-01-01', DATE '2024-04-01', DATE '2024-07-01', DATE '2024-10-01']) AS cutoff),
  s AS (SELECT DISTINCT customer_id, transaction_date AS t FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT cutoff, customer_id, CAST(floor(epoch_us(CAST(cutoff AS TIMESTAMP) - max(t) FILTER (t < cutoff)) / 86400000000) AS INT) AS days_since_last,
  count(*) FILTER (t >= cutoff) = 0 AS lapsed
FROM s JOIN c ON t >= cutoff - INTERVAL 90 DAY AND t < cutoff + INTERVAL 90 DAY GROUP BY 1, 2 HAVING count(*) FILTER (t < cutoff) > 0"""
