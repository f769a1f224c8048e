"""Investment decisions over candidate initiatives, one budget per owner.

Each owner holds a handful of candidates, so per-owner windows and the greedy allocation
(a fold over the owner's sorted candidates) work on small groups spread by owner.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Multiple weight by risk level, and score of each level (ease scores low effort highest).
RISK_WEIGHTS = {"Low": 1.0, "Medium": 0.8, "High": 0.6}
LEVEL_SCORES = {"Low": 1, "Medium": 2, "High": 3}
EASE_SCORES = {"Low": 3, "Medium": 2, "High": 1}


def _lookup(table: dict, col: str):
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), F.col(col))


def initiative_scores(initiatives: DataFrame, top: int = 3) -> DataFrame:
    """Return, profit, efficiency and risk-weighted multiple, with each owner's top picks flagged."""
    roi = F.col("expected_roi")
    months = F.col("implementation_time_months").cast("double")
    d = initiatives.select(
        "initiative_id", "owner",
        (F.col("required_investment") * roi).alias("expected_return"),
        (F.col("required_investment") * roi - F.col("required_investment")).alias("net_profit"),
        (roi / months).alias("multiple_per_month"),
        (roi * F.coalesce(F.col("priority_score"), F.lit(1.0)) / months).alias("efficiency"),
        (roi * F.when(F.col("risk_level").isNotNull(), _lookup(RISK_WEIGHTS, "risk_level"))).alias("weighted_multiple"),
        roi.alias("_roi"))
    by_w = Window.partitionBy("owner").orderBy(F.col("weighted_multiple").desc_nulls_last(), F.col("initiative_id"))
    by_r = Window.partitionBy("owner").orderBy(F.col("_roi").desc_nulls_last(), F.col("initiative_id"))
    return d.select(
        "initiative_id", "owner", "expected_return", "net_profit", "multiple_per_month", "efficiency",
        "weighted_multiple",
        ((F.row_number().over(by_w) <= top) & F.col("weighted_multiple").isNotNull()).alias("top_weighted"),
        (F.row_number().over(by_r) <= top).alias("top_raw"))


INITIATIVE_SCORES_SQL = """SELECT initiative_id, owner, required_investment * expected_roi AS expected_return,
  required_investment * expected_roi - required_investment AS net_profit,
  expected_roi / implementation_time_months AS multiple_per_month,
  expected_roi * coalesce(priority_score, 1) / implementation_time_months AS efficiency,
  expected_roi * CASE risk_level WHEN 'Low' THEN 1.0 WHEN 'Medium' THEN 0.8 WHEN 'High' THEN 0.6 END AS weighted_multiple,
  row_number() OVER (PARTITION BY owner ORDER BY expected_roi * CASE risk_level WHEN 'Low' THEN 1.0 WHEN 'Medium' THEN 0.8
    WHEN 'High' THEN 0.6 END DESC NULLS LAST, initiative_id) <= 3
    AND (expected_roi * CASE risk_level WHEN 'Low' THEN 1.0 WHEN 'Medium' THEN 0.8 WHEN 'High' THEN 0.6 END) IS NOT NULL AS top_weighted,
  row_number() OVER (PARTITION BY owner ORDER BY expected_roi DESC NULLS LAST, initiative_id) <= 3 AS top_raw
FROM initiatives"""


def allocate_budget(initiatives: DataFrame, budget: int = 500000) -> DataFrame:
    """Greedy funding per owner by falling efficiency, skipping candidates that no longer fit.

    The skip rule makes a running sum wrong, so the owner's sorted candidates are folded
    with ``aggregate``, carrying the remaining budget.
    """
    eff = F.col("expected_roi") / F.col("implementation_time_months").cast("double")
    c = initiatives.select(
        "owner", F.struct(
            (-eff).alias("neg_eff"), F.col("initiative_id").alias("initiative_id"),
            F.col("required_investment").alias("cost"), F.col("expected_roi").alias("roi"),
            F.col("implementation_time_months").alias("months")).alias("c"))
    per = c.groupBy("owner").agg(F.sort_array(F.collect_list("c")).alias("cands"))
    start = F.struct(F.lit(budget).cast("long").alias("left"),
                     F.array().cast("array<struct<initiative_id:bigint,cost:bigint,roi:double,months:int,left:bigint>>").alias("taken"))

    def step(acc, x):
        fits = x["cost"] <= acc["left"]
        left = F.when(fits, acc["left"] - x["cost"]).otherwise(acc["left"])
        pick = F.struct(x["initiative_id"].alias("initiative_id"), x["cost"].alias("cost"), x["roi"].alias("roi"),
                        x["months"].alias("months"), left.alias("left"))
        taken = F.when(fits, F.concat(acc["taken"], F.array(pick))).otherwise(acc["taken"])
        return F.struct(left.alias("left"), taken.alias("taken"))

    folded = per.select("owner", F.aggregate("cands", start, step)["taken"].alias("taken"))
    out = folded.select("owner", F.posexplode("taken").alias("i", "t"))
    return out.select(
        "owner", F.col("t.initiative_id").alias("initiative_id"), (F.col("i") + 1).cast("int").alias("pick_order"),
        F.col("t.cost").alias("required_investment"), (F.col("t.cost") * F.col("t.roi")).alias("expected_return"),
        F.col("t.left").alias("remaining_after"), F.ceil(F.col("t.months") / 3).cast("int").alias("delivery_quarter"))


ALLOCATE_BUDGET_SQL = """WITH RECURSIVE o AS (SELECT *, row_number() OVER (PARTITION BY owner
      ORDER BY expected_roi / implementation_time_months DESC, initiative_id) AS rn FROM initiatives),
  r AS (SELECT owner, rn, initiative_id, required_investment <= 500000 AS taken,
      CASE WHEN required_investment <= 500000 THEN 500000 - required_investment ELSE 500000 END AS remaining
    FROM o WHERE rn = 1
    UNION ALL SELECT o.owner, o.rn, o.initiative_id, o.required_investment <= r.remaining,
      CASE WHEN o.required_investment <= r.remaining THEN r.remaining - o.required_investment ELSE r.remaining END
    FROM r JOIN o ON o.owner = r.owner AND o.rn = r.rn + 1)
SELECT r.owner, r.initiative_id, CAST(row_number() OVER (PARTITION BY r.owner ORDER BY r.rn) AS INT) AS pick_order,
  i.required_investment, i.required_investment * i.expected_roi AS expected_return, CAST(r.remaining AS BIGINT) AS remaining_after,
  CAST(ceil(i.implementation_time_months / 3) AS INT) AS delivery_quarter
FROM r JOIN initiatives i USING (initiative_id) WHERE r.taken"""


def action_priorities(initiatives: DataFrame) -> DataFrame:
    """(0.4 impact + 0.3 ease + 0.3 urgency) x multiple, ranked within each owner."""
    # Weights in decimal so equal level mixes give exactly equal scores before the multiple.
    w4, w3 = F.lit(Decimal("0.4")), F.lit(Decimal("0.3"))
    weighted = (w4 * _lookup(LEVEL_SCORES, "impact") + w3 * _lookup(EASE_SCORES, "effort")
                + w3 * _lookup(LEVEL_SCORES, "urgency"))
    score = weighted.cast("double") * F.col("expected_roi")
    d = initiatives.select("initiative_id", "owner", score.alias("priority"))
    w = Window.partitionBy("owner").orderBy(F.col("priority").desc_nulls_last(), F.col("initiative_id"))
    return d.withColumn("rank", F.row_number().over(w).cast("int"))


def _lvl(col: str, inverse: bool = False) -> str:
    a, c = (3, 1) if inverse else (1, 3)
    return f"CASE {col} WHEN 'Low' THEN {a} WHEN 'Medium' THEN 2 WHEN 'High' THEN {c} END"


ACTION_PRIORITIES_SQL = f"""WITH d AS (SELECT initiative_id, owner,
    (0.4 * {_lvl('impact')} + 0.3 * {_lvl('effort', True)} + 0.3 * {_lvl('urgency')})::DOUBLE * expected_roi AS priority FROM initiatives)
SELECT initiative_id, owner, priority::DOUBLE AS priority,
  CAST(row_number() OVER (PARTITION BY owner ORDER BY priority DESC NULLS LAST, initiative_id) AS INT) AS rank FROM d"""


def portfolio_roi(initiatives: DataFrame) -> DataFrame:
    """Per owner: total cost, return and profit, cost-weighted multiple, net ROI and payback months."""
    per = initiatives.groupBy("owner").agg(
        F.sum("required_investment").alias("total_cost"),
        F.sum(F.col("required_investment") * F.col("expected_roi")).alias("total_return"))
    cost = F.col("total_cost").cast("double")
    multiple = F.try_divide(F.col("total_return"), cost)
    net = F.try_divide(F.col("total_return") - cost, cost)
    return per.select("owner", "total_cost", "total_return", (F.col("total_return") - cost).alias("net_profit"),
                      multiple.alias("multiple"), net.alias("net_roi"),
                      F.when(net > 0, 12 / multiple).otherwise(F.lit(12.0)).alias("payback_months"))


PORTFOLIO_ROI_SQL = """WITH p AS (SELECT owner, sum(required_investment) AS total_cost,
    sum(required_investment * expected_roi) AS total_return FROM initiatives GROUP BY 1)
SELECT owner, CAST(total_cost AS BIGINT) AS total_cost, total_return, total_return - total_cost AS net_profit,
  total_return / nullif(total_cost, 0) AS multiple, (total_return - total_cost) / nullif(total_cost, 0) AS net_roi,
  CASE WHEN (total_return - total_cost) / nullif(total_cost, 0) > 0 THEN 12 / (total_return / total_cost) ELSE 12 END AS payback_months
FROM p"""
