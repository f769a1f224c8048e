"""Seasonal decompositions of every zone's load, one grouped pandas function per zone.

A zone's series is bounded by its calendar (days or hours between its first and last
reading), so each group fits one task; zones spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.seasonal import mstl, stl
from marketlens.operators.load import daily_means, load_period_detection

STL_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("period", T.DateType()),
    T.StructField("observed", T.DoubleType()), T.StructField("trend", T.DoubleType()),
    T.StructField("seasonal", T.DoubleType()), T.StructField("remainder", T.DoubleType()),
])


def _stl_zone(pdf: pd.DataFrame, period: int, min_days: int) -> pd.DataFrame:
    pdf = pdf.sort_values("period")
    if len(pdf) < min_days:
        return pd.DataFrame(columns=[f.name for f in STL_SCHEMA.fields])
    y = pdf["value"].to_numpy(dtype=float)
    s, t, r = stl(y, period, seasonal=7, robust=True)
    return pd.DataFrame({"zone": pdf["zone"].to_numpy(), "period": pdf["period"].to_numpy(), "observed": y,
                         "trend": t, "seasonal": s, "remainder": r})


def stl_decompose(grid: DataFrame, period: int = 7, min_days: int = 14) -> DataFrame:
    """Robust weekly seasonal-trend decomposition of each zone's daily mean load."""
    d = daily_means(grid)
    w = Window.partitionBy("zone").orderBy("period")
    first = F.min_by("value", F.when(F.col("value").isNotNull(), F.col("period"))).over(Window.partitionBy("zone"))
    filled = F.coalesce(F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), first)
    d = d.select("zone", "period", filled.alias("value")).where(F.col("value").isNotNull())
    return d.groupBy("zone").applyInPandas(lambda pdf: _stl_zone(pdf, period, min_days), STL_SCHEMA)


MSTL_PERIODS = (24, 168, 8760)
MSTL_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("reading_ts", T.TimestampNTZType()),
    T.StructField("observed", T.DoubleType()), T.StructField("trend", T.DoubleType()),
    *[T.StructField(f"seasonal_{p}", T.DoubleType()) for p in MSTL_PERIODS],
    T.StructField("remainder", T.DoubleType()),
])


def _mstl_zone(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("reading_ts")
    y = pdf["load_filled"].to_numpy(dtype=float)
    periods = list(pdf["periods"].iloc[0]) if len(pdf) else []
    seasonals, t, r = mstl(y, periods)
    out = {"zone": pdf["zone"].to_numpy(), "reading_ts": pdf["reading_ts"].to_numpy(), "observed": y, "trend": t}
    for p in MSTL_PERIODS:
        out[f"seasonal_{p}"] = seasonals[p] if p in seasonals else np.full(len(y), np.nan)
    out["remainder"] = r
    frame = pd.DataFrame(out)
    for p in MSTL_PERIODS:
        if p not in seasonals:
            frame[f"seasonal_{p}"] = None
    return frame


def mstl_decompose(grid: DataFrame, readings: DataFrame) -> DataFrame:
    """Trend, one seasonal part per detected period and remainder of each zone's hourly load."""
    periods = load_period_detection(readings).select("zone", "periods")
    g = grid.where(F.col("load_filled").isNotNull()).select("zone", "reading_ts", "load_filled").join(periods, "zone")
    return g.groupBy("zone").applyInPandas(_mstl_zone, MSTL_SCHEMA)


BACKTEST_SCHEMA = "zone string, window int, reading_ts timestamp_ntz, actual double, naive double, decomposition double"
DAY = 24


def _periods(load: np.ndarray, candidates: Sequence[int] = MSTL_PERIODS, min_acf: float = 0.3, fallback: int = 24) -> list[int]:
    """The rule of ``load_period_detection`` for the hours known so far."""
    x = load[~np.isnan(load)]
    x = x - x.mean()
    square = (x * x).sum()
    return [k for k in candidates if k < len(x) / 2 and square and (x[:-k] * x[k:]).sum() / square > min_acf] or [fallback]


def decomposition_forecast(filled: np.ndarray, periods: Sequence[int], hours: int) -> np.ndarray:
    """The last trend value carried forward, plus each seasonal part as it was one period before."""
    seasonals, trend, _ = mstl(filled, periods)
    ahead = np.arange(hours)
    return trend[-1] + sum((s[len(s) - p + ahead % p] for p, s in seasonals.items()), np.zeros(hours))


def load_forecast_days(grid: DataFrame, days: int = 15, min_hours: int = 48) -> DataFrame:
    """A day-ahead forecast for each whole day from ``days`` days before each zone's last date on, beside the load.

    ``naive`` repeats the last known hour; ``decomposition`` is refitted for every window on all hours before it. Zones with under
    ``min_hours`` measured hours before the first window have no rows. A zone's calendar fits one task; zones spread over all.
    """
    def backtest(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("reading_ts", ignore_index=True)
        load, filled = (pdf[c].to_numpy(dtype=float) for c in ("load_mw", "load_filled"))
        cut = int((pdf["reading_ts"] < pdf["reading_ts"].iloc[-1].normalize() - pd.Timedelta(days=days)).sum())
        windows = (len(pdf) - cut) // DAY if np.count_nonzero(~np.isnan(load[:cut])) >= min_hours else 0
        found = pdf.iloc[cut:cut + DAY * windows][["zone", "reading_ts", "load_mw"]].rename(columns={"load_mw": "actual"})
        starts = cut + DAY * np.arange(windows)
        ahead = [decomposition_forecast(filled[:at], _periods(load[:at]), DAY) for at in starts]
        return found.assign(window=np.repeat(np.arange(windows), DAY), naive=np.repeat(filled[starts - 1], DAY),
                            decomposition=np.concatenate([np.empty(0), *ahead]))[["zone", "window", "reading_ts", "actual", "naive", "decomposition"]]

    return grid.groupBy("zone").applyInPandas(backtest, BACKTEST_SCHEMA)


def load_forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """The errors of both forecasts of ``load_forecast_days`` per zone, over the hours with a measured load."""
    actual, errors = F.col("actual"), []
    for name in ("naive", "decomposition"):
        off = F.when(actual.isNotNull(), F.col(name) - actual)
        errors += [F.avg(F.abs(off)).alias(f"{name}_mae"), F.sqrt(F.avg(off * off)).alias(f"{name}_rmse"),
                   (100 * F.avg(F.abs(F.try_divide(off, actual)))).alias(f"{name}_mape")]
    return forecasts.groupBy("zone").agg(F.count_distinct("window").cast("int").alias("windows"), F.count("actual").alias("hours"), *errors)
