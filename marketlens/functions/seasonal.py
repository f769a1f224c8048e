"""Seasonal-trend decomposition by loess (Cleveland et al. 1990) and its multi-period form
(Bandara et al. 2021), for one in-memory series inside a grouped pandas function.

Loess is evaluated every ``jump`` points and linearly interpolated in between, as in the
original procedure, with all evaluation windows solved at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def _odd(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 == 1 else n + 1


def loess(y: np.ndarray, span: int, jump: int = 1, rw: np.ndarray | None = None) -> np.ndarray:
    """Locally linear tricube-weighted smoother of an evenly spaced series."""
    n = len(y)
    if n == 0:
        return y.copy()
    if n == 1:
        return y.astype(float).copy()
    q = max(int(span), 2)
    e = np.unique(np.r_[np.arange(0, n, max(jump, 1)), n - 1])
    width = min(q, n)
    lo = np.clip(e - width // 2, 0, n - width)
    idx = lo[:, None] + np.arange(width)[None, :]
    h = np.maximum(e - lo, lo + width - 1 - e).astype(float) + max(q - n, 0) / 2.0
    h = np.maximum(h, 1.0)
    d = np.abs(idx - e[:, None]) / h[:, None]
    w = np.where(d < 1.0, (1.0 - d ** 3) ** 3, 0.0)
    if rw is not None:
        robust = w * rw[idx]
        # A window whose points were all judged outliers falls back to plain distance weights.
        w = np.where((robust.sum(axis=1) > 0)[:, None], robust, w)
    yj = y[idx]
    sw = w.sum(axis=1)
    safe = np.where(sw > 0, sw, 1.0)
    xm = (w * idx).sum(axis=1) / safe
    ym = (w * yj).sum(axis=1) / safe
    c = (w * (idx - xm[:, None]) ** 2).sum(axis=1)
    b = np.where(c > 1e-12, (w * (idx - xm[:, None]) * (yj - ym[:, None])).sum(axis=1) / np.where(c > 1e-12, c, 1.0), 0.0)
    val = np.where(sw > 0, ym + b * (e - xm), y[e])
    if len(e) == n:
        return val
    return np.interp(np.arange(n), e, val)


def _smooth_cycles(y: np.ndarray, period: int, span: int, jump: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Loess of every cycle-subseries ``y[k::period]`` without robustness weights: the places k and one column for each.

    With fixed weights loess is linear in the series, so one matrix smooths all subseries of the same length.
    """
    whole, rest = divmod(len(y), period)
    for size, places in ((whole + 1, slice(0, rest)), (whole, slice(rest, period))):
        if size and places.start < places.stop:
            columns = np.arange(places.start, places.stop) + period * np.arange(size)[:, None]
            if size <= places.stop - places.start:
                smoother = np.column_stack([loess(unit, span, jump) for unit in np.eye(size)])
                yield places, smoother @ y[columns]
            else:
                yield places, np.column_stack([loess(sub, span, jump) for sub in y[columns].T])


def _moving_average(x: np.ndarray, n: int) -> np.ndarray:
    c = np.cumsum(np.r_[0.0, x])
    return (c[n:] - c[:-n]) / n


def stl(y: Sequence[float], period: int, seasonal: int = 7, trend: int | None = None,
        low_pass: int | None = None, robust: bool = False, inner: int | None = None,
        outer: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (seasonal, trend, remainder); observed = seasonal + trend + remainder exactly."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    p = int(period)
    ns = max(_odd(seasonal), 3)
    nt = trend or _odd(1.5 * p / (1 - 1.5 / ns))
    nl = low_pass or _odd(p)
    inner = inner or (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    season = np.zeros(n)
    tr = np.zeros(n)
    rw = np.ones(n)
    for o in range(outer + 1):
        for _ in range(inner):
            detr = y - tr
            cyc = np.empty(n + 2 * p)
            if not robust:
                for places, sm in _smooth_cycles(detr, p, ns, max(1, int(np.ceil(ns / 10)))):
                    pos = np.arange(places.start, places.stop) + p * np.arange(len(sm) + 2)[:, None]
                    cyc[pos] = np.vstack([sm[:1], sm, sm[-1:]])
            for k in range(p if robust else 0):
                sub = detr[k::p]
                m = len(sub)
                if m == 0:
                    continue
                sm = loess(sub, ns, max(1, int(np.ceil(ns / 10))), rw[k::p])
                ext = np.r_[sm[0], sm, sm[-1]]
                pos = np.arange(m + 2) * p + k
                keep = pos < n + 2 * p
                cyc[pos[keep]] = ext[keep]
            low = _moving_average(_moving_average(_moving_average(cyc, p), p), 3)
            low = loess(low, nl, max(1, int(np.ceil(nl / 10))))
            season = cyc[p:p + n] - low
            tr = loess(y - season, nt, max(1, int(np.ceil(nt / 10))), rw)
        if robust and o < outer:
            r = np.abs(y - season - tr)
            hh = 6.0 * np.median(r)
            # An almost exact fit leaves no scale to judge outliers by: keep full weights.
            u = r / hh if hh > 1e-9 * (np.abs(y).max() + 1.0) else np.zeros(n)
            rw = np.where(u < 1.0, (1.0 - u ** 2) ** 2, 0.0)
    return season, tr, y - season - tr


def mstl(y: Sequence[float], periods: Sequence[int], iterate: int = 2) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Return ({period: seasonal}, trend, remainder), periods shortest first, each under half the length."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    ps = sorted(int(p) for p in periods if int(p) < n / 2)
    seasonals = {p: np.zeros(n) for p in ps}
    deseason = y.copy()
    tr = np.zeros(n)
    if not ps:
        tr = loess(y, _odd(max(n // 10, 3)), max(1, n // 100))
        return seasonals, tr, y - tr
    for _ in range(iterate):
        for i, p in enumerate(ps):
            deseason = deseason + seasonals[p]
            s, tr, _r = stl(deseason, p, seasonal=7 + 4 * i, inner=2, outer=0)
            seasonals[p] = s
            deseason = deseason - s
    remainder = y - tr - sum(seasonals.values())
    return seasonals, tr, remainder
