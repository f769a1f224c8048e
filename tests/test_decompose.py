"""Decomposition laws: components add up, planted seasons are recovered, trends are smooth."""

from __future__ import annotations

import numpy as np
import pandas as pd
from oracle import data_dir

from marketlens.functions import seasonal
from marketlens.functions.seasonal import loess, mstl, stl


def test_loess_reproduces_a_line():
    y = 3.0 + 0.5 * np.arange(50)
    assert np.allclose(loess(y, 7), y)
    assert np.allclose(loess(y, 7, jump=3), y)


def test_stl_recovers_a_planted_week():
    n = 7 * 40
    season = np.tile([3.0, -1.0, 0.5, 2.0, -2.0, -1.5, -1.0], n // 7)
    trend = np.linspace(100, 120, n)
    noise = np.random.default_rng(7).normal(0, 0.05, n)
    noise[100] = 40.0
    y = trend + season + noise
    s, t, r = stl(y, 7, robust=True)
    assert np.allclose(s + t + r, y, rtol=1e-12)
    assert np.abs(s[14:-14] - season[14:-14]).max() < 0.3
    assert np.abs(t[14:-14] - trend[14:-14]).max() < 0.3


def test_mstl_recovers_two_planted_periods():
    n = 24 * 7 * 12
    i = np.arange(n)
    daily = 5 * np.sin(2 * np.pi * i / 24)
    weekly = 3 * np.cos(2 * np.pi * i / 168)
    y = 50 + 0.01 * i + daily + weekly
    seasonals, t, r = mstl(y, [168, 24])
    assert sorted(seasonals) == [24, 168]
    assert np.allclose(t + seasonals[24] + seasonals[168] + r, y)
    mid = slice(336, n - 336)
    assert np.abs(seasonals[24][mid] - daily[mid]).max() < 1.0
    assert np.abs(seasonals[168][mid] - weekly[mid]).max() < 1.0


def test_matrix_smoothing_of_cycles_matches_each_alone():
    y = np.random.default_rng(0).normal(size=61)
    for period, span in ((24, 7), (7, 11), (50, 7), (3, 15)):
        found = np.full((-(-len(y) // period), period), np.nan)
        for places, columns in seasonal._smooth_cycles(y, period, span, 2):
            found[:len(columns), places] = columns
        for k in range(period):
            one = seasonal.loess(y[k::period], span, 2)
            assert np.allclose(found[:len(one), k], one)
