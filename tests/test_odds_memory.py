"""Simulating a long season holds a bounded number of totals."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from pitwall.plans.odds import simulate


def test_long_seasons_are_simulated_in_parts():
    races = 5000
    season = pd.DataFrame({"driver_id": np.arange(races) % 50, "nth": np.arange(races) + 1, "known": races, "later": races,
                           "points": 1.0, "wins": 1})
    tracemalloc.start()
    shares = simulate(season, 4000, np.random.default_rng(1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(shares.sum() - 4000) < 1e-6 and peak < 250e6
