"""Periods of steady traffic and learned weather limits, against all possible cuts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tidewatch.functions.rules import DEFAULT_RULE
from tidewatch.operators import limits
from tidewatch.operators.periods import cheapest_cut, traffic_periods


def _cost(series, begins):
    parts = np.split(np.array(series, dtype=float), begins[1:])
    noise = (np.diff(series) ** 2).mean() / 2 if len(series) > 1 else 0
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(series)) * noise * (len(parts) - 1)


@pytest.mark.parametrize("seed", range(12))
def test_no_cut_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    series = rng.poisson(np.repeat(rng.integers(0, 30, 3), 4)[: rng.integers(1, 12)])
    begins = cheapest_cut(series)
    every = [[0, *rest] for k in range(len(series)) for rest in combinations(range(1, len(series)), k)]
    assert _cost(series, begins) <= min(_cost(series, cut) for cut in every) + 1e-6
    assert cheapest_cut(series + 1_000_000) == begins


def test_quiet_series_are_one_period_and_planted_changes_are_found(spark):
    assert cheapest_cut(np.full(200, 7)) == [0]
    rng = np.random.default_rng(3)
    assert cheapest_cut(rng.poisson(20, 300)) == [0]
    found = cheapest_cut(np.concatenate([rng.poisson(20, 100), rng.poisson(60, 80), rng.poisson(30, 50)]))
    assert len(found) == 3 and abs(found[1] - 100) <= 1 and abs(found[2] - 180) <= 1
    # Made-up events: none anywhere on the second day, and none at B on the third.
    start = datetime(2026, 5, 1)
    rows = [("A", start + timedelta(days=d, hours=h)) for d in (0, 2, 3) for h in range(2)] + [("B", start), ("B", start + timedelta(days=3))]
    got = traffic_periods(spark.createDataFrame(rows, "location string, ts timestamp")).collect()
    assert {r["location"]: tuple(r)[1:] for r in got if r["location"] == "A"} == {"A": (date(2026, 5, 1), date(2026, 5, 4), 3, 6, 2.0)}
    assert sum(r["days"] for r in got if r["location"] == "B") == 3 and sum(r["events"] for r in got if r["location"] == "B") == 2


def test_learned_limits_equal_those_of_trying_every_value(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        wave, sight = float(rng.integers(0, 12)) / 10, float(rng.integers(1, 10)) * 1000
        left = int(rng.poisson(6 if wave <= 0.5 and sight >= 3000 else 2))
        rows.append(("AB"[i % 2], datetime(2026, 5, 1) + timedelta(hours=i), left, wave if i % 9 else None, float("nan"), 5.0, None, sight))
    schema = "location string, hour timestamp, departures bigint, " + ", ".join(f"{m} double" for m in limits.MEASURES)
    found = {r["measure"]: r for r in limits.calibrate_limits(spark.createDataFrame(rows, schema), DEFAULT_RULE).collect()}
    usual = {}
    for place, hour, left, *_ in rows:
        usual.setdefault((place, hour.hour), []).append(left)
    for measure, column, sign in (("wave_height", 3, 1), ("visibility", 7, -1)):
        known = [(r[column], r[2] - np.mean(usual[r[0], r[1].hour])) for r in rows if r[column] is not None]
        tried = []
        for limit in {v for v, _ in known}:
            within, beyond = ([s for v, s in known if (sign * v <= sign * limit) == side] for side in (True, False))
            if min(len(within), len(beyond)) >= 0.05 * len(known) and np.mean(beyond) < np.mean(within):
                tried.append((np.var(within) * len(within) + np.var(beyond) * len(beyond), limit, len(within), len(beyond), np.mean(within), np.mean(beyond)))
        assert tuple(found[measure])[2:] == pytest.approx(min(tried)[1:])
    assert found["wave_height"]["learned_limit"] == 0.5 and found["visibility"]["learned_limit"] == 3000
    assert all(tuple(found[m])[2:] == (None,) * 5 for m in ("wind_speed_10m", "wind_gusts_10m", "precipitation"))
    assert found["precipitation"]["rule_limit"] == DEFAULT_RULE.max_precipitation
