"""Estimated weather: what is known stays, and withheld hours come back better than the last known value."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tidewatch.operators.gap_filling import ESTIMATED, fill_gaps

START = datetime(2026, 4, 1)
SCHEMA = "hour timestamp, location string, " + ", ".join(f"{m} double" for m in ESTIMATED)


def _asked(spark, rows):
    return spark.createDataFrame([(START + timedelta(hours=h), place) for h, place in rows], "hour timestamp, location string")


def test_known_measures_stay_and_gaps_are_named(spark):
    nan = float("nan")
    rows = [(0, "A", 1.0, 5.0, None, -3.0), (2, "A", 3.0, nan, None, -5.0), (1, "B", 0.2, 7.0, None, 9.0)]
    weather = spark.createDataFrame([(START + timedelta(hours=h), *rest) for h, *rest in rows], SCHEMA)
    asked = _asked(spark, [(0, "A"), (1, "A"), (2, "A"), (900, "C")])
    got = {(r["location"], (r["hour"] - START).total_seconds() / 3600): r for r in fill_gaps(asked, weather).collect()}
    assert len(got) == 4 and all(r["wind_gusts_10m"] is None for r in got.values())  # no harbor reports gusts
    assert tuple(got["A", 0])[2:] == (1.0, 5.0, None, -3.0, ["wind_gusts_10m"])
    assert got["A", 2]["estimated"] == ["wind_speed_10m", "wind_gusts_10m"] and got["A", 2]["wave_height"] == 3.0
    assert got["A", 1]["estimated"] == ESTIMATED and 1 < got["A", 1]["wave_height"] < 3 and got["A", 1]["temperature_2m"] < 0
    assert got["C", 900]["estimated"] == ESTIMATED and math.isfinite(got["C", 900]["temperature_2m"])
    assert fill_gaps(asked, weather.limit(0)).where(" or ".join(f"{m} is not null" for m in ESTIMATED)).isEmpty()


def test_withheld_hours_beat_the_last_known_value(spark):
    rng, hours = np.random.default_rng(6), 600
    shared, rows, truth = np.cumsum(rng.normal(0, 0.5, hours)), [], {}
    for place in "ABCD":
        own = np.zeros(hours)
        for h in range(1, hours):
            own[h] = 0.9 * own[h - 1] + rng.normal(0, 1)
        for h in range(hours):
            truth[place, h] = 20 + own[h] + shared[h]
            rows.append((START + timedelta(hours=h), place, 1.0, 1.0, 1.0, float(truth[place, h])))
    weather = spark.createDataFrame(rows, SCHEMA).withColumn("held", F.pmod(F.xxhash64("hour", "location"), F.lit(10)) == 0)
    held = weather.where("held")
    got = fill_gaps(held.select("hour", "location"), weather.where("not held")).collect()
    missing = {(r["location"], int((r["hour"] - START).total_seconds() // 3600)) for r in got}
    errors, last = [], []
    for r in got:
        h = int((r["hour"] - START).total_seconds() // 3600)
        before = next((i for i in range(h - 1, -1, -1) if (r["location"], i) not in missing), None)
        if before is not None:
            errors.append((r["temperature_2m"] - truth[r["location"], h]) ** 2)
            last.append((truth[r["location"], before] - truth[r["location"], h]) ** 2)
    assert len(errors) > 200 and np.mean(errors) < 0.8 * np.mean(last)


def test_tables_by_hour_never_pass_through_the_driver(spark):
    rows = [(START + timedelta(hours=h), "A", 1.0, 5.0, 6.0, 20.0) for h in range(0, 9, 2)]
    filled = fill_gaps(_asked(spark, [(h, "A") for h in range(9)]), spark.createDataFrame(rows, SCHEMA))
    assert filled.count() == 9
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "h#" in line]
