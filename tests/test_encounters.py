"""Close encounters against a comparison of all boats, and boats that the gate miscounted."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tidewatch.operators import encounters
from tidewatch.operators.frames import with_clips
from tidewatch.session import materialize

NOON = datetime(2026, 6, 1, 12)


def _frames(spark, ticks, resets=()):
    rows = [("A", t, NOON + timedelta(seconds=t), t in resets) for t in ticks]
    return spark.createDataFrame(rows, "location string, tick long, ts timestamp, reset boolean")


def test_encounters_equal_a_comparison_of_all_boats(spark):
    rng, rows = random.Random(2), []
    for tick in range(1, 121):
        for boat in range(1, 6):
            for _ in range(rng.choice([0, 1, 1, 2])):
                rows.append(("A", tick, boat, rng.uniform(-40, 60), rng.uniform(0, 60), rng.choice(["mouth", "inner", "unknown", "unknown"])))
    rows += rows[:50]
    points = spark.createDataFrame(rows, "location string, tick long, track_id int, foot_x double, foot_y double, zone string")
    resets, pause = (40, 77), 2
    found = encounters.close_encounters(points, _frames(spark, range(3, 121), resets), 20.0, pause).collect()

    meetings = {}
    for _, tick, a, ax, ay, _ in rows:
        for _, other, b, bx, by, _ in rows:
            apart = math.sqrt((ax - bx) ** 2 + (ay - by) ** 2)
            if tick == other and a < b and apart <= 20:
                meetings[a, b, tick] = min(apart, meetings.get((a, b, tick), apart))
    expected = []
    for a, b, tick in sorted(meetings):
        mouth = any(r[1] == tick and r[2] in (a, b) and r[5] == "mouth" for r in rows)
        clip = sum(r <= tick for r in resets)
        last = expected[-1] if expected else None
        if last and last[:3] == [a, b, clip] and tick - last[4] <= pause:
            last[4], last[5], last[6] = tick, min(last[5], meetings[a, b, tick]), last[6] or mouth
        else:
            expected.append([a, b, clip, tick, tick, meetings[a, b, tick], mouth])
    assert sorted((r["boat_a"], r["boat_b"], r["first_tick"], r["last_tick"], r["min_distance"], r["in_mouth"]) for r in found) == sorted(
        (a, b, first, last, apart, mouth) for a, b, _, first, last, apart, mouth in expected)
    assert all(r["started_at"] == (NOON + timedelta(seconds=r["first_tick"]) if r["first_tick"] >= 3 else None) for r in found)


def test_clips_reach_from_reset_to_reset(spark):
    rows = spark.createDataFrame([("A", t) for t in (1, 4, 9, 10, 11, 30)] + [("B", 5)], "location string, tick long")
    got = with_clips(rows, _frames(spark, range(4, 20), resets=(10,))).collect()
    assert {(r["location"], r["tick"]): r["clip"] for r in got} == {
        ("A", 1): 4, ("A", 4): 4, ("A", 9): 4, ("A", 10): 10, ("A", 11): 10, ("A", 30): 10, ("B", 5): 0}


def test_points_and_frames_never_pass_through_the_driver(spark):
    points = spark.createDataFrame([("A", t, b, 10.0 * b, 5.0, "inner") for t in range(9) for b in (1, 2)],
                                   "location string, tick long, track_id int, foot_x double, foot_y double, zone string")
    # Written tables: Spark goes by the size of their files.
    found = encounters.close_encounters(materialize(points, "points"), materialize(_frames(spark, range(9)), "frames"))
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_pairs_across_cell_edges_are_found(spark):
    # Cells are 80 wide: these boats are exactly 20 apart on both sides of an edge, also below zero.
    places = [(1, 70.0, 0.0), (2, 90.0, 0.0), (3, -10.0, 300.0), (4, 10.0, 300.0), (5, 200.0, 79.0), (6, 200.0, 99.5)]
    points = spark.createDataFrame([("A", 1, b, x, y, "inner") for b, x, y in places],
                                   "location string, tick long, track_id int, foot_x double, foot_y double, zone string")
    assert {(r["boat_a"], r["boat_b"], r["distance"]) for r in encounters.close_pairs(points, 20.0).collect()} == {(1, 2, 20.0), (3, 4, 20.0)}
