"""Paths against numpy's interpolation, and made-up routes that have to be found again."""

from __future__ import annotations

import numpy as np

from tidewatch.operators import routes


def _points(spark, rows):
    return spark.createDataFrame(rows, "location string, clip long, track_id int, tick long, foot_x double, foot_y double").repartition(5)


def test_paths_lie_on_lines_between_sightings(spark):
    rng, rows, expected = np.random.default_rng(1), [], []
    for boat in range(12):
        ticks = np.sort(rng.choice(np.arange(16_370, 16_470), size=rng.integers(1, 30), replace=False))
        places = rng.uniform(0, 800, (len(ticks), 2))
        rows += [("A", 1, boat, int(t), *map(float, p)) for t, p in zip(ticks, places)]
        moments = np.linspace(ticks[0], ticks[-1], routes.MOMENTS)
        expected.append(np.column_stack([np.interp(moments, ticks, places[:, c]) for c in (0, 1)]).ravel())
    # Two points at one tick count as their mean.
    rows += [("A", 2, 0, 5, 0.0, 0.0), ("A", 2, 0, 5, 10.0, 20.0)]
    expected.append(np.tile([5.0, 10.0], routes.MOMENTS))
    found = np.array([r["path"] for r in routes.boat_paths(_points(spark, rows)).collect()])
    assert np.allclose(np.array(sorted(found.tolist())), np.array(sorted(e.tolist() for e in expected)))


def test_planted_routes_are_found_with_their_boats(spark):
    rng, rows, planted = np.random.default_rng(4), [], [(0, 0, 700, 400), (700, 400, 0, 0), (0, 400, 700, 0)]
    for boat in range(60):
        x1, y1, x2, y2 = (planted[boat % 6 % 4 % 3] + rng.normal(0, 5, 4)).tolist()
        rows += [("A", 1, boat, t, x1 + (x2 - x1) * t / 30, y1 + (y2 - y1) * t / 30) for t in range(31)]
    rows += [("B", 1, boat, t, float(boat % 2), float(t)) for boat in range(5) for t in range(3)]
    found = {(r["location"], r["route"]): r for r in routes.typical_routes(_points(spark, rows), routes=3).collect()}
    assert [found["A", n]["boats"] for n in (1, 2, 3)] == [30, 20, 10]
    ends = [(*found["A", n]["path"][0], *found["A", n]["path"][-1]) for n in (1, 2, 3)]
    assert np.allclose(ends, planted, atol=8)
    assert [found["B", n]["boats"] for n in (1, 2)] == [3, 2] and ("B", 3) not in found
    assert [p["x"] for p in found["B", 1]["path"]] == [0.0] * routes.MOMENTS
