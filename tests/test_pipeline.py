"""Frames with pixels to ship events, end to end, on a made-up clip."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from tidewatch.plans.camera import frames_to_events

# Made-up test clip: a bright boat moves from the harbor mouth into the inner
# zone and back out, then the camera shows open water.
MOUTH = [(600, 200), (800, 200), (800, 400), (600, 400)]
INNER = [(100, 100), (500, 100), (500, 300), (300, 300), (300, 400), (100, 400)]


class BrightBoxModel:
    def predict(self, tile):
        mask = tile.max(axis=2) > 200
        if not mask.any():
            return []
        ys, xs = np.nonzero(mask)
        return [(float(xs.min()), float(ys.min()), float(xs.max() + 1), float(ys.max() + 1), 0.9, 8, "boat")]


def _model():
    return BrightBoxModel()


def _path():
    # Foot point (x centre, bottom) goes mouth -> inner -> mouth, then the boat is gone.
    inbound = [(760 - 25 * i, 360 - 6 * i) for i in range(0, 16)]
    out = [inbound[0]] * 4 + inbound + [inbound[-1]] * 4 + inbound[::-1] + [inbound[0]] * 4
    return out + [None] * 5


def test_clip_gives_one_entry_and_one_exit(spark):
    start = datetime(2026, 6, 1, 10, 0, 0)
    rows = []
    for i, foot in enumerate(_path(), start=1):
        img = np.zeros((480, 854, 3), dtype=np.uint8)
        if foot is not None:
            fx, fy = foot
            img[fy - 20:fy, fx - 30:fx + 30] = 255
        rows.append(("A", i, start + timedelta(seconds=i / 10), i == 1, 854, 480, img.tobytes()))
    frames = spark.createDataFrame(
        rows, "location string, tick long, ts timestamp, reset boolean, width int, height int, data binary"
    ).repartition(4)
    zones = spark.createDataFrame(
        [("A", 0, "mouth", [{"x": float(x), "y": float(y)} for x, y in MOUTH]),
         ("A", 1, "inner", [{"x": float(x), "y": float(y)} for x, y in INNER])],
        "location string, priority int, zone string, vertices array<struct<x double, y double>>",
    )
    events = frames_to_events(frames, zones, _model, rate=15).collect()
    assert sorted((e.event, e.zone_from, e.zone_to) for e in events) == [
        ("enter", "mouth", "inner"), ("exit", "inner", "mouth")
    ]
    assert len({e.track_id for e in events}) == 1
    assert all(e.stream == "ships" and e.timestamp.endswith("+00:00") for e in events)
