"""Cross-tile merging and tracking on small hand-built inputs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F
from tidewatch.plans.camera import frames_to_events

DET = "location string, tick long, tile_x int, tile_y int, x1 double, y1 double, x2 double, y2 double, " \
      "score double, class_id int, label string"


def _frames(spark, ticks, resets=(1,)):
    return spark.createDataFrame([("A", t, t in resets) for t in ticks], "location string, tick long, reset boolean")


def test_batch_tracking_equals_the_streaming_tracker(spark, small):
    from tidewatch.plans import camera, streams

    batch = sorted((tuple(r) for r in camera.track_boats(spark, small).collect()), key=repr)
    streamed = sorted((tuple(r) for r in streams.streaming_tracker(spark, small).collect()), key=repr)
    assert batch == streamed


def test_tracks_are_the_same_for_items_landing_in_any_order(spark, small, tmp_path, monkeypatch):
    from tidewatch.plans import camera
    from tidewatch.streaming import spans, tracker

    expected = sorted((tuple(r) for r in camera.track_boats(spark, small).collect()), key=repr)
    monkeypatch.setattr(spans, "TICKS_PER_SPAN", 40)
    landing = tmp_path / "landing"
    # Late rows fall into every span, frames with resets among them.
    for table, part in (("camera_frames", F.pmod(F.xxhash64("tick", "location"), F.lit(3))), ("boat_detections", F.pmod(F.xxhash64("tick", "x1"), F.lit(3)))):
        rows = spark.read.parquet(os.path.join(small, f"{table}.parquet"))
        for i in range(3):
            rows.where(part == i).coalesce(1).write.mode("append").parquet(str(landing / f"{table}.parquet"))
    paths = tracker.run_tracker(spark, str(landing), str(tmp_path / "out"), {"availableNow": True}, max_files_per_trigger=1)
    assert spark.read.parquet(paths.tracks).select("batch_id").distinct().count() == 3
    assert sorted((tuple(r) for r in tracker.tracks(spark, paths).collect()), key=repr) == expected
    groups = spark.read.parquet(paths.tracks).where("tick is not null").groupBy("location", "batch_id", "turn")
    lengths = [r[0] for r in groups.agg(F.max("tick") - F.min("tick")).select(F.col("(max(tick) - min(tick))")).collect()]
    assert len(lengths) > 2 and max(lengths) < 40


def test_pixels_fetched_by_a_reader_become_ship_events(spark):
    class BrightBox:
        def predict(self, tile):
            rows, cols = tile[:, :, 0].nonzero()
            return [(cols.min(), rows.min(), cols.max() + 1, rows.max() + 1, 0.9, 8, "boat")] if len(cols) else []

    def read(frame):  # made-up pixels: a boat that moves 4 pixels a frame to the right
        pixels = np.zeros((20, 60, 3), dtype=np.uint8)
        pixels[5:15, 4 * frame.tick:4 * frame.tick + 10] = 255
        return pixels.reshape(-1)

    noon = datetime(2026, 6, 1, 12)
    frames = spark.createDataFrame([("A", t, noon + timedelta(seconds=t), t == 1, 60, 20, 3600) for t in range(1, 12)],
                                   "location string, tick long, ts timestamp, reset boolean, width int, height int, data_len long")
    zones = spark.createDataFrame(
        [("A", i, zone, [(x, 0.0), (x + 30, 0.0), (x + 30, 20.0), (x, 20.0)]) for i, (zone, x) in enumerate([("mouth", 0.0), ("inner", 30.0)])],
        "location string, priority int, zone string, vertices array<struct<x double, y double>>")
    events = frames_to_events(frames, zones, BrightBox, frame_index=frames, read_pixels=read).collect()
    assert [(e.event, e.track_id, e.enter_total, e.timestamp[:19]) for e in events] == [("enter", 1, 1, "2026-06-01T12:00:07")]
