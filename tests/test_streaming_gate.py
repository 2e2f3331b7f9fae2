"""The streaming gate equals the batch gate for rows landing in any order and
across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewatch.plans import camera
from tidewatch.streaming import gate as stream_gate
from tidewatch.streaming import spans


def _land(spark, source, target, table, part, parts):
    """Land a table in ``parts`` files by the number that ``part`` gives a row."""
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder)
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    for i in range(parts):
        staging = os.path.join(target, "_staging", table, str(i))
        df.where(part == i).coalesce(1).write.parquet(staging)
        (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, name), os.path.join(folder, f"part{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*stream_gate.EVENT_COLUMNS).collect())


def test_streaming_gate_equals_batch_in_any_order_and_across_a_restart(spark, medium, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    os.symlink(os.path.join(medium, "harbor_zones.parquet"), os.path.join(landing, "harbor_zones.parquet"))
    # Frames come in stretches, the later one first; boxes are torn out of their runs.
    _land(spark, medium, landing, "camera_frames", F.when(F.col("tick") > 150, 0).otherwise(1), 2)
    _land(spark, medium, landing, "boat_tracks", F.pmod(F.xxhash64("tick", "track_id"), F.lit(3)), 3)
    held_back = os.path.join(landing, "boat_tracks.parquet", "part002.parquet")
    os.rename(held_back, str(tmp_path / "boxes.hold"))
    out = "file://" + str(tmp_path / "gate")
    stream_gate.run_gate(spark, landing, out, {"availableNow": True}, max_files_per_trigger=1)
    os.rename(str(tmp_path / "boxes.hold"), held_back)
    paths = stream_gate.run_gate(spark, landing, out, {"availableNow": True}, max_files_per_trigger=1)
    expected = _rows(camera.tracks_to_ship_events(spark, medium))
    assert expected
    assert _rows(stream_gate.events(spark, paths)) == expected


def _items(spark, rows):
    """Boxes (track, tick) of one camera with a frame each; the boat moves from the mouth into the harbor."""
    frames = [("Port", t, True, None, None) for _, t in rows]
    boxes = [("Port", t, False, track, float(t % 100)) for track, t in rows]
    table = spark.createDataFrame(frames + boxes, "location string, tick long, is_frame boolean, track_id int, x double")
    return table.select(
        "location", "tick", "is_frame", F.timestamp_seconds("tick").alias("ts"), F.when(F.col("is_frame"), 640).alias("width"), "track_id",
        F.col("x").alias("x1"), F.lit(0.0).alias("y1"), F.col("x").alias("x2"), F.lit(10.0).alias("y2"), F.lit(0.9).alias("score"),
    )


def _zones(spark):
    corners = "array(named_struct('x', {0}D, 'y', 0D), named_struct('x', {1}D, 'y', 0D), named_struct('x', {1}D, 'y', 20D), named_struct('x', {0}D, 'y', 20D))"
    return spark.sql(
        f"select 'Port' as location, 0 as priority, 'mouth' as zone, {corners.format(0, 49)} as vertices "
        f"union all select 'Port', 1, 'inner', {corners.format(50, 99)}"
    )


def test_segments_join_across_spans_landing_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spans, "TICKS_PER_SPAN", 8)
    # Track 1 stays for many spans, track 2 breaks off exactly at a border, track 3 within a span.
    rows = [(1, t) for t in range(3, 60)] + [(2, t) for t in range(20, 32)] + [(2, t) for t in range(33, 41)] + [(3, 9), (3, 11)]
    zones, paths = _zones(spark), stream_gate.GatePaths(str(tmp_path))
    for batch_id in (0, 1, 2, 1):  # the last one is a replay
        part = [row for i, row in enumerate(rows) if i * 7 % 3 == batch_id]
        stream_gate.update_segments(_items(spark, part), batch_id, zones, paths)
    found = stream_gate.joined_segments(stream_gate.segments_in_force(spark, paths))
    assert sorted(tuple(r) for r in found.select("track_id", "first_tick", "last_tick").collect()) == [
        (1, 3, 59), (2, 20, 31), (2, 33, 40), (3, 9, 9), (3, 11, 11)]
    boat = found.where("track_id = 1").first()
    assert (boat["first_known_zone"], boat["last_known_zone"], boat["first_inner_tick"]) == ("mouth", "inner", 50)


def test_a_batch_reads_only_the_spans_that_it_touches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spans, "TICKS_PER_SPAN", 8)
    paths, read = stream_gate.GatePaths(str(tmp_path)), []
    for batch_id in range(100):
        batch = _items(spark, [(1, batch_id * 4 + i) for i in range(4)])
        spans.add_rows(batch, batch_id, paths.items)
        read.append(len(stream_gate.touched_items(batch, batch_id, paths).inputFiles()))
    assert max(read[50:]) <= max(read[:4])
