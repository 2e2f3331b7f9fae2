"""Camera, tracker and gate jobs over a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import frames as fr
from tidewatch.operators import detection, gate, tracking, vision
from tidewatch.operators.ingest import json_line, route_messages
from tidewatch.operators.vision_filters import filter_detections
from tidewatch.operators.zones import calibration_mismatches
from tidewatch.session import materialize, run_dir, use_utc
from tidewatch.sources.sinks import append_log_lines, publish, report_rejects
from tidewatch.sources.tables import (
    BOAT_DETECTIONS, BOAT_TRACKS, CAMERA_FRAMES, HARBOR_SITES, HARBOR_ZONES, ZONE_CHECKPOINTS, read_table,
)


def frame_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per camera frame (location, tick) with ``ts`` and ``width``."""
    frames = read_table(spark, folder, CAMERA_FRAMES)
    return fr.distinct_frames(frames, ["location", "tick", "ts", "width"])


def valid_camera_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames whose pixel buffer is complete for their size."""
    use_utc(spark)
    frames = fr.distinct_frames(
        read_table(spark, folder, CAMERA_FRAMES),
        ["location", "tick", "ts", "reset", "width", "height", "data_len"],
    )
    return fr.valid_frames(frames).select("location", "tick", "ts", "reset", "width", "height")


def frame_rate_cap(spark: SparkSession, folder: str, rate: int = 15) -> DataFrame:
    """At most ``rate`` frames per second per camera, renumbered from 1."""
    use_utc(spark)
    frames = fr.distinct_frames(read_table(spark, folder, CAMERA_FRAMES), ["location", "tick", "ts"])
    return fr.cap_frame_rate(frames, rate)


def frame_tiles(spark: SparkSession, folder: str, tile: int = 256, overlap: float = 0.5) -> DataFrame:
    """Detector tiles of every frame."""
    frames = fr.distinct_frames(read_table(spark, folder, CAMERA_FRAMES), ["location", "tick", "width", "height"])
    return fr.frame_tiles(frames, tile, overlap)


def boat_detection_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Confident boat detections with whole-pixel boxes."""
    return filter_detections(read_table(spark, folder, BOAT_DETECTIONS))


def track_foot_points(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker boxes as whole pixels with the boat's foot point."""
    return gate.foot_points(read_table(spark, folder, BOAT_TRACKS))


def display_rescale(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker boxes and foot points in display coordinates."""
    return gate.rescale_to_display(track_foot_points(spark, folder), frame_index(spark, folder))


def zone_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Zone of each tracked foot point."""
    zones = read_table(spark, folder, HARBOR_ZONES)
    return gate.classify_tracks(display_rescale(spark, folder), zones).select(
        "location", "tick", "track_id", "foot_x", "foot_y", "zone"
    )


def zone_calibration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration points that land outside their expected zone."""
    return calibration_mismatches(
        read_table(spark, folder, ZONE_CHECKPOINTS), read_table(spark, folder, HARBOR_ZONES)
    )


def camera_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Camera and detector faults per recording clip, with the ship exits that failed frames set off."""
    use_utc(spark)
    columns = ["location", "tick", "ts", "reset", "width", "height", "data_len", "detector_error"]
    frames = fr.distinct_frames(read_table(spark, folder, CAMERA_FRAMES), columns)
    exits = _gate_events(spark, folder).where(F.col("event") == "exit").groupBy("location", "tick").agg(
        F.count(F.lit(1)).alias("exits")
    )
    return fr.clip_health(frames, exits)


def _segmented(spark: SparkSession, folder: str, written: bool = False) -> DataFrame:
    segmented = gate.with_segments(zone_classification(spark, folder))
    if written:
        # The gate reads the segmented rows in several scans; a table in the
        # shared folder computes them once and cuts the lineage back to the
        # landed tables.
        segmented = materialize(segmented, "segmented_tracks")
    return segmented


def presence_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive frames per track with their known zones."""
    return gate.presence_segments(_segmented(spark, folder))


def zone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of known zone within each presence segment."""
    return gate.zone_transitions(_segmented(spark, folder))


def _gate_events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return materialize(
        gate.gate_events(_segmented(spark, folder, written=True), frame_index(spark, folder)), "ship_events")


def tracks_to_ship_events(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's entry and exit events with running totals per harbor; they are also written as ship records."""
    events = _gate_events(spark, folder)
    materialize(gate.ship_records(events), "ship_records")
    return events


def ship_event_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log and publish the gate's events as ship event records in a fresh run folder; return the records."""
    return spark.read.parquet(run_ship_event_records(spark, folder, run_dir(spark, "ship_records"))["records"])


def run_ship_event_records(spark: SparkSession, folder: str, out_dir: str, bootstrap: str | None = None,
                           batch_id: int | str = 0) -> dict:
    """Write, log and publish the gate's events (see ``deliver_ship_records``)."""
    return deliver_ship_records(_gate_events(spark, folder), read_table(spark, folder, HARBOR_SITES), out_dir, bootstrap, batch_id)


def deliver_ship_records(events: DataFrame, sites: DataFrame, out_dir: str, bootstrap: str | None = None,
                         batch_id: int | str = 0) -> dict:
    """Write gate events as ship records, log them, then publish them.

    Records are written to ``out_dir/ship_records``, appended to the ship
    event log as JSON lines (nulls kept) and published keyed by location to
    the harbor's ship topic.  A publish failure is reported, not raised.
    """
    records_dir = os.path.join(out_dir, "ship_records")
    gate.ship_records(events).write.mode("overwrite").parquet(records_dir)
    records = events.sparkSession.read.parquet(records_dir)
    log_dir = os.path.join(out_dir, "ship_log")
    append_log_lines(records.select(json_line(gate.SHIP_RECORD_COLUMNS).alias("line")), log_dir, batch_id)
    messages, rejects = route_messages(records, sites, gate.SHIP_RECORD_COLUMNS, id_col=None)
    report_rejects(rejects)
    published = publish(messages, bootstrap)
    return {"records": records_dir, "log": log_dir, "published": published}


def merge_tile_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detector boxes with cross-tile duplicates merged per frame and class."""
    return vision.merge_tile_detections(read_table(spark, folder, BOAT_DETECTIONS))


def track_boats(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids for confident boat boxes, clip by clip per camera."""
    boats = filter_detections(read_table(spark, folder, BOAT_DETECTIONS)).withColumn("class_id", F.lit(8))
    frames = fr.distinct_frames(read_table(spark, folder, CAMERA_FRAMES), ["location", "tick", "reset"])
    return tracking.track_boats(boats, frames)


def frames_to_events(frames: DataFrame, zones: DataFrame, model_factory, rate: int = 15,
                     tracker: tracking.TrackerSettings = tracking.TrackerSettings(),
                     frame_index: DataFrame | None = None, read_pixels=None) -> DataFrame:
    """Camera frames with pixels to ship event records.

    The pixels are in the ``data`` column or come from ``read_pixels`` (see
    ``detection.detect_frames``).

    Detection runs first, in place, on every frame with a complete buffer:
    pixels are never shuffled, and landed copies of a frame give identical
    boxes that the cross-tile merge removes.  Everything after works on
    frame metadata (``frame_index``: location, tick, ts, reset, width, height,
    data_len; taken from ``frames`` when not given): at most ``rate`` frames
    per second are kept and renumbered, confident boats are tracked per
    clip, foot points are brought to display coordinates and classified, and
    the gate's events are formatted as wire records.  Frames whose detection
    failed stay in the sequence as empty frames.  Detecting frames the rate
    cap later drops costs model time but saves moving pixels across the
    cluster.
    """
    spark = frames.sparkSession
    use_utc(spark)
    if frame_index is None:
        frame_index = frames.withColumn("data_len", F.length("data")).drop("data")
    index = fr.valid_frames(fr.distinct_frames(
        frame_index, ["location", "tick", "ts", "reset", "width", "height", "data_len"]))
    capped = fr.cap_frame_rate(index.select("location", "tick", "ts"), rate)
    kept = capped.join(
        index.select("location", F.col("tick").alias("source_tick"), "reset", "width").hint("merge"),
        on=["location", "source_tick"], how="inner",
    )
    found = detection.boxes_only(detection.detect_frames(fr.valid_frames(frames), model_factory, read_pixels=read_pixels))
    found = found.withColumnRenamed("tick", "source_tick").join(
        kept.select("location", "source_tick", "tick").hint("merge"), on=["location", "source_tick"], how="inner"
    ).drop("source_tick")
    merged = vision.merge_tile_detections(found)
    # Detection runs once: tracking reads the boxes in several scans, so the
    # boxes, and then the tracks, are written to the shared folder and read
    # back, which also cuts the lineage back to the pixels.
    boats = materialize(filter_detections(merged, classes=(tracker.class_id,)).withColumn(
        "class_id", F.lit(tracker.class_id)), "frame_boxes")
    tracks = materialize(tracking.track_boats(boats, kept.select("location", "tick", "reset"), tracker),
                         "frame_tracks")
    display = gate.rescale_to_display(gate.foot_points(tracks), kept.select("location", "tick", "width"))
    segmented = gate.with_segments(gate.classify_tracks(display, zones))
    events = gate.gate_events(segmented, kept.select("location", "tick", "ts"))
    return gate.ship_records(events)


# Reference SQL (DuckDB, tables registered as views under their names).
VALID_CAMERA_FRAMES_SQL = """
SELECT location, tick, ts, reset, width, height
FROM (SELECT DISTINCT ON (location, tick) * FROM camera_frames)
WHERE data_len >= width::BIGINT * height::BIGINT * 3
"""

FRAME_RATE_CAP_SQL = """
WITH f AS (SELECT DISTINCT ON (location, tick) location, tick, ts FROM camera_frames),
b AS (SELECT *, floor(epoch_us(ts) * 15 / 1000000) AS bucket FROM f),
k AS (SELECT *, row_number() OVER (PARTITION BY location, bucket ORDER BY ts, tick) AS r FROM b)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY ts, tick)::BIGINT AS tick,
       tick AS source_tick, ts
FROM k WHERE r = 1
"""

FRAME_TILES_SQL = """
WITH f AS (SELECT DISTINCT ON (location, tick) location, tick, width, height FROM camera_frames),
xs AS (SELECT location, tick, width, height,
              list_distinct(list_concat(range(0, greatest(width - 256, 0) + 1, 128), [greatest(width - 256, 0)])) AS ox,
              list_distinct(list_concat(range(0, greatest(height - 256, 0) + 1, 128), [greatest(height - 256, 0)])) AS oy
       FROM f)
SELECT location, tick, tx::INTEGER AS tile_x, ty::INTEGER AS tile_y,
       least(256, width)::INTEGER AS tile_w, least(256, height)::INTEGER AS tile_h
FROM xs, unnest(ox) AS a(tx), unnest(oy) AS b(ty)
"""

BOAT_DETECTION_FILTER_SQL = """
SELECT location, tick, trunc(x1)::INTEGER AS x1, trunc(y1)::INTEGER AS y1, trunc(x2)::INTEGER AS x2,
       trunc(y2)::INTEGER AS y2, score, label
FROM boat_detections WHERE class_id = 8 AND score >= 0.35
"""

TRACK_FOOT_POINTS_SQL = """
SELECT location, tick, track_id, trunc(x1)::INTEGER AS x1, trunc(y1)::INTEGER AS y1,
       trunc(x2)::INTEGER AS x2, trunc(y2)::INTEGER AS y2, score, 'boat' AS label,
       (trunc(x1)::INTEGER + trunc(x2)::INTEGER) / 2.0 AS foot_x, trunc(y2)::INTEGER::DOUBLE AS foot_y
FROM boat_tracks
"""

DISPLAY_RESCALE_SQL = """
WITH p AS (""" + TRACK_FOOT_POINTS_SQL + """),
f AS (SELECT DISTINCT ON (location, tick) location, tick, width FROM camera_frames),
j AS (SELECT p.*, f.width, 854.0 / f.width AS k FROM p LEFT JOIN f USING (location, tick))
SELECT location, tick, track_id,
  CASE WHEN width > 854 THEN trunc(x1 * k)::INTEGER ELSE x1 END AS x1,
  CASE WHEN width > 854 THEN trunc(y1 * k)::INTEGER ELSE y1 END AS y1,
  CASE WHEN width > 854 THEN trunc(x2 * k)::INTEGER ELSE x2 END AS x2,
  CASE WHEN width > 854 THEN trunc(y2 * k)::INTEGER ELSE y2 END AS y2,
  score,
  CASE WHEN width > 854 THEN foot_x * k ELSE foot_x END AS foot_x,
  CASE WHEN width > 854 THEN foot_y * k ELSE foot_y END AS foot_y
FROM j
"""
