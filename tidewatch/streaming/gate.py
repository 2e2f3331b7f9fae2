"""Streaming gate: frames and tracker boxes in, entry and exit events out.

Frames and boxes land in any order and in different micro-batches, and nothing
tells when a tick is complete.  The gate therefore keeps, as its state, the
*presence segments* of every camera and span of ticks: one row per unbroken run
of a track within the span, with the zones it saw.  Every micro-batch

1. adds its frames and boxes to the landed items, which are stored by span;
2. reads the spans that it touched, and no others;
3. summarizes the segments of the touched cameras there anew.

A batch writes below its own id, so a replay replaces its rows.  ``events`` takes
the newest segments of every camera and span, joins those that go on across the
border of two spans and gives the same events as the batch gate on everything
that has landed so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import gate
from tidewatch.operators.frames import distinct_frames
from tidewatch.operators.sequences import run_starts
from tidewatch.session import use_utc
from tidewatch.sources.tables import BOAT_TRACKS, CAMERA_FRAMES, HARBOR_ZONES, has_data, read_table
from tidewatch.streaming import spans, topics
from tidewatch.streaming.reports import await_all

ITEM_SCHEMA = (
    "location string, tick long, is_frame boolean, ts timestamp, width int, track_id int, "
    "x1 double, y1 double, x2 double, y2 double, score double"
)
SEGMENT_SCHEMA = (
    "location string, span long, track_id int, first_tick long, last_tick long, first_known_zone string, "
    "last_known_zone string, visited_inner boolean, first_inner_tick long"
)
SEGMENT_COLUMNS = [f.split(" ")[0] for f in SEGMENT_SCHEMA.split(", ")]
EVENT_COLUMNS = gate.EVENT_COLUMNS


class GatePaths:
    def __init__(self, root: str):
        self.root = root
        self.items = os.path.join(root, "items")
        self.segments = os.path.join(root, "segments")
        self.checkpoint = os.path.join(root, "checkpoints", "gate")


def items_stream(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Frames and tracked boxes as one stream."""
    return frames.select("location", "tick", F.lit(True).alias("is_frame"), "ts", "width").unionByName(
        boxes.where(F.col("track_id").isNotNull()).select(
            "location", "tick", F.lit(False).alias("is_frame"), "track_id", "x1", "y1", "x2", "y2", "score"),
        allowMissingColumns=True,
    )


def touched_items(batch: DataFrame, batch_id: int, paths: GatePaths) -> DataFrame:
    """Everything landed for the cameras and spans that a stored micro-batch touched."""
    touched = batch.select("location", spans.span_of(F.col("tick")).alias("span")).distinct()
    landed = spans.read_spans(batch.sparkSession, paths.items, ITEM_SCHEMA, spans.touched_spans(batch))
    return landed.where(F.col("batch_id") <= batch_id).join(touched, on=["location", "span"], how="left_semi")


def update_segments(batch: DataFrame, batch_id: int, zones: DataFrame, paths: GatePaths) -> None:
    """Add a micro-batch of frames and boxes to the landed items and the segments."""
    spans.add_rows(batch, batch_id, paths.items)
    items = touched_items(batch, batch_id, paths)
    widths = distinct_frames(items.where("is_frame"), ["location", "tick", "width"])
    points = gate.rescale_to_display(gate.foot_points(items.where(~F.col("is_frame"))), widths)
    placed = gate.classify_tracks(points, zones).withColumn("span", spans.span_of(F.col("tick")))
    runs = run_starts(placed, [*gate.TRACK_KEYS, "span"], "tick", name="segment")
    segments = gate.segment_summaries(runs).withColumn("span", spans.span_of(F.col("first_tick")))
    segments.select(*SEGMENT_COLUMNS).write.mode("overwrite").parquet(f"{paths.segments}/batch_id={batch_id}")


def segments_in_force(spark: SparkSession, paths: GatePaths) -> DataFrame:
    """The newest segments of every camera and span; a span's older ones are all replaced."""
    if not has_data(spark, paths.segments):
        return spark.createDataFrame([], f"{SEGMENT_SCHEMA}, batch_id long")
    written = spark.read.schema(f"{SEGMENT_SCHEMA}, batch_id long").parquet(paths.segments)
    newest = written.groupBy("location", "span").agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, on=["location", "span", "batch_id"], how="left_semi")


def joined_segments(parts: DataFrame) -> DataFrame:
    """Presence segments from their parts in neighbouring spans."""
    from_start = F.col("first_tick") == F.col("span") * spans.TICKS_PER_SPAN
    to_end = F.col("last_tick") == (F.col("span") + 1) * spans.TICKS_PER_SPAN - 1
    # Four places per span: a part up to the span's end takes the last, one from its start the first,
    # one across the whole span all of them.  Parts of one segment then have successive places.
    place = F.col("span") * 4
    places = F.when(from_start & to_end, F.sequence(place, place + 3)).when(from_start, F.array(place)).otherwise(F.array(place + 3))
    at_border = parts.where(from_start | to_end)
    linked = run_starts(at_border.withColumn("place", F.explode(places)), gate.TRACK_KEYS, "place", name="run")
    first_known, last_known = (F.when(F.col(c).isNotNull(), F.col("first_tick")) for c in ("first_known_zone", "last_known_zone"))
    joined = linked.groupBy(*gate.TRACK_KEYS, "run").agg(
        F.min("first_tick").alias("first_tick"), F.max("last_tick").alias("last_tick"),
        F.min_by("first_known_zone", first_known).alias("first_known_zone"),
        F.max_by("last_known_zone", last_known).alias("last_known_zone"),
        F.bool_or("visited_inner").alias("visited_inner"), F.min("first_inner_tick").alias("first_inner_tick"),
    ).drop("run")
    return parts.where(~(from_start | to_end)).select(*joined.columns).unionByName(joined)


def run_gate(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
             max_files_per_trigger: int | None = None) -> GatePaths:
    """Run the streaming gate over frames and boxes landing in ``folder``."""
    paths = GatePaths(out_dir)
    use_utc(spark)
    zones = read_table(spark, folder, HARBOR_ZONES)
    frames = topics.landed_stream(spark, folder, CAMERA_FRAMES, max_files_per_trigger=max_files_per_trigger)
    boxes = topics.landed_stream(spark, folder, BOAT_TRACKS, max_files_per_trigger=max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        with topics.kept(batch) as items:
            if not items.isEmpty():
                update_segments(items, batch_id, zones, paths)

    query = (
        items_stream(frames, boxes).writeStream
        .foreachBatch(update)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )
    await_all(spark, [query])
    return paths


def events(spark: SparkSession, paths: GatePaths) -> DataFrame:
    """Entry and exit events of everything landed so far, with running totals per harbor."""
    landed = spark.read.schema(ITEM_SCHEMA).parquet(paths.items)
    ticks = distinct_frames(landed.where("is_frame"), ["location", "tick", "ts"])
    return gate.segment_events(joined_segments(segments_in_force(spark, paths)), ticks)
