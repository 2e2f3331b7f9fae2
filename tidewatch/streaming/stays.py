"""Streaming boat stays: how many boats each camera sees and how long they stay in view.

A boat is a track within a recording clip, and its stay lasts from its first frame
to its last.  Frames and boxes land in any order.  Every micro-batch adds them to
the landed items, stored by span of ticks, and summarizes the boats of the spans
that it touched anew: their first and last frame there, and the last reset of each
span, which tells later what clip a span begins in.

The figures are kept per camera and UTC day of a boat's first frame: the number of
boats, and a sketch of their stays.  Counts add up and sketches merge, so the days
combine into any longer time without going back to the boats.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.frames import distinct_frames
from tidewatch.operators.sequences import previous_value
from tidewatch.session import use_utc
from tidewatch.sources.tables import BOAT_TRACKS, CAMERA_FRAMES, has_data
from tidewatch.streaming import spans, topics
from tidewatch.streaming.reports import await_all

ITEM_SCHEMA = "location string, tick long, is_frame boolean, ts timestamp, reset boolean, track_id int"
# Rows without a track hold a span's last reset, those without a clip boats of the clip that the span begins in.
PART_SCHEMA = "location string, span long, clip long, track_id int, first_ts timestamp, last_ts timestamp"
FIGURE_SCHEMA = "location string, day date, boats long, stays binary"
# Size of a sketch; ranks are off by about half a percent.
SKETCH_SIZE = 800


class StayPaths:
    def __init__(self, root: str):
        self.items = os.path.join(root, "items")
        self.parts = os.path.join(root, "parts")
        self.figures = os.path.join(root, "figures")
        self.checkpoint = os.path.join(root, "checkpoints", "stays")


def update_parts(batch: DataFrame, batch_id: int, paths: StayPaths) -> None:
    """Add a micro-batch of frames and boxes; a replay replaces what it wrote."""
    spans.add_rows(batch, batch_id, paths.items)
    touched = batch.select("location", spans.span_of(F.col("tick")).alias("span")).distinct()
    landed = spans.read_spans(batch.sparkSession, paths.items, ITEM_SCHEMA, spans.touched_spans(batch))
    items = landed.where(F.col("batch_id") <= batch_id).join(touched, on=["location", "span"], how="left_semi")
    frames = distinct_frames(items.where("is_frame"), ["location", "tick", "span", "ts", "reset"])
    starts = frames.withColumn("start", F.when(F.col("reset"), F.col("tick")))
    placed = previous_value(starts, ["location", "span"], "tick", "start", name="earlier").withColumn("clip", F.coalesce("start", "earlier"))
    boxes = items.where(~F.col("is_frame")).select("location", "tick", "track_id").distinct()
    boats = placed.join(boxes, on=["location", "tick"]).groupBy("location", "span", "clip", "track_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    resets = frames.groupBy("location", "span").agg(F.max(F.when(F.col("reset"), F.col("tick"))).alias("clip"))
    boats.unionByName(resets, allowMissingColumns=True).write.mode("overwrite").parquet(f"{paths.parts}/batch_id={batch_id}")


def boat_stays(spark: SparkSession, paths: StayPaths) -> DataFrame:
    """``location``, ``first_ts`` and ``stay_s`` of every boat landed so far."""
    schema = f"{PART_SCHEMA}, batch_id long"
    written = spark.read.schema(schema).parquet(paths.parts) if has_data(spark, paths.parts) else spark.createDataFrame([], schema)
    newest = written.groupBy("location", "span").agg(F.max("batch_id").alias("batch_id"))
    parts = written.join(newest, on=["location", "span", "batch_id"], how="left_semi")
    resets = previous_value(parts.where("track_id is null"), ["location"], "span", "clip", name="begun").select("location", "span", "begun")
    boats = parts.where("track_id is not null").join(resets, on=["location", "span"])
    whole = boats.groupBy("location", F.coalesce("clip", "begun").alias("clip"), "track_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return whole.select("location", "first_ts", ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6).alias("stay_s"))


def save_figures(spark: SparkSession, paths: StayPaths) -> None:
    """Write the figures of every camera and day from the boats landed so far."""
    stays = boat_stays(spark, paths).groupBy("location", F.to_date("first_ts").alias("day"))
    stays.agg(F.count(F.lit(1)).alias("boats"), F.kll_sketch_agg_double("stay_s", SKETCH_SIZE).alias("stays")).write.mode(
        "overwrite").parquet(paths.figures)


def combined_figures(spark: SparkSession, paths: StayPaths, first: date | None = None, last: date | None = None) -> DataFrame:
    """``boats``, ``median_stay_s`` and ``p90_stay_s`` per camera for the days from ``first`` to ``last``, by default all."""
    days = spark.read.schema(FIGURE_SCHEMA).parquet(paths.figures)
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    merged = days.groupBy("location").agg(F.sum("boats").alias("boats"), F.kll_merge_agg_double("stays", SKETCH_SIZE).alias("stays"))
    return merged.select(
        "location", "boats", F.kll_sketch_get_quantile_double("stays", F.lit(0.5)).alias("median_stay_s"),
        F.kll_sketch_get_quantile_double("stays", F.lit(0.9)).alias("p90_stay_s"))


def run_stays(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
              max_files_per_trigger: int | None = None) -> StayPaths:
    """Follow the frames and boxes landing in ``folder``, then save the figures.

    With a trigger that runs on, call ``save_figures`` from another job as often
    as the figures should be renewed.
    """
    use_utc(spark)
    paths = StayPaths(out_dir)
    frames = topics.landed_stream(spark, folder, CAMERA_FRAMES, max_files_per_trigger=max_files_per_trigger)
    boxes = topics.landed_stream(spark, folder, BOAT_TRACKS, max_files_per_trigger=max_files_per_trigger)
    items = frames.select("location", "tick", F.lit(True).alias("is_frame"), "ts", "reset").unionByName(
        boxes.where(F.col("track_id").isNotNull()).select("location", "tick", F.lit(False).alias("is_frame"), F.col("track_id").cast("int")),
        allowMissingColumns=True,
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        with topics.kept(batch) as rows:
            if not rows.isEmpty():
                update_parts(rows, batch_id, paths)

    query = items.writeStream.foreachBatch(update).option("checkpointLocation", paths.checkpoint).trigger(
        **(trigger or {"processingTime": "30 seconds"})).start()
    await_all(spark, [query])
    save_figures(spark, paths)
    return paths
