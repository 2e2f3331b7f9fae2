"""Streaming tracker: tracker state carried between micro-batches per camera.

Frames (with their ``reset`` flag) and detector boxes are unioned into one item
stream and stored by span of ticks, together with every camera's tracker as it
was at the end of each span.  A micro-batch tracks the spans that it touched once
more, each from the tracker that the span before left, so frames, boxes and resets
count however late they land.  The tracker after a reset doesn't depend on what came
before, so all spans with a reset are tracked side by side first, and then those that
needed their trackers; only spans without resets wait for one another.  Where that leaves another tracker than before, the
next span is tracked again too; it stops at the latest at the end of the span that
holds the next reset.  All cameras are tracked side by side, and a task never holds
more than one span of one camera.

A camera without a single frame in a whole span begins anew after it.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.tracking import TRACK_COLUMNS, TRACK_SCHEMA, BoxTracker, TrackerSettings, track_block
from tidewatch.operators.vision_filters import filter_detections
from tidewatch.session import materialize, ship_package, use_utc
from tidewatch.sources.tables import BOAT_DETECTIONS, CAMERA_FRAMES, has_data, path_exists
from tidewatch.streaming import spans, topics
from tidewatch.streaming.reports import await_all

ITEM_SCHEMA = (
    "location string, tick long, kind string, reset boolean, x1 double, y1 double, x2 double, y2 double, "
    "score double"
)
TRACKER_SCHEMA = "location string, tick long, state string"
SPAN_SCHEMA = f"{TRACK_SCHEMA}, state string, span long"

# Landed files of each table that one micro-batch takes.
FILES_PER_BATCH = 64


class TrackerPaths:
    def __init__(self, root: str):
        self.tracks = os.path.join(root, "tracks")
        self.checkpoint = os.path.join(root, "checkpoints", "tracker")
        self.items = os.path.join(root, "items")
        self.trackers = os.path.join(root, "trackers")


def _saved_trackers(spark: SparkSession, paths: TrackerPaths, numbers: list[int], upto: int) -> DataFrame:
    """Each camera's tracker at the end of the given spans, as micro-batches up to ``upto`` left it."""
    saved = spans.read_spans(spark, paths.trackers, f"{TRACKER_SCHEMA}, turn int", numbers).where(F.col("batch_id") <= upto)
    return saved.groupBy("location", "span").agg(F.max_by("state", "batch_id").alias("state"))


def _track_spans(now: DataFrame, batch_id: int, turn: int, paths: TrackerPaths, settings: TrackerSettings) -> DataFrame:
    """Track one span per camera and return the spans after those whose tracker has changed."""
    spark = now.sparkSession
    numbers = [row["span"] for row in now.select("span").distinct().collect()]
    items = spans.read_spans(spark, paths.items, ITEM_SCHEMA, numbers).where(F.col("batch_id") <= batch_id)
    items = items.join(now, on=["location", "span"], how="left_semi").select(
        "location", "span", "tick", (F.col("kind") == "frame").alias("is_frame"),
        F.coalesce("reset", F.lit(False)).alias("reset"), "x1", "y1", "x2", "y2", "score",
    )
    before = _saved_trackers(spark, paths, [n - 1 for n in numbers], batch_id).withColumn("span", F.col("span") + 1)
    columns = [f.split(" ")[0] for f in SPAN_SCHEMA.split(", ")]

    def run(key: tuple, span: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(span):
            tracker = BoxTracker.from_dict(json.loads(saved["state"].iloc[0])) if len(saved) else BoxTracker(settings)
            tracked, tracker = track_block(span, tracker, settings)
            rows = [(key[0], *row, None, key[1]) for row in tracked]
            rows.append((key[0], *[None] * (len(TRACK_COLUMNS) - 1), json.dumps(tracker.to_dict()), key[1]))
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({"tick": "Int64", "track_id": "Int32", "class_id": "Int32"})

    keys = ["location", "span"]
    out = f"{paths.tracks}/batch_id={batch_id}/turn={turn}"
    items.groupBy(*keys).cogroup(before.groupBy(*keys)).applyInPandas(run, SPAN_SCHEMA).write.mode("overwrite").parquet(out)
    after = spark.read.schema(SPAN_SCHEMA).parquet(out).where("state is not null").select(*keys, "state")
    old = _saved_trackers(spark, paths, numbers, batch_id - 1).withColumnRenamed("state", "old_state")
    changed = after.join(old, on=keys, how="left").where(~F.col("state").eqNullSafe(F.col("old_state")))
    changed = materialize(changed.select("location", (F.col("span") + 1).alias("span")), "tracker-changed")
    # Cameras come to the same span in different turns, so each turn has a folder of its own there.
    numbered = after.select("location", (F.col("span") * spans.TICKS_PER_SPAN).alias("tick"), "state", "span",
                            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(turn).alias("turn"))
    numbered.repartition("span").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "span", "batch_id", "turn").parquet(paths.trackers)
    return changed


def _track_batch(batch: DataFrame, batch_id: int, paths: TrackerPaths, settings: TrackerSettings) -> None:
    """Track what a micro-batch touches; a replay writes the same folders again."""
    spark = batch.sparkSession
    spans.add_rows(batch, batch_id, paths.items)
    keys = ["location", "span"]
    touched = batch.groupBy("location", spans.span_of(F.col("tick")).alias("span")).agg(F.bool_or("reset").alias("resets"))
    touched = materialize(touched, "tracker-touched")
    waiting, resets = touched.select(*keys), touched.where("resets").select(*keys)
    after_resets = resets.withColumn("span", F.col("span") + 1)
    turn = 0
    while not waiting.isEmpty():
        # First the spans with a reset, then those after them, whose tracker to begin with is final by then.
        ready = waiting.join(after_resets if turn else resets, on=keys, how="left_semi")
        first = waiting.groupBy("location").agg(F.min("span").alias("span"))
        now = materialize(first.unionByName(ready).distinct(), "tracker-now")
        following = _track_spans(now, batch_id, turn, paths, settings)
        if turn:
            following = following.join(after_resets, on=keys, how="left_anti")
        landed = [row["span"] for row in following.select("span").distinct().collect()]
        landed = [n for n in landed if path_exists(spark, os.path.join(paths.items, f"span={n}"))]
        following = following.where(F.col("span").isin(landed))
        rest = waiting.join(now, on=["location", "span"], how="left_anti")
        waiting = materialize(rest.unionByName(following).distinct(), "tracker-spans")
        turn += 1


def run_tracker(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
                settings: TrackerSettings = TrackerSettings(), max_files_per_trigger: int | None = FILES_PER_BATCH) -> TrackerPaths:
    """Track confident boat boxes of the frames landing in ``folder``."""
    ship_package(spark)
    paths = TrackerPaths(out_dir)
    use_utc(spark)
    trig = trigger or {"processingTime": "30 seconds"}
    frames = topics.landed_stream(spark, folder, CAMERA_FRAMES, max_files_per_trigger=max_files_per_trigger)
    dets = filter_detections(
        topics.landed_stream(spark, folder, BOAT_DETECTIONS, max_files_per_trigger=max_files_per_trigger),
        classes=(settings.class_id,),
    )
    nulls = {c: F.lit(None).cast("double") for c in ("x1", "y1", "x2", "y2", "score")}
    frame_items = frames.select("location", "tick", F.lit("frame").alias("kind"), "reset",
                                *[v.alias(k) for k, v in nulls.items()])
    box_items = dets.select("location", "tick", F.lit("box").alias("kind"), F.lit(None).cast("boolean").alias("reset"),
                            *[F.col(c).cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")], "score")

    def track(batch: DataFrame, batch_id: int) -> None:
        with topics.kept(batch) as fresh:
            _track_batch(fresh, batch_id, paths, settings)

    query = frame_items.unionByName(box_items).writeStream.foreachBatch(track).option(
        "checkpointLocation", paths.checkpoint).trigger(**trig).start()
    await_all(spark, [query])
    return paths


def tracks(spark: SparkSession, paths: TrackerPaths) -> DataFrame:
    """The newest tracks of every camera and span; boxes whose frame hasn't landed have no track id."""
    if not has_data(spark, paths.tracks):
        return spark.createDataFrame([], TRACK_SCHEMA)
    rows = spark.read.schema(f"{SPAN_SCHEMA}, batch_id long, turn int").parquet(paths.tracks)
    newest = rows.where("state is not null").groupBy("location", "span").agg(F.max(F.struct("batch_id", "turn")).alias("last"))
    newest = newest.select("location", "span", "last.*")
    return rows.where("state is null").join(newest, on=["location", "span", "batch_id", "turn"], how="left_semi").select(*TRACK_COLUMNS)
