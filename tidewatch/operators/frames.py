"""Camera frame scans: buffer validation, frame-rate cap and detector tiles.

Frames are addressed by (location, tick); pixels never travel through a
shuffle, only frame metadata does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.sequences import previous_value, running_count
from tidewatch.session import materialize

FRAME_KEYS = ["location", "tick"]


def distinct_frames(frames: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (location, tick); landed copies of a frame are identical."""
    cols = columns or frames.columns
    return frames.select(*cols).dropDuplicates(FRAME_KEYS)


def valid_frames(frames: DataFrame) -> DataFrame:
    """Frames whose BGR buffer holds at least width x height x 3 bytes.

    ``data_len`` is the landed buffer size; a ``data`` column, when present,
    is measured directly.  Frames with a detector error are kept.
    """
    size = F.length("data") if "data" in frames.columns else F.col("data_len")
    need = F.col("width").cast("bigint") * F.col("height").cast("bigint") * F.lit(3)
    return frames.where(size >= need)


def cap_frame_rate(frames: DataFrame, rate: int = 15) -> DataFrame:
    """Keep at most ``rate`` frames per second per camera and renumber them.

    A frame's bucket is ``floor(epoch_micros * rate / 1e6)``; the earliest
    frame (then lowest tick) of each bucket is kept.  Kept frames are
    renumbered from 1 by (ts, source tick).  The renumbering is a per-camera
    running count, so it is computed as a bucketed prefix count (see
    ``tidewatch.operators.sequences``) rather than one window per camera.
    """
    scaled = F.unix_micros("ts") * F.lit(rate)
    bucket = F.call_function("div", scaled - F.pmod(scaled, F.lit(1_000_000)), F.lit(1_000_000))  # exact in integers
    first = Window.partitionBy("location", "_bucket").orderBy(F.col("ts"), F.col("tick"))
    kept = (
        frames.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .select("location", F.col("tick").alias("source_tick"), "ts", "_bucket")
    )
    # Buckets are strictly increasing in ts, so ordering by bucket orders by
    # (ts, source_tick) among kept frames.
    numbered = running_count(kept, ["location"], "_bucket", name="tick")
    return numbered.select("location", F.col("tick").cast("bigint"), "source_tick", "ts")


def tile_offsets(extent, tile: int, step: int):
    """Offsets along one axis: 0, step, ... while offset + tile <= extent,
    then the edge offset extent - tile if it is not already present; a frame
    smaller than the tile gets the single offset 0."""
    regular = F.sequence(F.lit(0), F.greatest(extent - F.lit(tile), F.lit(0)), F.lit(step))
    edge = F.greatest(extent - F.lit(tile), F.lit(0))
    return F.array_distinct(F.concat(regular, F.array(edge)))


def frame_tiles(frames: DataFrame, tile: int = 256, overlap: float = 0.5) -> DataFrame:
    """One row per detector tile of each frame: offsets and tile size."""
    step = max(1, int(round(tile * (1.0 - overlap))))
    w, h = F.col("width"), F.col("height")
    return (
        frames.withColumn("tile_x", F.explode(tile_offsets(w, tile, step)))
        .withColumn("tile_y", F.explode(tile_offsets(h, tile, step)))
        .select(
            "location", "tick",
            F.col("tile_x").cast("int"), F.col("tile_y").cast("int"),
            F.least(F.lit(tile), w).cast("int").alias("tile_w"),
            F.least(F.lit(tile), h).cast("int").alias("tile_h"),
        )
    )


def with_clips(rows: DataFrame, frames: DataFrame) -> DataFrame:
    """Add ``clip``: the first tick of the recording clip that a row's ``tick`` lies in.

    A clip starts at each frame with ``reset``; frames before a camera's first
    reset form one too.  Rows need no frame of their own; those of a camera
    without any frames get clip 0.
    """
    starts = frames.where("reset").select("location", "tick", (F.col("tick") * 2).alias("_at"))
    # The first clip also takes what comes before its first frame.
    first = frames.groupBy("location").agg(F.min("tick").alias("tick")).withColumn("_at", F.lit(-1).cast("long"))
    marks = starts.distinct().unionByName(first).select("location", "_at", F.col("tick").alias("_start"))
    placed = rows.withColumns({"_at": F.col("tick") * 2 + 1, "_row": F.lit(True)}).unionByName(marks, allowMissingColumns=True)
    found = previous_value(placed, ["location"], "_at", "_start", name="clip").where("_row")
    return found.withColumn("clip", F.coalesce("clip", F.lit(0))).drop("_at", "_row", "_start")


def clip_health(frames: DataFrame, exits: DataFrame) -> DataFrame:
    """Per clip: its span, frames, truncated and failed frames, longest gap and exits at failed frames.

    A clip starts at each frame with ``reset``; frames before a camera's first
    reset form one too.  ``exits`` counts the gate's exits per (location, tick).
    A failed frame has no boxes, so the gate takes the boats for departed.
    """
    need = F.col("width").cast("bigint") * F.col("height").cast("bigint") * F.lit(3)
    failed = F.col("detector_error").isNotNull()
    flagged = frames.join(exits, on=FRAME_KEYS, how="left").select(
        *FRAME_KEYS, "ts", F.when(F.col("reset"), F.col("tick")).alias("starts"), (F.col("data_len") < need).alias("truncated"),
        failed.alias("failed"), F.when(failed, F.col("exits")).alias("failure_exits"),
    )
    flagged = materialize(flagged, "flagged_frames")
    clips = previous_value(flagged, ["location"], "tick", "starts", name="earlier").withColumn(
        "clip", F.coalesce("starts", "earlier", F.lit(-1))
    )
    gaps = previous_value(materialize(clips, "clip_frames"), ["location", "clip"], "tick", "ts", name="last_ts")
    return gaps.groupBy("location", "clip").agg(
        F.min("tick").alias("first_tick"), F.min_by("ts", "tick").alias("started_at"), F.max_by("ts", "tick").alias("ended_at"),
        F.count(F.lit(1)).alias("frames"), F.count_if("truncated").alias("truncated_frames"),
        F.count_if("failed").alias("failed_frames"),
        F.max(F.unix_micros("ts") - F.unix_micros("last_ts")).alias("longest_gap_us"),
        F.coalesce(F.sum("failure_exits"), F.lit(0)).cast("bigint").alias("failure_exits"),
    ).drop("clip")
