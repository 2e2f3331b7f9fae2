"""What the cameras tell about single boats: miscounts, encounters, routes and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import encounters, gate, routes
from tidewatch.operators.frames import distinct_frames, with_clips
from tidewatch.plans import camera
from tidewatch.session import materialize, run_dir, use_utc
from tidewatch.sources.tables import CAMERA_FRAMES, HARBOR_SITES, read_table


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return distinct_frames(read_table(spark, folder, CAMERA_FRAMES), ["location", "tick", "ts", "reset"])


def close_encounters(spark: SparkSession, folder: str, distance: float = 20.0, pause: int = 15) -> DataFrame:
    """Where boats came within ``distance`` display pixels of each other, and whether in the harbor mouth."""
    return encounters.close_encounters(camera.zone_classification(spark, folder), _frames(spark, folder), distance, pause)


def run_miscounts(spark: SparkSession, folder: str, out_dir: str, step: int = 16) -> DataFrame:
    """Boats that the gate miscounted because their track broke off for fewer than ``step`` ticks.

    The events of all boats with such breaks bridged are written, logged and published as ship records.
    """
    frames = _frames(spark, folder)
    clipped = materialize(with_clips(camera.zone_classification(spark, folder), frames), "clipped_tracks")
    bridged = materialize(gate.bridged_segments(clipped, step), "bridged_segments")
    events = gate.segment_events(bridged, frames)
    camera.deliver_ship_records(events, read_table(spark, folder, HARBOR_SITES), out_dir)
    counted = gate.boat_counts(gate.bridged_segments(clipped, 1), frames, "gate")
    both = counted.join(gate.boat_counts(bridged, frames, "true"), on=["location", "clip", "track_id"])
    return both.where("gate_enters <> true_enters or gate_exits <> true_exits").select(
        "location", F.col("clip").alias("first_tick"), "track_id", "gate_enters", "gate_exits", "true_enters", "true_exits")


def gate_miscounts(spark: SparkSession, folder: str) -> DataFrame:
    """Miscounted boats; the corrected events go to a fresh run folder."""
    return run_miscounts(spark, folder, run_dir(spark, "gate_miscounts"))


def typical_routes(spark: SparkSession, folder: str, count: int = 6) -> DataFrame:
    """The typical routes through each camera's view, with the number of boats on each."""
    points = camera.display_rescale(spark, folder).where(F.col("track_id").isNotNull())
    points = points.select("location", "tick", "track_id", "foot_x", "foot_y")
    return routes.typical_routes(with_clips(points, _frames(spark, folder)), count)
