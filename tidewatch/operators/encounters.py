"""Where boats came close to each other.

Only boats in the same or neighbouring cells of a grid are compared, at the same
tick of the same camera.  A cell is several times as wide as the distance that
counts as close, so most boats are near no other cell and are copied to none.

Points and frames are merged, never broadcast: their files are much smaller than
their rows, so Spark would send tables to its driver that don't fit there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.frames import with_clips
from tidewatch.operators.sequences import run_starts
from tidewatch.operators.zones import MOUTH

# Width of a grid cell, in distances that count as close.
CELL_WIDTH = 4


def close_pairs(points: DataFrame, distance: float) -> DataFrame:
    """Two boats (``boat_a`` < ``boat_b``) within ``distance`` of each other, once per camera and tick.

    ``points`` are classified foot points in display coordinates.  Of a boat's
    several points at a tick the closest pair counts; ``in_mouth`` is true if any
    point of either boat lies in the harbor mouth.
    """
    place = F.struct(F.col("foot_x").alias("x"), F.col("foot_y").alias("y"))
    boats = points.groupBy("location", "tick", "track_id").agg(
        F.collect_set(place).alias("places"), F.bool_or(F.col("zone") == MOUTH).alias("mouth")
    ).withColumn("place", F.explode("places"))

    def cell(axis: str, away: float = 0.0) -> Column:
        return F.floor((F.col(f"place.{axis}") + away) / (CELL_WIDTH * distance))

    reach = 1.001 * distance  # a little more, so that no rounding loses a pair
    a = boats.select("location", "tick", F.col("track_id").alias("boat_a"), "place", F.col("mouth").alias("mouth_a"))
    for axis in ("x", "y"):
        a = a.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(axis, -reach), cell(axis, reach))))
    a = a.withColumnRenamed("place", "a")
    b = boats.select("location", "tick", F.col("track_id").alias("boat_b"), F.col("place").alias("b"), F.col("mouth").alias("mouth_b"),
                     cell("x").alias("cell_x"), cell("y").alias("cell_y"))
    apart = F.sqrt((F.col("a.x") - F.col("b.x")) ** 2 + (F.col("a.y") - F.col("b.y")) ** 2)
    pairs = a.join(b.hint("merge"), on=["location", "tick", "cell_x", "cell_y"]).where(F.col("boat_a") < F.col("boat_b")).withColumn("distance", apart)
    return pairs.where(F.col("distance") <= distance).groupBy("location", "tick", "boat_a", "boat_b").agg(
        F.min("distance").alias("distance"), F.bool_or(F.col("mouth_a") | F.col("mouth_b")).alias("in_mouth"))


def close_encounters(points: DataFrame, frames: DataFrame, distance: float = 20.0, pause: int = 15) -> DataFrame:
    """One row per encounter: meetings of the same two boats in one clip, each at most ``pause`` ticks after the one before.

    ``frames`` has one row per camera and tick with ``ts`` and ``reset``.
    """
    keys = ["location", "clip", "boat_a", "boat_b"]
    meetings = with_clips(close_pairs(points, distance), frames)
    encounters = run_starts(meetings, keys, "tick", name="first_tick", step=pause).groupBy(*keys, "first_tick").agg(
        F.max("tick").alias("last_tick"), F.min("distance").alias("min_distance"), F.bool_or("in_mouth").alias("in_mouth"))
    starts = frames.select("location", F.col("tick").alias("first_tick"), F.col("ts").alias("started_at"))
    return encounters.join(starts.hint("merge"), on=["location", "first_tick"], how="left").select(
        "location", "boat_a", "boat_b", "first_tick", "last_tick", "started_at", "min_distance", "in_mouth")
