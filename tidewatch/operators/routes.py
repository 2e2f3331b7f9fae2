"""The few typical routes that boats take through a camera's view.

A boat's path becomes 16 points, evenly spaced in time on the straight lines
between its sightings.  Routes are the centres of groups of similar paths.  A
search on a bounded sample per camera, from many random starts, gives the first
centres; all paths then move them until they stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.sequences import previous_value
from tidewatch.session import materialize, ship_package

MOMENTS = 16
SAMPLED_PATHS = 2000
RANDOM_STARTS = 20
MOST_ROUNDS = 20


def boat_paths(points: DataFrame) -> DataFrame:
    """``location`` and ``path`` (x and y of each moment in turn) of every boat.

    ``points`` has display points with the ``clip`` and ``track_id`` of their boat.
    Long tracks are never held whole: each moment is found between two sightings.
    """
    boat = ["location", "clip", "track_id"]
    seen = points.groupBy(*boat, "tick").agg(F.avg("foot_x").alias("x"), F.avg("foot_y").alias("y"))
    seen = materialize(seen.withColumn("here", F.struct("tick", "x", "y")), "boat-sightings")
    ends = seen.groupBy(*boat).agg(F.min("tick").alias("first"), (F.max("tick") - F.min("tick")).alias("length"))
    steps = previous_value(seen, boat, "tick", "here", name="from").join(ends, on=boat)
    last = MOMENTS - 1

    def reached(tick: str):
        """The last moment up to a tick."""
        return F.floor((F.col(tick) - F.col("first")) * last / F.greatest("length", F.lit(1))).cast("int")

    moments = F.when(F.col("length") == 0, F.sequence(F.lit(0), F.lit(last))).when(F.col("from").isNull(), F.array(F.lit(0))).when(
        reached("tick") > reached("from.tick"), F.sequence(reached("from.tick") + 1, reached("tick")))
    passed = steps.withColumn("moment", F.explode(moments))
    part = (F.col("first") + F.col("moment") * F.col("length") / last - F.col("from.tick")) / (F.col("tick") - F.col("from.tick"))
    place = F.array(*[F.coalesce(F.col(f"from.{c}") + (F.col(c) - F.col(f"from.{c}")) * part, F.col(c)) for c in ("x", "y")])
    path = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("moment", place.alias("place")))), lambda m: m["place"]))
    return passed.groupBy(*boat).agg(path.alias("path")).select("location", "path")


def _distances(paths: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((paths[:, None, :] - centres[None, :, :]) ** 2).sum(2)


def search_routes(paths: np.ndarray, boats: np.ndarray, routes: int) -> np.ndarray:
    """The best centres found from several random starts; ``boats`` weighs the different ``paths``."""
    if len(paths) <= routes:
        return paths
    rng, best, least = np.random.default_rng(0), paths[:routes], np.inf
    for _ in range(RANDOM_STARTS):
        chosen = [rng.choice(len(paths), p=boats / boats.sum())]
        while len(chosen) < routes:  # far paths are likelier to start a route
            weight = boats * _distances(paths, paths[chosen]).min(1)
            chosen.append(rng.choice(len(paths), p=weight / weight.sum()))
        centres = paths[chosen]
        for _ in range(100):
            away = _distances(paths, centres)
            nearest = away.argmin(1)
            moved = np.array([
                np.average(paths[nearest == r], axis=0, weights=boats[nearest == r]) if (nearest == r).any() else paths[away.min(1).argmax()]
                for r in range(routes)
            ])
            if np.allclose(moved, centres):
                break
            centres = moved
        total = float((boats * _distances(paths, centres).min(1)).sum())
        if total < least:
            best, least = centres, total
    return best


def typical_routes(points: DataFrame, routes: int = 6) -> DataFrame:
    """``location``, ``route`` (from 1, most boats first), ``boats`` and ``path`` of each camera's routes.

    A camera with fewer than ``routes`` different paths has one route for each.
    """
    spark = points.sparkSession
    ship_package(spark)
    paths = materialize(boat_paths(points).groupBy("location", "path").agg(F.count(F.lit(1)).alias("boats")), "boat-paths")
    order = Window.partitionBy("location").orderBy(F.xxhash64("path"), "path")
    sample = paths.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= SAMPLED_PATHS).drop("_r")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = search_routes(np.stack(group["path"].to_list()), group["boats"].to_numpy(dtype=float), routes)
        return pd.DataFrame({"location": group["location"].iloc[0], "centre": list(found)})

    rows = sample.groupBy("location").applyInPandas(search, "location string, centre array<double>").collect()
    centres: dict[str, np.ndarray] = {}  # a few per camera
    for row in sorted(rows, key=lambda r: (r["location"], r["centre"])):
        centres[row["location"]] = np.vstack([*centres.get(row["location"], []), row["centre"]])

    for _ in range(MOST_ROUNDS):
        groups = _nearest_routes(paths, centres).groupBy("location", "route").agg(
            F.sum("boats").alias("boats"), F.max_by("path", "away").alias("farthest"), F.max("away").alias("away"),
            F.array(*[F.sum(F.col("path")[i] * F.col("boats")) / F.sum("boats") for i in range(2 * MOMENTS)]).alias("centre"),
        ).collect()
        moved = {place: old.copy() for place, old in centres.items()}
        for row in groups:
            moved[row["location"]][row["route"]] = row["centre"]
        for place, found in moved.items():
            here = sorted((r for r in groups if r["location"] == place), key=lambda r: -r["away"])
            empty = set(range(len(found))) - {r["route"] for r in here}
            for route, far in zip(sorted(empty), here):  # a route without boats starts again at a path far from all
                found[route] = far["farthest"]
        steady = all(np.allclose(moved[place], old, rtol=0, atol=1e-6) for place, old in centres.items())
        centres = moved
        if steady:
            break

    lines = [(place, route, centre.reshape(-1, 2).tolist()) for place, found in centres.items() for route, centre in enumerate(found)]
    shapes = spark.createDataFrame(lines, "location string, route int, path array<struct<x:double,y:double>>")
    counts = _nearest_routes(paths, centres).groupBy("location", "route").agg(F.sum("boats").alias("boats"))
    most = Window.partitionBy("location").orderBy(F.desc("boats"), "route")
    return counts.join(shapes, on=["location", "route"]).select(
        "location", F.row_number().over(most).alias("route"), "boats", "path")


def _nearest_routes(paths: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """Add every path's nearest ``route`` at its camera and how far ``away`` it is."""

    @F.pandas_udf("route int, away double")
    def nearest(location: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"route": 0, "away": 0.0}, index=location.index)
        for place, rows in path.groupby(location):
            away = _distances(np.stack(rows.to_list()), centres[place])
            found.loc[rows.index, "route"] = away.argmin(1)
            found.loc[rows.index, "away"] = away.min(1)
        return found.astype({"route": "int32"})

    return paths.withColumn("_found", nearest("location", "path")).select("location", "path", "boats", "_found.*")
