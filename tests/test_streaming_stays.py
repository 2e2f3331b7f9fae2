"""Boat stays from rows landing in any order, against the boats worked out in one go."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from tidewatch.operators.frames import distinct_frames, with_clips
from tidewatch.streaming import spans, stays


def test_figures_equal_those_of_all_boats_in_any_order(spark, medium, tmp_path, monkeypatch):
    monkeypatch.setattr(spans, "TICKS_PER_SPAN", 100)
    tables = {t: spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ("camera_frames", "boat_tracks")}
    for name, rows in tables.items():
        landing = str(tmp_path / "landing" / f"{name}.parquet")
        part = F.pmod(F.xxhash64("location", "tick"), F.lit(3 if name == "boat_tracks" else 2))
        for i in (1, 0, 2, 1):  # some rows land twice
            rows.where(part == i).coalesce(1).write.mode("append").parquet(landing)
    paths = stays.run_stays(spark, str(tmp_path / "landing"), str(tmp_path / "out"), {"availableNow": True}, max_files_per_trigger=1)
    paths = stays.run_stays(spark, str(tmp_path / "landing"), str(tmp_path / "out"), {"availableNow": True})  # a restart adds nothing

    frames = distinct_frames(tables["camera_frames"], ["location", "tick", "ts", "reset"])
    seen = with_clips(tables["boat_tracks"].where("track_id is not null").select("location", "tick", "track_id"), frames)
    boats = seen.join(frames, ["location", "tick"]).groupBy("location", "clip", "track_id").agg(
        F.min("ts").alias("first"), ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("stay")).toPandas()
    found = {r["location"]: r for r in stays.combined_figures(spark, paths).collect()}
    assert set(found) == set(boats["location"])
    for location, own in boats.groupby("location"):
        row, long = found[location], np.sort(own["stay"].to_numpy())
        assert row["boats"] == len(own)
        for share, value in ((0.5, row["median_stay_s"]), (0.9, row["p90_stay_s"])):
            assert np.mean(long < value) <= share + 0.02 and np.mean(long <= value) >= share - 0.02
    day = min(boats["first"]).date()
    some = stays.combined_figures(spark, paths, last=day).agg(F.sum("boats")).first()[0]
    assert some == sum(t.date() == day for t in boats["first"])
    assert stays.combined_figures(spark, paths, first=date(2100, 1, 1)).isEmpty()
