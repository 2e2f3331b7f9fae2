"""Streaming weather ingest equals the batch ingest for any batch boundaries
and across a restart; log lines are written once per record."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewatch.plans import ingest as batch_ingest
from tidewatch.streaming import ingest as stream_ingest


def _land(spark, source, target, parts):
    os.makedirs(target, exist_ok=True)
    os.symlink(os.path.join(source, "harbor_sites.parquet"), os.path.join(target, "harbor_sites.parquet"))
    df = spark.read.parquet(os.path.join(source, "weather_payloads.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.xxhash64("fetched_at", "poll_id", "kind"))))
    folder = os.path.join(target, "weather_payloads.parquet")
    os.makedirs(folder)
    for i in range(1, parts + 1):
        staging = os.path.join(target, "_staging", str(i))
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, name), os.path.join(folder, f"part{i:03d}.parquet"))
    return folder


def test_responses_in_any_order_give_the_batch_observations(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    folder = _land(spark, small, landing, 4)
    held = str(tmp_path / "held")
    os.rename(os.path.join(folder, "part004.parquet"), held)
    out = "file://" + str(tmp_path / "ingest")
    # The first run pauses with part of the feed landed; polls with one response stay open.
    stream_ingest.run_ingest(spark, landing, out, {"availableNow": True}, max_files_per_trigger=2, feed_ends=False)
    os.rename(held, os.path.join(folder, "part004.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    paths = stream_ingest.run_ingest(spark, landing, out, {"availableNow": True}, max_files_per_trigger=2)
    # A run with nothing new adds nothing.
    stream_ingest.run_ingest(spark, landing, out, {"availableNow": True}, max_files_per_trigger=2)
    assert_same(stream_ingest.observations(spark, paths), batch_ingest.WEATHER_INGEST_SQL, small)
    assert stream_ingest.late_responses(spark, paths).isEmpty()

    def rows(df):
        return sorted(tuple(r) for r in df.select("poll_id", "line").collect())

    expected = rows(batch_ingest.weather_log_lines(spark, small))
    assert rows(stream_ingest.log_lines(spark, paths)) == expected
    # The lines come from the log itself: without one of its parts they are incomplete.
    shutil.move(os.path.join(str(tmp_path / "ingest"), "weather_log", "batch=0"), str(tmp_path / "lost"))
    assert len(rows(stream_ingest.log_lines(spark, paths))) < len(expected)
