"""Streaming report: many micro-batches and a restart give the batch result."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.plans import harbor
from tidewatch.streaming import reports


def _land_in_parts(spark, source, target, table, parts, order):
    """Copy a landed table into ``parts`` files, in broker order."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(1, parts + 1):
        staging = os.path.join(target, "_staging", table, str(i))
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, name), os.path.join(folder, f"part{i:03d}.parquet"))
    return folder


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_partials_merge_to_batch_result_across_restart(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    _land_in_parts(spark, small, landing, "ship_messages", 5, order)
    _land_in_parts(spark, small, landing, "weather_messages", 2, order)
    out = str(tmp_path / "report")
    # First run sees what has landed so far in several micro-batches, then stops.
    paths = reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, max_files_per_trigger=2)
    # A restart from the same checkpoints finds nothing new and adds nothing.
    reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, max_files_per_trigger=2)
    traffic_cols = ["hour", "location", "enters", "exits", "events"]
    assert spark.read.parquet(paths.traffic).select("batch_id").distinct().count() >= 3
    assert _rows(reports.merged_traffic(spark, paths), traffic_cols) == _rows(
        harbor.hourly_traffic(spark, small), traffic_cols)
    occ_cols = ["location", "enter_total", "exit_total", "occupancy"]
    assert _rows(reports.merged_occupancy(spark, paths), occ_cols) == _rows(
        harbor.harbor_occupancy(spark, small), occ_cols)
    assert reports.ship_archive(spark, paths).count() == harbor.ships(spark, small).count()
    assert reports.merged_ship_weather(spark, paths).count() == harbor.ships(spark, small).count()


def test_late_records_and_copies_count_once_in_any_order(spark, small, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "report")
    shuffled = [F.xxhash64("kafka_offset", "kafka_partition", "broker_ts")]
    folder = _land_in_parts(spark, small, landing, "ship_messages", 4, shuffled)
    _land_in_parts(spark, small, landing, "weather_messages", 2, shuffled)
    held = str(tmp_path / "held")
    os.rename(os.path.join(folder, "part001.parquet"), held)
    reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, max_files_per_trigger=1)
    os.rename(held, os.path.join(folder, "part001.parquet"))
    # A file landed twice brings nothing new.
    shutil.copy(os.path.join(folder, "part002.parquet"), os.path.join(folder, "part009.parquet"))
    paths = reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, max_files_per_trigger=1)
    cols = ["hour", "location", "enters", "exits", "events"]
    assert _rows(reports.merged_traffic(spark, paths), cols) == _rows(harbor.hourly_traffic(spark, small), cols)
    cols = ["location", "timestamp", "event", "track_id", "enter_total", "exit_total", "ts"]
    assert _rows(reports.ship_archive(spark, paths), cols) == _rows(harbor.ships(spark, small), cols)


def test_replayed_batch_replaces_its_partials(spark, small, tmp_path):
    paths = reports.ReportPaths(str(tmp_path / "r"))
    ships = harbor.ships(spark, small)
    reports.analyze_batch(ships, 7, paths, ("traffic",))
    reports.analyze_batch(ships, 7, paths, ("traffic",))
    merged = reports.merged_traffic(spark, paths)
    assert merged.agg(F.sum("events")).first()[0] == ships.count()


def test_restart_picks_up_new_files(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    order = ["broker_ts", "kafka_partition", "kafka_offset"]
    folder = _land_in_parts(spark, small, landing, "ship_messages", 4, order)
    _land_in_parts(spark, small, landing, "weather_messages", 1, order)
    held = str(tmp_path / "held")
    os.rename(os.path.join(folder, "part004.parquet"), held)
    out = str(tmp_path / "report")
    reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, parts=("traffic",), max_files_per_trigger=1)
    os.rename(held, os.path.join(folder, "part004.parquet"))
    paths = reports.run_report(spark, landing, out, reports.DRAIN_TRIGGER, parts=("traffic",),
                               max_files_per_trigger=1)
    cols = ["hour", "location", "enters", "exits", "events"]
    assert _rows(reports.merged_traffic(spark, paths), cols) == _rows(harbor.hourly_traffic(spark, small), cols)


def test_console_reads_the_whole_stream(spark, small):
    from tidewatch.streaming import topics

    stream = topics.decoded_ship_stream(topics.landed_stream(spark, small, "ship_messages"))
    query = reports.start_console(stream.select("timestamp", "zone_from"), "printed_ships", reports.DRAIN_TRIGGER)
    reports.await_all(spark, [query])
    progress = query.recentProgress
    assert query.name == "printed_ships" and "Console" in progress[0]["sink"]["description"]
    landed = spark.read.parquet(os.path.join(small, "ship_messages.parquet")).count()
    assert sum(p["numInputRows"] for p in progress) == landed


def test_one_failing_query_stops_all(spark, small, tmp_path, monkeypatch):
    import pytest

    def broken(*args, **kwargs):
        raise RuntimeError("analysis failed")

    monkeypatch.setattr(reports, "analyze_batch", broken)
    with pytest.raises(Exception):
        reports.run_report(spark, small, str(tmp_path / "r"), {"processingTime": "1 second"})
    assert not any(q.isActive for q in spark.streams.active)
