"""Reports from event logs and from the tables that an earlier report saved."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import harbor, ingest, suitability


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_event_logs_give_the_topics_report(spark, small, tmp_path):
    logs = {}
    for table in ("ship_messages", "weather_messages"):
        landed = spark.read.parquet(os.path.join(small, f"{table}.parquet"))
        lines = landed.dropDuplicates(["kafka_partition", "kafka_offset"]).select(F.col("value").cast("string"))
        logs[table] = str(tmp_path / table)
        lines.where(~F.col("value").rlike("[\\r\\n]")).write.text(logs[table])
    out = str(tmp_path / "report")
    assert harbor.run_event_log_report(spark, str(tmp_path / "none"), logs["weather_messages"], out) == {}
    written = harbor.run_event_log_report(spark, logs["ship_messages"], str(tmp_path / "none"), out)
    assert sorted(written) == ["hourly_traffic", "occupancy", "ships"]
    written = harbor.run_event_log_report(spark, logs["ship_messages"], logs["weather_messages"], out)
    got = spark.read.parquet(written["ship_weather"])
    assert got.count() == spark.read.text(logs["ship_messages"]).count()
    expected = harbor.ship_weather(spark, small).where("location is not null")
    assert _rows(got.where("location is not null"), got.columns) == _rows(expected, got.columns)


def test_suitability_report_from_saved_tables(spark, small, tmp_path):
    saved, out = str(tmp_path / "batch"), str(tmp_path / "sailing")
    harbor.run_batch_report(spark, small, saved)
    written = suitability.run_suitability_from_report(spark, saved, out)
    columns = ["hour", "location", "departures", "arrivals"]
    expected = _rows(harbor.weather_hours_with_traffic(spark, small), columns)
    assert _rows(spark.read.parquet(written["hourly"]), columns) == expected
    assert written["metrics"]["accuracy"] >= 0.9
    # The plain ships stand in for missing enriched ones.
    os.rename(f"{saved}/ship_weather", tmp_path / "enriched")
    written = suitability.run_suitability_from_report(spark, saved, out)
    assert _rows(spark.read.parquet(written["hourly"]), columns) == expected
    os.rename(f"{saved}/weather", tmp_path / "weather")
    with pytest.raises(FileNotFoundError):
        suitability.run_suitability_from_report(spark, saved, out)


def test_weather_lines_are_written_to_the_log(spark, small, tmp_path):
    lines = ingest.weather_log_lines(spark, small, str(tmp_path / "log"))
    assert _rows(spark.read.text(str(tmp_path / "log")), ["value"]) == _rows(lines, ["line"])
