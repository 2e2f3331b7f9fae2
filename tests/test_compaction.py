"""Compacted archives keep every row once, whatever arrives or fails in between."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.sources.sinks import kafka_source_options
from tidewatch.streaming import compaction

COLUMNS = T.StructType([T.StructField("event", T.StringType()), T.StructField("ts", T.TimestampType())])


def _archive(spark, path, batch, rows):
    """Write a made-up micro-batch of (event, day of June) in several files per day."""
    rows = [(event, datetime(2026, 6, day, 12) if day else None) for event, day in rows]
    table = spark.createDataFrame(rows, COLUMNS).withColumn("day", F.to_date("ts")).repartition(3)
    table.write.partitionBy("day").parquet(f"{path}/batch_id={batch}")


def _days(listing):
    return {r.day.day if r.day else None: (r.row_count, r.file_count) for r in listing.collect()}


def _rows(spark, archive, compacted):
    rows = compaction.read_compacted(spark, archive, compacted, COLUMNS).collect()
    return sorted((r.event or "", r.ts.day if r.ts else 0) for r in rows)


def test_late_rows_second_runs_and_failed_runs(spark, tmp_path, monkeypatch):
    archive, compacted = str(tmp_path / "archive"), str(tmp_path / "compacted")
    first = [("a", 1), ("a", 1), ("b", 2), (None, None), (None, None)] * 3
    _archive(spark, archive, 0, first)
    _archive(spark, archive, 2, [("c", 2)])
    expected = sorted((e or "", d or 0) for e, d in [*first, ("c", 2)])
    assert _rows(spark, archive, compacted) == expected
    for _ in range(2):  # the second run finds nothing new
        assert _days(compaction.compact_archive(spark, archive, compacted, COLUMNS)) == {1: (6, 1), 2: (4, 1), None: (6, 1)}
        assert _rows(spark, archive, compacted) == expected
    _archive(spark, archive, 3, [("late", 1), (None, None)])
    expected = sorted([*expected, ("late", 1), ("", 0)])
    assert _rows(spark, archive, compacted) == expected
    with monkeypatch.context() as broken:
        broken.setattr(compaction, "_compacted_rows", lambda spark, path, columns, days: spark.createDataFrame(
            [], T.StructType([*columns.fields, T.StructField("version", T.LongType()), T.StructField("day", T.DateType())])))
        with pytest.raises(RuntimeError, match="number of rows"):
            compaction.compact_archive(spark, archive, compacted, COLUMNS)
    assert _rows(spark, archive, compacted) == expected
    assert _days(compaction.compact_archive(spark, archive, compacted, COLUMNS)) == {1: (7, 1), 2: (4, 1), None: (7, 1)}
    assert _rows(spark, archive, compacted) == expected


def test_large_days_get_several_files(spark, tmp_path):
    archive, compacted = str(tmp_path / "archive"), str(tmp_path / "compacted")
    _archive(spark, archive, 0, [(None, None)] * 400 + [("a", 1)])
    days = _days(compaction.compact_archive(spark, archive, compacted, COLUMNS, rows_per_file=100))
    assert days[1] == (1, 1) and days[None][0] == 400 and 4 <= days[None][1] <= 8


def test_broker_subscription():
    assert kafka_source_options("broker:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "latest",
    }
