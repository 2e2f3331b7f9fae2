"""Session helpers: sizing only fills unset settings; run folders are unique."""

from __future__ import annotations

import os

from tidewatch import session
from tidewatch.plans.harbor import decode_ship_messages
from tidewatch.session import run_dir, shared_dir, size_for_input


def test_sizing_keeps_explicit_settings(spark, medium):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(key)
    applied = size_for_input(spark, [os.path.join(medium, "ship_messages.parquet")])
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert applied[key] == str(128 * 1024 * 1024)
    assert size_for_input(spark, [os.path.join(medium, "ship_messages.parquet")]) == {}


def test_run_folders_live_under_the_checkpoint_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_more_tasks_share_the_records_of_a_larger_topic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TARGET_PARTITION_BYTES", 1 << 14)
    path, value = str(tmp_path / "ship_messages.parquet"), """cast(concat('{"location": "A", "track_id": ', id, '}') as binary) as value"""
    spark.range(20_000).selectExpr("0 as kafka_partition", "id as kafka_offset", value).write.parquet(path)
    decoded = decode_ship_messages(spark, str(tmp_path))
    assert decoded.rdd.getNumPartitions() == session.record_partitions(spark, path) > spark.sparkContext.defaultParallelism
    assert decoded.count() == 20_000
