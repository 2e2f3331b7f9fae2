"""Copies of broker records are dropped with a table that grows with gaps, not messages."""

from __future__ import annotations

import random

from tidewatch.streaming import topics


def _batch(spark, keys):
    return spark.createDataFrame([(t, p, o, f"{t}-{p}-{o}") for t, p, o in keys], "topic string, kafka_partition int, kafka_offset long, value string")


def _intervals(spark, seen, batch_id):
    return sorted(tuple(r) for r in topics.seen_offsets(spark, seen, batch_id).select(
        "topic", "kafka_partition", "kafka_offset", "last_offset").collect())


def test_each_record_counts_once_however_batches_overlap(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "OFFSETS_PER_BLOCK", 16)
    rng, seen, known = random.Random(4), str(tmp_path / "seen"), set()
    for batch_id in range(8):
        keys = [(rng.choice("ab"), rng.randrange(2), rng.randrange(60)) for _ in range(rng.choice([0, 5, 40]))]
        for _ in range(2 if batch_id == 3 else 1):  # a replay gives the same records
            found = [(r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in topics.new_records(_batch(spark, keys), batch_id, seen).collect()]
            assert sorted(found) == sorted(set(keys) - known)
        known |= set(keys)
        covered = [(t, p, o) for t, p, a, b in _intervals(spark, seen, batch_id) for o in range(a, b + 1)]
        assert sorted(covered) == sorted(known)


def test_the_table_follows_the_gaps(spark, tmp_path):
    seen = str(tmp_path / "seen")
    for batch_id in range(5):  # the second half of every batch comes again in the next one
        topics.new_records(_batch(spark, [("a", 0, o) for o in range(batch_id * 500, batch_id * 500 + 1000)]), batch_id, seen)
    topics.new_records(_batch(spark, [("a", 0, 5000), ("a", 0, 5001)]), 5, seen)
    assert _intervals(spark, seen, 5) == [("a", 0, 0, 2999), ("a", 0, 5000, 5001)]
