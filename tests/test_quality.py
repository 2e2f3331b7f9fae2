"""Feed quality reports."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.compare import assert_same
from tidewatch.functions.time import utc_hour
from tidewatch.plans import camera, harbor, quality


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weather_gaps_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(quality.weather_feed_gaps(spark, folder), quality.WEATHER_FEED_GAPS_SQL, folder)


def test_reconciliation_adds_up(spark, medium):
    from pyspark.sql import functions as F

    rows = quality.gate_traffic_reconciliation(spark, medium).collect()
    keys = [(r.hour, r.location) for r in rows]
    assert len(keys) == len(set(keys))
    gate = Counter()
    for r in camera.tracks_to_ship_events(spark, medium).select(utc_hour(F.col("ts")).alias("hour"), "location",
                                                               "event").collect():
        gate[(r.hour, r.location, r.event)] += 1
    topic = {(r.hour, r.location): r for r in harbor.hourly_traffic(spark, medium).collect()
             if r.hour is not None and r.location is not None}
    for r in rows:
        assert r.gate_enters == gate[(r.hour, r.location, "enter")]
        assert r.gate_exits == gate[(r.hour, r.location, "exit")]
        t = topic.get((r.hour, r.location))
        assert r.topic_enters == (t.enters if t else 0) and r.topic_exits == (t.exits if t else 0)
        assert r.enter_gap == r.gate_enters - r.topic_enters
    assert sum(r.topic_enters + r.topic_exits for r in rows) == sum(t.enters + t.exits for t in topic.values())


def test_occupancy_by_gate_follows_the_last_event_of_the_hour(spark, medium):
    from pyspark.sql import functions as F

    events = camera.tracks_to_ship_events(spark, medium).withColumn("hour", utc_hour(F.col("ts"))).collect()
    last = {}
    for e in sorted(events, key=lambda e: e.tick):
        last[(e.hour, e.location)] = e.enter_total - e.exit_total
    got = {(r.hour, r.location): r.occupancy for r in quality.occupancy_by_gate(spark, medium).collect()}
    assert got == last
