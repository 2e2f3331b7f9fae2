"""Hand-derived cases for traffic, occupancy, hourly weather, enrichment and
departures over a tiny landed folder built here (all rows made up)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tidewatch.plans import harbor

DAY = "2026-06-01T"
# id, location, time, event, track_id, enter_total, exit_total
SHIPS = [
    ("s1", "A", "10:05:00", "enter", 1, 1, 0),
    ("s2", "A", "10:20:00", "exit", 2, 1, 1),
    ("s3", "A", "10:59:59.999999", "enter", 3, 2, 1),
    ("s4", "A", "11:00:00", "exit", 1, 2, 2),
    ("s5", "A", "12:30:00", "exit", 4, 2, 3),
    ("s6", "B", "10:10:00", "enter", 1, 1, 0),
]
# id, location, time, wave, wind, gusts, visibility, precipitation, code
WEATHER = [
    ("w1", "A", "10:00:00", 0.9, 5.0, 8.0, 20000.0, 0.0, 1),
    ("w2", "A", "10:45:00", 0.6, 10.0, 15.0, 5000.0, 0.1, 3),
    ("w3", "A", "11:15:00", 0.3, 4.0, 6.0, 20000.0, 0.0, 95),
    ("w4", "A", "13:00:00", None, 3.0, 5.0, 20000.0, 0.0, 0),
]
TOPIC = "kafka_partition int, kafka_offset long, broker_ts timestamp, key binary, value binary"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    ships = []
    for i, (_, loc, t, ev, tid, et, xt) in enumerate(SHIPS):
        rec = {"location": loc, "timestamp": f"{DAY}{t}+00:00", "event": ev, "track_id": tid, "zone_from": "mouth",
               "zone_to": "inner", "enter_total": et, "exit_total": xt, "stream": "ships"}
        ships.append((0, i, datetime(2026, 6, 1, 13), loc.encode(), json.dumps(rec).encode()))
    weather = []
    for i, (_, loc, t, wave, wind, gusts, vis, prec, code) in enumerate(WEATHER):
        rec = {"stream": "weather", "location": loc, "timestamp": f"{DAY}{t}+00:00", "wave_height": wave,
               "temperature_2m": 21.0, "precipitation": prec, "weather_code": code, "visibility": vis,
               "wind_speed_10m": wind, "day_or_night": "day", "wind_gusts_10m": gusts}
        weather.append((0, i, datetime(2026, 6, 1, 13), loc.encode(), json.dumps(rec).encode()))
    spark.createDataFrame(ships, TOPIC).write.parquet(str(root / "ship_messages.parquet"))
    spark.createDataFrame(weather, TOPIC).write.parquet(str(root / "weather_messages.parquet"))
    return str(root)




def test_hourly_traffic(spark, folder):
    got = sorted((r.hour.hour, r.location, r.enters, r.exits, r.events) for r in harbor.hourly_traffic(spark, folder).collect())
    assert got == [(10, "A", 2, 1, 3), (10, "B", 1, 0, 1), (11, "A", 0, 1, 1), (12, "A", 0, 1, 1)]


def test_occupancy(spark, folder):
    got = sorted(tuple(r) for r in harbor.harbor_occupancy(spark, folder).collect())
    assert got == [("A", 2, 3, -1), ("B", 1, 0, 1)]


def test_latest_weather_and_labels(spark, folder):
    latest = {(r.hour.hour, r.location): r.wave_height for r in harbor.hourly_weather(spark, folder).collect()}
    assert latest == {(10, "A"): 0.6, (11, "A"): 0.3, (13, "A"): None}
    labels = {r.hour.hour: r.rule_suitable for r in harbor.suitability_rule_labels(spark, folder).collect()}
    assert labels == {10: 1, 11: 0, 13: 1}


def test_enrichment_is_same_hour(spark, folder):
    got = {(r.location, r.track_id, r.event): r.wave_height for r in harbor.ship_weather(spark, folder).collect()}
    assert got[("A", 1, "enter")] == 0.6 and got[("A", 2, "exit")] == 0.6 and got[("A", 3, "enter")] == 0.6
    assert got[("A", 1, "exit")] == 0.3
    assert got[("A", 4, "exit")] is None and got[("B", 1, "enter")] is None


def test_weather_hours_with_traffic(spark, folder):
    got = sorted((r.hour.hour, r.location, r.departures, r.arrivals)
                 for r in harbor.weather_hours_with_traffic(spark, folder).collect())
    assert got == [(10, "A", 1, 2), (11, "A", 1, 0), (13, "A", 0, 0)]


def test_departures_in_rule_suitable_hours(spark, folder):
    got = [(r.location, r.track_id) for r in harbor.departures_in_rule_suitable_hours(spark, folder).collect()]
    assert got == [("A", 2)]
