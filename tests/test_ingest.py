"""Weather ingest: payload normalization, log lines, keyed messages, audit."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from tests.compare import assert_same
from tidewatch.operators import ingest
from tidewatch.plans import ingest as I
from tidewatch.sources.messages import WEATHER_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_observations_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(I.weather_observations(spark, folder), I.WEATHER_INGEST_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_audit_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(I.weather_feed_audit(spark, folder), I.WEATHER_FEED_AUDIT_SQL, folder)


SITES = [("hb_a", "Cala Añora", 40.0, 3.0, "Europe/Madrid", "a.ship-events", "a.weather-events")]
SITE_SCHEMA = ("harbor_id string, location string, latitude double, longitude double, timezone string, "
               "ship_topic string, weather_topic string")
FORECAST = {"time": "2026-06-01T12:00", "temperature_2m": 21.0, "precipitation": 0.0, "weather_code": 1,
            "visibility": 20000.0, "wind_speed_10m": 5.0, "is_day": 1, "wind_gusts_10m": 8.0}
MARINE = {"time": "2026-06-01T12:00", "wave_height": 0.9}


def _payloads(spark, polls):
    rows = []
    for poll_id, forecast, marine in polls:
        for kind, cur in (("forecast", forecast), ("marine", marine)):
            if cur is None:
                continue
            body = json.dumps({"current": cur}) if cur != "error" else json.dumps({"error": True})
            rows.append((poll_id, "Cala Añora", kind, datetime(2026, 6, 1), body))
    return spark.createDataFrame(rows, "poll_id long, location string, kind string, fetched_at timestamp, body string")


def _normalize(spark, polls):
    sites = spark.createDataFrame(SITES, SITE_SCHEMA)
    out = ingest.normalize_observations(_payloads(spark, polls), sites)
    return {r.poll_id: r for r in out.collect()}


def without(d, key):
    return {k: v for k, v in d.items() if k != key}


def test_payload_variations(spark):
    polls = [
        (1, FORECAST, MARINE),
        (2, FORECAST, None),
        (3, None, MARINE),
        (4, FORECAST, {"time": "2026-06-01T12:15", "wave_height": 0.5}),
        (5, without(FORECAST, "time"), without(MARINE, "time")),
        (6, without(FORECAST, "precipitation"), MARINE),
        (7, {**FORECAST, "precipitation": None}, MARINE),
        (8, {**FORECAST, "is_day": 0}, MARINE),
        (9, without(FORECAST, "is_day"), MARINE),
        (10, {**FORECAST, "time": "2026-06-01T12:00Z"}, without(MARINE, "time")),
        (11, {**FORECAST, "time": "2026-10-25T02:30"}, without(MARINE, "time")),
        (12, FORECAST, "error"),
        (13, "error", MARINE),
        (14, {**FORECAST, "is_day": 2}, {"time": "2026-06-01T12:00", "wave_height": None}),
    ]
    got = _normalize(spark, polls)
    assert got[1].timestamp == "2026-06-01T10:00:00+00:00" and got[1].wave_height == 0.9
    assert (got[1].day_or_night, got[1].precipitation, got[1].weather_code) == ("day", 0.0, 1)
    assert got[2].wave_height is None and got[12].wave_height is None
    assert 3 not in got and 5 not in got and 13 not in got
    assert got[4].timestamp == "2026-06-01T10:15:00+00:00"
    assert got[6].precipitation == 0.0 and got[7].precipitation is None
    assert got[8].day_or_night == "night" and got[9].day_or_night is None and got[14].day_or_night is None
    assert got[10].timestamp == "2026-06-01T12:00:00+00:00"
    assert got[11].timestamp == "2026-10-25T00:30:00+00:00"
    assert got[14].wave_height is None and got[1].stream == "weather"


def test_log_lines_keep_nulls_order_and_letters(spark):
    polls = [(1, FORECAST, MARINE), (2, FORECAST, None)]
    sites = spark.createDataFrame(SITES, SITE_SCHEMA)
    obs = ingest.normalize_observations(_payloads(spark, polls), sites)
    lines = {r.poll_id: r.line for r in ingest.weather_log_lines(obs).collect()}
    parsed = json.loads(lines[2])
    assert list(parsed) == WEATHER_COLUMNS
    assert parsed["wave_height"] is None and "\n" not in lines[2]
    assert "Cala Añora" in lines[1]
    messages, rejects = ingest.route_messages(obs, sites, WEATHER_COLUMNS)
    m = {r.poll_id: r for r in messages.collect()}
    assert m[1].topic == "a.weather-events" and bytes(m[1].key).decode("utf-8") == "Cala Añora"
    assert json.loads(bytes(m[1].value).decode("utf-8")) == json.loads(lines[1])
    assert rejects.count() == 0


def test_unknown_harbor_and_stream_are_rejected(spark):
    sites = spark.createDataFrame(SITES, SITE_SCHEMA)
    recs = spark.createDataFrame(
        [(1, "weather", "Nowhere"), (2, "tides", "Cala Añora"), (3, "ships", "Cala Añora")],
        "poll_id long, stream string, location string",
    )
    messages, rejects = ingest.route_messages(recs, sites, ["stream", "location"])
    assert {r.poll_id: r.topic for r in messages.collect()} == {3: "a.ship-events"}
    assert {r.poll_id: r.reason for r in rejects.collect()} == {1: "unknown harbor", 2: "unknown stream"}


def test_ingest_job_logs_publishes_and_audits(spark, small, tmp_path):
    out = I.run_weather_ingest(spark, small, str(tmp_path / "ingest"))
    assert not out["published"].ok  # no broker in tests: reported, not raised
    lines = spark.read.text(out["log"]).count()
    assert lines == spark.read.parquet(out["observations"]).count() > 0
    # A replayed batch overwrites its own lines.
    I.run_weather_ingest(spark, small, str(tmp_path / "ingest"))
    assert spark.read.text(out["log"]).count() == lines


def test_feed_audit_job_fails_after_writing(spark, small, tmp_path):
    target = str(tmp_path / "audit")
    with pytest.raises(I.FeedAuditFailed):
        I.run_feed_audit(spark, small, target)
    assert spark.read.parquet(target).count() == 25
