"""Traffic and weather reports against their reference SQL, on the landed
tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tidewatch.plans import harbor as H

CASES = [
    (H.decode_ship_messages, H.DECODE_SHIP_MESSAGES_SQL),
    (H.hourly_traffic, H.HOURLY_TRAFFIC_SQL),
    (H.harbor_occupancy, H.HARBOR_OCCUPANCY_SQL),
    (H.hourly_departures_arrivals, H.HOURLY_DEPARTURES_ARRIVALS_SQL),
    (H.hourly_weather, H.LATEST_WEATHER_PER_HOUR_SQL),
    (H.ship_weather, H.SHIP_WEATHER_ENRICHMENT_SQL),
    (H.hourly_traffic_with_weather, H.HOURLY_TRAFFIC_WITH_WEATHER_SQL),
    (H.suitability_rule_labels, H.SUITABILITY_RULE_LABELS_SQL),
    (H.weather_hours_with_traffic, H.WEATHER_HOURS_WITH_TRAFFIC_SQL),
    (H.departures_in_rule_suitable_hours, H.DEPARTURES_IN_RULE_SUITABLE_HOURS_SQL),
    (H.suitable_hours_summary, H.SUITABLE_HOURS_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same(query(spark, folder), sql, folder)


def test_enrichment_keeps_every_ship_row(spark, small):
    assert H.ship_weather(spark, small).count() == H.ships(spark, small).count()


def test_batch_report_writes_all_tables(spark, small, tmp_path):
    out = str(tmp_path / "report")
    written = H.run_batch_report(spark, small, out)
    assert set(written) == {"ships", "weather", "hourly_traffic", "occupancy", "ship_weather"}
    assert_same(spark.read.parquet(written["hourly_traffic"]), H.HOURLY_TRAFFIC_SQL, small)
    assert_same(spark.read.parquet(written["occupancy"]), H.HARBOR_OCCUPANCY_SQL, small)
    assert spark.read.parquet(written["ship_weather"]).count() == spark.read.parquet(written["ships"]).count()
    # Rerunning overwrites rather than appends.
    H.run_batch_report(spark, small, out)
    assert spark.read.parquet(written["ships"]).count() == H.ships(spark, small).count()


def test_batch_report_without_weather(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    os.symlink(os.path.join(small, "ship_messages.parquet"), landing / "ship_messages.parquet")
    written = H.run_batch_report(spark, str(landing), str(tmp_path / "report"))
    assert set(written) == {"ships", "hourly_traffic", "occupancy"}


def test_batch_report_rerun_without_weather_leaves_no_old_weather(spark, small, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "report")
    landing.mkdir()
    os.symlink(os.path.join(small, "ship_messages.parquet"), landing / "ship_messages.parquet")
    H.run_batch_report(spark, small, out)
    written = H.run_batch_report(spark, str(landing), out)
    assert spark.read.parquet(written["weather"]).isEmpty()
    events = spark.read.parquet(written["ship_weather"])
    assert events.count() == H.ships(spark, small).count()
    assert events.where("temperature_2m is not null").isEmpty()


def test_batch_report_without_ships_writes_nothing(spark, tmp_path):
    assert H.run_batch_report(spark, str(tmp_path), str(tmp_path / "report")) == {}


def test_event_log_reads_back_like_the_topic(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidewatch.sources import messages as msg

    # Made-up log lines: a good record, a blank line, a broken line and a bad int.
    lines = [
        '{"location": "A", "timestamp": "2026-06-01T10:05:00+00:00", "event": "enter", "track_id": 1}',
        "",
        "{bad",
        '{"location": "A", "timestamp": "junk", "event": "exit", "track_id": 3.0}',
    ]
    path = str(tmp_path / "log")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = msg.read_event_log(spark, path, msg.SHIP_SCHEMA, msg.SHIP_COLUMNS).collect()
    assert len(rows) == 4
    good = [r for r in rows if r.event == "enter"][0]
    assert good.ts is not None and good.hour.minute == 0 and good.track_id == 1
    bad_int = [r for r in rows if r.event == "exit"][0]
    assert bad_int.track_id is None and bad_int.ts is None and bad_int.location == "A"
    assert sum(1 for r in rows if r.location is None) == 2


def test_report_ship_events_fall_back_to_ships(spark, small, tmp_path):
    from tidewatch.plans import suitability

    written = H.run_batch_report(spark, small, str(tmp_path / "r"))
    assert "wave_height" in suitability.report_ship_events(spark, str(tmp_path / "r")).columns
    import shutil

    shutil.rmtree(written["ship_weather"])
    assert "wave_height" not in suitability.report_ship_events(spark, str(tmp_path / "r")).columns
    with pytest.raises(FileNotFoundError):
        suitability.report_ship_events(spark, str(tmp_path / "nothing"))


def test_envelope_defaults(spark):
    from datetime import datetime

    from pyspark.sql import functions as F

    from tidewatch.operators.ingest import envelope_defaults

    df = spark.createDataFrame([(None, None), ("ships", "2026-06-01T10:00:00+00:00")], "stream string, timestamp string")
    now = F.lit(datetime(2026, 6, 1, 12, 0, 0)).cast("timestamp")
    got = sorted((r.stream, r.timestamp) for r in envelope_defaults(df, "weather", now).collect())
    assert got == [("ships", "2026-06-01T10:00:00+00:00"), ("weather", "2026-06-01T12:00:00+00:00")]


def test_report_preview_is_in_order_of_time(spark, small, tmp_path, capsys):
    written = H.run_batch_report(spark, small, str(tmp_path / "report"), show=True)
    lines = [[cell.strip() for cell in line.strip("|").split("|")] for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    headers = [spark.read.parquet(written[name]).columns for name in ("hourly_traffic", "occupancy", "ship_weather")]
    first, second, _ = places = [lines.index(header) for header in headers]
    assert places == sorted(places)
    hours = [(r.hour is None, r.hour or "", r.location is None, r.location or "") for r in spark.read.parquet(written["hourly_traffic"]).collect()]
    expected = [["NULL" if no_hour else str(hour), "NULL" if no_place else place] for no_hour, hour, no_place, place in sorted(hours)]
    assert [row[:2] for row in lines[first + 1 : second]] == expected[:20]
