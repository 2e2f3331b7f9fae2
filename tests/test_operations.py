"""Trusted events, day sheets, sailing windows, forecasts and camera health."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewatch.operators import cleaning, forecast, frames
from tidewatch.operators.counters import counter_audit
from tidewatch.plans import harbor, operations
from tidewatch.sources import messages as msg

DAY = datetime(2026, 6, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["clean_ship_events", "ship_counter_audit", "sailing_windows", "daily_harbor_report", "report_corrections"])
def test_reports_match_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same(getattr(operations, name)(spark, folder), getattr(operations, f"{name.upper()}_SQL"), folder)


def test_every_message_is_clean_or_in_quarantine(spark, small, tmp_path):
    written = operations.run_cleaning(spark, small, str(tmp_path))
    messages = spark.read.parquet(os.path.join(small, "ship_messages.parquet"))
    quarantine = spark.read.parquet(written["quarantine"])
    keys = messages.select(*msg.MESSAGE_KEYS).distinct()
    accepted = messages.join(quarantine, on=msg.MESSAGE_KEYS, how="left_anti")
    assert quarantine.count() == quarantine.select(*msg.MESSAGE_KEYS).distinct().count()
    assert accepted.select("value").distinct().count() == spark.read.parquet(written["clean"]).count()
    assert quarantine.count() + accepted.select(*msg.MESSAGE_KEYS).distinct().count() == keys.count()
    assert quarantine.where("reason is null").isEmpty()


def test_harbor_names_that_fit_several_harbors_fit_none(spark):
    sites = spark.createDataFrame([("Cala Nord",), ("CALA NORD",), ("Port Est",)], "location string")
    records = spark.createDataFrame([("Cala Nord",), ("cala nord",), (" port est ",), ("Pòrt Est",), (None,)], "location string")
    got = {r.location: r.harbor for r in cleaning.with_harbor(records, sites).collect()}
    assert got == {"Cala Nord": "Cala Nord", "cala nord": None, " port est ": "Port Est", "Pòrt Est": None, None: None}


@pytest.mark.parametrize("block_hours", [1, 1000])
def test_counters_across_restarts(spark, block_hours):
    # Made-up totals: a step without totals, a restart, and two equal steps.
    totals = [(1, 0), (3, 1), (None, 1), (4, 1), (0, 1), (2, 1), (2, 1)]
    rows = [("A", DAY + timedelta(hours=i), e, x) for i, (e, x) in enumerate(totals)] + [("B", DAY, None, None)]
    events = spark.createDataFrame(rows, "location string, ts timestamp, enter_total int, exit_total int")
    got = {r.location: tuple(r)[1:] for r in counter_audit(events, block_hours * 3_600_000_000).collect()}
    # Runs end at (4, 1), (2, 1) and (2, 1).
    assert got == {"A": (3, 8, 3, 5, 7, 4), "B": (0, 0, 0, 0, 1, -1)}


def test_clip_health(spark):
    # Made-up frames of 2 x 2 pixels: one before the first reset, then two clips.
    second = timedelta(seconds=1)
    rows = [
        ("A", 1, DAY, False, 12, None), ("A", 2, DAY + second, True, 11, None), ("A", 3, DAY + 4 * second, False, 12, "timeout"),
        ("A", 5, DAY + 5 * second, False, 12, None), ("A", 6, DAY + 9 * second, True, 12, "timeout"),
    ]
    table = spark.createDataFrame(
        rows, "location string, tick long, ts timestamp, reset boolean, data_len long, detector_error string"
    ).withColumns({"width": F.lit(2), "height": F.lit(2)})
    exits = spark.createDataFrame([("A", 3, 2), ("A", 5, 1)], "location string, tick long, exits long")
    got = sorted(tuple(r) for r in frames.clip_health(table, exits).collect())
    assert got == [
        ("A", 1, DAY, DAY, 1, 0, 0, None, 0),
        ("A", 2, DAY + second, DAY + 5 * second, 3, 1, 1, 3_000_000, 2),
        ("A", 6, DAY + 9 * second, DAY + 9 * second, 1, 0, 1, None, 0),
    ]


def test_latest_quarter_of_distinct_hours_is_held_out(spark, small):
    hours = harbor.weather_hours_with_traffic(spark, small)
    distinct = sorted({r.hour for r in hours.select("hour").collect()})
    got = forecast.split_latest(hours).where("held_out").select("hour").distinct().collect()
    assert sorted(r.hour for r in got) == distinct[-(-(-len(distinct) // 4)):]
    assert forecast.split_latest(hours.limit(0)).isEmpty()


def test_forecast_beats_the_harbor_mean(spark):
    # Made-up harbors where boats leave by day only, and a new harbor in the last week.
    hours = spark.range(24 * 28).select((F.lit(DAY) + F.make_dt_interval(hours=F.col("id"))).alias("hour"), F.col("id").alias("n"))
    hours = hours.withColumn("location", F.explode(F.array(F.lit("A"), F.lit("B"), F.lit("C"))))
    hours = hours.where("location <> 'C' or n >= 24 * 21").withColumn("rule_suitable", F.lit(1)).withColumn(
        "departures", F.when(F.hour("hour").between(8, 17), F.when(F.col("location") == "A", 4).otherwise(1)).otherwise(0)
    )
    split = forecast.split_latest(hours)
    model = forecast.fit_rates(split.where("not held_out"))
    forecasts = forecast.forecast(model, split.where("held_out"))
    assert forecasts.count() == 3 * 24 * 7
    assert forecasts.where("predicted_departures is null or predicted_departures < 0").isEmpty()
    errors = forecast.forecast_errors(forecasts).first()
    assert errors.forecast_error < 0.5 * errors.mean_error


def test_values_of_another_type_are_null(spark):
    values = ['{"location": 5, "event": "enter"}', '{"location": "A", "event": {"location": 5}}', '{"location": "\\"event\\": 5"}']
    decoded = msg.parse_records(spark.createDataFrame([(v,) for v in values], "value string"), msg.SHIP_SCHEMA, [])
    assert [(r.location, r.event) for r in decoded.collect()] == [(None, "enter"), ("A", None), ('"event": 5', None)]


def test_only_the_fields_of_a_report_are_parsed(spark, small):
    plan = harbor.harbor_occupancy(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2 and "enter_total" in plan and "zone_from" not in plan and "timestamp" not in plan
