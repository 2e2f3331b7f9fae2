"""Reports for running a harbor: trusted events, day sheets, sailing windows and forecasts."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_RULE, present
from tidewatch.functions.time import MICROS_PER_HOUR, utc_hour
from tidewatch.operators import cleaning, forecast, gap_filling, limits, periods, suitability
from tidewatch.operators import traffic as tr
from tidewatch.operators.counters import counter_audit
from tidewatch.operators.sequences import run_starts
from tidewatch.operators.traffic import ENTER, EXIT
from tidewatch.plans import harbor
from tidewatch.session import materialize, run_dir, use_utc
from tidewatch.sources.sinks import write_table
from tidewatch.sources.tables import HARBOR_SITES, SHIP_MESSAGES, read_table

log = logging.getLogger(__name__)

# Hours of one harbor that a task puts in order.
HOURS_PER_BLOCK = 1 << 12


def run_cleaning(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the table of clean ship events and the quarantine of all other messages."""
    use_utc(spark)
    messages, sites = read_table(spark, folder, SHIP_MESSAGES), read_table(spark, folder, HARBOR_SITES)
    written = {name: os.path.join(out_dir, name) for name in ("clean", "quarantine")}
    write_table(cleaning.clean_events(messages, sites), written["clean"])
    write_table(cleaning.rejected_messages(messages, sites), written["quarantine"])
    return written


def clean_ship_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and quarantine the ship topic in a fresh run folder; return the clean events."""
    return spark.read.parquet(run_cleaning(spark, folder, run_dir(spark, "clean_ships"))["clean"])


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean_events(read_table(spark, folder, SHIP_MESSAGES), read_table(spark, folder, HARBOR_SITES))


def ship_counter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counter restarts, totals across them and lost messages per harbor."""
    return counter_audit(_events(spark, folder))


def sailing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken spells of small-craft weather per harbor, with the boats that used them."""
    suitable = harbor.weather_hours_with_traffic(spark, folder).where(F.col("rule_suitable") == 1)
    hours = materialize(
        suitable.select("location", F.call_function("div", F.unix_micros("hour"), F.lit(MICROS_PER_HOUR)).alias("h"),
                        "departures", "arrivals"), "suitable_hours",
    )
    windows = run_starts(hours, ["location"], "h", name="start", block=HOURS_PER_BLOCK).groupBy("location", "start").agg(
        F.max("h").alias("end"), F.count(F.lit(1)).alias("hours"),
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
    )

    def instant(name: str) -> Column:
        return F.timestamp_micros(F.col(name) * F.lit(MICROS_PER_HOUR))

    return windows.select(
        "location", instant("start").alias("start_hour"), instant("end").alias("end_hour"), "hours", "departures", "arrivals"
    )


def daily_harbor_report(spark: SparkSession, folder: str) -> DataFrame:
    """The harbor master's day sheet, per harbor and day in the harbor's own time zone.

    Events are counted per hour before anything is joined to them.  A UTC hour
    can lie in two local hours where the offset is not a whole number of hours.
    """
    zones = read_table(spark, folder, HARBOR_SITES).select("location", "timezone")
    zones = zones.groupBy("location").agg(F.min("timezone").alias("timezone"))
    weather = materialize(
        harbor.rule_labels(spark, folder).join(zones, on="location").select(
            "location", "hour", F.from_utc_timestamp("hour", F.col("timezone")).cast("date").alias("day"),
            "rule_suitable", "wave_height", "wind_gusts_10m",
        ), "labeled_hours",
    )
    local = F.from_utc_timestamp("ts", F.col("timezone"))
    counted = (
        _events(spark, folder).join(zones, on="location")
        .groupBy("location", utc_hour(F.col("ts")).alias("hour"), local.cast("date").alias("day"), F.hour(local).alias("local_hour"))
        .agg(F.count_if(F.col("event") == ENTER).alias("arrivals"), F.count_if(F.col("event") == EXIT).alias("departures"))
    )
    flagged = counted.join(weather.select("location", "hour", "rule_suitable"), on=["location", "hour"], how="left")
    by_hour = flagged.groupBy("location", "day", "local_hour").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"),
        F.sum(F.when(F.col("rule_suitable") == 1, F.col("departures"))).alias("suitable_departures"),
    )
    busiest = F.max_by("local_hour", F.struct(F.col("arrivals") + F.col("departures"), -F.col("local_hour")))
    traffic = by_hour.groupBy("location", "day").agg(
        busiest.alias("busiest_hour"),
        *[F.sum(c).alias(c) for c in ("arrivals", "departures", "suitable_departures")],
    )
    sky = weather.groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("weather_hours"), F.count_if(F.col("rule_suitable") == 1).alias("suitable_hours"),
        F.max(present(F.col("wave_height"))).alias("max_wave_height"),
        F.max(present(F.col("wind_gusts_10m"))).alias("max_wind_gusts"),
    )

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return traffic.join(sky, on=["location", "day"], how="full_outer").select(
        "location", "day", count("arrivals"), count("departures"), "busiest_hour", count("weather_hours"),
        count("suitable_hours"), count("suitable_departures"), "max_wave_height", "max_wind_gusts",
    )


def report_corrections(spark: SparkSession, folder: str, delay_minutes: int = 0) -> DataFrame:
    """Day sheets whose traffic figures late messages changed, with the published and the final figures.

    A sheet is published ``delay_minutes`` after the harbor's local day ends.
    """
    use_utc(spark)
    sites = read_table(spark, folder, HARBOR_SITES)
    zones = sites.groupBy("location").agg(F.min("timezone").alias("timezone"))
    events = cleaning.clean_arrivals(read_table(spark, folder, SHIP_MESSAGES), sites).join(zones, on="location")
    day = F.from_utc_timestamp("ts", F.col("timezone")).cast("date")
    published = F.to_utc_timestamp(F.date_add("day", 1).cast("timestamp"), F.col("timezone")) + F.make_dt_interval(mins=F.lit(delay_minutes))
    judged = events.withColumn("day", day).withColumn("in_time", F.col("arrived_at") < published)
    figures = {"arrivals": F.col("event") == ENTER, "departures": F.col("event") == EXIT}
    return judged.groupBy("location", "day").agg(
        *[F.count_if(kind & F.col("in_time")).alias(f"published_{name}") for name, kind in figures.items()],
        *[F.count_if(kind).alias(name) for name, kind in figures.items()],
        F.max("arrived_at").alias("final_at"), F.bool_and("in_time").alias("_right"),
    ).where("not _right").drop("_right")


def traffic_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each harbor's season in periods of steady daily traffic."""
    return periods.traffic_periods(materialize(_events(spark, folder).select("location", "ts"), "event_times"))


def weather_limit_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Weather values beyond which boats stay in, next to the limits of the small-craft rule."""
    hours = suitability.hours_with_traffic(
        harbor.rule_labels(spark, folder), tr.hourly_departures_arrivals(harbor.ships(spark, folder, harbor.TRAFFIC_FIELDS)))
    hours = hours.select("location", "hour", "departures", *limits.MEASURES)
    return limits.calibrate_limits(materialize(hours, "measured_hours"), DEFAULT_RULE)


def weather_gap_filling(spark: SparkSession, folder: str) -> DataFrame:
    """The weather of every hour with ship traffic, estimated where the harbor's feed lacks it."""
    traffic = harbor.hourly_traffic(spark, folder).where(F.col("hour").isNotNull() & F.col("location").isNotNull())
    return gap_filling.fill_gaps(materialize(traffic.select("hour", "location"), "traffic_hours"), harbor.hourly_weather(spark, folder))


def run_departure_forecast(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Learn from the earlier three quarters of hours, forecast the latest quarter, save model and errors."""
    use_utc(spark)
    hours = materialize(forecast.split_latest(harbor.weather_hours_with_traffic(spark, folder)), "traffic_hours")
    model = materialize(forecast.fit_rates(hours.where(~F.col("held_out"))), "departure_rates")
    forecasts = forecast.forecast(model, hours.where("held_out"))
    errors = forecast.forecast_errors(forecasts)
    forecast.save_forecast(model, errors, out_dir)
    log.info("departure forecast: %s", errors.first())
    return forecasts


def departure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual departures per harbor for the latest quarter of hours."""
    forecasts = run_departure_forecast(spark, folder, run_dir(spark, "departure_forecast"))
    return forecasts.select("hour", "location", "departures", "predicted_departures")


# Reference SQL (DuckDB, tables registered as views under their names).
CLEAN_SHIP_EVENTS_SQL = (
    "WITH decoded AS (" + harbor.DECODE_SHIP_MESSAGES_SQL + "), "
    "delivered AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value FROM ship_messages), "
    "once AS (SELECT DISTINCT ON (value) * FROM decoded JOIN delivered USING (kafka_partition, kafka_offset)), "
    "exact AS (SELECT DISTINCT location FROM harbor_sites), "
    "loose AS (SELECT lower(trim(location)) AS name, min(location) AS harbor FROM exact GROUP BY 1 HAVING count(*) = 1) "
    "SELECT coalesce(e.location, l.harbor) AS location, o.ts, lower(o.event) AS event, o.track_id, o.zone_from, o.zone_to, "
    "o.enter_total, o.exit_total FROM once o LEFT JOIN exact e ON o.location = e.location "
    "LEFT JOIN loose l ON lower(trim(o.location)) = l.name "
    "WHERE coalesce(e.location, l.harbor) IS NOT NULL AND o.ts IS NOT NULL AND lower(o.event) IN ('enter', 'exit')"
)

REPORT_CORRECTIONS_SQL = (
    "WITH e AS (" + CLEAN_SHIP_EVENTS_SQL.replace(
        "o.exit_total FROM", "o.exit_total, (SELECT min(broker_ts) FROM ship_messages m WHERE m.value = o.value) AS arrived_at FROM")
    + "), days AS (SELECT e.*, timezone(s.timezone, ts)::DATE AS day, "
    "timezone(s.timezone, (timezone(s.timezone, ts)::DATE + 1)::TIMESTAMP) AS published_at FROM e JOIN harbor_sites s USING (location)) "
    "SELECT location, day, count(*) FILTER (WHERE event = 'enter' AND arrived_at < published_at) AS published_arrivals, "
    "count(*) FILTER (WHERE event = 'exit' AND arrived_at < published_at) AS published_departures, "
    "count(*) FILTER (WHERE event = 'enter') AS arrivals, count(*) FILTER (WHERE event = 'exit') AS departures, "
    "max(arrived_at) AS final_at FROM days GROUP BY ALL HAVING bool_or(arrived_at >= published_at)"
)

SHIP_COUNTER_AUDIT_SQL = (
    "WITH e AS (" + CLEAN_SHIP_EVENTS_SQL + "), "
    "steps AS (SELECT location, ts, max(enter_total) AS n, max(exit_total) AS x FROM e GROUP BY ALL), "
    "known AS (SELECT *, lag(n) OVER w AS pn, lag(x) OVER w AS px FROM steps WHERE n IS NOT NULL AND x IS NOT NULL "
    "WINDOW w AS (PARTITION BY location ORDER BY ts)), "
    "numbered AS (SELECT *, sum(CASE WHEN pn IS NULL OR n < pn OR x < px OR (n = pn AND x = px) THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY location ORDER BY ts) AS run FROM known), "
    "runs AS (SELECT location, run, max(n) AS n, max(x) AS x FROM numbered GROUP BY ALL), "
    "totals AS (SELECT location, count(*) AS runs, sum(n)::BIGINT AS entries, sum(x)::BIGINT AS exits FROM runs GROUP BY 1), "
    "heard AS (SELECT location, count(*) AS received FROM e GROUP BY 1) "
    "SELECT location, coalesce(runs, 0) AS runs, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits, "
    "coalesce(entries - exits, 0) AS occupancy, received, coalesce(entries + exits, 0) - received AS lost "
    "FROM heard LEFT JOIN totals USING (location)"
)

SAILING_WINDOWS_SQL = (
    "WITH h AS (SELECT *, (epoch(hour) / 3600)::BIGINT - row_number() OVER (PARTITION BY location ORDER BY hour) AS run "
    "FROM (" + harbor.WEATHER_HOURS_WITH_TRAFFIC_SQL + ") WHERE rule_suitable = 1) "
    "SELECT location, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, "
    "sum(departures) AS departures, sum(arrivals) AS arrivals FROM h GROUP BY location, run"
)

DAILY_HARBOR_REPORT_SQL = (
    "WITH weather AS (SELECT l.*, r.rule_suitable, timezone(s.timezone, l.hour)::DATE AS day FROM ("
    + harbor.LATEST_WEATHER_PER_HOUR_SQL + ") l JOIN (" + harbor.SUITABILITY_RULE_LABELS_SQL + ") r USING (hour, location) "
    "JOIN harbor_sites s USING (location)), "
    "e AS (SELECT c.*, timezone(s.timezone, c.ts) AS wall, w.rule_suitable FROM (" + CLEAN_SHIP_EVENTS_SQL + ") c "
    "JOIN harbor_sites s USING (location) LEFT JOIN weather w "
    "ON w.location = c.location AND w.hour = to_timestamp(floor(epoch(c.ts) / 3600) * 3600)), "
    "hours AS (SELECT location, wall::DATE AS day, hour(wall) AS h, count(*) AS n FROM e GROUP BY ALL), "
    "busiest AS (SELECT DISTINCT ON (location, day) location, day, h FROM hours ORDER BY location, day, n DESC, h), "
    "traffic AS (SELECT location, wall::DATE AS day, count(*) FILTER (WHERE event = 'enter') AS arrivals, "
    "count(*) FILTER (WHERE event = 'exit') AS departures, "
    "count(*) FILTER (WHERE event = 'exit' AND rule_suitable = 1) AS suitable_departures FROM e GROUP BY ALL), "
    "sky AS (SELECT location, day, count(*) AS weather_hours, count(*) FILTER (WHERE rule_suitable = 1) AS suitable_hours, "
    "max(wave_height) FILTER (WHERE NOT isnan(wave_height)) AS max_wave_height, "
    "max(wind_gusts_10m) FILTER (WHERE NOT isnan(wind_gusts_10m)) AS max_wind_gusts FROM weather GROUP BY ALL) "
    "SELECT location, day, coalesce(arrivals, 0) AS arrivals, coalesce(departures, 0) AS departures, h AS busiest_hour, "
    "coalesce(weather_hours, 0) AS weather_hours, coalesce(suitable_hours, 0) AS suitable_hours, "
    "coalesce(suitable_departures, 0) AS suitable_departures, max_wave_height, max_wind_gusts "
    "FROM traffic FULL JOIN sky USING (location, day) LEFT JOIN busiest USING (location, day)"
)
