"""Weather ingest jobs: normalize, log, publish and audit."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import ingest
from tidewatch.session import materialize, run_dir, size_for_input, use_utc
from tidewatch.sources import messages as msg
from tidewatch.sources.sinks import append_log_lines, publish, report_rejects
from tidewatch.sources.tables import HARBOR_SITES, WEATHER_MESSAGES, WEATHER_PAYLOADS, read_table, table_path

log = logging.getLogger(__name__)


class FeedAuditFailed(RuntimeError):
    """Raised after the audit rows are written when a harbor is not ok."""


def weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One normalized observation per poll."""
    use_utc(spark)
    return ingest.normalize_observations(
        read_table(spark, folder, WEATHER_PAYLOADS), read_table(spark, folder, HARBOR_SITES)
    ).select(*ingest.OBSERVATION_COLUMNS)


def weather_log_lines(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Write the event-log line of every normalized observation to the log; return the lines with their polls.

    Without ``log_dir`` the log is a new run folder.
    """
    lines = materialize(ingest.weather_log_lines(weather_observations(spark, folder)), "weather_lines")
    append_log_lines(lines, log_dir or run_dir(spark, "weather_log"), 0)
    return lines


def keyed_topic_messages(spark: SparkSession, folder: str, bootstrap: str | None = None) -> DataFrame:
    """Publish the normalized observations as keyed messages; return the messages.

    Without a broker address, or when publishing fails, that is logged.
    """
    messages, rejects = ingest.route_messages(
        weather_observations(spark, folder), read_table(spark, folder, HARBOR_SITES), msg.WEATHER_COLUMNS
    )
    report_rejects(rejects)
    messages = materialize(messages, "weather_topic_messages")
    published = publish(messages, bootstrap)
    if not published.ok:
        log.warning("weather publish failed: %s", published.error)
    return messages

def weather_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each harbor's latest weather record in the landed topic."""
    use_utc(spark)
    # The latest record in log order is the same with or without landed
    # copies, so the records need no de-duplication.
    decoded = msg.decode_records(read_table(spark, folder, WEATHER_MESSAGES), msg.WEATHER_SCHEMA,
                                 msg.WEATHER_COLUMNS, extra=["broker_ts"])
    return ingest.feed_audit(
        decoded, read_table(spark, folder, HARBOR_SITES), ["broker_ts", "kafka_partition", "kafka_offset"]
    )


def run_feed_audit(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the audit rows, then fail if any harbor is not ok."""
    audit = weather_feed_audit(spark, folder)
    audit.write.mode("overwrite").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    bad = written.where(F.col("status") != "ok").count()
    if bad:
        raise FeedAuditFailed(f"{bad} harbor(s) failed the weather feed audit; see {out_dir}")
    return written


def run_weather_ingest(spark: SparkSession, folder: str, out_dir: str, bootstrap: str | None = None,
                       batch_id: int | str = 0) -> dict:
    """Normalize observations, log them, publish them, then audit the log.

    Returns paths and the publish result.  A publish failure is reported and
    does not stop the job; the audit covers the records just logged, in poll
    order, and its non-ok harbors are reported.
    """
    size_for_input(spark, [table_path(folder, WEATHER_PAYLOADS)])
    observations = weather_observations(spark, folder)
    obs_dir = os.path.join(out_dir, "observations")
    observations.write.mode("overwrite").parquet(obs_dir)
    written = spark.read.parquet(obs_dir)
    log_dir = os.path.join(out_dir, "weather_log")
    append_log_lines(ingest.weather_log_lines(written), log_dir, batch_id)
    sites = read_table(spark, folder, HARBOR_SITES)
    messages, rejects = ingest.route_messages(written, sites, msg.WEATHER_COLUMNS)
    n_rejects = report_rejects(rejects)
    published = publish(messages, bootstrap)
    if not published.ok:
        log.warning("weather publish failed: %s", published.error)
    # The log holds exactly the written observations; poll order is log order.
    audit = ingest.feed_audit(written, sites, ["poll_id"])
    audit_dir = os.path.join(out_dir, "feed_audit")
    audit.write.mode("overwrite").parquet(audit_dir)
    not_ok = spark.read.parquet(audit_dir).where(F.col("status") != "ok").count()
    if not_ok:
        log.warning("%d harbor(s) failed the weather feed audit", not_ok)
    return {
        "observations": obs_dir, "log": log_dir, "audit": audit_dir,
        "published": published, "rejected": n_rejects, "audit_not_ok": not_ok,
    }


def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job into a fresh run folder; return the observations."""
    paths = run_weather_ingest(spark, folder, run_dir(spark, "weather_ingest"))
    return spark.read.parquet(paths["observations"]).select(*ingest.OBSERVATION_COLUMNS)


WEATHER_INGEST_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM weather_payloads),
f AS (SELECT poll_id, location, any_value(json_extract(body, '$.current')) AS cur FROM p
      WHERE kind = 'forecast' AND json_type(body, '$.current') = 'OBJECT' GROUP BY poll_id, location),
m AS (SELECT poll_id, location, any_value(json_extract(body, '$.current')) AS cur FROM p
      WHERE kind = 'marine' AND json_type(body, '$.current') = 'OBJECT' GROUP BY poll_id, location),
j AS (SELECT f.poll_id, f.location, f.cur AS fc, m.cur AS mc FROM f LEFT JOIN m USING (poll_id, location)),
v AS (
  SELECT poll_id, location,
    CASE WHEN json_type(mc, '$.time') IS NOT NULL THEN json_extract_string(mc, '$.time') ELSE json_extract_string(fc, '$.time') END AS t,
    CASE WHEN json_type(mc, '$.wave_height') IS NOT NULL THEN json_extract(mc, '$.wave_height') ELSE json_extract(fc, '$.wave_height') END AS wave_height,
    CASE WHEN json_type(mc, '$.temperature_2m') IS NOT NULL THEN json_extract(mc, '$.temperature_2m') ELSE json_extract(fc, '$.temperature_2m') END AS temperature_2m,
    CASE WHEN json_type(mc, '$.precipitation') IS NOT NULL THEN json_extract(mc, '$.precipitation') ELSE json_extract(fc, '$.precipitation') END AS precipitation,
    (json_type(mc, '$.precipitation') IS NOT NULL OR json_type(fc, '$.precipitation') IS NOT NULL) AS has_precipitation,
    CASE WHEN json_type(mc, '$.weather_code') IS NOT NULL THEN json_extract(mc, '$.weather_code') ELSE json_extract(fc, '$.weather_code') END AS weather_code,
    CASE WHEN json_type(mc, '$.visibility') IS NOT NULL THEN json_extract(mc, '$.visibility') ELSE json_extract(fc, '$.visibility') END AS visibility,
    CASE WHEN json_type(mc, '$.wind_speed_10m') IS NOT NULL THEN json_extract(mc, '$.wind_speed_10m') ELSE json_extract(fc, '$.wind_speed_10m') END AS wind_speed_10m,
    CASE WHEN json_type(mc, '$.is_day') IS NOT NULL THEN json_extract(mc, '$.is_day') ELSE json_extract(fc, '$.is_day') END AS is_day,
    CASE WHEN json_type(mc, '$.wind_gusts_10m') IS NOT NULL THEN json_extract(mc, '$.wind_gusts_10m') ELSE json_extract(fc, '$.wind_gusts_10m') END AS wind_gusts_10m
  FROM j
),
z AS (
  SELECT v.*, s.timezone,
    CASE WHEN t LIKE '%Z' THEN strptime(replace(t, 'Z', ''), '%Y-%m-%dT%H:%M')::TIMESTAMP AT TIME ZONE 'UTC'
         ELSE timezone(s.timezone, strptime(t, '%Y-%m-%dT%H:%M')::TIMESTAMP) END AS ts
  FROM v LEFT JOIN harbor_sites s USING (location)
  WHERE t IS NOT NULL AND t <> ''
)
SELECT poll_id, 'weather' AS stream, location,
  strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS "timestamp", ts,
  TRY_CAST(wave_height::VARCHAR AS DOUBLE) AS wave_height,
  TRY_CAST(temperature_2m::VARCHAR AS DOUBLE) AS temperature_2m,
  CASE WHEN NOT has_precipitation THEN 0.0 ELSE TRY_CAST(precipitation::VARCHAR AS DOUBLE) END AS precipitation,
  TRY_CAST(weather_code::VARCHAR AS INTEGER) AS weather_code,
  TRY_CAST(visibility::VARCHAR AS DOUBLE) AS visibility,
  TRY_CAST(wind_speed_10m::VARCHAR AS DOUBLE) AS wind_speed_10m,
  CASE WHEN is_day::VARCHAR = '1' THEN 'day' WHEN is_day::VARCHAR = '0' THEN 'night' END AS day_or_night,
  TRY_CAST(wind_gusts_10m::VARCHAR AS DOUBLE) AS wind_gusts_10m
FROM z
"""

_DECODE_WEATHER_FOR_AUDIT_SQL = r"""
SELECT kafka_partition, kafka_offset, broker_ts,
  CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN json_extract_string(j, '$.location') END AS location,
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
  CASE WHEN json_type(j, '$.temperature_2m') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 1 END AS has_temperature,
  CASE WHEN json_type(j, '$.wave_height') IN ('DOUBLE', 'UBIGINT', 'BIGINT') OR json_extract(j, '$.wave_height')::VARCHAR = 'NaN' THEN 1 END AS has_wave
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, broker_ts,
             CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j
      FROM weather_messages)
"""

WEATHER_FEED_AUDIT_SQL = r"""
WITH d AS (""" + _DECODE_WEATHER_FOR_AUDIT_SQL + r"""),
l AS (SELECT location, arg_max(struct_pack("timestamp" := "timestamp", has_temperature := has_temperature, has_wave := has_wave),
                               struct_pack(b := broker_ts, p := kafka_partition, o := kafka_offset)) AS r
      FROM d WHERE location IN (SELECT location FROM harbor_sites) GROUP BY location),
s AS (SELECT DISTINCT location FROM harbor_sites),
a AS (SELECT s.location, l.r,
        list_filter(['location', CASE WHEN l.r."timestamp" IS NULL THEN 'timestamp' END,
                     CASE WHEN l.r.has_temperature IS NULL THEN 'temperature_2m' END,
                     CASE WHEN l.r.has_wave IS NULL THEN 'wave_height' END], lambda x: x IS NOT NULL AND x <> 'location') AS miss
      FROM s LEFT JOIN l USING (location))
SELECT location,
  CASE WHEN r IS NULL THEN 'no_record' WHEN len(miss) > 0 THEN 'missing_fields' ELSE 'ok' END AS status,
  CASE WHEN r IS NULL THEN []::VARCHAR[] ELSE miss END AS missing,
  r."timestamp" AS last_timestamp
FROM a
"""
