"""Harbor traffic and weather reports over a folder of landed tables.

Each function takes the caller's session and the folder holding the landed
tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_RULE, SuitabilityRule
from tidewatch.operators import suitability as suit
from tidewatch.operators import traffic as tr
from tidewatch.operators import weather as wx
from tidewatch.session import record_partitions, run_dir, size_for_input, use_utc
from tidewatch.sources import messages as msg
from tidewatch.sources.tables import SHIP_MESSAGES, WEATHER_MESSAGES, path_exists, read_table, table_path


def decode_ship_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ship event rows, one per broker record, with ``ts`` and ``hour``."""
    use_utc(spark)
    decoded = msg.decode_ship_messages(
        read_table(spark, folder, SHIP_MESSAGES), partitions=record_partitions(spark, table_path(folder, SHIP_MESSAGES)))
    return decoded.select("kafka_partition", "kafka_offset", *msg.SHIP_COLUMNS, "ts", "hour")


def decode_weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weather observation rows, one per broker record, with ``ts`` and ``hour``."""
    use_utc(spark)
    return msg.decode_weather_messages(
        read_table(spark, folder, WEATHER_MESSAGES), partitions=record_partitions(spark, table_path(folder, WEATHER_MESSAGES)))


def ships(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded ship events (``columns`` of them, default all) with ``hour``,
    one per broker record, without the message keys."""
    use_utc(spark)
    decoded = msg.decode_ship_messages(
        read_table(spark, folder, SHIP_MESSAGES), columns, record_partitions(spark, table_path(folder, SHIP_MESSAGES)))
    return decoded.drop("kafka_partition", "kafka_offset")


# Ship fields the traffic counts need.
TRAFFIC_FIELDS = ["location", "event"]


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Newest observation per (hour, location)."""
    use_utc(spark)
    raw = read_table(spark, folder, WEATHER_MESSAGES)
    decoded = msg.decode_records(raw, msg.WEATHER_SCHEMA, msg.WEATHER_COLUMNS, extra=["value"])
    return wx.latest_weather_per_hour(decoded)


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, exits and all events per harbor and UTC hour."""
    return tr.hourly_traffic(ships(spark, folder, TRAFFIC_FIELDS)).select(
        "hour", "location", "enters", "exits", "events")


def harbor_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Largest entry counter minus largest exit counter per harbor."""
    use_utc(spark)
    # Maxima ignore landed copies, so the records need no de-duplication.
    raw = read_table(spark, folder, SHIP_MESSAGES)
    decoded = msg.decode_records(raw, msg.SHIP_SCHEMA, ["location", "enter_total", "exit_total"], keep_keys=False)
    return tr.occupancy(decoded).select("location", "enter_total", "exit_total", "occupancy")


def hourly_departures_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per harbor and UTC hour."""
    return tr.hourly_departures_arrivals(ships(spark, folder, TRAFFIC_FIELDS)).select(
        "hour", "location", "departures", "arrivals"
    )


def ship_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every ship event with the newest weather of its harbor and hour."""
    return wx.enrich_ships(ships(spark, folder), hourly_weather(spark, folder))


def hourly_traffic_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """How many boats entered and left each harbor each hour, and in what weather."""
    traffic = tr.hourly_traffic(ships(spark, folder, TRAFFIC_FIELDS))
    return wx.traffic_with_weather(traffic, hourly_weather(spark, folder))


def rule_labels(spark: SparkSession, folder: str, rule: SuitabilityRule = DEFAULT_RULE) -> DataFrame:
    """Weather hours with the rule's suitability label."""
    return suit.label_hours(hourly_weather(spark, folder), rule)


def suitability_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rule_labels(spark, folder).select("hour", "location", "rule_suitable")


def suitability_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model features of each weather hour."""
    return suit.hour_features(hourly_weather(spark, folder)).select("hour", "location", "features")


def weather_hours_with_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather hour with its rule label, departures and arrivals."""
    labeled = rule_labels(spark, folder)
    traffic = tr.hourly_departures_arrivals(ships(spark, folder, TRAFFIC_FIELDS))
    return suit.hours_with_traffic(labeled, traffic).select(
        "hour", "location", "rule_suitable", "departures", "arrivals"
    )


def enriched_ships_with_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ship events that keep their ``hour`` for hour filters."""
    fields = ["ts", "location", "event", "track_id", "zone_from", "zone_to"]
    return wx.join_hour_weather(ships(spark, folder, fields), hourly_weather(spark, folder))


def departures_in_rule_suitable_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Departing ships in hours the rule marks suitable, with that hour's weather."""
    good = rule_labels(spark, folder).where(F.col("rule_suitable") == 1).select(*suit.HOUR_KEYS, *msg.WEATHER_MEASURES)
    fields = ["ts", "location", "event", "track_id", "zone_from", "zone_to"]
    exits = ships(spark, folder, fields).where(F.col("event") == tr.EXIT)
    return exits.join(good, on=suit.HOUR_KEYS).select(*suit.DEPARTURE_COLUMNS)


def suitable_hours_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Suitable weather hours out of all weather hours per harbor."""
    return suit.suitable_hours_summary(rule_labels(spark, folder)).select(
        "location", "suitable_hours", "total_hours", "suitable_share"
    )


def stratified_holdout_split(spark: SparkSession, folder: str, test_share: float = 0.25,
                             seed: int = 42) -> DataFrame:
    """Test / train split of weather hours, stratified by rule label."""
    labeled = rule_labels(spark, folder).select("hour", "location", "rule_suitable")
    return suit.stratified_split(labeled, "rule_suitable", test_share, seed).select(
        "hour", "location", "rule_suitable", "split"
    )


def run_batch_report(spark: SparkSession, folder: str, out_dir: str, show: bool = False) -> dict:
    """Write the batch report of the landed topics (see ``write_report``)."""
    size_for_input(spark, [table_path(folder, SHIP_MESSAGES), table_path(folder, WEATHER_MESSAGES)])
    if not path_exists(spark, table_path(folder, SHIP_MESSAGES)):
        return {}
    weather = hourly = None
    if path_exists(spark, table_path(folder, WEATHER_MESSAGES)):
        weather, hourly = decode_weather_messages(spark, folder), hourly_weather(spark, folder)
    return write_report(decode_ship_messages(spark, folder), weather, hourly, out_dir, show)


def run_event_log_report(spark: SparkSession, ship_log: str, weather_log: str, out_dir: str, show: bool = False) -> dict:
    """Write the batch report of two JSON-lines event logs (see ``write_report``).

    Every line counts, repeated ones too.  Of an hour's observations with the same
    time, the one with the greatest line is used.
    """
    use_utc(spark)
    size_for_input(spark, [ship_log, weather_log])
    if not path_exists(spark, ship_log):
        return {}
    ships = msg.read_event_log(spark, ship_log, msg.SHIP_SCHEMA, msg.SHIP_COLUMNS).drop("value")
    weather = hourly = None
    if path_exists(spark, weather_log):
        lines = msg.read_event_log(spark, weather_log, msg.WEATHER_SCHEMA, msg.WEATHER_COLUMNS)
        weather, hourly = lines.drop("value"), wx.latest_weather_per_hour(lines, tie_breakers=["value"])
    return write_report(ships, weather, hourly, out_dir, show)


def write_report(ships: DataFrame, weather: DataFrame | None, hourly: DataFrame | None, out_dir: str,
                 show: bool = False) -> dict:
    """Write the report tables of decoded records, overwriting earlier outputs.

    Tables: ``ships`` and ``weather`` (decoded records with ``ts``),
    ``hourly_traffic``, ``occupancy`` and ``ship_weather``.  Decoded ships
    are written first and the reports read them back, so the JSON is parsed
    once and later stages do not depend on the raw input's lineage.  Without
    weather, ``weather`` and ``ship_weather`` are skipped, but where an earlier
    run left them, they are replaced by an empty table and events without weather.
    """
    spark = ships.sparkSession
    written: dict[str, str] = {}
    earlier = f"{out_dir.rstrip('/')}/weather"
    if weather is None and path_exists(spark, earlier):
        weather = spark.createDataFrame([], spark.read.parquet(earlier).schema)
        hourly = wx.latest_weather_per_hour(weather, tie_breakers=msg.WEATHER_MEASURES)

    def write(name: str, table: DataFrame) -> None:
        written[name] = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(written[name])

    write("ships", ships)
    ship_rows = spark.read.parquet(written["ships"])
    write("hourly_traffic", tr.hourly_traffic(ship_rows).select("hour", "location", "enters", "exits", "events"))
    write("occupancy", tr.occupancy(ship_rows).select("location", "enter_total", "exit_total", "occupancy"))
    if weather is not None:
        write("weather", weather)
        write("ship_weather", wx.enrich_ships(ship_rows, hourly))
    if show:
        for name in ("hourly_traffic", "occupancy", "ship_weather"):
            if name in written:
                spark.read.parquet(written[name]).orderBy(*_display_order(name)).show(truncate=False)
    return written


def _display_order(name: str) -> list:
    # Sorting is for display only; written tables are not sorted.
    return {
        "hourly_traffic": [F.col("hour").asc_nulls_last(), F.col("location").asc_nulls_last()],
        "occupancy": [F.col("location").asc_nulls_last()],
        "ship_weather": [F.col("ts").asc_nulls_last(), F.col("location").asc_nulls_last()],
    }[name]


def harbor_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch report into a fresh run folder; return its hourly traffic."""
    written = run_batch_report(spark, folder, run_dir(spark, "batch_report"))
    return spark.read.parquet(written["hourly_traffic"]).select("hour", "location", "enters", "exits", "events")


# Reference SQL (DuckDB, tables registered as views under their names).
_DECODE_SHIPS_SQL = r"""
WITH raw AS (
  SELECT kafka_partition, kafka_offset, try(decode(value)) AS v
  FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ship_messages)
), obj AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM raw
), rec AS (
  SELECT kafka_partition, kafka_offset,
    CASE WHEN json_type(j, '$.stream') = 'VARCHAR' THEN json_extract_string(j, '$.stream') END AS stream,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN json_extract_string(j, '$.location') END AS location,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
    CASE WHEN json_type(j, '$.track_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.track_id')::VARCHAR AS INTEGER) END AS track_id,
    CASE WHEN json_type(j, '$.zone_from') = 'VARCHAR' THEN json_extract_string(j, '$.zone_from') END AS zone_from,
    CASE WHEN json_type(j, '$.zone_to') = 'VARCHAR' THEN json_extract_string(j, '$.zone_to') END AS zone_to,
    CASE WHEN json_type(j, '$.enter_total') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.enter_total')::VARCHAR AS INTEGER) END AS enter_total,
    CASE WHEN json_type(j, '$.exit_total') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.exit_total')::VARCHAR AS INTEGER) END AS exit_total
  FROM obj
), timed AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                 THEN try_cast(replace("timestamp", 'Z', '+00:00') AS TIMESTAMPTZ) END AS ts
  FROM rec
)
SELECT kafka_partition, kafka_offset, stream, location, "timestamp", event, track_id, zone_from, zone_to,
       enter_total, exit_total, ts, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour
FROM timed
"""

DECODE_SHIP_MESSAGES_SQL = "SELECT * FROM (" + _DECODE_SHIPS_SQL + ")"

HOURLY_TRAFFIC_SQL = (
    "SELECT hour, location, count(*) FILTER (WHERE event = 'enter') AS enters, "
    "count(*) FILTER (WHERE event = 'exit') AS exits, count(*) AS events FROM ("
    + _DECODE_SHIPS_SQL + ") GROUP BY hour, location"
)

HARBOR_OCCUPANCY_SQL = (
    "SELECT location, max(enter_total) AS enter_total, max(exit_total) AS exit_total, "
    "max(enter_total) - max(exit_total) AS occupancy FROM (" + _DECODE_SHIPS_SQL + ") GROUP BY location"
)

HOURLY_DEPARTURES_ARRIVALS_SQL = (
    "SELECT hour, location, count(*) FILTER (WHERE event = 'exit') AS departures, "
    "count(*) FILTER (WHERE event = 'enter') AS arrivals FROM (" + _DECODE_SHIPS_SQL + ") "
    "WHERE event IN ('enter', 'exit') AND hour IS NOT NULL AND location IS NOT NULL GROUP BY hour, location"
)

_LATEST_WEATHER_SQL = r"""
WITH raw AS (
  SELECT kafka_partition, kafka_offset, value, try(decode(value)) AS v FROM weather_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw
), rec AS (
  SELECT kafka_partition, kafka_offset, value,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN json_extract_string(j, '$.location') END AS location,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.wave_height') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.wave_height')::VARCHAR::DOUBLE END AS wave_height,
    CASE WHEN json_type(j, '$.temperature_2m') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.temperature_2m')::VARCHAR::DOUBLE END AS temperature_2m,
    CASE WHEN json_type(j, '$.precipitation') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.precipitation')::VARCHAR::DOUBLE END AS precipitation,
    CASE WHEN json_type(j, '$.weather_code') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.weather_code')::VARCHAR AS INTEGER) END AS weather_code,
    CASE WHEN json_type(j, '$.visibility') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.visibility')::VARCHAR::DOUBLE END AS visibility,
    CASE WHEN json_type(j, '$.wind_speed_10m') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.wind_speed_10m')::VARCHAR::DOUBLE END AS wind_speed_10m,
    CASE WHEN json_type(j, '$.day_or_night') = 'VARCHAR' THEN json_extract_string(j, '$.day_or_night') END AS day_or_night,
    CASE WHEN json_type(j, '$.wind_gusts_10m') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(j, '$.wind_gusts_10m')::VARCHAR::DOUBLE END AS wind_gusts_10m
  FROM obj
), timed AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                 THEN try_cast(replace("timestamp", 'Z', '+00:00') AS TIMESTAMPTZ) END AS ts
  FROM rec
), ranked AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
         row_number() OVER (PARTITION BY to_timestamp(floor(epoch(ts) / 3600) * 3600), location
                            ORDER BY ts DESC, value DESC, kafka_partition, kafka_offset) AS rn
  FROM timed WHERE ts IS NOT NULL AND location IS NOT NULL
)
SELECT hour, location, ts, wave_height, temperature_2m, precipitation, weather_code, visibility,
       wind_speed_10m, day_or_night, wind_gusts_10m
FROM ranked WHERE rn = 1
"""

LATEST_WEATHER_PER_HOUR_SQL = "SELECT * FROM (" + _LATEST_WEATHER_SQL + ")"

SHIP_WEATHER_ENRICHMENT_SQL = (
    "SELECT s.ts, s.location, s.event, s.track_id, s.zone_from, s.zone_to, s.enter_total, s.exit_total, "
    "w.wave_height, w.temperature_2m, w.wind_speed_10m, w.wind_gusts_10m, w.visibility, w.weather_code, "
    "w.day_or_night, w.precipitation FROM (" + _DECODE_SHIPS_SQL + ") s LEFT JOIN ("
    + _LATEST_WEATHER_SQL + ") w ON s.hour = w.hour AND s.location = w.location"
)

HOURLY_TRAFFIC_WITH_WEATHER_SQL = (
    "SELECT t.hour, t.location, t.enters, t.exits, t.events, w.wave_height, w.wind_speed_10m, "
    "w.wind_gusts_10m, w.visibility, w.precipitation, w.weather_code, w.temperature_2m, w.day_or_night "
    "FROM (" + HOURLY_TRAFFIC_SQL + ") t LEFT JOIN (" + _LATEST_WEATHER_SQL + ") w "
    "ON t.hour = w.hour AND t.location = w.location"
)

_RULE_SQL = (
    "CASE WHEN coalesce(NOT isnan(wave_height) AND wave_height > 0.6, false) "
    "OR coalesce(NOT isnan(wind_speed_10m) AND wind_speed_10m > 10, false) "
    "OR coalesce(NOT isnan(wind_gusts_10m) AND wind_gusts_10m > 15, false) "
    "OR coalesce(NOT isnan(visibility) AND visibility < 5000, false) "
    "OR coalesce(NOT isnan(precipitation) AND precipitation > 0.1, false) "
    "OR coalesce(weather_code IN (45, 48, 56, 57, 66, 67, 71, 73, 75, 77, 82, 85, 86, 95, 96, 99), false) "
    "THEN 0 ELSE 1 END"
)

SUITABILITY_RULE_LABELS_SQL = (
    "SELECT hour, location, " + _RULE_SQL + " AS rule_suitable FROM (" + _LATEST_WEATHER_SQL + ")"
)

WEATHER_HOURS_WITH_TRAFFIC_SQL = (
    "SELECT l.hour, l.location, l.rule_suitable, coalesce(t.departures, 0) AS departures, "
    "coalesce(t.arrivals, 0) AS arrivals FROM (" + SUITABILITY_RULE_LABELS_SQL + ") l LEFT JOIN ("
    + HOURLY_DEPARTURES_ARRIVALS_SQL + ") t ON l.hour = t.hour AND l.location = t.location"
)

DEPARTURES_IN_RULE_SUITABLE_HOURS_SQL = (
    "SELECT s.ts, s.location, s.track_id, s.zone_from, s.zone_to, w.wave_height, w.wind_speed_10m, "
    "w.wind_gusts_10m, w.visibility, w.precipitation, w.weather_code, w.day_or_night "
    "FROM (" + _DECODE_SHIPS_SQL + ") s LEFT JOIN (" + _LATEST_WEATHER_SQL + ") w "
    "ON s.hour = w.hour AND s.location = w.location "
    "WHERE s.event = 'exit' AND (s.hour, s.location) IN (SELECT (hour, location) FROM ("
    + SUITABILITY_RULE_LABELS_SQL + ") WHERE rule_suitable = 1)"
)

SUITABLE_HOURS_SUMMARY_SQL = (
    "SELECT location, count(*) FILTER (WHERE rule_suitable = 1) AS suitable_hours, count(*) AS total_hours, "
    "(count(*) FILTER (WHERE rule_suitable = 1))::DOUBLE / count(*) AS suitable_share FROM ("
    + SUITABILITY_RULE_LABELS_SQL + ") GROUP BY location"
)
