"""Weather ingest: raw API responses to normalized observations, event-log
lines and keyed broker messages, plus the feed audit.

Each poll of a harbor yields a forecast response and a marine response.  The
forecast's ``current`` object is required; the marine ``current`` keys
overwrite it, ``time`` and explicit nulls included.  ``current`` is parsed as
``map<string,string>`` so that an absent key stays distinct from a null one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import iso_utc
from tidewatch.sources.messages import WEATHER_COLUMNS

CURRENT_SCHEMA = "struct<current: map<string,string>>"

OBSERVATION_COLUMNS = ["poll_id", "stream", "location", "timestamp", "ts", *WEATHER_COLUMNS[3:]]


def poll_bodies(payloads: DataFrame) -> DataFrame:
    """One row per (poll_id, location) with its forecast and marine bodies.

    Repeated identical rows collapse in the grouping, which combines
    partially before the shuffle.
    """
    return payloads.groupBy("poll_id", "location").agg(
        F.first(F.when(F.col("kind") == "forecast", F.col("body")), ignorenulls=True).alias("forecast_body"),
        F.first(F.when(F.col("kind") == "marine", F.col("body")), ignorenulls=True).alias("marine_body"),
    )


def merged_current(polls: DataFrame) -> DataFrame:
    """The merged ``current`` map of each poll; polls without a forecast
    ``current`` are dropped."""
    fc = F.from_json(F.col("forecast_body"), CURRENT_SCHEMA).getField("current")
    mr = F.from_json(F.col("marine_body"), CURRENT_SCHEMA).getField("current")
    parsed = polls.select("poll_id", "location", fc.alias("fc"), mr.alias("mr"))
    marine = F.col("mr")
    keep = F.map_filter(F.col("fc"), lambda k, v: ~F.map_contains_key(marine, k))
    merged = F.when(marine.isNull(), F.col("fc")).otherwise(F.map_concat(keep, marine))
    return parsed.where(F.col("fc").isNotNull()).select("poll_id", "location", merged.alias("current"))


def local_time_to_instant(text: Column, zone: Column) -> Column:
    """API time to an instant.

    ``...Z`` is UTC and an explicit offset is honored.  A time without offset
    is wall time in ``zone``: the earlier instant inside an autumn overlap,
    shifted forward inside a spring gap.  Needs a UTC session.
    """
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    body = F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})$", "")
    body = F.when(body.rlike(r"T\d{2}:\d{2}$"), F.concat(body, F.lit(":00"))).otherwise(body)
    offset = F.regexp_extract(text, r"([+-]\d{2}:\d{2})$", 1)
    zoned = F.try_to_timestamp(
        F.concat(body, F.when(offset == "", F.lit("Z")).otherwise(offset))
    )
    wall = F.to_utc_timestamp(F.try_to_timestamp(body), zone)
    return F.when(has_zone, zoned).otherwise(wall)


def normalize_observations(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One normalized weather observation per poll (see module docs)."""
    return observations_from_polls(poll_bodies(payloads), sites)


def observations_from_polls(bodies: DataFrame, sites: DataFrame) -> DataFrame:
    """Normalized observations from per-poll forecast and marine bodies."""
    polls = merged_current(bodies)
    m = F.col("current")
    time = m.getItem("time")
    tz = sites.select("location", "timezone").dropDuplicates(["location"])
    timed = (
        polls.where(time.isNotNull() & (time != ""))
        .join(tz, on="location", how="left")
        .withColumn("ts", local_time_to_instant(time, F.col("timezone")))
    )

    def number(key: str, kind: str = "double") -> Column:
        return m.getItem(key).try_cast(kind)

    is_day = m.getItem("is_day")
    return timed.select(
        F.col("poll_id").cast("bigint").alias("poll_id"),
        F.lit("weather").alias("stream"),
        "location",
        iso_utc(F.col("ts")).alias("timestamp"),
        "ts",
        number("wave_height").alias("wave_height"),
        number("temperature_2m").alias("temperature_2m"),
        F.when(~F.map_contains_key(m, "precipitation"), F.lit(0.0))
        .otherwise(number("precipitation")).alias("precipitation"),
        number("weather_code", "int").alias("weather_code"),
        number("visibility").alias("visibility"),
        number("wind_speed_10m").alias("wind_speed_10m"),
        F.when(is_day.try_cast("double") == 1, F.lit("day"))
        .when(is_day.try_cast("double") == 0, F.lit("night")).alias("day_or_night"),
        number("wind_gusts_10m").alias("wind_gusts_10m"),
    )


def envelope_defaults(records: DataFrame, stream: str, now: Column | None = None) -> DataFrame:
    """Fill what a published record must carry: a missing ``timestamp`` gets
    the publishing time (``now``, default the query's current time, as
    ISO-8601 UTC) and a missing ``stream`` the stream's name.  Null counts as
    missing."""
    clock = now if now is not None else F.current_timestamp()
    out = records.withColumn("stream", F.coalesce(F.col("stream"), F.lit(stream)))
    if "timestamp" in records.columns:
        out = out.withColumn("timestamp", F.coalesce(F.col("timestamp"), iso_utc(clock)))
    return out


def json_line(columns: list[str]) -> Column:
    """One-line JSON object of ``columns`` in order, nulls written as null,
    non-ASCII text written as UTF-8."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def weather_log_lines(observations: DataFrame) -> DataFrame:
    """Event-log line per observation; a missing stream is written as weather."""
    rec = observations.withColumn("stream", F.coalesce(F.col("stream"), F.lit("weather")))
    return rec.select("poll_id", json_line(WEATHER_COLUMNS).alias("line"))


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def route_messages(records: DataFrame, sites: DataFrame, value_columns: list[str],
                   id_col: str | None = "poll_id") -> tuple[DataFrame, DataFrame]:
    """Keyed broker messages for ship and weather records, and the rejects.

    A record goes to its harbor's ship or weather topic by ``stream``; the key
    is the first non-empty of location and stream; the value is the record's
    JSON.  Records of another stream, or whose location matches no harbor
    exactly, are returned as rejects with a reason.
    """
    topics = sites.select("location", "ship_topic", "weather_topic").dropDuplicates(["location"])
    stream = F.coalesce(F.col("stream"), F.lit("weather"))
    staged = records.withColumn("stream", stream).join(topics, on="location", how="left")
    topic = F.when(F.col("stream") == "ships", F.col("ship_topic")).when(
        F.col("stream") == "weather", F.col("weather_topic")
    )
    staged = staged.withColumn("topic", topic)
    ids = [id_col] if id_col else []
    messages = staged.where(F.col("topic").isNotNull()).select(
        *ids,
        "topic",
        F.encode(_first_non_empty(F.col("location"), F.col("stream")), "UTF-8").alias("key"),
        F.encode(json_line(value_columns), "UTF-8").alias("value"),
    )
    reason = F.when(~F.col("stream").isin("ships", "weather"), F.lit("unknown stream")).otherwise(
        F.lit("unknown harbor")
    )
    rejects = staged.where(F.col("topic").isNull()).select(*ids, "stream", "location", reason.alias("reason"))
    return messages, rejects


AUDIT_FIELDS = ["location", "timestamp", "temperature_2m", "wave_height"]


def feed_audit(records: DataFrame, sites: DataFrame, order: list[str]) -> DataFrame:
    """Status of each harbor's latest logged weather record.

    ``order`` names the log-order columns.  ``status`` is ``no_record``,
    ``missing_fields`` (any audit field null; NaN counts as present) or
    ``ok``; ``missing`` lists the null fields in order.
    """
    harbors = sites.select("location").distinct()
    seq = F.struct(*[F.col(c) for c in order])
    last = (
        records.join(harbors, on="location", how="left_semi")
        .groupBy("location")
        .agg(F.max_by(F.struct(*[F.col(c) for c in AUDIT_FIELDS]), seq).alias("rec"))
    )
    joined = sites.select("location").distinct().join(last, on="location", how="left")
    missing = F.array_compact(
        F.array(*[F.when(F.col("rec").getField(c).isNull(), F.lit(c)) for c in AUDIT_FIELDS])
    )
    status = (
        F.when(F.col("rec").isNull(), F.lit("no_record"))
        .when(F.size(missing) > 0, F.lit("missing_fields"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "location",
        status.alias("status"),
        F.when(F.col("rec").isNull(), F.array().cast("array<string>")).otherwise(missing).alias("missing"),
        F.col("rec").getField("timestamp").alias("last_timestamp"),
    )
