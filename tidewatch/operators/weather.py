"""Hourly weather and the enrichment of ship events with it.

Enrichment is *same-hour*, not as-of: an event at 10:05 takes the newest
observation of the 10:00 hour, even one taken at 10:45, and an hour without an
observation gives null weather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.sources.messages import WEATHER_MEASURES

HOUR_KEYS = ["hour", "location"]


def latest_weather_per_hour(weather: DataFrame, tie_breakers: list[str] | None = None) -> DataFrame:
    """Newest observation per (hour, location).

    By default ``weather`` holds decoded observations with ``value`` (the raw
    message bytes) and the message keys: ties on ``ts`` are broken by the
    greatest value bytes, then the lowest (kafka_partition, kafka_offset), so
    the pick is deterministic.  ``tie_breakers`` names other columns to break
    ties with (descending), for inputs without message keys.  Landed copies of
    one record are identical and tie completely, so they need no removal
    first.  Spark plans this top-1 as a group limit that runs before the
    shuffle as well as after it.
    """
    if tie_breakers is None:
        ties = [F.col("value").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    else:
        ties = [F.col(c).desc_nulls_last() for c in tie_breakers]
    order = Window.partitionBy(*HOUR_KEYS).orderBy(F.col("ts").desc(), *ties)
    return (
        weather.where(F.col("ts").isNotNull() & F.col("location").isNotNull())
        .withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") == 1)
        .select("hour", "location", "ts", *WEATHER_MEASURES)
    )


# Columns of an enriched ship event, in output order.
SHIP_WEATHER_COLUMNS = [
    "ts", "location", "event", "track_id", "zone_from", "zone_to",
    "enter_total", "exit_total", "wave_height", "temperature_2m",
    "wind_speed_10m", "wind_gusts_10m", "visibility", "weather_code",
    "day_or_night", "precipitation",
]


def join_hour_weather(left: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left-join hourly weather on (hour, location); row count is preserved.

    ``hourly`` has at most one row per key, so no left row is repeated.  Null
    keys never match.  Spark picks the join strategy: adaptive execution
    broadcasts the hourly side at run time only when its measured size is
    under the broadcast threshold, and otherwise sort-merges on the keys.
    """
    w = hourly.select(*HOUR_KEYS, *WEATHER_MEASURES)
    return left.join(w, on=HOUR_KEYS, how="left")


def enrich_ships(ships: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every ship event with the weather of its harbor and UTC hour."""
    return join_hour_weather(ships, hourly).select(*SHIP_WEATHER_COLUMNS)


TRAFFIC_WEATHER_COLUMNS = [
    "hour", "location", "enters", "exits", "events", "wave_height",
    "wind_speed_10m", "wind_gusts_10m", "visibility", "precipitation",
    "weather_code", "temperature_2m", "day_or_night",
]


def traffic_with_weather(traffic: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hourly traffic rows with the weather of the same hour and harbor."""
    return join_hour_weather(traffic, hourly).select(*TRAFFIC_WEATHER_COLUMNS)
