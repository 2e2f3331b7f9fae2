"""Feed quality reports: gate versus topic traffic, occupancy from the gate,
and weather feed gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.time import utc_hour
from tidewatch.operators.sequences import previous_value
from tidewatch.plans import camera, harbor
from tidewatch.session import use_utc
from tidewatch.sources.tables import HARBOR_SITES, read_table

HOUR_KEYS = ["hour", "location"]


def gate_traffic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and exits per harbor and UTC hour as the camera gate counts them
    (from tracker output) next to those published on the ship topic.

    One row per (hour, location) present on either side; counts are 0 where a
    side has none.  Topic rows without hour or location are left out, since
    they cannot be placed.  ``enter_gap`` and ``exit_gap`` are gate minus
    topic.
    """
    use_utc(spark)
    gate = camera.tracks_to_ship_events(spark, folder).groupBy(utc_hour(F.col("ts")).alias("hour"), "location").agg(
        F.count_if(F.col("event") == "enter").alias("gate_enters"),
        F.count_if(F.col("event") == "exit").alias("gate_exits"),
    )
    topic = harbor.hourly_traffic(spark, folder).where(
        F.col("hour").isNotNull() & F.col("location").isNotNull()
    ).select(*HOUR_KEYS, F.col("enters").alias("topic_enters"), F.col("exits").alias("topic_exits"))
    joined = gate.join(topic, on=HOUR_KEYS, how="full_outer")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
              ("gate_enters", "gate_exits", "topic_enters", "topic_exits")}
    return joined.select(
        *HOUR_KEYS, *[v.alias(k) for k, v in counts.items()],
        (counts["gate_enters"] - counts["topic_enters"]).alias("enter_gap"),
        (counts["gate_exits"] - counts["topic_exits"]).alias("exit_gap"),
    )


def occupancy_by_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Boats inside each harbor at the end of every UTC hour with gate events.

    Taken from the gate's own running totals (entries minus exits after the
    hour's last event), which unlike the topic's producer counters do not
    restart.  The totals are read from the last event tick of the hour.
    """
    use_utc(spark)
    events = camera.tracks_to_ship_events(spark, folder).withColumn("hour", utc_hour(F.col("ts")))
    last = events.groupBy(*HOUR_KEYS).agg(
        F.max_by(F.struct("enter_total", "exit_total"), "tick").alias("t"),
        F.count(F.lit(1)).alias("events"),
    )
    return last.select(
        *HOUR_KEYS, "events",
        F.col("t.enter_total").alias("enter_total"), F.col("t.exit_total").alias("exit_total"),
        (F.col("t.enter_total") - F.col("t.exit_total")).alias("occupancy"),
    )


def weather_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per harbor, the span of hours with weather and the hours missing in it.

    One row per harbor_sites row.  ``observed_hours`` counts hours with an
    observation between ``first_hour`` and ``last_hour``; ``missing_hours``
    the hours of that span without one; ``longest_gap_hours`` the longest run
    of consecutive missing hours.  Harbors without weather have null hours
    and zero counts.  The previous observed hour comes from a block-split
    scan, so a long history is not one task's work.
    """
    hours = harbor.hourly_weather(spark, folder).select(
        "location", (F.unix_micros("hour") / F.lit(3_600_000_000)).cast("bigint").alias("h")
    )
    with_prev = previous_value(hours.withColumn("p", F.col("h")), ["location"], "h", "p", name="prev_h",
                               block=1 << 12)
    per_harbor = with_prev.groupBy("location").agg(
        F.min("h").alias("first_h"), F.max("h").alias("last_h"), F.count(F.lit(1)).alias("observed_hours"),
        F.max(F.col("h") - F.col("prev_h") - 1).alias("longest_gap_hours"),
    )
    sites = read_table(spark, folder, HARBOR_SITES).select("location").distinct()
    joined = sites.join(per_harbor, on="location", how="left")

    def hour_of(c: str):
        return F.timestamp_micros(F.col(c) * F.lit(3_600_000_000))

    return joined.select(
        "location",
        hour_of("first_h").alias("first_hour"),
        hour_of("last_h").alias("last_hour"),
        F.coalesce("observed_hours", F.lit(0)).cast("bigint").alias("observed_hours"),
        F.coalesce(F.col("last_h") - F.col("first_h") + 1 - F.col("observed_hours"), F.lit(0))
        .cast("bigint").alias("missing_hours"),
        F.coalesce("longest_gap_hours", F.lit(0)).cast("bigint").alias("longest_gap_hours"),
    )


WEATHER_FEED_GAPS_SQL = (
    "WITH h AS (SELECT location, (epoch(hour) / 3600)::BIGINT AS h FROM ("
    + harbor.LATEST_WEATHER_PER_HOUR_SQL + ")), "
    "g AS (SELECT location, h, h - lag(h) OVER (PARTITION BY location ORDER BY h) - 1 AS gap FROM h), "
    "a AS (SELECT location, min(h) AS first_h, max(h) AS last_h, count(*) AS observed_hours, "
    "max(gap) AS longest FROM g GROUP BY location) "
    "SELECT s.location, to_timestamp(a.first_h * 3600) AS first_hour, to_timestamp(a.last_h * 3600) AS last_hour, "
    "coalesce(a.observed_hours, 0) AS observed_hours, "
    "coalesce(a.last_h - a.first_h + 1 - a.observed_hours, 0) AS missing_hours, "
    "coalesce(a.longest, 0) AS longest_gap_hours "
    "FROM (SELECT DISTINCT location FROM harbor_sites) s LEFT JOIN a USING (location)"
)
