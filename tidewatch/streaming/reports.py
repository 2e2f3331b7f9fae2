"""Continuous harbor report.

Three queries, each under its own checkpoint:

* the ship archive and the weather archive append decoded records;
* the analysis query, for every non-empty micro-batch of ship records,
  writes three *partials* of that batch alone: hourly traffic, occupancy
  maxima and weather-enriched events.  Each partial goes to a folder named by
  the batch id and is written with overwrite, so a replayed batch replaces
  its own partials instead of adding to them.

Readers merge the partials: summed traffic and the maxima of the maxima equal
the batch report for any batch boundaries.  Enrichment uses the weather
archived when the batch ran, read with an explicit schema and pruned to the
days of the batch; before any weather has landed the events get null weather.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.time import utc_hour
from tidewatch.operators import traffic as tr
from tidewatch.operators import weather as wx
from tidewatch.sources import messages as msg
from tidewatch.session import size_for_input, use_utc
from tidewatch.sources.sinks import read_topic_stream
from tidewatch.sources.tables import SHIP_MESSAGES, WEATHER_MESSAGES, table_path
from tidewatch.streaming import topics

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
DRAIN_TRIGGER = {"availableNow": True}

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("location", T.StringType()),
    T.StructField("enters", T.LongType()), T.StructField("exits", T.LongType()),
    T.StructField("events", T.LongType()), T.StructField("batch_id", T.LongType()),
])
TOPIC_TRAFFIC_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), *[f for f in TRAFFIC_SCHEMA if f.name != "location"]])
OCCUPANCY_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("enter_total", T.IntegerType()),
    T.StructField("exit_total", T.IntegerType()), T.StructField("batch_id", T.LongType()),
])


class ReportPaths:
    """Folder layout of one streaming report."""

    def __init__(self, root: str):
        self.root = root
        self.ship_archive = os.path.join(root, "archive", "ships")
        self.weather_archive = os.path.join(root, "archive", "weather")
        self.ship_checkpoint = os.path.join(root, "checkpoints", "ship_archive")
        self.weather_checkpoint = os.path.join(root, "checkpoints", "weather_archive")
        self.analysis_checkpoint = os.path.join(root, "checkpoints", "analysis")
        self.traffic = os.path.join(root, "partials", "hourly_traffic")
        self.topic_traffic = os.path.join(root, "partials", "topic_traffic")
        self.occupancy = os.path.join(root, "partials", "occupancy")
        self.ship_weather = os.path.join(root, "partials", "ship_weather")


def _batch_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


def archived_weather(spark: SparkSession, paths: ReportPaths, days: list) -> DataFrame:
    """Weather archived so far, pruned to the given days."""
    archive = topics.read_archive(spark, paths.weather_archive, msg.WEATHER_COLUMNS, msg.WEATHER_SCHEMA)
    return archive.where(F.col("day").isin(days)) if days else archive.limit(0)


def analyze_batch(batch: DataFrame, batch_id: int, paths: ReportPaths,
                  parts: tuple[str, ...] = ("traffic", "occupancy", "ship_weather")) -> None:
    """Write the partials of one micro-batch of decoded ship records."""
    spark = batch.sparkSession
    ships = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if ships.isEmpty():
            return
        if "traffic" in parts:
            tr.hourly_traffic(ships).select("hour", "location", "enters", "exits", "events").write.mode(
                "overwrite").parquet(_batch_dir(paths.traffic, batch_id))
            if "topic" in ships.columns:
                by_topic = tr.hourly_traffic(ships.withColumn("location", F.col("topic"))).withColumnRenamed("location", "topic")
                by_topic.write.mode("overwrite").parquet(_batch_dir(paths.topic_traffic, batch_id))
        if "occupancy" in parts:
            ships.groupBy("location").agg(
                F.max("enter_total").alias("enter_total"), F.max("exit_total").alias("exit_total")
            ).write.mode("overwrite").parquet(_batch_dir(paths.occupancy, batch_id))
        if "ship_weather" in parts:
            # The days a batch touches are bounded by the calendar it spans.
            days = [r.day for r in ships.select(F.to_date("hour").alias("day")).distinct().collect()
                    if r.day is not None]
            weather = archived_weather(spark, paths, days).withColumn("hour", utc_hour(F.col("ts")))
            hourly = wx.latest_weather_per_hour(weather, tie_breakers=msg.WEATHER_MEASURES)
            wx.enrich_ships(ships, hourly).write.mode("overwrite").parquet(
                _batch_dir(paths.ship_weather, batch_id))
    finally:
        ships.unpersist()


def start_analysis(ships_raw: DataFrame, paths: ReportPaths, trigger: dict,
                   parts: tuple[str, ...] = ("traffic", "occupancy", "ship_weather")) -> StreamingQuery:
    """Analyse every micro-batch of raw ship records, each record in one batch only."""

    def analyze(batch: DataFrame, batch_id: int) -> None:
        with topics.kept(batch) as rows:
            # Maxima alone need no de-duplication.
            once = rows if parts == ("occupancy",) else topics.new_records(
                rows, batch_id, f"{paths.analysis_checkpoint}-offsets")
            analyze_batch(topics.decoded_ship_stream(once), batch_id, paths, parts)

    return (
        ships_raw.writeStream.foreachBatch(analyze)
        .option("checkpointLocation", paths.analysis_checkpoint)
        .trigger(**trigger)
        .queryName(f"harbor_analysis_{abs(hash(paths.root)) % 10**8}")
        .start()
    )


def start_console(decoded: DataFrame, label: str, trigger: dict) -> StreamingQuery:
    """Print a named stream in full, without truncation."""
    return (
        decoded.writeStream.format("console").option("truncate", "false").queryName(label)
        .trigger(**trigger).start()
    )


def await_all(spark: SparkSession, queries: list[StreamingQuery], drain: bool = True) -> None:
    """Wait for the queries; when one ends with an error, stop all and raise.

    With ``drain`` every query ends by itself; otherwise one that ends stops the others.

    Only these queries count: terminations of other queries in the session
    (earlier runs, other jobs) neither end the wait nor raise here.
    """
    spark.streams.resetTerminated()
    try:
        while True:
            failed = [q for q in queries if not q.isActive and q.exception() is not None]
            if failed:
                raise failed[0].exception()
            active = [q.isActive for q in queries]
            if not any(active) or not (drain or all(active)):
                return
            try:
                spark.streams.awaitAnyTermination(10)
            except Exception:  # the failing query is found and raised above
                pass
            spark.streams.resetTerminated()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_report(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
               parts: tuple[str, ...] = ("archive", "traffic", "occupancy", "ship_weather"),
               console: bool = False, max_files_per_trigger: int | None = None) -> ReportPaths:
    """Run the streaming report over the topics landing in ``folder``.

    With the default 30-second trigger the queries run until one stops or
    fails.  With ``{"availableNow": True}`` they consume what has landed and
    return; weather is archived first so that enrichment can see it.
    """
    size_for_input(spark, [table_path(folder, SHIP_MESSAGES), table_path(folder, WEATHER_MESSAGES)])
    ships_raw, weather_raw = (
        topics.landed_stream(spark, folder, table, topics.LANDED_TOPIC_SCHEMA, max_files_per_trigger)
        for table in (SHIP_MESSAGES, WEATHER_MESSAGES)
    )
    return report_streams(spark, ships_raw, weather_raw, out_dir, trigger, parts, console)


def run_broker_report(spark: SparkSession, sites: DataFrame, bootstrap: str, out_dir: str, starting_offsets: str = "latest",
                      trigger: dict | None = None, console: bool = False) -> ReportPaths:
    """Run the streaming report on the broker's topics, as each harbor's configuration names them.

    A first start reads from ``starting_offsets``, a restart from its checkpoints.
    """
    # Configuration: a topic or two per harbor.
    names = sites.select("ship_topic", "weather_topic").distinct().collect()
    ships_raw, weather_raw = (
        read_topic_stream(spark, bootstrap, sorted({row[kind] for row in names if row[kind]}), starting_offsets)
        for kind in ("ship_topic", "weather_topic")
    )
    return report_streams(spark, ships_raw, weather_raw, out_dir, trigger, console=console)


def report_streams(spark: SparkSession, ships_raw: DataFrame, weather_raw: DataFrame, out_dir: str, trigger: dict | None = None,
                   parts: tuple[str, ...] = ("archive", "traffic", "occupancy", "ship_weather"),
                   console: bool = False) -> ReportPaths:
    """Archive and analyse a stream of ship records and one of weather records (see ``run_report``).

    Where the ship stream has a ``topic``, traffic is counted per topic too.
    """
    use_utc(spark)
    trig = trigger or DEFAULT_TRIGGER
    paths = ReportPaths(out_dir)
    queries: list[StreamingQuery] = []
    drain = "availableNow" in trig
    if "archive" in parts:
        queries.append(topics.start_archive(weather_raw, topics.decoded_weather_stream, topics.WEATHER_ARCHIVE_COLUMNS,
                                            paths.weather_archive, paths.weather_checkpoint, trig))
        if drain:
            await_all(spark, queries)
        queries.append(topics.start_archive(ships_raw, topics.decoded_ship_stream, topics.SHIP_ARCHIVE_COLUMNS,
                                            paths.ship_archive, paths.ship_checkpoint, trig))
    analysis_parts = tuple(p for p in parts if p != "archive")
    if analysis_parts:
        queries.append(start_analysis(ships_raw, paths, trig, analysis_parts))
    if console:
        queries.append(start_console(topics.decoded_ship_stream(ships_raw), "ships", trig))
        queries.append(start_console(topics.decoded_weather_stream(weather_raw), "weather", trig))
    await_all(spark, queries, drain)
    return paths


def merged_traffic(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    """Hourly traffic summed over all partials."""
    partials = spark.read.schema(TRAFFIC_SCHEMA).parquet(paths.traffic)
    return partials.groupBy("hour", "location").agg(
        F.sum("enters").alias("enters"), F.sum("exits").alias("exits"), F.sum("events").alias("events")
    )


def merged_topic_traffic(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    """Hourly traffic per ship topic, summed over all partials."""
    partials = spark.read.schema(TOPIC_TRAFFIC_SCHEMA).parquet(paths.topic_traffic)
    return partials.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("enters", "exits", "events")])


def merged_occupancy(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    """Occupancy from the maxima of the per-batch maxima."""
    partials = spark.read.schema(OCCUPANCY_SCHEMA).parquet(paths.occupancy)
    return tr.occupancy(partials).select("location", "enter_total", "exit_total", "occupancy")


def merged_ship_weather(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    return spark.read.parquet(paths.ship_weather).drop("batch_id")


def ship_archive(spark: SparkSession, paths: ReportPaths) -> DataFrame:
    return topics.read_archive(spark, paths.ship_archive, msg.SHIP_COLUMNS, msg.SHIP_SCHEMA).select(
        *topics.SHIP_ARCHIVE_COLUMNS
    )
