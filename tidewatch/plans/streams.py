"""Streaming jobs run to the end of what has landed, for reports and checks.

Each function starts the streaming queries with an available-now trigger over
the topics landing in ``folder``, writes under a fresh run folder below the
shared checkpoint folder, and returns the merged result once the input is
consumed.  In production the same queries run with a processing-time trigger
(see ``tidewatch.streaming.reports.run_report``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import run_dir, use_utc
from tidewatch.streaming import gate as stream_gate
from tidewatch.streaming import ingest as stream_ingest
from tidewatch.streaming import reports, stays
from tidewatch.streaming import tracker as stream_tracker

DRAIN = reports.DRAIN_TRIGGER


def raw_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Ship archive after both topics are archived."""
    use_utc(spark)
    paths = reports.run_report(spark, folder, run_dir(spark, "raw_archive"), DRAIN, parts=("archive",))
    return reports.ship_archive(spark, paths)


def streaming_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic merged from per-micro-batch partials."""
    use_utc(spark)
    paths = reports.run_report(spark, folder, run_dir(spark, "stream_traffic"), DRAIN, parts=("traffic",))
    return reports.merged_traffic(spark, paths)


def streaming_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy merged from per-micro-batch maxima."""
    use_utc(spark)
    paths = reports.run_report(spark, folder, run_dir(spark, "stream_occupancy"), DRAIN, parts=("occupancy",))
    return reports.merged_occupancy(spark, paths)


def streaming_ship_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Ship events enriched, batch by batch, with the weather archived so far."""
    use_utc(spark)
    paths = reports.run_report(spark, folder, run_dir(spark, "stream_ship_weather"), DRAIN,
                               parts=("archive", "ship_weather"))
    return reports.merged_ship_weather(spark, paths)


def harbor_streaming_report(spark: SparkSession, folder: str) -> DataFrame:
    """Full streaming report; returns the merged hourly traffic."""
    use_utc(spark)
    paths = reports.run_report(spark, folder, run_dir(spark, "stream_report"), DRAIN)
    return reports.merged_traffic(spark, paths)


def streaming_weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Observations appended by the streaming ingest once the feed is consumed."""
    use_utc(spark)
    paths = stream_ingest.run_ingest(spark, folder, run_dir(spark, "stream_ingest"), DRAIN)
    return stream_ingest.observations(spark, paths)


def log_then_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log content written batch by batch before publishing."""
    use_utc(spark)
    paths = stream_ingest.run_ingest(spark, folder, run_dir(spark, "log_then_publish"), DRAIN)
    return stream_ingest.log_lines(spark, paths)


def streaming_gate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Gate events of the streaming gate once frames and boxes are consumed."""
    use_utc(spark)
    paths = stream_gate.run_gate(spark, folder, run_dir(spark, "stream_gate"), DRAIN)
    return stream_gate.events(spark, paths)


def streaming_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks of the streaming tracker once frames and boxes are consumed."""
    use_utc(spark)
    paths = stream_tracker.run_tracker(spark, folder, run_dir(spark, "stream_tracker"), DRAIN)
    return stream_tracker.tracks(spark, paths)


def streaming_boat_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Boats per camera and how long they stay in view, once frames and boxes are consumed."""
    use_utc(spark)
    return stays.combined_figures(spark, stays.run_stays(spark, folder, run_dir(spark, "boat_stays"), DRAIN))
