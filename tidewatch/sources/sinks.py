"""Sinks: the JSON-lines event log, the broker, and Parquet report tables.

The event log is a folder of text files, one JSON object per line.  Writes
are idempotent per batch: each batch writes its own sub-folder with
overwrite, so a replayed batch replaces its lines instead of appending them
twice.

Publishing uses Spark's Kafka sink.  A broker failure (including a missing
connector) is reported in the returned status and the log, never raised:
the event log stays the record of truth.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Producer settings: acknowledgement from all in-sync replicas, up to three
# retries and a 50 ms linger to batch sends.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "50",
}


@dataclass
class PublishResult:
    ok: bool
    messages: int
    error: str | None = None


def kafka_source_options(bootstrap: str, topics: list[str], starting_offsets: str = "latest") -> dict[str, str]:
    """Options of a Kafka stream scan of some topics; a restart goes on from its checkpoint instead."""
    return {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics), "startingOffsets": starting_offsets}


def read_topic_stream(spark: SparkSession, bootstrap: str, topics: list[str], starting_offsets: str = "latest") -> DataFrame:
    """Stream of broker topics: topic, partition, offset, timestamp, key, value."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap, topics, starting_offsets)).load()
    return raw.selectExpr(
        "topic", "partition AS kafka_partition", "offset AS kafka_offset", "timestamp AS broker_ts", "key", "value"
    )


def publish(messages: DataFrame, bootstrap: str | None) -> PublishResult:
    """Write ``topic, key, value`` rows to the broker; report, never raise."""
    if not bootstrap:
        return PublishResult(False, 0, "no broker configured")
    try:
        (
            messages.select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .options(**PRODUCER_OPTIONS)
            .save()
        )
        return PublishResult(True, -1)
    except Exception as exc:  # the broker is optional; the log is the record
        log.warning("publish failed: %s", exc)
        return PublishResult(False, 0, str(exc).splitlines()[0][:500])


def report_rejects(rejects: DataFrame, limit: int = 20) -> int:
    """Log how many records cannot be routed to a topic, with a sample."""
    count = rejects.count()
    if count:
        sample = [r.asDict() for r in rejects.limit(limit).collect()]
        log.warning("%d record(s) not routed to any topic, e.g. %s", count, sample)
    return count


def append_log_lines(lines: DataFrame, log_dir: str, batch_id: int | str) -> None:
    """Write one batch of ``line`` rows to the event log, idempotently."""
    target = os.path.join(log_dir, f"batch={batch_id}")
    lines.select("line").write.mode("overwrite").text(target)


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """All lines of an event log, with the batch that wrote them."""
    return spark.read.text(log_dir).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
