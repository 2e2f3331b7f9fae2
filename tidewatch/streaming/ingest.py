"""Streaming weather ingest: responses as they land to logged, published
observations.

The forecast and marine responses of one poll may land in any order and in
different micro-batches, and the marine response may never come.  The responses
are kept in a table.  A poll is *closed* once both are there; the end of the feed
closes all others, and so can ``close_open_polls`` at any time for an endless
feed.  For the polls that a step closes, the job

1. normalizes them exactly as the batch ingest does;
2. writes the observations and appends their event-log lines;
3. then publishes them to the broker; a broker failure is logged and does not
   stop the job or undo the log;
4. notes them as closed, so that no later step emits them again.

Steps are numbered: micro-batch ``n`` is step ``2n``, closing what is open after
it step ``2n + 1``.  A step writes below its own number, so repeating it replaces
its output.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import ingest
from tidewatch.session import use_utc
from tidewatch.sources import messages as msg
from tidewatch.sources.sinks import append_log_lines, publish
from tidewatch.sources.tables import HARBOR_SITES, WEATHER_PAYLOADS, has_data, read_table
from tidewatch.streaming import topics
from tidewatch.streaming.reports import await_all

log = logging.getLogger(__name__)

POLL_KEYS = ["poll_id", "location"]
RESPONSE_SCHEMA = "poll_id long, location string, kind string, fetched_at timestamp, body string"
CLOSED_SCHEMA = "poll_id long, location string, has_forecast boolean, has_marine boolean"
# Poll ids whose responses are looked up together.
POLLS_PER_BLOCK = 100_000


class IngestPaths:
    def __init__(self, root: str):
        self.root = root
        self.responses = os.path.join(root, "responses")
        self.observations = os.path.join(root, "observations")
        self.log = os.path.join(root, "weather_log")
        self.closed = os.path.join(root, "closed")
        self.checkpoint = os.path.join(root, "checkpoints", "ingest")


def _poll_block() -> Column:
    return F.floor(F.col("poll_id") / POLLS_PER_BLOCK).cast("long").alias("poll_block")


def _read_steps(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written step by step, empty before the first one."""
    full = f"{schema}, step long, poll_block long"
    return spark.read.schema(full).parquet(path) if has_data(spark, path) else spark.createDataFrame([], full)


def _still_open(responses: DataFrame, closed: DataFrame, step: int) -> DataFrame:
    """Forecast and marine bodies of the polls that no other step closed."""
    return ingest.poll_bodies(responses).join(closed.where(F.col("step") != step), on=POLL_KEYS, how="left_anti")


def write_batch(batch: DataFrame, batch_id: int, sites: DataFrame, paths: IngestPaths, bootstrap: str | None) -> None:
    """Keep a micro-batch of responses and emit the polls that it completes."""
    spark, step = batch.sparkSession, 2 * batch_id
    batch.select("poll_id", "location", "kind", "fetched_at", "body", _poll_block()).write.mode(
        "overwrite").partitionBy("poll_block").parquet(f"{paths.responses}/step={step}")
    landed = _read_steps(spark, paths.responses, RESPONSE_SCHEMA).where(F.col("step") <= step)
    arrived = landed.where(F.col("step") == step).select(*POLL_KEYS, "poll_block").distinct()
    # Poll ids grow with time, so a batch touches few blocks.
    blocks = [row.poll_block for row in arrived.select("poll_block").distinct().collect()]
    near = landed.where(F.col("poll_block").isin(blocks)).join(arrived, on=POLL_KEYS, how="left_semi")
    closed = _read_steps(spark, paths.closed, CLOSED_SCHEMA).where(F.col("poll_block").isin(blocks))
    complete = F.col("forecast_body").isNotNull() & F.col("marine_body").isNotNull()
    emit_polls(_still_open(near, closed, step).where(complete), step, sites, paths, bootstrap)


def close_open_polls(spark: SparkSession, sites: DataFrame, paths: IngestPaths, bootstrap: str | None = None,
                     fetched_before: str | None = None) -> None:
    """Emit the polls that still miss a response, from what has landed of them.

    At the end of a feed all of them are closed.  On an endless feed, stop the query
    and pass a time as ``fetched_before`` to close only polls fetched before it;
    ``late_responses`` then lists what landed for a poll after it was closed.
    """
    responses = _read_steps(spark, paths.responses, RESPONSE_SCHEMA)
    last = responses.agg(F.max("step")).first()[0]
    if last is None:
        return
    step = last + 1
    if has_data(spark, f"{paths.closed}/step={step}"):
        return
    if fetched_before is not None:
        recent = responses.where(F.col("fetched_at") >= F.lit(fetched_before).cast("timestamp"))
        responses = responses.join(recent, on=POLL_KEYS, how="left_anti")
    emit_polls(_still_open(responses, _read_steps(spark, paths.closed, CLOSED_SCHEMA), step), step, sites, paths,
               bootstrap)


def emit_polls(polls: DataFrame, step: int, sites: DataFrame, paths: IngestPaths, bootstrap: str | None) -> None:
    """Normalize, log, then publish the polls that a step closes."""
    polls = polls.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = f"{paths.observations}/step={step}"
        ingest.observations_from_polls(polls, sites).select(*ingest.OBSERVATION_COLUMNS).write.mode(
            "overwrite").parquet(target)
        obs = polls.sparkSession.read.parquet(target)
        append_log_lines(ingest.weather_log_lines(obs), paths.log, step)
        messages, rejects = ingest.route_messages(obs, sites, msg.WEATHER_COLUMNS)
        if not rejects.isEmpty():
            log.warning("step %s: %d record(s) rejected for publishing", step, rejects.count())
        result = publish(messages, bootstrap)
        if not result.ok:
            log.warning("step %s: publish failed, log kept: %s", step, result.error)
        polls.select(
            *POLL_KEYS, F.col("forecast_body").isNotNull().alias("has_forecast"),
            F.col("marine_body").isNotNull().alias("has_marine"), _poll_block(),
        ).write.mode("overwrite").partitionBy("poll_block").parquet(f"{paths.closed}/step={step}")
    finally:
        polls.unpersist()


def run_ingest(spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None,
               bootstrap: str | None = None, max_files_per_trigger: int | None = None,
               feed_ends: bool = True) -> IngestPaths:
    """Run the streaming ingest over the payloads landing in ``folder``.

    With an available-now trigger, ``feed_ends`` tells that nothing will land after
    this run, which closes all polls; pass False when the run only pauses.
    """
    paths = IngestPaths(out_dir)
    use_utc(spark)
    trig = trigger or {"processingTime": "30 seconds"}
    sites = read_table(spark, folder, HARBOR_SITES)
    payloads = topics.landed_stream(spark, folder, WEATHER_PAYLOADS, max_files_per_trigger=max_files_per_trigger)
    query = (
        payloads.writeStream
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, sites, paths, bootstrap))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trig)
        .start()
    )
    await_all(spark, [query])
    if feed_ends and "availableNow" in trig:
        close_open_polls(spark, sites, paths, bootstrap)
    return paths


def late_responses(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Responses that landed after their poll had been closed without them."""
    closed = _read_steps(spark, paths.closed, CLOSED_SCHEMA).select(
        *POLL_KEYS, F.col("step").alias("closed_step"), "has_forecast", "has_marine")
    missed = ((F.col("kind") == "forecast") & ~F.col("has_forecast")) | ((F.col("kind") == "marine") & ~F.col("has_marine"))
    return _read_steps(spark, paths.responses, RESPONSE_SCHEMA).join(closed, on=POLL_KEYS).where(
        (F.col("step") > F.col("closed_step")) & missed).select(*POLL_KEYS, "kind", "fetched_at", "body")


def observations(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.observations).select(*ingest.OBSERVATION_COLUMNS)


def log_lines(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The event log as written, each line with its poll; null for a line that no observation gave.

    Equal lines of one step are matched to their polls one by one.
    """
    nth = F.row_number().over(Window.partitionBy("batch", "line").orderBy("poll_id"))
    logged = spark.read.text(paths.log).select(F.col("value").alias("line"), "batch", F.lit(0).alias("poll_id"))
    logged = logged.withColumn("nth", nth).drop("poll_id")
    given = spark.read.parquet(paths.observations).select(
        "poll_id", ingest.json_line(msg.WEATHER_COLUMNS).alias("line"), F.col("step").alias("batch"))
    return logged.join(given.withColumn("nth", nth), on=["batch", "line", "nth"], how="left").select("poll_id", "line")
