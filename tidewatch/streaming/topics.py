"""Streams of the landed topics and their raw archives.

A topic arrives either from the broker (``sources.sinks.read_topic_stream``)
or, offline, as Parquet files landing in a folder with the same columns.
Landed copies of one broker record (same partition and offset) are dropped
exactly, however late they arrive: every micro-batch leaves a table of the offsets
seen so far for the next one.  It holds intervals, not single offsets, so its size
follows the number of gaps in the topics instead of the number of messages.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatch.sources import messages as msg
from tidewatch.sources.tables import has_data, is_file, table_path

# Columns of a landed topic table.
LANDED_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Intervals end at multiples of this many offsets, so that one task never handles a whole broker partition.
OFFSETS_PER_BLOCK = 100_000
SEEN_SCHEMA = "topic string, kafka_partition int, offset_block long, kafka_offset long, last_offset long"

SHIP_ARCHIVE_COLUMNS = [*msg.SHIP_COLUMNS, "ts"]
WEATHER_ARCHIVE_COLUMNS = [*msg.WEATHER_COLUMNS, "ts"]


def _archive_schema(record: T.StructType, columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in [*record.fields, T.StructField("ts", T.TimestampType())]}
    return T.StructType([fields[c] for c in columns])


SHIP_ARCHIVE_SCHEMA = _archive_schema(msg.SHIP_SCHEMA, SHIP_ARCHIVE_COLUMNS)
WEATHER_ARCHIVE_SCHEMA = _archive_schema(msg.WEATHER_SCHEMA, WEATHER_ARCHIVE_COLUMNS)


def landed_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a landed table.

    The table is a landing folder whose files are picked up as they arrive,
    or, for a table landed as one file, that file.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        # The file source wants a folder or a pattern; the pattern matches the one file.
        path = path + "*"
    return reader.parquet(path)


def _topic(stream: DataFrame) -> list[str]:
    """The column that tells topics apart, where a stream holds several."""
    return ["topic"] if "topic" in stream.columns else []


def seen_offsets(spark: SparkSession, seen: str, batch_id: int) -> DataFrame:
    """Intervals (``kafka_offset`` to ``last_offset``) that micro-batches up to ``batch_id`` brought."""
    if batch_id < 0:
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{seen}/batch_id={batch_id}")


def new_records(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The records of a micro-batch that no earlier batch brought, each once.

    Must see every micro-batch of its stream, empty ones too, since each starts
    from the intervals below ``seen`` that the one before left.  A replay of a
    batch writes the same intervals again.
    """
    known = seen_offsets(batch.sparkSession, seen, batch_id - 1)
    if not _topic(batch):
        known = known.drop("topic")
    keys = [*_topic(batch), "kafka_partition", "offset_block"]  # offsets count per topic and partition
    block = F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK).cast("bigint")
    arrived = batch.withColumns({"offset_block": block, "last_offset": F.col("kafka_offset"), "_arrived": F.lit(True)})
    both = arrived.unionByName(known.withColumn("_arrived", F.lit(False)), allowMissingColumns=True)
    # How far everything before a row reaches; known intervals come first, and so does the first of several copies.
    in_order = Window.partitionBy(*keys).orderBy("kafka_offset", "_arrived")
    reach = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))

    offsets = both.select(*keys, "kafka_offset", "last_offset", "_arrived").withColumn("_reach", reach)
    begins = F.col("_reach").isNull() | (F.col("kafka_offset") > F.col("_reach") + 1)
    interval = F.last(F.when(begins, F.col("kafka_offset")), ignorenulls=True).over(in_order)
    offsets.withColumn("_first", interval).groupBy(*keys, "_first").agg(F.max("last_offset").alias("last_offset")).withColumnRenamed(
        "_first", "kafka_offset").write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")

    fresh = both.withColumn("_reach", reach).where(
        F.col("_arrived") & (F.col("_reach").isNull() | (F.col("_reach") < F.col("kafka_offset"))))
    return fresh.select(*batch.columns)


def decoded_ship_stream(stream: DataFrame) -> DataFrame:
    """Ship records decoded from a topic stream, landed copies included."""
    return msg.decode_records(stream, msg.SHIP_SCHEMA, msg.SHIP_COLUMNS, extra=_topic(stream))


def decoded_weather_stream(stream: DataFrame) -> DataFrame:
    """Weather records decoded from a topic stream, landed copies included."""
    return msg.decode_records(stream, msg.WEATHER_SCHEMA, msg.WEATHER_COLUMNS)


def _archive_rows(decoded: DataFrame, columns: list[str]) -> DataFrame:
    # A day column lets readers prune the archive to the days they need.
    return decoded.select(*columns, F.to_date(F.col("hour")).alias("day"))


def start_archive(stream: DataFrame, decode, columns: list[str], path: str, checkpoint: str,
                  trigger: dict) -> StreamingQuery:
    """Append the decoded records of a topic to a Parquet archive, each once.

    A batch has a folder of its own by its id, so a replay replaces it.
    """

    def archive(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as rows:
            fresh = decode(new_records(rows, batch_id, f"{checkpoint}-offsets"))
            if not rows.isEmpty():
                _archive_rows(fresh, columns).write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch_id={batch_id}")

    return stream.writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch while several actions read it."""
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def read_archive(spark: SparkSession, path: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """Read an archive with an explicit schema; an archive with no data yet
    reads as empty instead of failing schema inference."""
    fields = [f for f in schema.fields if f.name in columns]
    full = T.StructType([*fields, T.StructField("ts", T.TimestampType()), T.StructField("day", T.DateType())])
    if not has_data(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)

