"""Decoding of the landed broker topics.

A landed topic has one row per broker record: ``kafka_partition``,
``kafka_offset``, ``broker_ts``, ``key`` and ``value`` (UTF-8 JSON).  A record
landed twice has the same partition and offset; a producer redelivery has a
new offset and counts as a separate record.

Decoding is permissive, because the feeds are dirty: a malformed, truncated,
empty or null value gives a row of nulls that still reaches the aggregates; a
field of the wrong type (``17.0`` for an int) is null while the other fields
are kept; unknown keys are ignored; strings are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.time import parse_instant, utc_hour

# Ship event record fields, in wire order.
SHIP_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("track_id", T.IntegerType()),
        T.StructField("zone_from", T.StringType()),
        T.StructField("zone_to", T.StringType()),
        T.StructField("enter_total", T.IntegerType()),
        T.StructField("exit_total", T.IntegerType()),
        T.StructField("stream", T.StringType()),
    ]
)

# Weather observation record fields, in wire order.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("wave_height", T.DoubleType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("visibility", T.DoubleType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("day_or_night", T.StringType()),
        T.StructField("wind_gusts_10m", T.DoubleType()),
    ]
)

SHIP_COLUMNS = [
    "stream", "location", "timestamp", "event", "track_id",
    "zone_from", "zone_to", "enter_total", "exit_total",
]
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]
WEATHER_MEASURES = [
    "wave_height", "temperature_2m", "precipitation", "weather_code",
    "visibility", "wind_speed_10m", "day_or_night", "wind_gusts_10m",
]

MESSAGE_KEYS = ["kafka_partition", "kafka_offset"]

# Bare NaN / Infinity tokens are accepted for doubles (the weather provider
# emits ``NaN`` for a missing wave height).
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}

# A line that could be a JSON number, boolean, array or object.
OTHER_JSON_TYPE = r"(?m)^(?:[-+0-9.eE]+$|true$|false$|[-+]?(?:NaN|INF|Infinity)$|[\[{])"


def parse_records(messages: DataFrame, schema: T.StructType, carried: list[str]) -> DataFrame:
    """The ``carried`` columns and the fields of ``value``, UTF-8 JSON bytes or text; malformed input gives nulls.

    Spark reads a number or an object into a string field as text.  The few
    records with such a text are read again with their types.  Parsing is a step
    of its own, so that every record is read once for all its fields.
    """
    names = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    row = F.struct(*carried, F.col("value").cast("string").alias("_text"))
    parsed = messages.select(row.alias("_row"), F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS).alias("_read"))
    suspect = F.concat_ws("\n", *[F.col(f"_read.{n}") for n in names]).rlike(OTHER_JSON_TYPE)
    variants = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    typed = F.when(suspect, F.from_json(F.col("_row._text"), variants, JSON_OPTIONS))
    checked = parsed.select("_row", "_read", typed.alias("_typed"))

    def field(name: str) -> Column:
        value = F.col(f"_read.{name}")
        if name in names:
            other = F.col("_typed").isNotNull() & ~F.schema_of_variant(F.col(f"_typed.{name}")).eqNullSafe("STRING")
            value = F.when(~other, value)
        return value.alias(name)

    return checked.select(*[F.col(f"_row.{c}").alias(c) for c in carried], *[field(f.name) for f in schema.fields])


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed ``timestamp``) and ``hour`` (its UTC hour)."""
    ts = parse_instant(F.col("timestamp"))
    return df.withColumn("ts", ts).withColumn("hour", utc_hour(F.col("ts")))


def decode_records(messages: DataFrame, schema: T.StructType, columns: list[str],
                   keep_keys: bool = True, extra: list[str] | None = None) -> DataFrame:
    """Decode the ``columns`` of the record in ``value``, one row per message row.

    Only these fields are parsed; ``ts`` and ``hour`` are added if ``timestamp`` is
    among them.  The caller decides about landed copies (see ``distinct_messages``).
    """
    wanted = T.StructType([f for f in schema.fields if f.name in columns])
    carried = (MESSAGE_KEYS if keep_keys else []) + list(extra or [])
    decoded = parse_records(messages, wanted, carried).select(*carried, *columns)
    return with_event_time(decoded) if "timestamp" in columns else decoded


def distinct_messages(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (kafka_partition, kafka_offset).

    Rows with equal partition and offset are copies of one broker record and
    decode to identical rows, so a plain ``distinct`` over the projected
    columns (which include the message keys) keeps one of each: a hash
    aggregate on the columns, where de-duplicating on the keys alone would
    need a sort-based ``first`` of every string column.  Rows are shuffled by
    message key, which is even; malformed records, which all lack hour and
    location, spread like the others.  ``partitions`` sets how many tasks
    share the rows; Spark otherwise goes by their compressed size, and a task
    then needs many times that in memory.
    """
    return df.repartition(*([partitions] if partitions else []), *MESSAGE_KEYS).distinct()


def decode_ship_messages(messages: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Typed ship event rows with ``ts`` and ``hour``, one per broker record.

    ``columns`` limits the record fields kept (default: all), so that the
    de-duplicating shuffle carries only what the caller uses.
    """
    keep = [c for c in [*SHIP_COLUMNS, "ts"] if columns is None or c in columns]
    parsed = [c for c in SHIP_COLUMNS if c in keep or c == "timestamp"]
    decoded = decode_records(messages, SHIP_SCHEMA, parsed).select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        *keep, "hour",
    )
    return distinct_messages(decoded, partitions)


def decode_weather_messages(messages: DataFrame, extra: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Typed weather observation rows with ``ts`` and ``hour``, one per broker record."""
    decoded = decode_records(messages, WEATHER_SCHEMA, WEATHER_COLUMNS, extra=extra).select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        *WEATHER_COLUMNS, *(extra or []), "ts", "hour",
    )
    return distinct_messages(decoded, partitions)


def read_event_log(spark, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Typed records with ``ts`` and ``hour`` from a JSON-lines event log.

    Each line is decoded like a broker value; blank or malformed lines give
    rows of nulls, as they do on the topic.  The line itself stays as ``value``.
    """
    return decode_records(spark.read.text(path).select("value"), schema, columns, keep_keys=False, extra=["value"])
