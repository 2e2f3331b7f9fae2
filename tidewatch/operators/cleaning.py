"""Raw ship messages to trusted events, with the rest kept aside.

A message is clean when its harbor is known, its time can be read and it is an
entry or an exit.  Harbor names are repaired by configuration: an exact name
wins, otherwise case and surrounding spaces are ignored, provided that only one
harbor fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.traffic import ENTER, EXIT
from tidewatch.sources import messages as msg

CLEAN_COLUMNS = ["location", "ts", "event", "track_id", "zone_from", "zone_to", "enter_total", "exit_total"]


def _loose_name(name: Column) -> Column:
    return F.lower(F.trim(name))


def with_harbor(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``harbor``: the configured spelling of ``location``, null when no or several harbors fit.

    The name list is configuration; Spark broadcasts it while its size allows.
    """
    names = sites.where(F.col("location").isNotNull()).groupBy(_loose_name(F.col("location")).alias("_loose")).agg(
        F.collect_set("location").alias("_names")
    )
    harbor = F.when(F.array_contains("_names", F.col("location")), F.col("location")).when(
        F.size("_names") == 1, F.element_at("_names", 1)
    )
    joined = records.withColumn("_loose", _loose_name(F.col("location"))).join(names, on="_loose", how="left")
    return joined.withColumn("harbor", harbor).drop("_loose", "_names")


def reject_reason(harbor: str = "harbor") -> Column:
    """Why a decoded message is not clean; null when it is."""
    nothing = F.coalesce(*[F.col(c).cast("string") for c in msg.SHIP_COLUMNS]).isNull()
    return (
        F.when(nothing, F.lit("unreadable"))
        .when(F.col(harbor).isNull(), F.lit("unknown harbor"))
        .when(F.col("ts").isNull(), F.lit("no time"))
        .when(~F.coalesce(F.lower("event").isin(ENTER, EXIT), F.lit(False)), F.lit("unknown event"))
    )


def _clean(values: DataFrame, sites: DataFrame, extra: list[str]) -> DataFrame:
    decoded = msg.decode_records(values, msg.SHIP_SCHEMA, msg.SHIP_COLUMNS, keep_keys=False, extra=extra)
    clean = with_harbor(decoded, sites).where(reject_reason().isNull())
    return clean.withColumn("location", F.col("harbor")).withColumn("event", F.lower("event")).select(*CLEAN_COLUMNS, *extra)


def clean_events(messages: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct clean message value, however often it was delivered.

    Values are made distinct before they are decoded, which combines copies on
    the map side and shuffles nothing but the values.
    """
    return _clean(messages.select("value").distinct(), sites, [])


def clean_arrivals(messages: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean events with ``arrived_at``, when the broker first had a message that carries them."""
    first = messages.groupBy("value").agg(F.min("broker_ts").alias("arrived_at"))
    return _clean(first, sites, ["arrived_at"])


def rejected_messages(messages: DataFrame, sites: DataFrame) -> DataFrame:
    """Every message that is not clean, with its keys, raw ``value`` and ``reason``."""
    decoded = msg.decode_records(messages, msg.SHIP_SCHEMA, msg.SHIP_COLUMNS, extra=["broker_ts", "key", "value"])
    judged = with_harbor(decoded, sites).withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
    return msg.distinct_messages(judged.select(*msg.MESSAGE_KEYS, "broker_ts", "key", "value", "reason"))
