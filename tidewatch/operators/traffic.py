"""Traffic aggregates over decoded ship events.

All aggregates are plain ``groupBy`` aggregations, so Spark combines partial
counts and maxima on the map side before the shuffle; a hot harbor costs one
partial row per task, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTER = "enter"
EXIT = "exit"


def hourly_traffic(ships: DataFrame) -> DataFrame:
    """Entries, exits and all events per (hour, location).

    Null hour or location form groups of their own; events of any other or
    null type count only in ``events``.  Hours without rows are absent.
    """
    return ships.groupBy("hour", "location").agg(
        F.count_if(F.col("event") == ENTER).alias("enters"),
        F.count_if(F.col("event") == EXIT).alias("exits"),
        F.count(F.lit(1)).alias("events"),
    )


def occupancy(ships: DataFrame) -> DataFrame:
    """Largest entry counter minus largest exit counter per location.

    Not clamped: counters that restart at zero can make it negative.  Maxima
    are idempotent, so landed copies of a record need no removal here.
    """
    return (
        ships.groupBy("location")
        .agg(F.max("enter_total").alias("enter_total"), F.max("exit_total").alias("exit_total"))
        .withColumn("occupancy", (F.col("enter_total") - F.col("exit_total")).cast("int"))
    )


def hourly_departures_arrivals(ships: DataFrame) -> DataFrame:
    """Departures (exits) and arrivals (entries) per (hour, location).

    Only exact ``enter`` / ``exit`` rows with non-null hour and location count;
    one grouped pass replaces an outer join of two separate counts.
    """
    return (
        ships.where(
            F.col("event").isin(ENTER, EXIT) & F.col("hour").isNotNull() & F.col("location").isNotNull()
        )
        .groupBy("hour", "location")
        .agg(
            F.count_if(F.col("event") == EXIT).alias("departures"),
            F.count_if(F.col("event") == ENTER).alias("arrivals"),
        )
    )
