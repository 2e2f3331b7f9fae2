"""Producer counters of ship events: restarts, true totals and lost messages.

Every event carries its producer's running entry and exit totals.  They fall
back to zero when the producer restarts, so a plain maximum undercounts, and a
message that never arrives leaves a step in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.time import MICROS_PER_HOUR
from tidewatch.operators.sequences import previous_value
from tidewatch.session import materialize

# Steps of a harbor that one task puts in order.
STEP_BLOCK = 24 * MICROS_PER_HOUR


def counter_audit(events: DataFrame, block: int = STEP_BLOCK) -> DataFrame:
    """Per location: ``runs``, ``entries``, ``exits``, ``occupancy``, ``received`` and ``lost``.

    Events of one ``ts`` form a step with the largest totals among them; steps
    without both totals are passed over.  A run begins where, against the step
    before, either total is lower or both are equal.  Totals never fall within
    a run, so a run's largest totals are those of its last step: the step before
    the next run begins, or the location's last step.
    """
    steps = events.groupBy("location", "ts").agg(
        F.max("enter_total").cast("bigint").alias("enters"), F.max("exit_total").cast("bigint").alias("exits"),
        F.count(F.lit(1)).alias("received"),
    )
    known = F.col("enters").isNotNull() & F.col("exits").isNotNull()
    steps = materialize(
        steps.select(
            "location", F.unix_micros("ts").alias("at"), "received", F.when(known, F.struct("enters", "exits")).alias("totals")
        ), "counter_steps",
    )
    ordered = previous_value(steps, ["location"], "at", "totals", name="before", block=block)
    now, before = F.col("totals"), F.col("before")
    fell = (now["enters"] < before["enters"]) | (now["exits"] < before["exits"])
    stuck = (now["enters"] == before["enters"]) & (now["exits"] == before["exits"])
    starts = now.isNotNull() & (before.isNull() | fell | stuck)
    last = F.max_by("totals", F.when(now.isNotNull(), F.col("at")))

    def total(name: str):
        ended = F.sum(F.when(starts, before[name]))
        return F.coalesce(ended, F.lit(0)) + F.coalesce(last[name], F.lit(0))

    return (
        ordered.groupBy("location")
        .agg(F.count_if(starts).alias("runs"), total("enters").alias("entries"), total("exits").alias("exits"),
             F.sum("received").alias("received"))
        .withColumn("occupancy", F.col("entries") - F.col("exits"))
        .withColumn("lost", F.col("entries") + F.col("exits") - F.col("received"))
        .select("location", "runs", "entries", "exits", "occupancy", "received", "lost")
    )
