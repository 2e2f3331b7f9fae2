"""Weather for hours in which a harbor's feed has a gap or lacks a measurement.

An estimate starts from the harbor's mean and what the other harbors measure above
or below theirs in that hour, as far as the harbors' weather goes together at all.
How far the harbor itself was off that before and after the gap is then added, the
nearer observation counting more and both fading with time.

Tables by hour are merged, never broadcast: they compress so well that Spark would take
them for small and send them to its driver.  Those by harbor or measure are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.rules import present
from tidewatch.functions.time import MICROS_PER_HOUR
from tidewatch.operators.sequences import previous_value
from tidewatch.session import materialize

ESTIMATED = ["wave_height", "wind_speed_10m", "wind_gusts_10m", "temperature_2m"]
# An observation counts 1 / (hours away + 1), having none at all as much as one 11 hours away.
FADED = 1 / 12


def _by_measure(rows: DataFrame) -> DataFrame:
    """One row per hour, harbor and measure, the hour as a whole number ``h``."""
    hour = F.call_function("div", F.unix_micros("hour"), F.lit(MICROS_PER_HOUR)).alias("h")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), present(F.col(m)).alias("value")) for m in ESTIMATED])
    split = rows.select("location", hour, F.explode(measures).alias("m")).select("location", "h", "m.*")
    return split.withColumn("value", F.when(F.abs("value") < F.lit(float("inf")), F.col("value")))


def _nearest(rows: DataFrame, sign: int) -> DataFrame:
    """Add ``before`` (or ``after``, for ``sign`` -1): the nearest known deviation on that side."""
    ordered = rows.withColumn("_at", F.col("h") * sign)
    return previous_value(ordered, ["location", "measure"], "_at", "known", name="before" if sign > 0 else "after").drop("_at")


def fill_gaps(wanted: DataFrame, weather: DataFrame) -> DataFrame:
    """The measures of ``ESTIMATED`` for every (hour, location) of ``wanted``, and which ones are ``estimated``.

    ``weather`` has one row per hour and harbor.  Measures that are null, NaN or
    infinite there count as missing.  An estimate is null only if no harbor ever
    reports the measure, and negative only for temperatures.
    """
    split = _by_measure(weather)
    known = materialize(split.where(F.col("value").isNotNull()), "known-weather")
    means = known.groupBy("location", "measure").agg(F.avg("value").alias("mean"))
    overall = means.groupBy("measure").agg(F.avg("mean").alias("overall"))
    off = known.join(means, on=["location", "measure"]).withColumn("off", F.col("value") - F.col("mean"))
    hourly = materialize(off.groupBy("measure", "h").agg(F.sum("off").alias("sum"), F.count(F.lit(1)).alias("n")), "hourly-weather")
    elsewhere = F.when(F.col("n") > 1, (F.col("sum") - F.col("off")) / (F.col("n") - 1))
    off = materialize(off.join(hourly.hint("merge"), on=["measure", "h"]).select("location", "measure", "h", "off", elsewhere.alias("elsewhere")), "weather-offsets")
    # 1 where all harbors share their weather, 0 where it has nothing in common.
    shared = F.least(F.greatest(F.coalesce(F.regr_slope("off", "elsewhere"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    common = materialize(overall.join(off.groupBy("measure").agg(shared.alias("shared")), on="measure"), "common-weather")

    left = off.join(common, on="measure").select(
        "location", "measure", "h", F.struct("h", (F.col("off") - F.col("shared") * F.coalesce("elsewhere", F.lit(0.0))).alias("off")).alias("known"))
    keys = ["location", "measure", "h"]
    asked = _by_measure(wanted.select("hour", "location", *[F.lit(None).cast("double").alias(m) for m in ESTIMATED])).drop("value")
    missing = asked.join(known.hint("merge"), on=keys, how="left_anti")
    around = _nearest(_nearest(missing.withColumn("missing", F.lit(True)).unionByName(left, allowMissingColumns=True), 1), -1).where("missing")

    def weight(side: str) -> Column:
        return F.coalesce(1 / (F.abs(F.col(f"{side}.h") - F.col("h")) + 1), F.lit(0.0))

    fading = sum((weight(s) * F.coalesce(f"{s}.off", F.lit(0.0)) for s in ("before", "after")), F.lit(0.0)) / (
        weight("before") + weight("after") + FADED)
    level = F.coalesce("mean", "overall") + F.col("shared") * F.coalesce(F.col("sum") / F.col("n"), F.lit(0.0)) + fading
    placed = around.join(common, on="measure").join(means, on=["location", "measure"], how="left").join(
        hourly.hint("merge"), on=["measure", "h"], how="left")
    estimate = F.when(F.col("measure") == "temperature_2m", level).otherwise(F.greatest(level, F.lit(0.0)))
    values = placed.select(*keys, estimate.alias("value"), F.lit(True).alias("filled")).unionByName(
        known.join(asked.hint("merge"), on=keys, how="left_semi").withColumn("filled", F.lit(False)))

    wide = values.groupBy("location", "h").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ESTIMATED],
        F.collect_set(F.when(~F.col("filled"), F.col("measure"))).alias("_observed"))
    hour = F.call_function("div", F.unix_micros("hour"), F.lit(MICROS_PER_HOUR))
    names = F.array(*[F.lit(m) for m in ESTIMATED])
    observed = F.coalesce("_observed", F.array().cast("array<string>"))
    return wanted.select("hour", "location", hour.alias("h")).join(wide.hint("merge"), on=["location", "h"], how="left").select(
        "hour", "location", *ESTIMATED, F.array_except(names, observed).alias("estimated"))
