"""Hourly departures forecast from harbor, calendar and weather.

The model is a table of rates: a harbor's mean departures per hour, times one
factor each for the hour of day, the weekday and whether the weather suits small
craft.  A factor is the number of departures seen in such hours over the number
that the harbors' means alone would give.  Everything follows from counts, so
the same training hours always give the same model, and the tables stay small
however long the history is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize

# Expected departures added to both sides of a factor; keeps rarely seen hours near 1.
PRIOR_DEPARTURES = 20.0


def _traits() -> dict[str, Column]:
    return {
        "hour_of_day": F.hour("hour"),
        "weekday": F.weekday("hour"),
        "suitable": F.col("rule_suitable"),
    }


def split_latest(hours: DataFrame, share: float = 0.25) -> DataFrame:
    """Add ``held_out``: whether the row's hour is among the latest ``share`` of distinct hours.

    Distinct hours are few (under 9,000 a year), whatever the number of harbors.
    """
    distinct = hours.select("hour").distinct()
    latest = F.ceil(F.lit(share) * F.count(F.lit(1)))
    kept = F.sort_array(F.collect_list("hour"), asc=False)
    first = distinct.agg(F.get(kept, latest.cast("int") - 1).alias("_first"))
    return hours.crossJoin(F.broadcast(first)).withColumn("held_out", F.col("hour") >= F.col("_first")).drop("_first")


def fit_rates(train: DataFrame) -> DataFrame:
    """The model: rows of ``kind``, ``name`` and ``value``, from hours with ``departures``.

    Kind ``location`` holds mean departures per hour, ``overall`` the mean over
    all hours (0 without any), and the other kinds the factors of their names.
    """
    rates = train.groupBy("location").agg((F.sum("departures") / F.count(F.lit(1))).alias("value"))
    rates = materialize(rates, "harbor_rates")
    overall = train.agg(F.coalesce(F.sum("departures") / F.count(F.lit(1)), F.lit(0.0)).alias("value"))
    model = rates.select(F.lit("location").alias("kind"), F.col("location").alias("name"), "value").unionByName(
        overall.select(F.lit("overall").alias("kind"), F.lit("").alias("name"), "value")
    )
    for kind, trait in _traits().items():
        # Hours are counted first, so the expected sum does not depend on the order of rows.
        counts = train.groupBy(trait.cast("string").alias("name"), "location").agg(
            F.count(F.lit(1)).alias("hours"), F.sum("departures").alias("departures")
        )
        expected = F.aggregate(
            F.array_sort(F.collect_list(F.col("hours") * F.col("value"))), F.lit(0.0), lambda total, part: total + part
        )
        factor = (F.sum("departures") + PRIOR_DEPARTURES) / (expected + PRIOR_DEPARTURES)
        factors = counts.join(rates, on="location").groupBy("name").agg(factor.alias("value"))
        model = model.unionByName(factors.select(F.lit(kind).alias("kind"), "name", "value"))
    return model


def forecast(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``mean_departures`` (the harbor's mean, or the overall one) and ``predicted_departures``."""

    def part(kind: str, key: str, value: str) -> DataFrame:
        return model.where(F.col("kind") == kind).select(F.col("name").alias(key), F.col("value").alias(value))

    overall = part("overall", "_all", "_overall").drop("_all")
    out = hours.join(part("location", "location", "_rate"), on="location", how="left").crossJoin(F.broadcast(overall))
    mean = F.coalesce("_rate", "_overall")
    predicted = mean
    for kind, trait in _traits().items():
        out = out.withColumn(f"_{kind}", trait.cast("string")).join(part(kind, f"_{kind}", f"_x_{kind}"), on=f"_{kind}", how="left")
        predicted = predicted * F.coalesce(f"_x_{kind}", F.lit(1.0))
    return out.select(*hours.columns, mean.alias("mean_departures"), predicted.alias("predicted_departures"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean squared error of the forecast beside that of the harbors' means, one row."""

    def error(name: str) -> Column:
        return F.avg(F.pow(F.col("departures") - F.col(name), 2))

    return forecasts.agg(
        F.count(F.lit(1)).alias("hours"), error("predicted_departures").alias("forecast_error"),
        error("mean_departures").alias("mean_error"),
    )


def save_forecast(model: DataFrame, errors: DataFrame, path: str) -> None:
    """Write the rates and their measured error below ``path``."""
    model.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "rates"))
    errors.coalesce(1).write.mode("overwrite").json(os.path.join(path, "errors"))
