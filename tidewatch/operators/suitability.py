"""Sailing suitability of weather hours and the traffic in those hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_RULE, SuitabilityRule, feature_vector, rule_suitable

HOUR_KEYS = ["hour", "location"]

# Leading hash bits by which hours are counted for the split.
SPLIT_BITS = 12


def label_hours(hourly: DataFrame, rule: SuitabilityRule = DEFAULT_RULE) -> DataFrame:
    """Add ``rule_suitable`` (0/1) to hourly weather rows."""
    return hourly.withColumn("rule_suitable", rule_suitable(rule))


def hour_features(hourly: DataFrame, rule: SuitabilityRule = DEFAULT_RULE) -> DataFrame:
    """Add ``features``: the eight model inputs, never null or NaN."""
    return hourly.withColumn("features", feature_vector(rule))


def hours_with_traffic(labeled: DataFrame, departures_arrivals: DataFrame) -> DataFrame:
    """Every labeled weather hour with its departures and arrivals (0 when none).

    Traffic in hours without weather is dropped.
    """
    joined = labeled.join(departures_arrivals, on=HOUR_KEYS, how="left")
    return joined.withColumn("departures", F.coalesce("departures", F.lit(0)).cast("bigint")).withColumn(
        "arrivals", F.coalesce("arrivals", F.lit(0)).cast("bigint")
    )


DEPARTURE_COLUMNS = [
    "ts", "location", "track_id", "zone_from", "zone_to", "wave_height",
    "wind_speed_10m", "wind_gusts_10m", "visibility", "precipitation",
    "weather_code", "day_or_night",
]


def departures_in_hours(enriched: DataFrame, flagged_hours: DataFrame, flag: str) -> DataFrame:
    """Exit events whose (hour, location) has ``flag == 1``.

    ``enriched`` holds enriched ship events with their ``hour``.  A left semi
    join keeps repeated ship rows repeated, since ``flagged_hours`` has one
    row per key.  Weather columns come from the ship side.
    """
    good = flagged_hours.where(F.col(flag) == 1).select(*HOUR_KEYS)
    exits = enriched.where(F.col("event") == "exit")
    return select_present(exits.join(good, on=HOUR_KEYS, how="left_semi"), DEPARTURE_COLUMNS)


def select_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep whichever of ``columns`` the frame has, in that order; ship
    events read without weather still list their departures."""
    return df.select(*[c for c in columns if c in df.columns])


def suitable_hours_summary(labeled: DataFrame, flag: str = "rule_suitable") -> DataFrame:
    """Suitable hours out of all weather hours per location."""
    return (
        labeled.groupBy("location")
        .agg(F.count_if(F.col(flag) == 1).alias("suitable_hours"), F.count(F.lit(1)).alias("total_hours"))
        .withColumn("suitable_share", F.col("suitable_hours") / F.col("total_hours"))
    )


def stratified_split(labeled: DataFrame, label: str = "rule_suitable", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` (``test`` / ``train``), stratified by ``label``.

    Within each class of n hours exactly ``min(ceil(test_share * n), n - 1)``
    hours are test (none when n = 1): those with the smallest seeded hash of
    (hour, location).  Hours are counted per class and leading hash bits; a
    running sum over those counts gives each hour's position from its position
    among the few hours with the same bits.  The hash alone decides, so the
    split is the same for any partitioning and any other columns.
    """
    draw = F.xxhash64(F.lit(seed), F.col("hour"), F.col("location"))
    keyed = labeled.withColumn("_draw", draw).withColumn("_bin", F.shiftright("_draw", 64 - SPLIT_BITS))
    by_class = Window.partitionBy(label)
    counts = keyed.groupBy(label, "_bin").agg(F.count(F.lit(1)).alias("_in_bin"))
    size = F.sum("_in_bin").over(by_class)
    quota = F.when(size >= 2, F.least(F.ceil(size * F.lit(float(test_share))), size - 1)).otherwise(F.lit(0))
    before = F.sum("_in_bin").over(by_class.orderBy("_bin")) - F.col("_in_bin")
    bins = counts.select(label, "_bin", before.alias("_before"), quota.alias("_quota"))
    in_bin = Window.partitionBy(label, "_bin").orderBy("_draw", "hour", "location")
    # At most 2 ** SPLIT_BITS rows per class.
    return (
        keyed.withColumn("_pos", F.row_number().over(in_bin))
        .join(F.broadcast(bins), on=[label, "_bin"], how="inner")
        .withColumn("split", F.when(F.col("_before") + F.col("_pos") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_draw", "_bin", "_pos", "_before", "_quota")
    )
