"""Weather limits that boats keep by themselves, learned from their departures.

An hour's surplus is how many more boats left than usually at that harbor and hour
of day.  A measure's learned limit splits its hours so that the surplus differs
least within the two sides, with fewer departures beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.rules import SuitabilityRule, present

# Each measure with the rule's limit for it; more visibility is better, less of all others.
MEASURES = {
    "wave_height": "max_wave_height", "wind_speed_10m": "max_wind_speed", "wind_gusts_10m": "max_wind_gusts",
    "precipitation": "max_precipitation", "visibility": "min_visibility",
}


def calibrate_limits(hours: DataFrame, rule: SuitabilityRule, least_share: float = 0.05) -> DataFrame:
    """One row per measure: the rule's limit, the learned one and the hours and surplus on its two sides.

    ``hours`` has ``location``, ``hour``, ``departures`` and the measures.  Hours are
    added up by value first; a weather service reports few different ones.
    """
    usual = hours.groupBy("location", F.hour("hour").alias("of_day")).agg((F.sum("departures") / F.count(F.lit(1))).alias("usual"))
    surplus = hours.withColumn("of_day", F.hour("hour")).join(usual, on=["location", "of_day"])
    measured = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), present(F.col(m)).alias("value"), F.lit(float(getattr(rule, limit))).alias("rule_limit"))
        for m, limit in MEASURES.items()
    ]))
    values = surplus.select((F.col("departures") - F.col("usual")).alias("surplus"), measured.alias("m")).select("m.*", "surplus")
    known = values.where(F.col("value").isNotNull())
    better = F.when(F.col("measure") == "visibility", -F.col("value")).otherwise(F.col("value"))
    steps = known.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("surplus").alias("s")).withColumn("order", better)
    within = Window.partitionBy("measure").orderBy("order")
    whole = Window.partitionBy("measure")
    sides = steps.select(
        "measure", "value", F.sum("n").over(within).alias("hours_within"), F.sum("s").over(within).alias("_within"),
        F.sum("n").over(whole).alias("_hours"), F.sum("s").over(whole).alias("_sum"),
    ).withColumn("hours_beyond", F.col("_hours") - F.col("hours_within")).where("hours_beyond > 0").select(
        "measure", "value", "hours_within", "hours_beyond", "_hours", (F.col("_within") / F.col("hours_within")).alias("surplus_within"),
        ((F.col("_sum") - F.col("_within")) / F.col("hours_beyond")).alias("surplus_beyond"),
    )
    enough = F.least("hours_within", "hours_beyond") >= least_share * F.col("_hours")
    # The squares within the sides are least where those between them are largest.
    between = F.col("hours_within") * F.col("surplus_within") ** 2 + F.col("hours_beyond") * F.col("surplus_beyond") ** 2
    columns = ["learned_limit", "hours_within", "hours_beyond", "surplus_within", "surplus_beyond"]
    best = sides.where(enough & (F.col("surplus_beyond") < F.col("surplus_within"))).withColumn("learned_limit", F.col("value")).groupBy(
        "measure").agg(F.max_by(F.struct(*columns), F.struct(F.round(between, 9), -F.col("value"))).alias("best"))
    rules = hours.sparkSession.createDataFrame(
        [(m, float(getattr(rule, limit))) for m, limit in MEASURES.items()], "measure string, rule_limit double")
    return rules.join(best, on="measure", how="left").select("measure", "rule_limit", "best.*")
