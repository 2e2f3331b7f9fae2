"""Sailing suitability jobs: train the tree, score hours, report traffic."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_RULE
from tidewatch.functions.time import utc_hour
from tidewatch.operators import model as tree
from tidewatch.operators import suitability as suit
from tidewatch.operators import traffic as tr
from tidewatch.operators import weather as wx
from tidewatch.plans import harbor
from tidewatch.session import materialize, run_dir, size_for_input, use_utc
from tidewatch.sources.messages import WEATHER_MEASURES
from tidewatch.sources.tables import SHIP_MESSAGES, WEATHER_MESSAGES, read_first_present, table_path

log = logging.getLogger(__name__)

HOURLY_SUITABILITY_COLUMNS = [
    "hour", "location", "wave_height", "wind_speed_10m", "wind_gusts_10m", "visibility", "precipitation",
    "temperature_2m", "weather_code", "day_or_night", "rule_suitable", "predicted_suitable",
    "suitability_prob", "departures", "arrivals",
]

# Ship fields that the report counts or lists.
SHIP_FIELDS = ["ts", "location", "event", "track_id", "zone_from", "zone_to"]


class Trained:
    """The split hours, the fitted tree and the scored hours of one run."""

    def __init__(self, hourly: DataFrame, settings: tree.TreeSettings = tree.DEFAULT_TREE):
        labeled = suit.hour_features(suit.label_hours(hourly, DEFAULT_RULE))
        # Written once: training, scoring and metrics all read the same split.
        split = suit.stratified_split(labeled, "rule_suitable", settings.test_share, settings.seed)
        self.hours = materialize(split, "split_hours")
        self.model = tree.fit_tree(self.hours.where(F.col("split") == "train"), settings)
        self.scored = tree.score(self.model, self.hours)

    def confusion(self) -> DataFrame:
        return tree.confusion(self.scored.where(F.col("split") == "test"))

    def metrics(self) -> dict:
        rows = [r.asDict() for r in self.confusion().collect()]
        train_size = self.hours.where(F.col("split") == "train").count()
        return tree.metrics(rows, train_size)


def score_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather hour with the tree's class and class-1 probability."""
    return Trained(harbor.hourly_weather(spark, folder)).scored.select(
        "hour", "location", "rule_suitable", "predicted_suitable", "suitability_prob"
    )


def evaluate_suitability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the tree against the rule on held-out hours."""
    trained = Trained(harbor.hourly_weather(spark, folder))
    log.info("suitability model metrics: %s", json.dumps(trained.metrics()))
    return trained.confusion()


def explain_suitability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Named feature importances and the tree's rules as text."""
    return tree.explain(Trained(harbor.hourly_weather(spark, folder)).model, spark)


def save_suitability_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the tree with its feature list and rule parameters; return the metadata row."""
    target = path or run_dir(spark, "suitability_model")
    return tree.save_model(Trained(harbor.hourly_weather(spark, folder)).model, target, spark)


def _departures(spark: SparkSession, folder: str, scored: DataFrame) -> DataFrame:
    return suit.departures_in_hours(harbor.enriched_ships_with_hour(spark, folder), scored, "predicted_suitable")


def departures_in_predicted_suitable_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Departing ships in hours the tree predicts suitable, with that hour's weather."""
    return _departures(spark, folder, Trained(harbor.hourly_weather(spark, folder)).scored)


def report_ship_events(spark: SparkSession, report_dir: str) -> DataFrame:
    """Ship events of an earlier batch report: the enriched table when it was
    written, else the decoded ships; raises when neither holds data."""
    return read_first_present(spark, [os.path.join(report_dir, "ship_weather"), os.path.join(report_dir, "ships")])


def run_suitability_report(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the suitability report of the landed topics (see ``write_report``)."""
    size_for_input(spark, [table_path(folder, SHIP_MESSAGES), table_path(folder, WEATHER_MESSAGES)])
    # Decoded once for the traffic counts and the list of departures.
    ships = materialize(harbor.ships(spark, folder, SHIP_FIELDS), "suitability_ships")
    return write_report(harbor.hourly_weather(spark, folder), ships, out_dir)


def run_suitability_from_report(spark: SparkSession, report_dir: str, out_dir: str) -> dict:
    """Write the suitability report from the tables that an earlier batch report saved.

    Fails when the report has no weather, or neither of its ship tables.  Of an
    hour's observations with the same time, the one with the greatest values is used.
    """
    use_utc(spark)
    weather = read_first_present(spark, [os.path.join(report_dir, "weather")])
    hourly = wx.latest_weather_per_hour(weather, tie_breakers=WEATHER_MEASURES)
    ships = report_ship_events(spark, report_dir).select(*SHIP_FIELDS, utc_hour(F.col("ts")).alias("hour"))
    return write_report(hourly, ships, out_dir)


def write_report(hourly_weather: DataFrame, ships: DataFrame, out_dir: str) -> dict:
    """Train, score, join traffic and write the report tables and the model.

    Writes ``hourly_suitability`` and ``departures_suitable_weather`` (always,
    even when empty, overwriting earlier runs) and the saved model; returns
    the paths and the evaluation metrics.
    """
    spark = ships.sparkSession
    trained = Trained(hourly_weather)
    traffic = tr.hourly_departures_arrivals(ships)
    hourly = suit.hours_with_traffic(trained.scored, traffic).select(*HOURLY_SUITABILITY_COLUMNS)
    hourly_path = os.path.join(out_dir, "hourly_suitability")
    hourly.write.mode("overwrite").parquet(hourly_path)
    departures_path = os.path.join(out_dir, "departures_suitable_weather")
    departures = suit.departures_in_hours(
        wx.join_hour_weather(ships, trained.hours), trained.scored, "predicted_suitable")
    departures.write.mode("overwrite").parquet(departures_path)
    model_path = os.path.join(out_dir, "model")
    tree.save_model(trained.model, model_path, spark)
    report = trained.metrics()
    written = spark.read.parquet(hourly_path)
    report["suitable_hours"] = written.where(F.col("predicted_suitable") == 1).count()
    report["total_hours"] = written.count()
    # Written through Spark so that the report folder may live on shared storage.
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out_dir, "metrics")
    )
    log.info("suitability report: %s", json.dumps(report))
    return {"hourly": hourly_path, "departures": departures_path, "model": model_path, "metrics": report}


def sailing_suitability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report into a fresh run folder and return its hourly table."""
    out = run_suitability_report(spark, folder, run_dir(spark, "suitability_report"))
    return spark.read.parquet(out["hourly"]).select(*HOURLY_SUITABILITY_COLUMNS)
