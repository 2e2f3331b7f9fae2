"""Stratified split, tree training, scoring, evaluation and persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.rules import FEATURES
from tidewatch.functions.time import utc_hour
from tidewatch.operators import model as tree
from tidewatch.operators.suitability import hour_features, label_hours, select_present, stratified_split
from tidewatch.plans import harbor
from tidewatch.plans import suitability as S


def test_split_sizes_are_exact_and_partition_independent(spark, medium):
    labeled = harbor.rule_labels(spark, medium).select("hour", "location", "rule_suitable")
    a = stratified_split(labeled)
    b = stratified_split(labeled.repartition(5, "location"))
    rows = a.collect()
    for k in (0, 1):
        n = sum(1 for r in rows if r.rule_suitable == k)
        test = sum(1 for r in rows if r.rule_suitable == k and r.split == "test")
        assert test == (min(math.ceil(0.25 * n), n - 1) if n >= 2 else 0)
    assert _split_rows(a) == _split_rows(b)


def _split_rows(df):
    return sorted((r.hour, r.location, r.split) for r in df.collect())


def test_split_of_many_hours_ignores_other_columns(spark):
    hours = spark.range(300_000, numPartitions=8).select(
        F.col("id").cast("string").alias("hour"), F.lit("A").alias("location"),
        (F.col("id") % 13 < 12).cast("int").alias("rule_suitable"), F.rand(1).alias("other"),
    )
    split = stratified_split(hours)
    sizes = {(r.rule_suitable, r.split): r["count"] for r in split.groupBy("rule_suitable", "split").count().collect()}
    for k in (0, 1):
        n = sizes[k, "test"] + sizes[k, "train"]
        assert sizes[k, "test"] == math.ceil(0.25 * n)
    narrow = stratified_split(hours.drop("other")).where("split = 'test'").select("hour")
    assert split.where("split = 'test'").select("hour").exceptAll(narrow).count() == 0


def test_split_of_tiny_classes(spark):
    df = spark.createDataFrame([("2026-06-01 10:00:00", "A", 1), ("2026-06-01 11:00:00", "A", 0),
                                ("2026-06-01 12:00:00", "A", 0)], "hour string, location string, rule_suitable int")
    got = {(r.rule_suitable, r.split) for r in stratified_split(df).collect()}
    assert (1, "train") in got and (1, "test") not in got
    assert sorted(r.split for r in stratified_split(df).collect() if r.rule_suitable == 0) == ["test", "train"]


def _hours(spark, rows):
    cols = "hour string, location string, wave_height double, temperature_2m double, precipitation double, " \
           "weather_code int, visibility double, wind_speed_10m double, day_or_night string, wind_gusts_10m double"
    return hour_features(label_hours(spark.createDataFrame(rows, cols)))


def test_single_class_training(spark):
    calm = [(f"h{i}", "A", 0.2, 20.0, 0.0, 1, 20000.0, 3.0, "day", 5.0) for i in range(6)]
    rough = [(f"h{i}", "A", 2.0, 20.0, 0.0, 1, 20000.0, 3.0, "day", 5.0) for i in range(6)]
    for rows, prob, pred in ((rough, 0.0, 0), (calm, 1.0, 1)):
        hours = _hours(spark, rows)
        scored = tree.score(tree.fit_tree(hours), hours).collect()
        assert {(r.suitability_prob, r.predicted_suitable) for r in scored} == {(prob, pred)}


def test_missing_features_do_not_fail(spark):
    rows = [(f"h{i}", "A", None, None, None, None, None, None, None, None) for i in range(3)] + \
           [(f"g{i}", "A", 2.0, 20.0, 0.0, 1, 20000.0, 3.0, "day", 5.0) for i in range(3)]
    hours = _hours(spark, rows)
    feats = hours.select("features").collect()
    assert all(len(r.features) == len(FEATURES) and None not in r.features for r in feats)
    assert [r.features for r in feats][0][3] == 10000.0
    scored = tree.score(tree.fit_tree(hours), hours)
    assert scored.where("rule_suitable = predicted_suitable").count() == 6


@pytest.fixture(scope="module")
def trained(spark, medium):
    return S.Trained(harbor.hourly_weather(spark, medium))


def test_tree_imitates_rule(trained):
    m = trained.metrics()
    assert m["accuracy"] >= 0.9
    assert m["test_size"] + m["train_size"] == trained.hours.count()
    cells = trained.confusion().collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == m["test_size"]


def test_probabilities_are_rounded(trained):
    probs = [r.suitability_prob for r in trained.scored.select("suitability_prob").collect()]
    assert all(0.0 <= p <= 1.0 and round(p, 4) == p for p in probs)


def test_saved_model_scores_the_same(spark, trained, tmp_path):
    meta = tree.save_model(trained.model, str(tmp_path / "m"), spark).first()
    assert meta.features == list(FEATURES) and meta.severe_codes[0] == 45 and meta.max_depth == 4
    # Saving again overwrites the earlier model.
    tree.save_model(trained.model, str(tmp_path / "m"), spark)
    reloaded, stored = tree.load_model(str(tmp_path / "m"), spark)
    assert stored["min_visibility"] == 5000.0
    before = sorted(tuple(r) for r in trained.scored.select("hour", "location", "suitability_prob").collect())
    after = sorted(tuple(r) for r in tree.score(reloaded, trained.hours).select("hour", "location", "suitability_prob").collect())
    assert before == after


def test_predicted_departures_differ_only_where_rule_and_tree_disagree(spark, medium, trained):
    from collections import Counter

    predicted = Counter(tuple(r) for r in _with_hour(S._departures(spark, medium, trained.scored)).collect())
    ruled = Counter(tuple(r) for r in _with_hour(harbor.departures_in_rule_suitable_hours(spark, medium)).collect())
    disagree = {(r.hour, r.location) for r in trained.scored.where("rule_suitable <> predicted_suitable").collect()}
    changed = (predicted - ruled) + (ruled - predicted)
    assert all((row[-1], row[1]) in disagree for row in changed)


def _with_hour(df):
    return df.withColumn("hour", utc_hour(F.col("ts")))


def test_report_writes_tables(spark, small, tmp_path):
    out = S.run_suitability_report(spark, small, str(tmp_path / "report"))
    hourly = spark.read.parquet(out["hourly"])
    assert hourly.columns == S.HOURLY_SUITABILITY_COLUMNS
    assert hourly.count() == harbor.hourly_weather(spark, small).count()
    spark.read.parquet(out["departures"])  # written even when empty


def test_explanation_names_the_deciding_feature(spark):
    hours = _hours(spark, [(f"h{i}", "A", 0.2 if i % 2 else 2.0, 20.0, 0.0, 1, 20000.0, 3.0, "day", 5.0) for i in range(12)])
    rows = tree.explain(tree.fit_tree(hours), spark).collect()
    importances = {r.feature: r.importance for r in rows if r.section == "importance"}
    assert importances == {name: float(name == "wave_height") for name in FEATURES}
    rules = [r.text for r in rows if r.section == "rules"]
    assert len(rules) == 1 and "If (feature" in rules[0] and "Predict: 1.0" in rules[0]


def test_absent_columns_are_left_out(spark):
    events = spark.createDataFrame([("A", "exit")], "location string, event string")
    assert select_present(events, ["event", "wave_height", "location"]).collect() == [("exit", "A")]
