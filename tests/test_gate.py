"""Gate, zones and block-split scans."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests import gate_reference
from tidewatch.operators import sequences
from tidewatch.plans import camera

# Hand-traced zone sequences for one camera, ticks 1 to 5.  M is mouth, I is
# inner, U is unknown and . is absent.
SEQUENCES = {
    1: "MII..", 2: "IM...", 3: "MIM..", 4: "IMI..", 5: "MM...", 6: "MUI..",
    7: "IMU..", 8: "M.I..", 9: "MIMI.", 10: "UU...", 11: "IM.MI", 12: "UUUIM",
}
ZONE = {"M": "mouth", "I": "inner", "U": "unknown"}


def _classified(spark):
    rows = [
        ("A", tick + 1, track, ZONE[c])
        for track, seq in SEQUENCES.items()
        for tick, c in enumerate(seq)
        if c != "."
    ]
    return spark.createDataFrame(rows, "location string, tick long, track_id int, zone string")


def _frames(spark, last_tick):
    return spark.createDataFrame(
        [("A", t) for t in range(1, last_tick + 1)], "location string, tick long"
    ).withColumn("ts", F.timestamp_seconds(F.col("tick")))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_gate_matches_tick_by_tick_reference(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if gate_reference.has_repeated_track_ticks(folder):
        pytest.skip("several boxes of one track in a tick: result not fixed")
    got = sorted(
        (r.location, r.tick, r.event, r.track_id, r.enter_total, r.exit_total)
        for r in camera.tracks_to_ship_events(spark, folder).collect()
    )
    assert got == sorted(gate_reference.gate(folder))


def test_zone_classification_matches_reference(spark, small):
    rows = camera.zone_classification(spark, small).collect()
    expected = gate_reference.zone_of_points(small, [(r.location, r.foot_x, r.foot_y) for r in rows])
    assert [r.zone for r in rows] == expected


# Zone polygons and probe points with hand-derived zones: vertices, edges,
# the concave corner and the gap between zones.
MOUTH = [(600, 200), (800, 200), (800, 400), (600, 400)]
INNER = [(100, 100), (500, 100), (500, 300), (300, 300), (300, 400), (100, 400)]
POINTS = [
    (200, 200, "inner"), (700, 300, "mouth"), (50, 50, "unknown"), (200, 400, "inner"),
    (200, 401, "unknown"), (300, 300, "inner"), (600, 200, "mouth"), (800, 400, "mouth"),
    (550, 250, "unknown"), (400, 350, "unknown"), (400, 300, "inner"),
]


def _random_ticks(seed):
    rng = random.Random(seed)
    rows = []
    for key in range(4):
        t = 0
        for _ in range(60):
            t += rng.choice([1, 1, 1, 2, 5])
            rows.append((key % 2, key, t, rng.choice(["a", "b", None])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_block_split_scans_equal_unsplit(spark, seed):
    df = spark.createDataFrame(_random_ticks(seed), "g int, k int, tick long, v string")

    def run(block):
        starts = sequences.run_starts(df, ["g", "k"], "tick", block=block)
        sums = sequences.running_sums(starts, ["g"], "tick", {"n": F.lit(1), "a": (F.col("v") == "a").cast("int")},
                                      block=block)
        prev = sequences.previous_value(sums, ["g", "k"], "tick", "v", block=block)
        return sorted(tuple(r) for r in prev.select("g", "k", "tick", "run_start", "n", "a", "previous").collect())

    assert run(3) == run(7) == run(1 << 30)


def test_ship_records_are_logged_and_publish_failure_is_reported(spark, medium, tmp_path):
    import json

    out = camera.run_ship_event_records(spark, medium, str(tmp_path / "ships"))
    assert not out["published"].ok
    lines = [json.loads(r.value) for r in spark.read.text(out["log"]).collect()]
    records = spark.read.parquet(out["records"]).collect()
    assert len(lines) == len(records) > 0
    assert list(lines[0]) == ["stream", "location", "timestamp", "event", "track_id", "zone_from", "zone_to",
                              "enter_total", "exit_total"]
    assert all(line["stream"] == "ships" and line["timestamp"].endswith("+00:00") for line in lines)
