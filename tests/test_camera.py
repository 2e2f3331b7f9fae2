"""Frame scans, tiles, detection filter and foot points against reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tidewatch.plans import camera as C

CASES = [
    (C.valid_camera_frames, C.VALID_CAMERA_FRAMES_SQL),
    (C.frame_rate_cap, C.FRAME_RATE_CAP_SQL),
    (C.frame_tiles, C.FRAME_TILES_SQL),
    (C.boat_detection_filter, C.BOAT_DETECTION_FILTER_SQL),
    (C.track_foot_points, C.TRACK_FOOT_POINTS_SQL),
    (C.display_rescale, C.DISPLAY_RESCALE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same(query(spark, folder), sql, folder)


def test_tiles_of_a_display_frame(spark):
    from tidewatch.operators.frames import frame_tiles

    df = spark.createDataFrame([("A", 1, 854, 480), ("B", 1, 200, 100)], "location string, tick long, width int, height int")
    tiles = {(r.location, r.tile_x, r.tile_y, r.tile_w, r.tile_h) for r in frame_tiles(df).collect()}
    a = {(x, y) for loc, x, y, _, _ in tiles if loc == "A"}
    assert a == {(x, y) for x in (0, 128, 256, 384, 512, 598) for y in (0, 128, 224)}
    assert {t for t in tiles if t[0] == "B"} == {("B", 0, 0, 200, 100)}
