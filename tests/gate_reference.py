"""Brute-force gate for tests: a tick-by-tick state machine per harbor.

It walks each camera's frame ticks in order and keeps, per track id, the
phase (approaching, inside, leaving), the way a single-camera gate does live.
It is slow and local; tests use it on small tables to check the set-based
Spark gate.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq


def _inside(poly, px, py):
    n = len(poly)
    crossings = 0
    for i in range(n):
        x1, y1 = poly[i]
        x2, y2 = poly[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
        if (y1 > py) != (y2 > py):
            x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
            if px < x_at:
                crossings += 1
    return crossings % 2 == 1


def classify(zones_by_location, location, x, y):
    for _, name, poly in zones_by_location.get(location, []):
        if _inside(poly, x, y):
            return name
    return "unknown"


def load_zones(folder):
    zones = defaultdict(dict)
    for r in pq.read_table(os.path.join(folder, "harbor_zones.parquet")).to_pylist():
        zones[r["location"]][r["zone"]] = (r["priority"], r["zone"], [(v["x"], v["y"]) for v in r["vertices"]])
    return {loc: sorted(z.values()) for loc, z in zones.items()}


def foot(r, width):
    x1, y1, x2, y2 = (int(r[c]) for c in ("x1", "y1", "x2", "y2"))
    fx, fy = (x1 + x2) / 2.0, float(y2)
    if width is not None and width > 854:
        k = 854.0 / width
        fx, fy = fx * k, fy * k
    return fx, fy


def gate(folder):
    """Events as tuples (location, tick, event, track_id, enter_total, exit_total)."""
    zones = load_zones(folder)
    frames = {}
    for r in pq.read_table(os.path.join(folder, "camera_frames.parquet")).to_pylist():
        frames[(r["location"], r["tick"])] = r["width"]
    seen = defaultdict(lambda: defaultdict(dict))
    for r in pq.read_table(os.path.join(folder, "boat_tracks.parquet")).to_pylist():
        if r["track_id"] is None:
            continue
        fx, fy = foot(r, frames.get((r["location"], r["tick"])))
        zone = classify(zones, r["location"], fx, fy)
        seen[r["location"]][r["tick"]].setdefault(r["track_id"], zone)
    ticks_by_location = defaultdict(list)
    for loc, tick in frames:
        ticks_by_location[loc].append(tick)
    out = []
    for loc, ticks in ticks_by_location.items():
        state = {}  # track -> (phase, last_known_zone)
        enters = exits = 0
        for t in sorted(ticks):
            present = seen[loc].get(t, {})
            emitted = []
            for track, zone in present.items():
                phase, last = state.get(track, (None, None))
                if zone != "unknown" and zone != last:
                    if phase is None:
                        phase = "approaching" if zone == "mouth" else "inside"
                    elif phase == "approaching" and zone == "inner":
                        phase = "inside"
                        emitted.append(("enter", track))
                    elif phase == "inside" and zone == "mouth":
                        phase = "leaving"
                    elif phase == "leaving" and zone == "inner":
                        phase = "inside"
                    last = zone
                state[track] = (phase, last)
            for track in list(state):
                if track not in present:
                    if state[track][0] == "leaving":
                        emitted.append(("exit", track))
                    del state[track]
            enters += sum(1 for e, _ in emitted if e == "enter")
            exits += sum(1 for e, _ in emitted if e == "exit")
            out.extend((loc, t, e, track, enters, exits) for e, track in emitted)
    return out


def has_repeated_track_ticks(folder):
    counts = defaultdict(int)
    for r in pq.read_table(os.path.join(folder, "boat_tracks.parquet")).to_pylist():
        if r["track_id"] is not None:
            counts[(r["location"], r["tick"], r["track_id"])] += 1
    return any(v > 1 for v in counts.values())


def zone_of_points(folder, points):
    zones = load_zones(folder)
    return [classify(zones, loc, x, y) for loc, x, y in points]

