"""Readers for the landed tables.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers project only the columns each job needs, so the Parquet scan prunes
the rest and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SHIP_MESSAGES = "ship_messages"
WEATHER_MESSAGES = "weather_messages"
WEATHER_PAYLOADS = "weather_payloads"
HARBOR_SITES = "harbor_sites"
HARBOR_ZONES = "harbor_zones"
ZONE_CHECKPOINTS = "zone_checkpoints"
CAMERA_FRAMES = "camera_frames"
BOAT_TRACKS = "boat_tracks"
BOAT_DETECTIONS = "boat_detections"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path``, on any storage that Spark reads, is there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path``, on any storage that Spark reads, is a single file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.isFile(jvm_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return False
    if fs.isFile(jvm_path):
        return True
    files = fs.listFiles(jvm_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_first_present(spark: SparkSession, paths: list[str], schema=None) -> DataFrame:
    """Read the first of ``paths`` that holds data; raise if none does.

    Reports prefer a richer table and fall back to a plainer one, such as
    enriched ship events before bare ship events.
    """
    for path in paths:
        if has_data(spark, path):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(path)
    raise FileNotFoundError(f"none of {paths} holds data")
