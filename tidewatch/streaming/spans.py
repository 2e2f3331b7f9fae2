"""Landed frames and boxes, stored by spans of ticks.

A micro-batch mostly brings the newest ticks of every camera and a few late rows.
Stored by span, the rows around them are read again without listing or opening
the files of any other time, so the cost of a micro-batch stays flat as the
history grows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import path_exists

# About 18 minutes at 15 frames per second.
TICKS_PER_SPAN = 1 << 14


def span_of(tick: Column) -> Column:
    return F.floor(tick / TICKS_PER_SPAN).cast("long")


def touched_spans(rows: DataFrame) -> list[int]:
    """The spans that rows with a ``tick`` fall into; a micro-batch covers few."""
    return sorted(row["span"] for row in rows.select(span_of(F.col("tick")).alias("span")).distinct().collect())


def add_rows(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Store a micro-batch's rows, which have a ``location`` and a ``tick``; a replay replaces them."""
    placed = rows.withColumns({"span": span_of(F.col("tick")), "batch_id": F.lit(batch_id).cast("long")})
    placed.repartition("span", "location").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "span", "batch_id").parquet(folder)


def read_spans(spark: SparkSession, folder: str, schema: str, spans: list[int]) -> DataFrame:
    """All rows stored for the given spans, with their ``span`` and ``batch_id``."""
    full = f"{schema}, span long, batch_id long"
    paths = [path for span in spans if path_exists(spark, path := os.path.join(folder, f"span={span}"))]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", folder).parquet(*paths)
