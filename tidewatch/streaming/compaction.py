"""Few files per day instead of the many that a continuous archive leaves.

An archive grows by a folder per micro-batch, each with small files for the days
it touched.  A compaction reads the batches that arrived since the last one and
writes every day they touched anew, with the day's earlier rows, as one version.
Days that nothing arrived for stay as they are.  A version counts only once its
row counts are checked and its list of days is written, so a failed run changes
nothing, and readers see each row once at any time.  Batches and versions that a
later version replaces are left for the storage's own retention rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.session import use_utc
from tidewatch.sources.tables import path_exists

ROWS_PER_FILE = 1_000_000
DAYS_SCHEMA = "day date, version long, row_count long, file_count long, last_batch long"


def _numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the completely written ``<name>=<number>`` folders below ``path``, ascending."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    numbers = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if path_exists(spark, os.path.join(path, f"{name}={n}", "_SUCCESS"))]


def compacted_days(spark: SparkSession, compacted: str) -> DataFrame:
    """One row per compacted day: the version that holds it, its rows and files."""
    versions = _numbered(spark, os.path.join(compacted, "days"), "version")
    if not versions:
        return spark.createDataFrame([], DAYS_SCHEMA)
    # The list's own column says which version holds a day, so the folder is read by itself.
    return spark.read.schema(DAYS_SCHEMA).parquet(os.path.join(compacted, "days", f"version={versions[-1]}"))


def _row_schema(columns: T.StructType, *more: T.StructField) -> T.StructType:
    return T.StructType([*columns.fields, *more, T.StructField("day", T.DateType())])


def _compacted_rows(spark: SparkSession, compacted: str, columns: T.StructType, days: DataFrame) -> DataFrame:
    schema = _row_schema(columns, T.StructField("version", T.LongType()))
    if not path_exists(spark, os.path.join(compacted, "rows")):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(os.path.join(compacted, "rows"))
    wanted = days.select(F.col("day").alias("_day"), F.col("version").alias("_version"))
    return rows.join(wanted, F.col("day").eqNullSafe(F.col("_day")) & (F.col("version") == F.col("_version")), "left_semi")


def _new_rows(spark: SparkSession, archive: str, columns: T.StructType, after: int, upto: int) -> DataFrame:
    rows = spark.read.schema(_row_schema(columns, T.StructField("batch_id", T.LongType()))).parquet(archive)
    return rows.where((F.col("batch_id") > after) & (F.col("batch_id") <= upto)).drop("batch_id")


def _last_batch(days: DataFrame) -> int:
    last = days.agg(F.max("last_batch")).first()[0]
    return -1 if last is None else last


def read_compacted(spark: SparkSession, archive: str, compacted: str, columns: T.StructType) -> DataFrame:
    """Every archived row once: compacted days and the batches that arrived since."""
    days = compacted_days(spark, compacted)
    rows = _compacted_rows(spark, compacted, columns, days).drop("version")
    batches = _numbered(spark, archive, "batch_id")
    after = _last_batch(days)
    if not batches or batches[-1] <= after:
        return rows
    return rows.unionByName(_new_rows(spark, archive, columns, after, batches[-1]))


def compact_archive(spark: SparkSession, archive: str, compacted: str, columns: T.StructType,
                    rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact what arrived in ``archive`` since the last run; return ``compacted_days``.

    ``columns`` are those of the archive, without ``day``, the UTC date of ``ts``;
    rows without ``ts`` form the null day.  No file has more than
    ``rows_per_file`` rows, and a day with no more than that has one file.
    """
    use_utc(spark)
    days = compacted_days(spark, compacted)
    after = _last_batch(days)
    batches = _numbered(spark, archive, "batch_id")
    if not batches or batches[-1] <= after:
        return days
    fresh = _new_rows(spark, archive, columns, after, batches[-1])
    arrived = fresh.groupBy(F.col("day").alias("_new_day")).agg(F.count(F.lit(1)).alias("_arrived"))
    same_day = F.col("day").eqNullSafe(F.col("_new_day"))
    touched = days.join(arrived, same_day, "left_semi")
    expected = arrived.join(days, same_day, "left").select(
        F.col("_new_day").alias("_day"), (F.col("_arrived") + F.coalesce("row_count", F.lit(0))).alias("_expected")
    )
    version = max([*_numbered(spark, os.path.join(compacted, "days"), "version"), -1]) + 1
    rows = fresh.unionByName(_compacted_rows(spark, compacted, columns, touched).drop("version"))
    # Rows of a large day are dealt in turn, as rows without any value are all alike.
    files = F.ceil(F.col("_expected") / F.lit(rows_per_file))
    dealt = rows.withColumn("_nr", F.monotonically_increasing_id()).join(expected, F.col("day").eqNullSafe(F.col("_day")))
    dealt = dealt.withColumn("_file", F.pmod("_nr", files)).repartition("day", "_file")
    target = os.path.join(compacted, "rows", f"version={version}")
    out = dealt.select(*columns.names, "day").write.mode("overwrite").partitionBy("day")
    out.option("maxRecordsPerFile", rows_per_file).parquet(target)
    written = spark.read.schema(_row_schema(columns)).parquet(target).groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_metadata.file_path").alias("file_count")
    )
    compared = written.join(expected, F.col("day").eqNullSafe(F.col("_day")), "full_outer")
    wrong = compared.where(~F.col("row_count").eqNullSafe(F.col("_expected"))).count()
    if wrong:
        raise RuntimeError(f"{wrong} day(s) of {target} differ from the archive in their number of rows; nothing was replaced")
    kept = days.join(arrived, same_day, "left_anti")
    listed = written.withColumns({"version": F.lit(version).cast("long"), "last_batch": F.lit(batches[-1]).cast("long")})
    listing = os.path.join(compacted, "days", f"version={version}")
    kept.unionByName(listed).coalesce(1).write.mode("overwrite").parquet(listing)
    return compacted_days(spark, compacted)
