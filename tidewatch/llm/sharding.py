"""Shards of bounded size by extendible hashing.

Documents hash to 64 bits, and a directory maps leading bits to shards.  A
bucket over the byte limit splits on its next bit; all others keep their short
prefix, so shards stay as large as the limit allows.  Sizes are summed per
cell of a fine grid of prefixes first, which combines on the map side; the
directory is worked out from those sums, never from the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize

# Grid cells per expected shard, as a power of two, and bits added when a cell itself is too large.
CELL_BITS = 4
MAX_BITS = 62


def _leading(bits: int, hashed: Column) -> Column:
    """The first ``bits`` of a 64-bit hash as a number."""
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("bigint")


def _split(cells: DataFrame, limit: int, low: int, high: int) -> DataFrame:
    """Per cell of ``high`` bits the shortest prefix of ``low`` bits or more that fits the limit.

    A cell that is over the limit by itself gets a null ``depth``.
    """
    every = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {high} - depth)")
    )
    fitting = every.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total")).filter(F.col("total") <= limit)
    best = every.join(fitting.select("depth", "prefix"), ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return cells.join(best, "cell", "left")


def assign_shards(documents: DataFrame, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``documents`` with ``shard``, an ``s`` and the leading hash bits of its shard
    (0 and 1), and ``bytes``, the UTF-8 size of its text.

    The texts of a shard fit ``limit_bytes`` together.  Only a text that is
    larger by itself exceeds it, alone in its shard; so may rows that repeat
    both id and text, which no hash can separate.  Null texts have no bytes.
    An empty table gives no shards; existing columns named like the new ones
    are replaced.
    """
    hashed = F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    rows = documents.drop("shard", "bytes").withColumns(
        {"_hash": hashed, "bytes": F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("bigint")}
    )
    sizes = materialize(rows.select("_hash", "bytes"), "document-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(MAX_BITS, max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + CELL_BITS)
    open_rows, directory = sizes, None
    while True:
        cells = open_rows.groupBy(_leading(high, F.col("_hash")).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count_distinct("_hash").alias("texts")
        )
        split = materialize(_split(cells, limit_bytes, low, high), "shard-directory")
        # A single text over the limit cannot be split; it keeps its cell for itself.
        final = F.col("depth").isNotNull() | (F.col("texts") == 1) | F.lit(high == MAX_BITS)
        done = split.filter(final).select(
            F.lit(high).alias("bits"), "cell", F.coalesce("depth", F.lit(high)).alias("depth")
        )
        directory = done if directory is None else directory.unionByName(done)
        left = split.filter(~final).select("cell")
        if left.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", _leading(high, F.col("_hash"))).join(left, "cell", "left_semi").drop("cell")
        low, high = high + 1, min(MAX_BITS, high + CELL_BITS)
    levels = sorted(row["bits"] for row in directory.select("bits").distinct().collect())  # at most MAX_BITS rows
    out = rows.withColumn("_depth", F.lit(None).cast("int"))
    for bits in levels:
        level = directory.filter(F.col("bits") == bits).select(F.col("cell").alias("_cell"), F.col("depth").alias("_found"))
        out = (
            out.withColumn("_cell", _leading(bits, F.col("_hash")))
            .join(level, "_cell", "left")
            .withColumn("_depth", F.coalesce("_depth", "_found"))
            .drop("_cell", "_found")
        )
    prefix = F.substring(F.lpad(F.bin(_leading(MAX_BITS, F.col("_hash"))), MAX_BITS, "0"), F.lit(1), F.col("_depth"))
    return out.withColumn("shard", F.concat(F.lit("s"), prefix)).drop("_hash", "_depth")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
