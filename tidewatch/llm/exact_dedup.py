"""Exact duplicates by content hash, checked byte for byte.

Texts are grouped by a 128-bit hash, so only hashes and ids are shuffled for
the many texts that occur once.  Where a hash occurs more than once, the bytes
of all its texts are compared (the smallest and the largest text of the group
must be the same); texts that merely share a hash are grouped by their bytes
instead.  Everything runs as DataFrame operations; groups combine on the map
side, so thousands of copies of one text never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize

# What exact_duplicates returns for a table ``documents``, keeping the largest id.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def content_hash(text: Column) -> Column:
    """The 128-bit hash as 16 bytes."""
    return F.unhex(F.md5(text))


def duplicate_groups(documents: DataFrame, id_col: str, text_col: str, keep: str, fingerprint) -> DataFrame:
    """One row per text that occurs more than once: ``_hash``, ``_text`` (null unless another
    text has the same hash), ``keep_id`` and ``group_size``."""
    best = {"largest": F.max, "smallest": F.min}[keep]
    rows = documents.select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")
    ).withColumn("_hash", fingerprint(F.col("_text")))
    repeated = materialize(rows.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeated-hashes")
    members = rows.join(repeated, "_hash", "left_semi")
    chosen = [best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    compared = materialize(
        members.groupBy("_hash").agg(*chosen, (F.min("_text") == F.max("_text")).alias("_same")), "compared-texts"
    )
    groups = compared.filter("_same").select("_hash", F.lit(None).cast("string").alias("_text"), "keep_id", "group_size")
    clashing = compared.filter("not _same").select("_hash")
    if clashing.isEmpty():
        return groups
    by_bytes = rows.join(clashing, "_hash", "left_semi").groupBy("_hash", "_text").agg(*chosen)
    return materialize(groups.unionByName(by_bytes), "duplicate-groups")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     fingerprint=content_hash) -> DataFrame:
    """Every row of ``documents`` with four more columns: ``keep_id`` (the id that stays of all
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty.  ``keep``
    picks the ``smallest`` or ``largest`` id.  Rows that repeat the id that
    stays are all kept.  A row without an id is kept only if no equal text has
    one.  Existing columns with the names of the new ones are replaced.
    """
    groups = duplicate_groups(documents, id_col, text_col, keep, fingerprint)
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = documents.drop("keep_id", "group_size", "kept", "text_sha256").withColumns(
        {"_hash": fingerprint(text), "text_sha256": F.sha2(text, 256)}
    )
    clash = groups.filter(F.col("_text").isNotNull())
    plain = own.join(groups.filter(F.col("_text").isNull()).drop("_text"), "_hash", "left")
    if not clash.isEmpty():
        found = clash.withColumnsRenamed({"keep_id": "_keep", "group_size": "_size", "_hash": "_other"})
        same = (F.col("_hash") == F.col("_other")) & (text == F.col("_text"))
        plain = plain.join(found, same, "left").withColumns(
            {"keep_id": F.coalesce("keep_id", "_keep"), "group_size": F.coalesce("group_size", "_size")}
        ).drop("_other", "_text", "_keep", "_size")
    alone = F.col("group_size").isNull()
    return plain.withColumns(
        {
            "keep_id": F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("bigint")),
        }
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))).drop("_hash")


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """One document of every set of equal texts, with its own columns."""
    found = exact_duplicates(documents.select("doc_id", "text", F.struct(*documents.columns).alias("_row")), keep=keep)
    return found.filter("kept").select("_row.*")
