"""Small helpers for operators that read whole texts in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters handled at a time, so that numpy's working arrays stay small
# whatever the number of rows in an Arrow batch.  Texts are never cut.
BATCH_CHARACTERS = 400_000
# Longest text that a classifier learns from, so that its sample fits the driver.
TEACHING_CHARACTERS = 200_000


def in_batches(texts: Iterable[str], characters: int = BATCH_CHARACTERS) -> Iterator[list[str]]:
    """Consecutive lists of whole texts with about ``characters`` in each."""
    batch: list[str] = []
    held = 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= characters:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    rows_per_class: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels to train on: per class, the rows with the smallest hashed ids.

    At most ``2 * rows_per_class`` texts reach the driver, in a fixed order.  Of
    rows that repeat an id one text teaches, the smallest; texts of more than
    ``TEACHING_CHARACTERS`` teach nothing.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).distinct()
    order = [F.xxhash64("_id"), F.col("_id")]
    picked = [known.filter(F.col("_label") == value).orderBy(*order).limit(rows_per_class) for value in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # bounded by the limits above
    found = (
        documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .filter(F.char_length("_text") <= TEACHING_CHARACTERS)
        .join(chosen, "_id")
        .groupBy("_id", "_label").agg(F.min("_text").alias("_text"))
        .collect()
    )
    found.sort(key=lambda row: (str(row["_id"]), row["_label"]))
    return [row["_text"] for row in found], [row["_label"] for row in found]
