"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes the documents its predecessor kept, and its result is written
before the next one reads it.  ``run`` applies all stages to a folder's
``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from tidewatch.llm.queries import rank_file
from tidewatch.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    return quality.keep_good(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw sources by weight; a document of a scarce source may come up to three times."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as packed token ids, with a check that they decode to the text."""
    convert = byte_bpe.round_trip(spark, rank_file())
    encoded = docs.withColumn("tokens", convert(F.col("text")))
    intact = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "source", byte_bpe.token_count(F.col("tokens.ids")).alias("n_tokens"), "tokens.ids", intact.alias("intact")
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
