"""The corpus operators applied to the tables of a folder.

Each function reads ``<table>.parquet`` below ``folder`` and returns one row per
document, page or query with digests instead of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    byte_bpe, exact_dedup, mixing, near_dedup, neighbours, page_text, quality, sharding, toxicity, url_filter, whitening,
)

SHARD_BYTES = 32 << 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """A fixed fold per document, from the CRC of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document which copy of its text stays, the one with the largest id."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = exact_dedup.exact_duplicates(documents, keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none over 32 MB of text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, SHARD_BYTES).select("doc_id", "shard", "bytes")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.main_text(_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digest of every document's ids, and of the bytes they decode to."""
    convert = byte_bpe.round_trip(spark, rank_file())
    tokens = _table(spark, folder, "documents").select("doc_id", convert(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned without the held-out fifth of the ids."""
    held_out = _fold(5) == 0
    labels = _table(spark, folder, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned without the held-out third of the ids."""
    held_out = _fold(3) == 1
    labels = _table(spark, folder, "labels").filter(~held_out)
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, directly or through others."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    taken = F.col("size") * F.size("shards")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the 32 leading components, with how much each explains.

    Entries are taken as whole 64ths, so that means are exact.  ``deviation`` is null
    where it needs more than 64 bits.
    """
    vectors = _table(spark, folder, "embeddings").filter(whitening.finite(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    vectors = vectors.select("vec_id", steps.alias("x"))
    fitted = whitening.fit_whitening(vectors, "x", components=32)
    whitened = whitening.whiten(vectors, fitted, "x")
    error = whitening.identity_error(whitened, "whitened", fitted.count)
    away = F.zip_with("x", F.array(*[F.lit(int(total)) for total in fitted.sums]).cast("array<bigint>"), lambda x, total: x * fitted.count - total)
    roughly = F.aggregate(away, F.lit(0.0), lambda held, d: held + d.cast("double") * d)
    exactly = F.aggregate(away, F.lit(0).cast("bigint"), lambda held, d: held + d * d)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    # In a step of its own, before each vector becomes 32 rows.
    whitened = whitened.select("vec_id", F.when(roughly < 2.0**62, exactly).alias("deviation"), "whitened")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take every page, by fixed rules and by how many bad documents its host has brought.

    A page's URL ends with the id of its document; a page is bad if that is labelled toxic or of poor quality.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(url_filter.url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    named = pages.select(url_filter.url_host(F.col("url")).alias("host"), number.try_cast("bigint").alias("doc_id"))
    labelled = named.join(labels, "doc_id").select("host", "bad")
    return url_filter.filter_urls(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
