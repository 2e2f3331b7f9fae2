"""Mixing sources to target weights, with exact quotas per output shard.

Every source's documents are dealt by hash into the same number of blocks.  The
mix takes whole passes over a source and one partial pass, block by block in a
random order, until the source's target is met.  A splitting tree deals the
blocks to output shards: each node halves its quotas by drawing blocks without
replacement, so a node's quotas per source follow a multivariate hypergeometric
distribution and add up exactly.  Blocks are then drawn without overlap and
documents shuffled within their shard.

All steps are DataFrame operations.  Only tables with one row per source and
block are windowed or joined back; a source that holds most documents is spread
over all its blocks.  Results depend on the seed and the documents alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import materialize

BLOCK_BITS = 8
BLOCKS = 1 << BLOCK_BITS
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Tasks that write a shard: at least so many, and more where each would get more words than this.
LEAST_PARTS = 64
PART_WORDS = 1 << 24
WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size`` in words, its ``block`` and its ``place`` in the random order."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return documents.select("doc_id", "source", size.alias("size"), *_position(seed))


def _position(seed: int) -> list[Column]:
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return [place.alias("place"), F.shiftrightunsigned(place, 64 - BLOCK_BITS).cast("int").alias("block")]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source_size``, ``target`` and its number ``nr`` in code point order, null last.

    ``weights`` repeat over the sources in that order and share the words of the
    whole corpus.  A target stops at ``repeats`` times its source's size, and the
    excess is shared again by weight.  Sources reach their limit in the order of
    limit to weight, so one running sum finds those that do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("nr"), F.lit(len(weights))).cast("int") + 1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("nr", F.row_number().over(order) - 1)
        .withColumn("weight", dealt)
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    )
    early = Window.orderBy(F.col("most") / F.col("weight"), "nr")
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(early.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left_weight = F.sum("weight").over(early.rowsBetween(0, Window.unboundedFollowing))
    shared = sources.withColumn("per_weight", left_words / left_weight).withColumn(
        "full", F.col("per_weight") * F.col("weight") >= F.col("most")
    )
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "nr", "per_weight"))).over(everything)["per_weight"]
    target = F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))
    return shared.select("source", "nr", "source_size", target.alias("target"))


def _share(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _drawn_left(quotas: Column, node: Column, seed: int) -> Column:
    """How many blocks of each source go to the left half of a node.

    Blocks are looked at one by one; each goes left with the probability that
    the open places on the left have among all blocks not yet looked at, which
    fills the left half exactly.
    """
    total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda s, q: s + q)

    def source(done: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(quotas, F.lit(1), i), F.lit(0).cast("bigint"), lambda s, q: s + q)
        placed = F.aggregate(done, F.lit(0).cast("bigint"), lambda s, q: s + q)
        quota = F.element_at(quotas, i + 1)
        room = F.floor(total / 2) - placed
        blocks = F.slice(F.sequence(F.lit(0).cast("bigint"), quota), F.lit(1), quota.cast("int"))
        took = F.aggregate(
            blocks, F.lit(0).cast("bigint"),
            lambda got, j: got + F.when(_share(F.lit(seed), node, i, j) * (total - before - j) < room - got, 1).otherwise(0),
        )
        return F.concat(done, F.array(took))

    return F.aggregate(F.sequence(F.lit(0), F.size(quotas) - 1), F.array().cast("array<bigint>"), source)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal block quotas to ``2 ** levels`` shards: columns ``nr``, ``shard`` and ``quota``.

    ``quotas`` has one row per source with ``nr`` (0, 1, ...) and ``quota``.
    """
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("nr", "quota"))), lambda q: q["quota"]).alias("quotas"))
    nodes = nodes.filter(F.size("quotas") > 0).withColumn("shard", F.lit(0))
    for level in range(levels):
        left = nodes.withColumn("left", _drawn_left(F.col("quotas"), F.col("shard") + (1 << level), seed))
        left = materialize(left, "quota-tree")  # each level is drawn once
        rest = F.transform(F.arrays_zip("quotas", "left"), lambda q: q["quotas"] - q["left"])
        nodes = left.select(F.explode(F.array(
            F.struct(F.col("left").alias("quotas"), (F.col("shard") * 2).alias("shard")),
            F.struct(rest.alias("quotas"), (F.col("shard") * 2 + 1).alias("shard")),
        )).alias("node")).select("node.*")
    return nodes.select("shard", F.posexplode("quotas").alias("nr", "quota"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
                shard_levels: int = 4, seed: int = 17) -> DataFrame:
    """One row per source and block that says which copies of its documents go to which shard.

    Documents are taken ``passes`` times, and once more when their place is at most ``cut``;
    ``shards`` has the shard of every pass.
    """
    sources = materialize(source_targets(sizes, weights, repeats), "source-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    # Every shard is written in parts, whose number follows the size of the mix.
    all_words = F.sum("target").over(Window.partitionBy())
    parts = F.greatest(F.lit(LEAST_PARTS), F.ceil(all_words / (PART_WORDS << shard_levels)))
    sources = sources.withColumn("parts", parts.cast("bigint"))
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumnRenamed("source", "_source")
    before = Window.partitionBy("_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    planned = sources.join(blocks, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "draws", F.col("passes") + (F.col("before") < F.col("rest")).cast("int")
    )
    planned = materialize(planned, "planned-blocks")
    # Shuffled draws of a source are numbered, and shards take them in turn.
    draws = planned.withColumn("copy", F.explode(F.expr("slice(sequence(0, draws), 1, draws)"))).select("nr", "block", "copy")
    shuffled = Window.partitionBy("nr").orderBy(F.xxhash64(F.lit(seed), "nr", "block", "copy"), "block", "copy")
    numbered = draws.withColumn("draw", F.row_number().over(shuffled))
    quotas = planned.groupBy("nr").agg(F.sum("draws").alias("quota"))
    split = split_quotas(quotas, shard_levels, seed)
    upto = Window.partitionBy("nr").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    places = split.withColumn("last", F.sum("quota").over(upto)).filter("quota > 0")
    places = places.withColumn("draw", F.explode(F.expr("sequence(last - quota + 1, last)"))).select("nr", "draw", "shard")
    dealt = numbered.join(places, ["nr", "draw"]).groupBy("nr", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda c: c["shard"]).alias("shards")
    )
    # The partial pass takes whole blocks before the target and part of the one that the target falls into.
    limits = planned.filter("before < rest and rest < before + words").select(F.col("source").alias("_source"), "nr", F.col("block").alias("_block"), "before", "rest")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    within = Window.partitionBy("nr", "block").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.join(limits, same).withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    # There a document is in when most of it lies before the target.
    reached = F.col("before") + F.col("earlier") + F.col("size") / 2 < F.col("rest")
    cuts = placed.filter(reached).groupBy("nr", "block").agg(F.max("place").alias("last"))
    plan = planned.join(dealt, ["nr", "block"], "left").join(cuts, ["nr", "block"], "left")
    cut = F.when(F.expr("before < rest and before + words <= rest"), F.lit((1 << 63) - 1)).otherwise(F.col("last"))
    plan = plan.select("source", "block", "source_size", "target", "parts", "passes", cut.alias("cut"), "shards")
    return materialize(plan, "mixing-plan")


def _with_shards(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source``, ``block`` and ``place`` get the ``shards`` of their copies from the plan."""
    plan = plan.withColumnsRenamed({"source": "_source", "block": "_block", "shards": "_shards"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    copies = F.col("passes") + F.coalesce(F.col("place") <= F.col("cut"), F.lit(False)).cast("int")
    shards = F.when(copies > 0, F.slice("_shards", F.lit(1), copies)).otherwise(F.array().cast("array<int>"))
    return rows.join(plan, same).withColumn("shards", shards)


def mix_sources(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (both its source's) and
    ``shards``, the output shard of every copy that the mix takes.

    A source's copies meet its target to within half of one document.  Null and
    empty texts have no words; null sources form one source, the last.  Rows
    that repeat an id are taken together.  ``options`` are those of ``mixing_plan``.
    """
    sizes = materialize(document_sizes(documents, seed), "document-sizes")
    mixed = _with_shards(sizes, mixing_plan(sizes, seed=seed, **options))
    return mixed.select("doc_id", "size", "source_size", "target", "shards")


def mixed_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the documents' own columns, one row per copy taken, shuffled within each shard.

    A document's copies follow from its id and the small plan, so whole texts
    move only once, to their shards.
    """
    plan = mixing_plan(materialize(document_sizes(documents, seed), "document-sizes"), seed=seed, **options)
    rows = documents.select(F.struct(*documents.columns).alias("_row"), "source", "doc_id", *_position(seed))
    drawn = _with_shards(rows, plan).select("_row", "doc_id", "parts", F.posexplode("shards").alias("_copy", "_shard"))
    # Each shard is spread over several tasks by the copies' hashes.
    order = F.xxhash64(F.lit(seed), "doc_id", "_copy")
    spread = drawn.withColumn("_order", order).repartition("_shard", F.pmod("_order", "parts"))
    return spread.sortWithinPartitions("_shard", "_order").select("_row.*")
