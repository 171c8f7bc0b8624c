"""Mixing sources to target weights, in DataFrame functions only.

Every source is cut into the same number of blocks by a hash of the document id, so
a block is a random sample of its source.  Targets fix how many words a source
gives; whole blocks in a permuted order fill them, and single documents of one last
block close the gap.  A splitting tree then deals the chosen blocks to output
shards: each node halves its shards and draws, from a multivariate hypergeometric
distribution, how many blocks of every source go left.  Shards are disjoint, their
quotas add up exactly, and each shard is shuffled on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import free_name, stored

#: Random parts of a shard that stay together; Spark deals them to its partitions.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources sorted by name, null last.

    ``budget`` is the size of the mix and ``repeats`` the most a source may be used,
    both as multiples of the input.  ``blocks`` is per source; ``levels`` of the tree
    give ``2 ** levels`` shards.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    budget: float = 1.5
    repeats: int = 2
    blocks: int = 1024
    levels: int = 4
    seed: int = 7


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources share the budget by weight.  A source stops at ``repeats`` times its size,
    and the others share what it leaves, until none is above its limit.  Sorted by
    limit per weight, the sources that stop come first, which gives the common share
    per weight of the others in one pass.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    weighted = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(settings.weights)))
    limit = F.col("source_size") * F.lit(float(settings.repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) * settings.budget - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    share = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    shared = weighted.withColumn("limit", limit).withColumn("share", share)
    level = F.max(F.when(F.col("limit") / F.col("weight") >= F.col("share"), F.col("share"))).over(everything)
    return shared.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def hypergeometric(population: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many marked items are among ``drawn`` of ``population``, for a uniform ``chance``.

    Inverts the distribution function.  Neighbouring probabilities differ by a simple
    ratio, so they are summed as logarithms from the smallest possible count upwards.
    """
    least = F.greatest(F.lit(0).cast("long"), drawn - (population - marked))
    most = F.least(marked, drawn)
    start = F.struct(F.lit(0.0).alias("log"), F.expr("cast(array(0.0D) as array<double>)").alias("logs"))

    def ratio(state, k):
        up = F.log((marked - k).cast("double")) + F.log((drawn - k).cast("double"))
        down = F.log((k + 1).cast("double")) + F.log((population - marked - drawn + k + 1).cast("double"))
        log = state["log"] + up - down
        return F.struct(log.alias("log"), F.concat(state["logs"], F.array(log)).alias("logs"))

    steps = F.when(most > least, F.sequence(least, most - 1)).otherwise(F.expr("cast(array() as array<bigint>)"))
    logs = F.aggregate(steps, start, ratio, lambda s: s["logs"])
    odds = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    picked = F.transform(
        F.array(odds),
        lambda x: F.aggregate(
            x,
            F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"), (chance * F.aggregate(x, F.lit(0.0), lambda a, b: a + b)).alias("goal")),
            lambda s, p: F.struct(
                (s["sum"] + p).alias("sum"), (s["below"] + (s["sum"] + p < s["goal"]).cast("long")).alias("below"), s["goal"].alias("goal")
            ),
            lambda s: s["below"],
        ),
    )[0]
    return F.least(most, least + picked)


def _halved(nodes: DataFrame, level: int, seed: int) -> DataFrame:
    """Splits every node's block quotas between two child nodes."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
    empty = F.expr("cast(array() as array<bigint>)")
    start = F.struct(total.alias("population"), F.floor((total + F.col("shard") % 2) / 2).alias("drawn"), empty.alias("left"))

    def draw(state, quota):
        word = F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), F.size(state["left"]))
        chance = F.pmod(word, F.lit(1 << 52)).cast("double") / float(1 << 52)
        count = hypergeometric(state["population"], quota, state["drawn"], chance)
        # A one-element array names the draw, so that it is made once.
        return F.transform(
            F.array(count),
            lambda c: F.struct(
                (state["population"] - quota).alias("population"),
                (state["drawn"] - c).alias("drawn"),
                F.concat(state["left"], F.array(c)).alias("left"),
            ),
        )[0]

    halves = nodes.withColumn("left", F.aggregate("quotas", start, draw, lambda s: s["left"]))
    right = F.zip_with("quotas", "left", lambda q, x: q - x)
    children = F.array(
        F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
        F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("quotas")),
    )
    return halves.select(F.inline(children))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deals block counts to ``2 ** levels`` shards: rows of (source_no, quota) to (shard, source_no, quota)."""
    listed = F.array_sort(F.collect_list(F.struct("source_no", "quota")))
    nodes = quotas.groupBy().agg(F.transform(listed, lambda q: q["quota"]).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(levels):
        nodes = _halved(nodes, level, seed)
    return nodes.select("shard", F.posexplode("quotas").alias("source_no", "quota"))


def _sized(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(settings.blocks)).cast("int")
    return docs.select("doc_id", "source", size.alias("size"), block.alias("block"))


def _used_blocks(blocks: DataFrame, settings: MixSettings) -> DataFrame:
    """How often each block is used, and how many words (``room``) a partly used one gives besides."""
    goal = F.round("target").cast("long")
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), settings)
    sources = (
        sources.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
        .withColumn("rest", goal - F.col("passes") * F.col("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumnRenamed("source", "name")
    )
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(settings.seed + 1), "block"), "block")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("rest") - F.sum("words").over(so_far) + F.col("words")
    return (
        blocks.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("left", left)
        .withColumn("room", F.when((F.col("left") > 0) & (F.col("left") < F.col("words")), F.col("left")))
        .withColumn("uses", F.col("passes") + ((F.col("left") > 0) & (F.col("words") > 0)).cast("long"))
        .withColumn("first", F.sum("uses").over(so_far) - F.col("uses"))
    )


def _fill_room(rows: DataFrame, seed: int) -> DataFrame:
    """Adds ``copies`` to documents of partly used blocks: a random run that fits, then the smallest others."""
    source = Window.partitionBy("source_no")
    run = F.sum("size").over(
        source.orderBy(F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("run", run).withColumn("early", F.col("run") <= F.col("room"))
    gap = F.col("room") - F.coalesce(F.max(F.when(F.col("early"), F.col("run"))).over(source), F.lit(0))
    small = F.sum(F.when(~F.col("early"), F.col("size")).otherwise(0)).over(
        source.orderBy("early", "size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("gap", gap).withColumn("small", small)
    late = ~F.col("early") & (F.col("small") - F.col("size") / 2 <= F.col("gap"))
    copies = F.col("passes") + (F.col("early") | late).cast("long")
    return rows.withColumn("copies", copies).drop("run", "early", "gap", "small")


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix, as one row per document.

    Returns doc_id, source, size (words; 0 for a null text), source_size, target,
    taken (words, repeats counted) and shards (one entry per copy that the mix holds).
    The choice depends only on ids, sources, sizes and the seed, so reruns agree.
    Repeated rows count as documents of their own; an empty table gives an empty mix.
    """
    sized = stored(_sized(docs, settings), "mix-sizes")
    used = stored(_used_blocks(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), settings), "mix-blocks")

    quotas = used.groupBy("source_no").agg(F.sum("uses").alias("quota"))
    upto = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    bounds = (
        split_quotas(quotas, settings.levels, settings.seed)
        .withColumn("upto", upto)
        .groupBy("source_no")
        .agg(F.array_sort(F.collect_list("upto")).alias("bounds"))
    )
    # The n-th use of a source's blocks goes to the shard whose share of the source covers n.
    turns = F.when(F.col("uses") > 0, F.sequence(F.col("first"), F.col("first") + F.col("uses") - 1)).otherwise(
        F.expr("cast(array() as array<bigint>)")
    )
    dealt = used.join(bounds, "source_no").select(
        F.col("source").alias("of_source"), F.col("block").alias("of_block"), "source_no", "source_size", "target",
        "passes", "room", F.col("uses").alias("copies"),
        F.transform(turns, lambda n: F.size(F.filter("bounds", lambda b: b <= n))).alias("shards"),
    )
    rows = sized.join(dealt, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
    partial = _fill_room(rows.where("room is not null").drop("copies"), settings.seed)
    return rows.where("room is null").unionByName(partial).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.slice("shards", F.lit(1), F.col("copies").cast("int")).alias("shards"),
    )


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The documents that the mix takes, once per copy, with the output shard of each copy.

    Adds ``mix_shard`` and ``mix_order``, a random number.  Every partition holds random parts
    of shards, each in the order of these numbers, so that a written table is shuffled.
    Documents without words are in no mix; rows that share an id are taken alike.
    """
    key, shard, order, found = (free_name(docs, c) for c in ("mixed_id", "mix_shard", "mix_order", "mix_shards"))
    dealt = mix_sources(docs, settings).where("taken > 0").dropDuplicates(["doc_id"])
    copies = docs.join(dealt.select(F.col("doc_id").alias(key), F.col("shards").alias(found)), F.col("doc_id") == F.col(key))
    dealt = copies.select(*docs.columns, F.posexplode(found).alias(order, shard)).withColumn(
        order, F.xxhash64(F.lit(settings.seed), shard, order, "doc_id")
    )
    return dealt.repartition(shard, F.pmod(order, F.lit(PARTS))).sortWithinPartitions(shard, order)


def write_shards(mixed: DataFrame, path: str, files: int = 8) -> None:
    """Writes one folder per shard, with rows in shuffled order in about ``files`` files each."""
    part = F.pmod("mix_order", F.lit(files))
    dealt = mixed.repartition("mix_shard", part).sortWithinPartitions("mix_shard", "mix_order")
    dealt.drop("mix_order").write.partitionBy("mix_shard").parquet(path)
