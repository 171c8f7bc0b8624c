"""Groups of near-duplicate documents by min-max hashing and exact confirmation.

A document is the set of its word shingles.  Each permutation of the hashed shingles
gives two signature values, the smallest and the largest, so half the permutations
do.  Documents that agree in a band of the signature are candidates.  Links are
confirmed on the full sets, and linked documents form groups.

Documents with equal sets are one node.  Within a bucket every node is first held
against the bucket's smallest node only, which joins most copies.  Afterwards nodes of
one bucket that are still in different groups are compared inside tasks, each with
each: no link that could join two groups is skipped, and no pairs but links are
written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.components import connected_components
from depotlens.llm.tables import stored
from depotlens.llm.words import BASE, Block, blocks, mixed, sequences


#: Nodes of a bucket that a task compares with as many others at a time.
PIECE = 1000
#: A text is frequent if it makes up more than one in so many rows; there are fewer such texts than this.
FREQUENT = 1_000


@dataclass(frozen=True)
class NearSettings:
    """``words`` per shingle, ``percent`` of the union that two sets must share, bands of ``rows`` values."""

    words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 4

    @property
    def multipliers(self) -> np.ndarray:
        count = (self.bands * self.rows + 1) // 2
        return np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    windows, sets = sequences(block.hashes, words), []
    for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
        if end - start >= words:
            found = np.sort(windows[start : end - words + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(sequences(block.hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64))
    return sets


def band_keys(sets: list[np.ndarray], settings: NearSettings) -> np.ndarray:
    """One key per band for each non-empty set, from smallest and largest permuted values."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((2, len(settings.multipliers), len(sets)), np.uint64)
    for i, multiplier in enumerate(settings.multipliers):
        permuted = values * multiplier
        signature[0, i] = np.minimum.reduceat(permuted, starts)
        signature[1, i] = np.maximum.reduceat(permuted, starts)
    bands = signature.reshape(-1, len(sets))[: settings.bands * settings.rows].reshape(settings.bands, settings.rows, -1)
    keys = np.repeat(np.arange(1, settings.bands + 1, dtype=np.uint64)[:, None], len(sets), 1)
    for row in range(settings.rows):
        keys = mixed(keys * np.uint64(BASE) + bands[:, row])
    return keys.T


def _sketches(docs: DataFrame, settings: NearSettings) -> DataFrame:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                sets = shingle_sets(block, settings.words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(full, settings).view(np.int64) if full else ())
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(block.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "same", "keys"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, same binary, keys array<long>"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                sets = [s.view(np.int64) for s in shingle_sets(block, words)]
                ids = batch.column("node").slice(block.first, len(sets))
                yield pa.record_batch([ids, pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(hashed, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    sizes = F.size("left") + F.size("right")
    # 100 * both >= percent * (sizes - both), with one intersection
    return pairs.join(right, "v").join(left, "u").where(both * (100 + percent) >= sizes * percent).select("u", "v")


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (key, size, node, component) of buckets with more than one group; of equal buckets one is enough."""
    placed = buckets.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    content = F.struct(F.sum(F.xxhash64("node").cast("decimal(38,0)")), F.count("*"))
    found = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), content.alias("content")
    )
    return placed.join(found.where("low < high").groupBy("content").agg(F.min("key").alias("key"), F.first("size").alias("size")), "key")


def _links_between_groups(buckets: DataFrame, groups: DataFrame, sets: DataFrame, settings: NearSettings) -> DataFrame:
    """All links (u, v) between different groups of one bucket.

    Comparing happens inside tasks and only links leave them.  Large buckets are cut into
    pieces, and every two pieces meet, so a task holds two pieces of one bucket at a time.
    """
    pieces = F.floor(F.col("size") / PIECE) + 1
    mine, other = F.pmod(F.xxhash64("node"), pieces), F.col("other")
    members = stored(
        _open_buckets(buckets, groups)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        .select(F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)).alias("block"), "node", "component"),
        "open-buckets",
    )
    tasks = 1 + members.count() // (4 * PIECE)

    def linked(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block").combine_chunks()
        nodes, component, block = (rows.column(c).to_numpy() for c in ("node", "component", "block"))
        shingles = rows.column("shingles").combine_chunks()
        values, ends = shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())
        cuts = [*np.flatnonzero(np.diff(block, prepend=block[:1] - 1)), len(block)]
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            starts = np.concatenate(([0], ends[a : b - 1] - (ends[a - 1] if a else 0)))
            begin = ends[a - 1] if a else 0
            found.append(_links(nodes[a:b], component[a:b], values[begin : ends[b - 1]], starts, settings.percent))
        pairs = np.concatenate(found)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    full = members.join(sets, "node").withColumn("task", F.pmod("block", F.lit(tasks)))
    return full.groupBy("task").applyInArrow(linked, "u long, v long").distinct()


def _links(nodes: np.ndarray, component: np.ndarray, values: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of similar nodes of different components; ``starts`` says where each node's shingles begin."""
    sizes = np.diff(np.append(starts, len(values)))
    names, counts = np.unique(component, return_counts=True)
    if len(names) < 2:
        return np.zeros((0, 2), np.int64)
    codes = np.unique(values, return_inverse=True)[1]
    marked, found = np.zeros(len(values), bool), []
    for i in np.flatnonzero(component != names[counts.argmax()]):
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        near = (both * (100 + percent) >= (sizes + sizes[i]) * percent) & (component != component[i])
        found.extend((nodes[i], nodes[j]) for j in np.flatnonzero(near))
    return np.array(found, np.int64).reshape(-1, 2)


def near_duplicate_groups(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id of its group.

    Words are compared without regard to the case of A-Z.  Texts that are null or have no
    words are in no group but their own.  Rows that share an id count as one document of
    the graph.  Other columns are ignored; an empty table gives an empty result.
    """
    sketches = stored(_sketches(docs, settings), "sketches")
    nodes = sketches.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"), F.count("*").alias("copies")
    )
    members = nodes.select("node", "n", F.explode("keys").alias("key"))
    leaders = members.groupBy("key").agg(F.min(F.struct("node", "n")).alias("lead"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(leaders, "key").select("key", "node", "n", "lead"), "buckets")

    similar_size = F.least("n", "m") * 100 >= F.greatest("n", "m") * settings.percent
    first = (
        buckets.select(F.col("lead.node").alias("u"), F.col("lead.n").alias("m"), F.col("node").alias("v"), "n")
        .where((F.col("u") != F.col("v")) & similar_size)
        .select("u", "v")
        .distinct()
    )
    wanted = buckets.select("node").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node", "left_semi")
    sets = stored(_sets(texts, settings.words).dropDuplicates(["node"]), "shingles")
    links = stored(_confirmed(first, sets, settings.percent), "links")
    groups = connected_components(links)

    groups = connected_components(links.union(_links_between_groups(buckets, groups, sets, settings)))

    # Frequent texts are few and joined by broadcast, so that their copies don't meet in one task.
    often = F.col("copies") * FREQUENT > sketches.count()
    same = nodes.select("same", "node", often.alias("often")).join(groups, "node", "left").select("same", "often", F.coalesce("component", "node").alias("component_id"))
    frequent = stored(same.where("often").drop("often"), "frequent-texts")
    rows = sketches.select("doc_id", "n_shingles", "same")
    rare = rows.where("same is not null").join(F.broadcast(frequent), "same", "left_anti").join(same.where("not often").drop("often"), "same")
    placed = rows.join(F.broadcast(frequent), "same").unionByName(rare).select("doc_id", "n_shingles", "component_id")
    return placed.unionByName(rows.where("same is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """The documents with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs, settings)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_of_another")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_of_another"], "left_anti")
