"""Removing passages that repeat across documents, by compacting a de Bruijn graph.

Every window of ``width`` words is an edge between its first and last ``width - 1``
words.  An edge repeats if an earlier document, one with a smaller id, has it too.
Neighbouring edges mostly share their smallest short word sequence, so dealing edges
out by it keeps stretches of a document together: a task finds the repeated edges of
its share of the graph and compacts those that follow each other in both documents
into one path, with its coordinates in both.  A join brings the paths to their
documents, where they merge into the full spans.

Edges that repeat within one block of input are settled there, so a passage that a
third of all documents hold is dealt out once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import Block, blocks, mixed, sequences, text_of_word, whole_sequences

PATHS = "doc_id long, first_word int, edges int, source_id long, source_word int"


@dataclass(frozen=True)
class RepeatSettings:
    """``width`` words make an edge; ``shared`` words choose its task; ``share`` is about a task's edges."""

    width: int = 13
    shared: int = 5
    share: int = 1_000_000
    block_bytes: int = 1 << 22


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _firsts(edges: np.ndarray, docs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each edge, the smallest document that has it, and one of its places there."""
    order = np.argsort(edges, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(edges[order]) != 0)))
    sizes = np.diff(np.append(starts, len(edges)))
    low = np.minimum.reduceat(docs[order], starts)
    places = np.where(docs[order] == np.repeat(low, sizes), words[order], np.iinfo(np.int32).max)
    first, place = np.empty_like(docs), np.empty_like(words)
    first[order] = np.repeat(low, sizes)
    place[order] = np.repeat(np.minimum.reduceat(places, starts), sizes)
    return first, place


def _paths(docs: np.ndarray, words: np.ndarray, sources: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Compacts edges that follow each other in the document and in its source."""
    if not len(docs):
        return [docs, words, words, sources, places]
    same = (np.diff(docs) == 0) & (np.diff(sources) == 0) & (np.diff(words) == 1) & (np.diff(places) == 1)
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    lengths = np.diff(np.append(starts, len(docs))).astype(np.int32)
    return [docs[starts], words[starts], lengths, sources[starts], places[starts]]


def _dealt(block: Block, ids: np.ndarray, shares: int, settings: RepeatSettings) -> Iterator[list]:
    """Rows of (share, edges, stretches, settled paths) of a block."""
    whole = np.flatnonzero(whole_sequences(block, settings.width))
    if not len(whole):
        return
    edges = sequences(block.hashes, settings.width)[whole]
    text = text_of_word(block)[whole]
    docs, words = ids[text], (whole - block.bounds[text]).astype(np.int32)
    nearby = _smallest(sequences(block.hashes, settings.shared), settings.width - settings.shared + 1)
    share = (mixed(nearby[whole]) % np.uint64(shares)).astype(np.int64)

    sources, places = _firsts(edges, docs, words)
    settled = sources < docs
    paths = _paths(docs[settled], words[settled], sources[settled], places[settled])
    edges, docs, words, share = (x[~settled] for x in (edges, docs, words, share))

    order = np.argsort(share, kind="stable")
    edges, docs, words, share = (x[order] for x in (edges, docs, words, share))
    joined = (np.diff(share) == 0) & (np.diff(docs) == 0) & (np.diff(words) == 1)
    starts = np.flatnonzero(np.concatenate(([True], ~joined)))
    lengths = np.diff(np.append(starts, len(edges)))
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(share) != 0)))
    for a, b in zip(cuts, np.append(cuts[1:], len(edges)), strict=True):
        i, j = np.searchsorted(starts, (a, b))
        stretches = np.rec.fromarrays([docs[starts[i:j]], words[starts[i:j]], lengths[i:j].astype(np.int32)])
        yield [int(share[a]), edges[a:b].tobytes(), stretches.tobytes(), b""]
    if len(paths[0]):
        yield [int(mixed(edges[:1])[0] % np.uint64(shares)) if len(edges) else 0, b"", b"", np.rec.fromarrays(paths).tobytes()]


STRETCH = np.dtype([("doc_id", np.int64), ("word", np.int32), ("length", np.int32)])
PATH = np.dtype([("doc_id", np.int64), ("first_word", np.int32), ("edges", np.int32), ("source_id", np.int64), ("source_word", np.int32)])


def _repeated(rows: pa.Table) -> pa.Table:
    """Paths of repeated edges in one share of the graph, and those that were settled before."""
    joined = {c: b"".join(rows.column(c).to_pylist()) for c in ("edges", "stretches", "settled")}
    edges, stretches = np.frombuffer(joined["edges"], np.uint64), np.frombuffer(joined["stretches"], STRETCH)
    settled = np.frombuffer(joined["settled"], PATH)
    found = [settled[n] for n in PATH.names]
    if len(edges):
        lengths = stretches["length"]
        docs = np.repeat(stretches["doc_id"], lengths)
        begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
        words = (np.repeat(stretches["word"], lengths) + np.arange(len(edges)) - begins).astype(np.int32)
        sources, places = _firsts(edges, docs, words)
        later = sources < docs
        paths = _paths(docs[later], words[later], sources[later], places[later])
        found = [np.concatenate(pair) for pair in zip(found, paths, strict=True)]
    return pa.table([pa.array(np.ascontiguousarray(c)) for c in found], list(PATH.names))


def repeated_paths(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """Stretches of edges that a document with a smaller id has too.

    Returns doc_id, first_word, edges (so many windows start there in a row), source_id
    and source_word, the place of the first one in the earlier document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + size // (6 * settings.share)  # a word and its space take about six bytes

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text"), size=settings.block_bytes):
                rows = list(_dealt(block, ids[block.first : block.first + len(block.bounds) - 1], shares, settings))
                if rows:
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.record_batch(columns, ["share", "edges", "stretches", "settled"])

    shared = docs.mapInArrow(dealt, "share long, edges binary, stretches binary, settled binary")
    return shared.groupBy("share").applyInArrow(_repeated, PATHS)


def remove_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the other words joined by spaces.

    A word goes if any window over it repeats.  Null texts have no words.  Rows that
    share an id are the same document, so they do not repeat each other.  Other columns
    are ignored; an empty table gives an empty result.
    """
    paths = repeated_paths(docs, settings).groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "edges")).alias("paths"))
    width = settings.width

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), paths, strict=True):
            words = (text or "").encode().split()
            if found.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                starts, edges = (found.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + edges + width - 1, -1)
                kept = list(compress(words, (np.cumsum(gone) == 0).tolist()))
            else:
                kept = words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_words", "n_removed", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(paths, "doc_id", "left")
    return joined.select("doc_id", cut("text", "paths").alias("cut")).select("doc_id", "cut.*")
