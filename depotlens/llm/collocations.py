"""Phrases whose words belong together, mined from stripes of next words.

A stripe belongs to the beginning of a phrase (its prefix) and counts every word that
follows there.  Tasks build stripes of their own texts, and stripes of one prefix are
merged word by word.  They then hold all that scoring needs: how often each extension
of a prefix occurs, how often the prefix itself does (its entry one level up), and how
much of it its most frequent extension explains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import stored
from depotlens.llm.words import cut_words

UNKNOWN = "und"
#: Bytes of text whose stripes a task builds at a time.
BLOCK = 3 << 20
#: Pieces that the stripe of a first word, and that of all single words, is dealt to by
#: the hash of the next word, so that no frequent word loads one task.
PIECES, SINGLE_PIECES = 16, 1024
_SPACE, _BREAK = np.isin(np.arange(256), [9, 32]), np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
STRIPES = "lang string, first string, piece int, stripe string"


@dataclass(frozen=True)
class PhraseSettings:
    """Phrases of 2 to ``words`` words with ``least`` occurrences.

    A phrase is dropped if a longer one that holds it occurs in at least ``percent`` of
    its places.  Each language keeps its ``top`` phrases.
    """

    words: int = 3
    least: int = 10
    percent: int = 50
    top: int = 2000


def word_table(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order (A-Z lower-cased), the number of each one's text, and of its piece."""
    words, starts, edges, data = cut_words(texts, _SPACE | _BREAK, _LOWER)
    text = np.searchsorted(edges, starts, "right") - 1
    return words, text, text + np.cumsum(_BREAK[data])[starts]


def stripes(texts: pa.Array, langs: pa.Array, longest: int) -> pa.RecordBatch:
    """One stripe for every first word: how often each run of up to ``longest - 1`` words follows it.

    A stripe is a text with a line for each run, its count first.  A run is shorter only
    where its piece of text ends.  Two more kinds of stripes have no first word: they count
    single words, and (as the empty run) all words of a language.
    """
    words, text, piece = word_table(texts)
    langs, words = pc.fill_null(langs, UNKNOWN).dictionary_encode(), words.dictionary_encode()
    lang, code = langs.indices.to_numpy().astype(np.int64)[text], words.indices.to_numpy().astype(np.int64)
    known, end = words.dictionary.cast(pa.string()), len(words.dictionary)
    totals = np.bincount(lang, minlength=len(langs.dictionary))
    every = np.arange(len(totals))
    tables = [_rows(langs, every, None, every * 0, every, pa.array([""] * len(totals), pa.string()), totals)]
    if end:
        dealt = np.fromiter(map(zlib.crc32, words.dictionary.to_pylist()), np.int64, end) % SINGLE_PIECES
        single, counts = np.unique((lang * SINGLE_PIECES + dealt[code]) * end + code, return_counts=True)
        stripe, word = np.divmod(single, end)
        owner, piece_of = np.divmod(stripe, SINGLE_PIECES)
        tables.append(_rows(langs, owner, None, piece_of, stripe, known.take(pa.array(word)), counts))
        dealt = np.append(dealt % PIECES, 0)
        following = np.searchsorted(piece, piece, "right") - 1 - np.arange(len(piece))  # words left in the piece
        at = np.flatnonzero(following)
        run, parts = (lang * end + code)[at], []
        for size in range(1, longest):
            follower = np.where(following[at] >= size, code[np.minimum(at + size, len(code) - 1)], end)
            place = run * PIECES + dealt[follower] if size == 1 else run
            found, run, counts = np.unique(place * (end + 1) + follower, return_inverse=True, return_counts=True)
            before, follower = np.divmod(found, end + 1)
            parts = [part[before] for part in parts] if size > 1 else [before]
            parts.append(follower)
        stripe, *followers = parts
        parts = [pc.take(known, pa.array(f, mask=f == end)) for f in followers]
        runs = pc.ascii_rtrim(pc.binary_join_element_wise(*parts, " ", null_handling="replace"), " ")
        owner, first = np.divmod(stripe // PIECES, end)
        tables.append(_rows(langs, owner, known.take(pa.array(first)), stripe % PIECES, stripe, runs, counts))
    return pa.Table.from_batches(tables).combine_chunks().to_batches()[0]


def _rows(langs, lang, first, piece, stripe, runs, counts) -> pa.RecordBatch:
    """Neighbouring entries of one ``stripe`` in one row."""
    cuts = np.flatnonzero(np.diff(stripe, prepend=-1))
    lines = pc.binary_join_element_wise(pa.array(counts).cast(pa.string()), runs, " ")
    return pa.record_batch(
        [
            langs.dictionary.take(pa.array(lang[cuts])).cast(pa.string()),
            pa.nulls(len(cuts), pa.string()) if first is None else first.take(pa.array(cuts)),
            pa.array(piece[cuts], pa.int32()),
            pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(cuts, len(stripe)), pa.int32()), lines), "\n"),
        ],
        ["lang", "first", "piece", "stripe"],
    )


def phrase_counts(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    """(lang, phrase, n) of all phrases with enough occurrences; the empty phrase counts all words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * BLOCK / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield stripes(part.column("text"), part.column("lang"), settings.words)

    built = docs.select("text", F.col("lang").cast("string")).mapInArrow(build, STRIPES).repartition("lang", "first", "piece")
    lines = built.select("lang", "first", "piece", F.explode(F.split("stripe", "\n")).alias("line"))
    count, run = F.substring_index("line", " ", 1).cast("long"), F.expr("substr(line, instr(line, ' ') + 1)")
    runs = lines.select("lang", "first", "piece", run.alias("run"), count.alias("n"))
    # A run also counts for the shorter ones that it begins with.  All of them lie in one piece.
    begins = [F.substring_index("run", " ", k) for k in range(1, settings.words)]
    begins = F.array(begins[0], *[F.when(shorter != F.col("run"), begin) for shorter, begin in zip(begins, begins[1:])])
    counted = (
        runs.select("lang", "first", "piece", F.explode(begins).alias("run"), "n")
        .where("run is not null")
        .groupBy("lang", "first", "piece", "run")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= settings.least) | (F.col("run") == ""))
    )
    return counted.select("lang", F.when(F.col("first").isNull(), F.col("run")).otherwise(F.concat_ws(" ", "first", "run")).alias("phrase"), "n")


def mine_phrases(docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The phrases of each language whose parts rarely occur without each other.

    One row per phrase: lang, rank (from 1), phrase (words joined by a space), a (its
    occurrences), l and r (those of its two parts), n (all words of the language) and
    score, a million times a * a / (l * r), rounded down.  Of several ways to cut a phrase in
    two, the lowest score counts, then the shortest first part.  Phrases do not cross
    ``. , ; : ! ?`` or line ends.

    Null texts are empty, a null language counts as ``und``; repeated rows count each
    time; other columns are ignored; an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, settings), "phrases")
    size = F.size(F.split("phrase", " "))
    found = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    # What holds for any longer phrase holds for one that is a single word longer.
    shorter = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    longer = found.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * settings.percent))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail")
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select(
        "lang", "phrase", "a", "k", "l", "r", (exact["a"] * exact["a"] * 1_000_000).alias("above"), (exact["l"] * exact["r"]).alias("below")
    )
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    # Ranked in parts first, so that no language has to be sorted in one task.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    ahead = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order))
    best = best.withColumn("rank", ahead).where(F.col("rank") <= settings.top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= settings.top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
