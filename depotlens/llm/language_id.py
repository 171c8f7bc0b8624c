"""Language identification with a string kernel.

Two texts are as similar as the sets of short byte sequences that both hold, all
lengths blended and normalised by the sizes of the sets.  A sample of labelled texts
gives landmarks (Nyström's method), and ridge regression on the similarities to them
separates each language from the rest.  As the kernel is linear in the presence of
sequences, landmarks and regression fold into one matrix, and a batch of texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import LOWER_WEIGHTS

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``sample`` is about how many labelled texts of each language the model learns from.

    At most ``languages`` labels, the most frequent ones, are learned.  Texts below
    ``telling`` characters are too short to be told from junk.  Texts above ``piece`` bytes
    are scored in equal pieces of at most that size.  A text is in no learned language if its
    score is below ``least``: texts that a language's classifier accepts score above 0.5.
    """

    lengths: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 12
    sample: int = 400
    languages: int = 200
    landmarks: int = 256
    ridge: float = 0.1
    telling: int = 50
    piece: int = 4096
    least: float = 0.42


def presence(column: pa.Array, settings: LanguageSettings) -> Iterator[np.ndarray]:
    """Rows of 0 and 1: which hashed byte sequences each text holds.  A-Z count as a-z."""
    width = 1 << settings.bits
    column = pc.fill_null(column, "").cast(pa.large_string())
    for at in range(0, len(column), 128):
        part = column.slice(at, 128)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        ends, found = offsets[1:] - offsets[0], np.zeros((len(part), len(settings.lengths), width), np.float32)
        for first, last, rows in _runs(offsets - offsets[0]):
            codes = (LOWER_WEIGHTS[data[first:last]] >> np.uint64(20)).astype(np.uint32)
            text = np.repeat(np.arange(rows.start, rows.stop), np.diff(offsets)[rows])
            rolled = codes.copy()
            for length in range(1, max(settings.lengths) + 1):
                if length > 1:
                    rolled = rolled[:-1] * np.uint32(0x9E3779B1) + codes[length - 1 :]
                if length in settings.lengths and len(rolled):
                    own = text[: len(rolled)]
                    inside = np.arange(first + length, first + length + len(rolled)) <= ends[own]
                    slot = (rolled * np.uint32(0x85EBCA6B)) >> np.uint32(32 - settings.bits)
                    found[own[inside], settings.lengths.index(length), slot[inside]] = 1
        yield found.reshape(len(part), -1)


def _runs(offsets: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int, slice]]:
    """Neighbouring texts of about ``size`` bytes together."""
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield int(offsets[row]), int(offsets[stop]), slice(row, stop)
        row = stop


def in_pieces(column: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Every text cut into equal pieces of at most ``size`` bytes, and where each text's pieces begin.

    A long text holds nearly all short sequences, so only its parts tell languages apart.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // size))
    starts, text = np.cumsum(counts) - counts, np.repeat(np.arange(len(column)), counts)
    cuts = offsets[text] + lengths[text] * (np.arange(len(text)) - starts[text]) // counts[text]
    buffers = [None, pa.py_buffer(np.append(cuts, offsets[-1])), column.buffers()[2]]
    return pa.LargeStringArray.from_buffers(len(text), *buffers[1:]), starts


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column for each of ``languages``."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and a score from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        if not len(column):
            return [], np.zeros(0)
        scores, (pieces, starts) = [], in_pieces(column, self.settings.piece)
        for found in presence(pieces, self.settings):
            size = np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
            scores.append(found @ self.weights / size)
        scores = np.add.reduceat(np.concatenate(scores), starts) / np.diff(starts, append=len(pieces))[:, None]
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = scores.argmax(1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
        return names, np.where(letters, np.clip((scores.max(1) + 1) / 2, 0, 1), 0.0)


def fit_languages(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learns from the columns doc_id, text and lang; rows without text or label are left out.

    Counts cover all rows.  The model itself is fitted on a sample whose size depends
    only on ``settings``: texts are chosen by a hash of their id and reach the driver as
    presence bits, however long they are.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(settings.languages).collect()
    if not counts:
        return LanguageModel(settings, (), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, settings.sample / r["count"]))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for found in presence(batch.column("text"), settings) for row in np.packbits(found > 0, 1)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), pa.array(packed, pa.binary())], ["doc_id", "lang", "bits"])

    sampled = labelled.withColumn("doc_id", F.col("doc_id").cast("long")).where(chance < share[F.col("lang")])
    rows = sampled.mapInArrow(bits, "doc_id long, lang string, bits binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.bits))
    languages = tuple(sorted({r.lang for r in rows}))
    if not rows:
        return LanguageModel(settings, (), np.zeros((0, 0)))
    texts = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), 1).astype(np.float32)
    texts /= np.sqrt(np.maximum(texts.sum(1, keepdims=True), 1))
    chosen = np.random.Generator(np.random.PCG64(3)).permutation(len(rows))[: settings.landmarks]
    landmarks = texts[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = (texts @ landmarks.T) @ root
    goals = np.where(np.array([r.lang for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + settings.ridge * np.eye(len(chosen)), features.T @ goals)
    return LanguageModel(settings, languages, (landmarks.T @ (root @ solved)).astype(np.float32))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``; ``und`` and 0 for texts that are null or have no letter."""

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = model.predict(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which models never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def in_known_language(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> DataFrame:
    """The documents with text in some language; those that are null or hold no letter go.

    So do texts, but for very short ones, that resemble none of the learned languages.  Without
    labels, all texts with letters stay.  Repeated rows stay repeated.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), settings)
    letters = F.col("text").rlike(r"\p{L}")
    if not model.languages:
        return docs.where(letters)
    return docs.where(letters & ((F.length("text") < settings.telling) | (predicted_language(model, F.col("text"))["score"] >= settings.least)))
