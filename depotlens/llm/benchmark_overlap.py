"""Finding passages of a benchmark in documents, a few changed words included.

Windows of every document are compared with windows of every item by edit distance
over words.  A random walk turns edit distance into Hamming distance: it reads words
from a window's start on and, at each step, moves to the next word or stays, as a
random bit of the present word says.  Walks over similar windows soon read the same
words at the same steps again.  Keys made of a few random steps then meet in a hash
table, and there are as many walks as the wanted recall takes.  Every meeting is
confirmed by the exact edit distance.

Documents are read at every ``stride``-th word only.  Items are entered with a window
from each of their words, so any part of an item that is left intact can meet a
document's window, wherever it stands.

Items of a few words have no room for edits.  Their exact copies are found by the hash
of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import BASE, Block, blocks, mixed, sequences, text_of_word, whole_sequences

PASSAGES = "array<struct<item_id:long,first_word:int,n_words:int,edits:int>>"


@dataclass(frozen=True)
class OverlapSettings:
    """``edits`` is the share of an item's words that may differ.

    Passages with all edits that are allowed are found with a chance of ``recall`` at
    least, whatever their length; the number of walks follows from it.

    A window is a walk of ``span`` steps, about half as many words.  Each walk gives
    ``keys`` keys of ``steps`` steps; those that read fewer than ``places`` words of an
    item are too common to enter.  Items with fewer than ``least_words`` words are found
    by exact copies only.
    """

    edits: float = 0.2
    recall: float = 0.97
    stride: int = 4
    least_words: int = 8
    span: int = 9
    keys: int = 4
    steps: int = 4
    places: int = 3
    items_at_once: int = 5_000


class _Walks:
    """Keys of windows: the steps that are sampled from each walk."""

    def __init__(self, settings: OverlapSettings):
        self.settings, self.rng = settings, np.random.Generator(np.random.PCG64(17))
        self.walks: list[tuple[np.uint64, list[list[int]]]] = []

    def add(self) -> None:
        s = self.settings
        samples = [sorted(self.rng.choice(s.span, s.steps, replace=False).tolist()) for _ in range(s.keys)]
        self.walks.append((self.rng.integers(1, 1 << 63, dtype=np.uint64), samples))

    def keys(self, words: np.ndarray, starts: np.ndarray, first: int = 0) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Keys of the windows at ``starts``, and the places they read, for the walks from ``first`` on.

        ``words`` are hashes, and 0 holds a walk for good.
        """
        for number, (salt, samples) in enumerate(self.walks[first:], first):
            bits = np.where(words == 0, np.uint64(0), mixed(words ^ salt))
            places = [starts]
            for step in range(self.settings.span - 1):
                at = places[-1]
                places.append(at + ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64))
            read = [words[at] for at in places]
            for k, steps in enumerate(samples):
                key = np.full(len(starts), number * self.settings.keys + k, np.uint64)
                for step in steps:
                    key *= np.uint64(BASE)
                    key += read[step]
                yield mixed(key), [places[step] for step in steps]

    def entered(self, words: np.ndarray, starts: np.ndarray, first: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of items, and the numbers of their windows, without those that read too few words."""
        for key, places in self.keys(words, starts, first):
            read = 1 + sum((b > a).astype(np.int64) for a, b in zip(places[:-1], places[1:], strict=True))
            telling = np.flatnonzero((read >= self.settings.places) & (words[places[-1]] != 0))
            yield key[telling], telling


@lru_cache(maxsize=8)
def _enough_walks(settings: OverlapSettings, trials: int = 1_000, most: int = 64) -> _Walks:
    """As many walks as reach the wanted recall on random passages with all edits that are allowed.

    Short items are the hardest, as fewer windows fit into them.
    """
    walks, rng = _Walks(settings), np.random.Generator(np.random.PCG64(19))
    tests = [_planted(rng, size, settings, trials) for size in range(settings.least_words, 2 * settings.least_words)]
    found = np.zeros((len(tests), trials), bool)
    while found.mean(1).min() < settings.recall:
        if len(walks.walks) == most:
            raise ValueError(f"{most} walks find {found.mean(1).min():.3f} of the passages, not {settings.recall}: lower stride, steps or places")
        walks.add()
        first = len(walks.walks) - 1
        for hits, (items, texts, starts, owner) in zip(found, tests, strict=True):
            entered = walks.entered(items, np.flatnonzero(items), first)
            for (keys, _), (own, _) in zip(walks.keys(texts, starts, first), entered, strict=True):
                hits[owner[np.isin(keys, own)]] = True
    return walks


def _planted(rng: np.random.Generator, size: int, settings: OverlapSettings, trials: int) -> tuple[np.ndarray, ...]:
    """Random items, texts that hold them with edits, and the starts and numbers of the texts' windows."""
    items = rng.integers(1, 1 << 63, (trials, size + 1), np.uint64)
    items[:, -1] = 0
    texts, starts, owner = [], [], []
    at = 0
    for i, item in enumerate(items):
        words = item[:-1].tolist()
        for _ in range(int(settings.edits * size)):
            place, kind, other = int(rng.integers(len(words))), rng.integers(3), int(rng.integers(1, 1 << 63))
            words[place : place + 1] = ([], [other], [words[place], other])[kind]
        around = rng.integers(1, 1 << 63, settings.stride + settings.span, np.uint64).tolist()
        before = int(rng.integers(settings.stride))
        text = [*around[:before], *words, *around[before:], 0]
        windows = np.arange(at, at + len(text) - 1, settings.stride)
        texts += text
        starts.append(windows)
        owner.append(np.full(len(windows), i))
        at += len(text)
    return items.ravel(), np.array(texts, np.uint64), np.concatenate(starts), np.concatenate(owner)


class _Items:
    """Hash table of the windows of a bounded number of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], settings: OverlapSettings):
        self.items, self.settings, self.walks = items, settings, _enough_walks(settings)
        self.vocabulary = [set(words.tolist()) for _, words in items]
        padded = np.concatenate([np.append(words, np.uint64(0)) for _, words in items])
        sizes = np.array([len(words) for _, words in items])
        owner = np.repeat(np.arange(len(items)), sizes)
        starts = np.flatnonzero(padded)
        offset = np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys, who = (np.concatenate(x) for x in zip(*self.walks.entered(padded, starts), strict=True))
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.offset = keys[order], owner[who[order]], offset[who[order]]
        bits = max(20, len(keys).bit_length() + 3)
        self.unseen = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[(self.keys >> self.unseen).astype(np.int64)] = True

    def _regions(self, met: np.ndarray) -> list[list[int]]:
        """Joins starts that differ by no more than an item's edits: (text, item, first start, last start)."""
        regions: list[list[int]] = []
        for t, owner, start in met.tolist():
            reach = int(self.settings.edits * len(self.items[owner][1]))
            if regions and regions[-1][:2] == [t, owner] and start <= regions[-1][2] + reach:
                regions[-1][3] = start
            else:
                regions.append([t, owner, start, start])
        return regions

    def passages(self, block: Block) -> list[list[tuple[int, int, int, int]]]:
        """For each text of the block, its confirmed (item, first word, words, edits)."""
        counts = np.diff(block.bounds)
        texts = len(counts)
        # A zero after each text keeps walks inside it.
        words = np.zeros(len(block.hashes) + texts + 1, np.uint64)
        shift = np.repeat(np.arange(texts), counts)
        words[np.arange(len(block.hashes)) + shift] = np.maximum(block.hashes, np.uint64(1))
        begins = block.bounds[:-1] + np.arange(texts)
        per_text = -(-counts // self.settings.stride)
        text = np.repeat(np.arange(texts), per_text)
        step = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        starts = begins[text] + step * self.settings.stride
        met = [np.zeros((0, 3), np.int64)]
        for keys, _ in self.walks.keys(words, starts) if len(starts) else ():
            likely = np.flatnonzero(self.seen[(keys >> self.unseen).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, keys[likely], side) for side in ("left", "right"))
            times = high - low
            window = np.repeat(likely, times)
            entry = np.arange(len(window)) + np.repeat(low - np.cumsum(times) + times, times)
            place = starts[window] - begins[text[window]] - self.offset[entry]
            met.append(np.stack((text[window], self.owner[entry], place), 1))
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in range(texts)]
        vocabulary = self.vocabulary
        for t, owner, start, last in self._regions(np.unique(np.concatenate(met), axis=0)):
            item, wanted = self.items[owner]
            middle = start + len(wanted) // 2
            known = next((p for p in found[t] if p[0] == item and p[1] <= middle < p[1] + p[2]), None)
            if known and known[3] == 0:
                continue
            limit = int(self.settings.edits * len(wanted))
            low = max(0, start - limit)
            own = block.hashes[block.bounds[t] + low : min(block.bounds[t + 1], block.bounds[t] + last + len(wanted) + limit)]
            if len(vocabulary[owner].difference(own.tolist())) > limit:  # each missing word costs an edit
                continue
            edits, a, b = best_match(np.maximum(own, np.uint64(1)), wanted)
            if edits <= limit and (known is None or edits < known[3]):
                found[t] = [p for p in found[t] if p is not known] + [(item, low + a, b - a, edits)]
        return found


class _ShortItems:
    """Hashes of whole items, by their number of words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.tables = []
        for size in sorted({len(words) for _, words in items}):
            entries = sorted({(int(sequences(words, size)[0]), item) for item, words in items if len(words) == size})
            self.tables.append((size, np.array([key for key, _ in entries], np.uint64), [item for _, item in entries]))

    def passages(self, block: Block) -> list[list[tuple[int, int, int, int]]]:
        """For each text of the block, all exact copies: (item, first word, words, 0)."""
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(block.bounds) - 1)]
        hashes, text = np.maximum(block.hashes, np.uint64(1)), text_of_word(block)
        for size, keys, items in self.tables:
            own = sequences(hashes, size)
            low, high = (np.searchsorted(keys, own, side) for side in ("left", "right"))
            for at in np.flatnonzero((high > low) & whole_sequences(block, size)[: len(own)]):
                t = text[at]
                found[t] += [(items[i], int(at - block.bounds[t]), size, 0) for i in range(low[at], high[at])]
        return found


def best_match(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance between ``item`` and any part of ``text``, and that part's start and end."""
    places = np.arange(len(text) + 1)
    row, begin = np.zeros(len(text) + 1, np.int64), places
    for i, word in enumerate(item):
        changed = np.concatenate(([i + 1], row[:-1] + (text != word)))
        removed = row + 1
        best, origin = np.minimum(changed, removed), np.where(changed <= removed, np.concatenate(([0], begin[:-1])), begin)
        # Words of the text that the item lacks: carry the best value to the right.
        level = best - places
        low = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == low, places, 0))
        row, begin = low + places, origin[source]
    end = int(np.argmin(row))
    return int(row[end]), int(begin[end]), end


def _item_blocks(benchmark: DataFrame, settings: OverlapSettings) -> Iterator[_Items | _ShortItems]:
    """The benchmark in parts of a bounded number of items, each collected on its own."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    text = F.trim(F.regexp_replace(text, r"[\t\n\x0B\f\r ]+", " ")).alias("text")  # as words are compared
    items = benchmark.select(F.col("item_id").cast("long"), text).where("text is not null and item_id is not null").distinct()
    parts = -(-items.count() // settings.items_at_once) * 2
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        long, short = [], []
        for block in blocks(pa.array([r.text for r in rows], pa.string()), lower=True):
            for i, (a, b) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)):
                if b > a:
                    kind = long if b - a >= settings.least_words else short
                    kind.append((rows[block.first + i].item_id, np.maximum(block.hashes[a:b], np.uint64(1))))
        if long:
            yield _Items(long, settings)
        if short:
            yield _ShortItems(short)


def benchmark_passages(benchmark: DataFrame, text: Column, settings: OverlapSettings = OverlapSettings()) -> Column:
    """Benchmark passages inside ``text``: an array of item_id, first_word, n_words and edits.

    Positions count words.  Texts and items that are null or have no words match nothing.
    """

    def search(items: _Items | _ShortItems) -> Column:
        @F.arrow_udf(PASSAGES)
        def found(column: pa.Array) -> pa.Array:
            rows = [row for block in blocks(column, lower=True) for row in items.passages(block)]
            names = ("item_id", "first_word", "n_words", "edits")
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in names[1:])]))
            return pa.array([[dict(zip(names, p, strict=True)) for p in row] for row in rows], kind)

        return found(text)

    searches = [search(items) for items in _item_blocks(benchmark, settings)]
    return F.concat(*searches) if searches else F.expr(f"cast(array() as {PASSAGES})")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()) -> DataFrame:
    """One row per passage: doc_id, item_id, first_word, n_words, edits.

    Other columns are ignored; repeated documents repeat their rows; empty tables give an
    empty result.
    """
    found = benchmark_passages(benchmark, F.col("text"), settings)
    return docs.select("doc_id", "text").select("doc_id", F.inline(found))


def without_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings(), telling_words: int = 4
) -> DataFrame:
    """The documents that hold no benchmark passage of ``telling_words`` words or more.

    Shorter ones, such as the answer "yes", stand in ordinary texts too.
    """
    found = benchmark_passages(benchmark, F.col("text"), settings)
    return docs.where(~F.exists(found, lambda p: p["n_words"] >= telling_words))
