"""Grouping the spelling variants of a corpus by composing automata.

The vocabulary is an acceptor.  Composed with a transducer that makes exactly one edit,
and with the acceptor again, it accepts all pairs of words that are one edit apart.

One edit leaves the first or the second half of a word alone.  So words of about the same
length that leave the start by the same half form a partition with a small acceptor of
its own, and a mirrored set of partitions shares second halves.  Partitions are searched
apart from each other, and no word is compared with the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import stored
from depotlens.llm.url_rules import LOWER, UPPER

LETTERS = r"[A-Za-zÀ-ÿ]"


class Acceptor:
    """The smallest acceptor of some words: per state, its arcs and whether a word may end there."""

    def __init__(self, words: list[str]):
        """``words`` are sorted and distinct."""
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # of the latest word, still open

        def close(depth: int, word: str) -> None:
            while len(path) > depth + 1:
                arcs, final = path.pop()
                path[-1][0][word[len(path) - 1]] = self._state(arcs, final, known)

        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            close(shared, before)
            path.extend(({}, False) for _ in word[shared:])
            path[-1] = (path[-1][0], True)
            before = word
        close(0, before)
        self.start = self._state(*path[0], known)

    def _state(self, arcs: dict[str, int], final: bool, known: dict[tuple, int]) -> int:
        """States with the same future are one."""
        state = known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return state

    def common(self, one: int, other: int, without: str = "") -> list[str]:
        """All word ends that both states accept, but those that begin with ``without``."""
        found, open_ends = [], [(one, other, None)]
        while open_ends:
            one, other, taken = open_ends.pop()
            if self.final[one] and self.final[other]:
                letters, step = [], taken
                while step:
                    letters.append(step[0])
                    step = step[1]
                found.append("".join(reversed(letters)))
            for letter in self.arcs[one].keys() & self.arcs[other].keys():
                if taken or letter != without:
                    open_ends.append((self.arcs[one][letter], self.arcs[other][letter], (letter, taken)))
        return found

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of word ends from ``state`` whose first letter is replaced or inserted."""
        arcs = sorted(self.arcs[state].items())
        replaced = [(a + end, b + end) for i, (a, p) in enumerate(arcs) for b, q in arcs[i + 1 :] for end in self.common(p, q)]
        # A letter inserted next to an equal one counts at the last place only.
        return replaced + [(end, a + end) for a, p in arcs for end in self.common(state, p, without=a)]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Every pair of the given sorted words with one inserted, deleted or replaced letter between them, once."""
    accepted = Acceptor(words)
    edits: dict[int, list[tuple[str, str]]] = {}
    # Beginnings that several words share: a range of words, their common length and the state it leads to.
    shared = [(0, len(words), 0, accepted.start)]
    while shared:
        first, last, depth, state = shared.pop()
        if state not in edits:
            edits[state] = accepted.edits(state)
        begin = words[first][:depth] if edits[state] else ""
        yield from ((begin + a, begin + b) for a, b in edits[state])
        at = first + (len(words[first]) == depth)
        while at < last:
            letter, stop = words[at][depth], at + 1
            while stop < last and words[stop][depth] == letter:
                stop += 1
            if stop - at > 1:
                shared.append((at, stop, depth + 1, accepted.arcs[state][letter]))
            at = stop


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) of runs of Latin letters in ``text``, with A-Z lower-cased.

    Words are kept from ``shortest`` letters and ``least`` occurrences on.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _partitions(words: DataFrame, shortest: int) -> DataFrame:
    """Each word in the partitions of its two halves, once with words as long or longer by one and once as the longer."""

    def place(size: Column) -> Column:
        half = F.floor(size / 2).cast("int")
        return F.array(
            F.struct(size.alias("size"), F.lit(True).alias("front"), F.left("word", half).alias("half")),
            F.struct(size.alias("size"), F.lit(False).alias("front"), F.right("word", size - half).alias("half")),
        )

    size = F.length("word")
    both = F.concat(place(size), F.when(size > shortest, place(size - 1)).otherwise(F.array().cast("array<struct<size:int,front:boolean,half:string>>")))
    return words.select("word", "n", F.inline(both))


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """(word, near, near_n) for every two words one edit apart, in both directions."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[str, str, int]] = []
        for (size, front, half), members in groupby(rows, lambda row: row[2:]):
            counts = {word: n for word, n, *_ in members}
            if len(counts) == 1:
                continue
            cut = size // 2
            if front:
                pairs = ((half + a, half + b) for a, b in one_edit_pairs(sorted(w[cut:] for w in counts)))
            else:
                pairs = ((a + half, b + half) for a, b in one_edit_pairs(sorted(w[: -len(half)] for w in counts)))
            for a, b in pairs:
                # Two longer words meet among their own length; a shared front half is searched as such.
                if min(len(a), len(b)) == size and (front or a[:cut] != b[:cut]):
                    found += (a, b, counts[b]), (b, a, counts[a])
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    key = ["size", "front", "half"]
    dealt = _partitions(words, shortest).repartition(*key).sortWithinPartitions(*key)
    return dealt.mapInArrow(searched, "word string, near string, near_n long")


def _pairs(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    types = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    columns = zip(*found, strict=True) if found else [[]] * 3
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _roots(forms: DataFrame, most: int, least: int, times: int) -> DataFrame:
    """(word, root) at the end of each chain of forms.

    A form is ``times`` as frequent as its word, which bounds the length of chains.  Each
    round doubles the steps that a row has taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    steps = log(max(most / least, 1), times) + 1
    for _ in range(int(log2(steps)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Each word of a corpus with the more frequent spelling that it is probably a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``shortest`` letters and
    ``least`` occurrences.  Words are near if one inserted, deleted or replaced letter lies
    between them.  Columns: word; form, the most frequent near word (the first in
    code-point order of several) if it occurs ``times`` as often, else null; root, at the end
    of the chain of forms, or the word itself; n, its occurrences; n_near, its number of near
    words; form_n, those of the form.

    Null texts have no words; repeated rows count each time; other columns are ignored; an
    empty table gives no rows.
    """
    words = stored(count_words(docs, shortest, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words, shortest).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= F.col("n") * times
    found = stored(
        words.join(near, "word", "left").select(
            "word", F.when(clear, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    most = words.agg(F.max("n")).first()[0] or least
    roots = _roots(found.where("form is not null"), most, least, times)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
