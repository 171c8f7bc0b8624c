"""Finding and redacting credentials in text, with DataFrame functions only.

Three fixed patterns find assignments (``token = ...``), cloud access keys and
long hexadecimal strings.  Beyond them, every long unbroken string is a candidate:
a window slides over it and its Shannon entropy is kept up to date from the
counts of the one character that enters and the one that leaves.  How much entropy
counts as random depends on the alphabet of the string.  Strings that match the
allow list are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import free_name

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Kinds of findings, in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_text")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"

#: Harmless long strings: words and slugs without digits, plain numbers, UUIDs, marked examples.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme",
)


#: Alphabets of keys and how many characters they have; the first that fits a string counts.
ALPHABETS = (
    (r"^([a-z2-7]+|[A-Z2-7]+)=*$", 32),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36),
    (r"^[A-Za-z0-9]+$", 62),
    (r"", 64),
)


@dataclass(frozen=True)
class EntropyLimits:
    """Window width, and what makes a window count as random.

    Hexadecimal strings need ``hex_bits`` per character.  Others need as many as all but
    a share of ``missed`` of the random strings of their alphabet have.
    """

    window: int = 20
    hex_bits: float = 3.0
    missed: float = 0.01


@lru_cache(maxsize=64)
def random_bits(characters: int, window: int, missed: float, trials: int = 20_000) -> float:
    """Entropy that random strings of ``window`` characters exceed, but for a share of ``missed``."""
    drawn = np.random.Generator(np.random.PCG64(5)).integers(0, characters, (trials, window))
    counts = np.stack([(drawn == c).sum(1) for c in range(characters)], 1)
    bits = np.log2(window) - (counts * np.log2(np.maximum(counts, 1))).sum(1) / window
    return float(np.quantile(bits, missed)) - 1e-9


def _matches(text: Column, pattern: str, keep, literals: tuple[str, ...] = ()) -> Column:
    """Spans (start, end, found) of a pattern's leftmost matches that ``keep`` accepts.

    ``literals``: every match holds one of them; texts without any skip the slower
    pattern search.  The pieces between matches and the matches alternate, so running lengths give
    the positions, in code points.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)").alias("spans"))

    def step(state, part):
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found")))
        wanted = part["found"].isNotNull() & F.coalesce(keep(part["found"]), F.lit(False))
        spans = F.when(wanted, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    likely = text.rlike(pattern)
    if literals:
        likely = reduce(or_, (text.contains(x) for x in literals)) & likely
    return F.when(likely, F.aggregate(parts, empty, step, lambda state: state["spans"])).otherwise(
        empty["spans"]
    )


def window_entropy(found: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII string.

    The state holds the count of each character and the sum of ``c * log2(c)``;
    a step changes two counts and the two terms that belong to them.
    """
    chars = F.split(found, "")
    pairs = F.arrays_zip(
        chars.alias("new"), F.concat(F.array_repeat(F.lit(""), F.lit(window)), chars).alias("old")
    )
    first, last = ord("+"), ord("z")
    start = F.struct(
        F.array_repeat(F.lit(0), F.lit(last - first + 1)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("best"),
    )

    def term(count):
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state, pair):
        new, old = F.ascii(pair["new"]) - first, F.ascii(pair["old"]) - first
        gained = F.get(state["counts"], new)
        lost = F.coalesce(F.get(state["counts"], old), F.lit(0))
        change = term(gained + 1) - term(gained) + F.when(lost > 0, term(lost - 1) - term(lost)).otherwise(0.0)
        total = F.when(new == old, state["total"]).otherwise(state["total"] + change)
        seen = state["seen"] + 1
        bits = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        counts = F.transform(
            state["counts"], lambda c, i: c + (i == new).cast("int") - (i == old).cast("int")
        )
        moved = F.struct(
            counts.alias("counts"), total.alias("total"), seen.alias("seen"), F.greatest(state["best"], bits).alias("best")
        )
        return F.when(pair["new"].isNull(), state).otherwise(moved)

    return F.aggregate(pairs, start, step, lambda state: state["best"])


def secret_spans(text: Column, limits: EntropyLimits = EntropyLimits(), allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All findings in a text as an array of (start, rank, end, kind), sorted.

    Positions count code points, the end is exclusive.  A null or empty text has
    no findings.  Entropy findings that overlap a pattern's finding are left out.
    """
    text = F.coalesce(text, F.lit(""))

    def labelled(spans, kind):
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    def random_enough(found):
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | found.rlike(pattern)
        bits = F.when(found.rlike("^[0-9a-fA-F]+$"), limits.hex_bits)
        for pattern, characters in ALPHABETS:
            bits = bits.when(found.rlike(pattern), random_bits(characters, limits.window, limits.missed))
        return F.when(harmless, False).otherwise(window_entropy(found, limits.window) >= bits)

    fixed = F.concat(
        labelled(_matches(text, ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 6, (":", "=")), "assign"),
        labelled(_matches(text, ACCESS_KEY, lambda m: F.lit(True), ("AKIA",)), "access"),
        labelled(_matches(text, LONG_HEX, lambda m: F.lit(True)), "hex"),
    )
    random = F.transform(
        _matches(text, CANDIDATE, random_enough),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.when(s["found"].rlike("^[0-9a-fA-F]+$"), 3).otherwise(4).alias("rank"),
            s["end"].alias("end"),
            F.when(s["found"].rlike("^[0-9a-fA-F]+$"), "entropy_hex").otherwise("entropy_text").alias("kind"),
        ),
    )
    both = F.struct(fixed.alias("fixed"), random.alias("random"))
    # A one-element array names the two lists, so that each is computed once.
    joined = F.transform(
        F.array(both),
        lambda b: F.concat(
            b["fixed"],
            F.filter(
                b["random"],
                lambda r: ~F.exists(b["fixed"], lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])),
            ),
        ),
    )
    return F.array_sort(joined[0]).cast(SPAN)


def find_secrets(docs: DataFrame, limits: EntropyLimits = EntropyLimits(), allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document: ``doc_id`` and its ``findings`` (see :func:`secret_spans`).

    Other columns are ignored; repeated documents give repeated rows; an empty
    table gives an empty result.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), limits, allowed).alias("findings"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents and columns, with every finding in ``text`` replaced by ``mark``.

    Texts without findings, nulls included, stay as they are.
    """
    found = free_name(docs, "findings")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state, span):
        part = F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        moved = F.struct(F.greatest(state["at"], span["end"]).alias("at"), part.alias("done"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))
        return F.when(span["start"] >= state["at"], moved).otherwise(inside)

    clean = F.aggregate(
        F.col(found), start, step,
        lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    marked = docs.withColumn(found, secret_spans(F.col("text")))
    return marked.withColumn("text", F.when(F.size(found) > 0, clean).otherwise(F.col("text"))).select(*docs.columns)
