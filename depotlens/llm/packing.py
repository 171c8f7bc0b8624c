"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence fill whole sequences first.  What is left of them, and
all shorter documents, is packed by minimum bin slack: with the longest remaining piece
in an open sequence, a bitset tells which sums the other remaining lengths can reach, and
the closest one to the free room is taken.  Only counts per length matter there, so one
search fills as many sequences as the remaining pieces allow.  Lengths that cannot be
completed are laid end to end and cut at the borders of sequences.

Every task packs its own documents, some millions of tokens at a time.  Nothing is
shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from depotlens.llm.token_counts import load_tokenizer
from depotlens.llm.words import SPACES, cut_words

#: Words whose ids a Python worker keeps for the tasks of a stage; beyond that it starts afresh, which costs time only.
KNOWN_WORDS = 2_000_000
#: Bytes of text that are encoded at a time.
BLOCK = 8 << 20
_known: dict[tuple[str, int], dict[bytes, bytes]] = {}

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _known_words(tokenizer_path: str) -> dict[bytes, bytes]:
    """What earlier tasks of the stage have encoded in this worker; words of other stages are forgotten."""
    key = tokenizer_path, TaskContext.get().stageId()
    if key not in _known:
        _known.clear()
    return _known.setdefault(key, {})


def token_ids(tokenizer, texts: pa.Array, known: dict[bytes, bytes] | None) -> list[bytes]:
    """Ids of each text as little-endian 32-bit numbers; ``known`` keeps those of single words."""
    if known is None:
        found = tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]
    words, starts, edges, _ = cut_words(texts, SPACES)
    words = words.dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) + len(distinct) > KNOWN_WORDS:
        known.clear()
    ids = list(map(known.get, distinct))
    new = [i for i, found in enumerate(ids) if found is None]
    for at in range(0, len(new), 10_000):
        part = new[at : at + 10_000]
        for i, found in zip(part, _ids_of_words(tokenizer, [distinct[i] for i in part]), strict=True):
            ids[i] = known[distinct[i]] = found
    ids = pa.array(ids, pa.large_binary()).take(words.indices)
    ends, flat = np.frombuffer(ids.buffers()[1], np.int64), ids.buffers()[2]
    bounds = ends[np.searchsorted(starts, edges)].tolist() if len(starts) else [0] * len(edges)
    return [flat[a:b].to_pybytes() if a < b else b"" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _ids_of_words(tokenizer, words: list[bytes], together: int = 100) -> Iterator[bytes]:
    """Ids of each word; many words are encoded as one text, which is faster, and taken apart by position."""
    groups = [[w.decode() for w in words[at : at + together]] for at in range(0, len(words), together)]
    for group, found in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
        ids, begins = np.array(found.ids, "<u4").tobytes(), [begin for begin, _ in found.offsets]
        cuts = np.searchsorted(begins, np.cumsum([0, *(len(w) + 1 for w in group)])).tolist()
        yield from (ids[4 * a : 4 * b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def fullest(counts: dict[int, int], first: int, size: int) -> tuple[dict[int, int], int]:
    """How many pieces of each length fill a sequence best together with one of length ``first``; the free room left.

    Of equally good choices, lengths that come first in ``counts`` are preferred.
    """
    room = size - first
    reached, mask, steps = 1, (2 << room) - 1, []
    for length in counts:
        if length > room:
            continue
        left, part = min(counts[length] - (length == first), room // length), 1
        while left > 0:  # parts of 1, 2, 4, ... pieces give every number of them
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= reached << length * part & mask
            left, part = left - part, part * 2
        if reached >> room:
            break
    total = reached.bit_length() - 1
    need, slack = defaultdict(int, {first: 1}), room - total
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            need[length] += part
            total -= length * part
    return dict(need), slack


class Piece(NamedTuple):
    """``length`` tokens of an item from ``start`` on, at ``offset`` of a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(lengths: list[int], size: int, slack: int = 0, last: bool = True) -> tuple[list[Piece], list[tuple[int, int]]]:
    """Pieces that cover all items, and (item, start) of ends that wait for more items.

    Sequences are full but for at most ``slack`` tokens.  Only the last call leaves
    shorter ones, whose lengths are powers of two.
    """
    pieces, remaining, sequence = [], defaultdict(list), 0
    for item, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append(Piece(item, start, size, sequence, 0))
            sequence += 1
        if length % size:
            remaining[length % size].append(item)
    counts, loose = {n: len(remaining[n]) for n in sorted(remaining, reverse=True)}, []
    while counts:
        longest = next(iter(counts))
        need, free = fullest(counts, longest, size)
        if free > slack:  # shorter pieces only get fewer, so this length cannot be completed any more
            loose.extend((item, longest) for item in remaining.pop(longest))
            del counts[longest]
            continue
        times = min(counts[n] // k for n, k in need.items())
        for _ in range(times):
            offset = 0
            for length, number in need.items():
                for _ in range(number):
                    item = remaining[length].pop()
                    pieces.append(Piece(item, lengths[item] - length, length, sequence, offset))
                    offset += length
            sequence += 1
        for length, number in need.items():
            counts[length] -= number * times
            if not counts[length]:
                del counts[length]
    total = sum(length for _, length in loose)
    borders = [size] * (total // size)
    if last:
        borders += [1 << bit for bit in reversed(range(size.bit_length())) if total % size >> bit & 1]
    waiting, offset = [], 0
    for item, length in loose:
        start, end = lengths[item] - length, lengths[item]
        while start < end and borders:
            taken = min(end - start, borders[0] - offset)
            pieces.append(Piece(item, start, taken, sequence, offset))
            start, offset = start + taken, offset + taken
            if offset == borders[0]:
                borders.pop(0)
                sequence, offset = sequence + 1, 0
        if start < end:
            waiting.append((item, start))
    return pieces, waiting


class _Item(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 2048,
    end_token: int = 1,
    slack: int = 0,
    words_apart: bool = False,
    at_once: int = 4_000_000,
) -> DataFrame:
    """Sequences of ``size`` tokens from all documents, one row per piece of a document.

    Columns: doc_id; start, the document's tokens before the piece; length; ids
    (little-endian 32-bit numbers); doc_tokens; sequence_id; offset in the sequence.
    ``end_token`` follows every document.  Each token is in exactly one piece.  A sequence
    lacks at most ``slack`` tokens; the end of a task's documents goes to shorter sequences
    whose lengths are powers of two.

    ``tokenizer_path`` is a tokenizer file that every executor can read.  ``words_apart``
    says that its vocabulary drops white space and no token reaches across it; words
    are then encoded once.  ``at_once`` tokens are packed together.  A null text is empty
    and leaves the end token alone; repeated rows are packed each time; other columns are
    ignored; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        known = _known_words(tokenizer_path) if words_apart else None
        end, sequence = np.array([end_token], "<u4").tobytes(), TaskContext.get().partitionId() << 36
        items: list[_Item] = []

        def emptied(last: bool) -> pa.RecordBatch:
            nonlocal items, sequence
            pieces, waiting = pack([len(i.ids) // 4 for i in items], size, slack, last)
            rows = [
                (i.doc_id, i.start + p.start, p.length, i.ids[4 * p.start : 4 * (p.start + p.length)], i.doc_tokens, sequence + p.sequence, p.offset)
                for p in pieces
                for i in (items[p.item],)
            ]
            sequence += 1 + max((p.sequence for p in pieces), default=-1)
            items = [items[n]._replace(start=items[n].start + start, ids=items[n].ids[4 * start :]) for n, start in waiting]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.binary() if c == 3 else pa.int64() for c in range(7)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in PACKED.split(", ")])

        tokens = 0
        for batch in batches:
            rows = max(1, int(batch.num_rows * BLOCK / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), token_ids(tokenizer, part.column("text"), known), strict=True):
                    items.append(_Item(doc_id, 0, ids + end, len(ids) // 4 + 1))
                    tokens += len(ids) // 4 + 1
                if tokens >= at_once:
                    yield emptied(last=False)
                    tokens = 0
        yield emptied(last=True)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(packed, PACKED)
