"""Counting tokens of whole documents, however long they are.

Text up to a set length is encoded at once.  A longer one is encoded in chunks that
overlap.  An encoder that starts in mid-text may cut the first tokens differently,
so two neighbouring chunks are joined only where they agree: at white space inside
the overlap where both have a token border and after which both cut the same tokens.
If there is no such place, the overlap is widened, in the end to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Tokens that must be cut alike on both sides' overlap, after the place where chunks are joined.
AGREEING = 8
#: Words whose counts a task keeps; beyond that it starts afresh, which costs time only.
KNOWN_WORDS = 500_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """Tokenizer of a ``.json`` file, kept for the life of the process, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_spans(tokenizer, text: str) -> list[tuple[int, int]]:
    """Start and end of every token, in characters of ``text``."""
    return tokenizer.encode(text, add_special_tokens=False).offsets


def _joint(left: list[tuple[int, int]], right: list[tuple[int, int]], text: str) -> tuple[int, int] | None:
    """Tokens before the common border: how many to keep of ``left`` and to skip of ``right``."""
    at = {}
    for i, (start, _) in enumerate(left):
        at.setdefault(start, i)
    for j, (start, _) in enumerate(right):
        i = at.get(start)
        if i is None or not start or not text[start - 1].isspace() or (i and left[i - 1][1] > start):
            continue
        if len(right) - j >= AGREEING and left[i : i + AGREEING] == right[j : j + AGREEING]:
            return i, j
    return None


def count_long(text: str, spans: Callable[[str], list[tuple[int, int]]], chunk: int, overlap: int) -> int:
    """Number of tokens of a text that is encoded in overlapping chunks."""
    total, begin, end = 0, 0, min(chunk, len(text))
    left = spans(text[:end])
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            stop = min(start + width + chunk, len(text))
            right = [(a + start, b + start) for a, b in spans(text[start:stop])]
            if start == begin:  # nothing is left to widen: the longer chunk replaces the shorter one
                left = right
                break
            if joint := _joint(left, right, text):
                total += joint[0]
                left, begin = right[joint[1] :], right[joint[1]][0]
                break
            width *= 4
        end = stop
    return total + len(left)


def _sum_of_words(tokenizer, texts: list[str], known: dict[bytes, int]) -> list[int]:
    """Tokens of each text, encoding every distinct word once; ``known`` keeps the counts."""
    words = [text.encode().split() for text in texts]  # bytes split at ASCII white space only
    new = list(set().union(*words) - known.keys())
    found = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
    known.update(zip(new, map(len, found), strict=True))
    return [sum(map(known.__getitem__, w)) for w in words]


def text_counts(tokenizer, texts: list[str], chunk: int, overlap: int, known: dict[bytes, int] | None = None) -> list[int]:
    """Tokens of each text; with ``known``, short texts are counted word by word."""
    short = [i for i, t in enumerate(texts) if len(t) <= chunk]
    counts = [0] * len(texts)
    if known is None:
        found = map(len, tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False))
    else:
        found = _sum_of_words(tokenizer, [texts[i] for i in short], known)
    for i, n in zip(short, found, strict=True):
        counts[i] = n
    for i, text in enumerate(texts):
        if len(text) > chunk:
            counts[i] = count_long(text, lambda part: token_spans(tokenizer, part), chunk, overlap)
    return counts


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk: int = 20_000, overlap: int = 400, words_apart: bool = False
) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_path`` is a tokenizer file that every executor can read.  ``chunk`` and
    ``overlap`` count characters.  ``words_apart`` says that the vocabulary drops white
    space and that none of its tokens or rules reaches across it; repeated words of
    shorter texts are then encoded once per task.  A null text counts as empty; other columns are
    ignored; repeated rows stay repeated.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        known: dict[bytes, int] | None = {} if words_apart else None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                if known and len(known) > KNOWN_WORDS:
                    known.clear()
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                        "n_tokens": pa.array(text_counts(tokenizer, texts, chunk, overlap, known), pa.int64()),
                    }
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
