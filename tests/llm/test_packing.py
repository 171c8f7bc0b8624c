import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from depotlens.llm.packing import fullest, pack, pack_documents

SCHEMA = "doc_id long, text string, offset string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(lengths, size):
    return sum(0 if n & (n - 1) == 0 else size - n for n in lengths)


def test_closest_sum_equals_trying_all():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.randrange(8, 40)
        counts = {rng.randrange(1, size): rng.randrange(1, 4) for _ in range(rng.randrange(1, 5))}
        first = max(counts)
        need, free = fullest(counts, first, size)
        assert all(counts[n] >= k for n, k in need.items()) and need[first] >= 1
        assert size - free == sum(n * k for n, k in need.items())
        sums = (sum(n * k for n, k in zip(counts, ks, strict=True)) for ks in product(*(range(c + 1) for c in counts.values())) if ks[list(counts).index(first)])
        assert size - free == max(s for s in sums if s <= size)


@pytest.mark.parametrize("lengths", [[], [3], [64], [200, 5], [40] * 50, list(range(1, 300)), [1] * 500, [63, 63, 63, 2]])
def test_pieces_cover_items_and_fill_sequences(lengths):
    size = 64
    pieces, waiting = pack(lengths, size)
    assert not waiting
    covered = Counter((p.item, i) for p in pieces for i in range(p.start, p.start + p.length))
    assert covered == Counter((item, i) for item, n in enumerate(lengths) for i in range(n))
    filled = {}
    for piece in pieces:
        filled.setdefault(piece.sequence, []).append(piece)
    assert sorted(filled) == list(range(len(filled)))
    for parts in filled.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
    assert padding([sum(p.length for p in parts) for parts in filled.values()], size) == 0


def test_whole_documents_stay_together_where_they_fit():
    pieces, _ = pack([40, 24, 50, 14, 30, 34], 64)
    assert len(pieces) == 6


def test_packed_ids_give_back_every_text(spark, vocabulary):
    rng = random.Random(6)
    odd = ["", None, " \t\n", "a  b<|endoftext|>c", "Été—naïve ´ ́x", "日本語 text here", "1,234.5 don't", "word " * 9000]
    texts = odd + [" ".join(rng.choices(["alpha", "Beta,", "gamma-ray", "é", "42"], k=rng.randrange(700))) for _ in range(300)]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")
    whole = Tokenizer.from_file(vocabulary)
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    for apart, at_once in ((True, 20_000), (False, 4_000_000)):
        packed = pack_documents(docs, vocabulary, words_apart=apart, at_once=at_once).collect()
        assert {r.doc_id: r.doc_tokens for r in packed} == {i: len(ids) for i, ids in expected.items()}
        found = {i: [] for i in expected}
        for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
            assert r.start == len(found[r.doc_id])
            found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert found == expected
        sequences = {}
        for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == sequences.get(r.sequence_id, 0)
            sequences[r.sequence_id] = r.offset + r.length
        assert max(sequences.values()) == 2048 and padding(sequences.values(), 2048) == 0


def test_empty_table_and_repeated_rows(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
    rows = pack_documents(spark.createDataFrame([(1, "twice", None)] * 2, SCHEMA).coalesce(1), vocabulary).collect()
    assert [(r.doc_id, r.doc_tokens) for r in rows] == [(1, 2), (1, 2)]
