import random

import numpy as np
import pytest

from depotlens.llm.benchmark_overlap import best_match, find_benchmark_passages, without_benchmark_passages

RNG = random.Random(4)
VOCABULARY = ["the", "of", "and"] * 20 + ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 8))) for _ in range(2000)]


def prose(n):
    return RNG.choices(VOCABULARY, k=n)


def changed(words, edits):
    words = list(words)
    for _ in range(edits):
        at = RNG.randrange(len(words))
        words[at : at + 1] = RNG.choice(([], ["new"], [words[at], "more"]))
    return words


def plain_distance(text, item):
    """Smallest edit distance of the item to any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_best_match_equals_the_plain_table():
    for _ in range(60):
        text, item = (np.array(RNG.choices(range(4), k=RNG.randint(1, 14)), np.uint64) for _ in "ab")
        edits, a, b = best_match(text, item)
        assert edits == plain_distance(list(text), list(item))
        part = list(text[a:b])
        row = list(range(len(part) + 1))
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(part, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert row[-1] == edits


def test_recall_and_precision(spark):
    items = [prose(RNG.randint(12, 60)) for _ in range(60)]
    texts, planted = [], {}
    for i in range(600):
        words = prose(RNG.choice((0, 30, 400)))
        if i % 2:
            item = RNG.randrange(len(items))
            edits = (i // 2) % 3 * len(items[item]) // 20  # none, 5 % or 10 % of the words
            at = RNG.randint(0, len(words))
            words[at:at] = changed(items[item], edits)
            planted[i] = (item, edits)
        texts.append(" ".join(words).capitalize())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, edits int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) <= {(d, i) for d, (i, _) in planted.items()}
    exact = [d for d, (_, e) in planted.items() if e == 0]
    assert all((d, planted[d][0]) in found and found[d, planted[d][0]].edits == 0 for d in exact)
    edited = [d for d, (_, e) in planted.items() if e]
    assert sum((d, planted[d][0]) in found for d in edited) >= 0.95 * len(edited)
    kept = {r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()}
    assert kept == set(range(600)) - {d for d, _ in found}


@pytest.mark.parametrize("share", [15, 20])
def test_recall_at_the_allowed_edits(spark, share):
    sizes = [8, 10, 15, 20, 30, 40, 59]
    items = [prose(size) for size in sizes for _ in range(100)]
    texts = [prose(RNG.randint(0, 30)) + changed(item, share * len(item) // 100) + prose(RNG.randint(0, 30)) for item in items]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in find_benchmark_passages(docs, benchmark).collect() if r.doc_id == r.item_id}
    recall = {size: sum(i in found for i in range(k * 100, k * 100 + 100)) for k, size in enumerate(sizes)}
    assert min(recall.values()) >= 90 and sum(recall.values()) >= 95 * len(sizes), recall


def test_any_intact_part_of_a_long_item_is_enough(spark):
    items = [prose(200) for _ in range(40)]
    texts = [prose(30) + item[20:] + prose(30) for item in items]  # the beginning is missing
    texts += [prose(30) + changed(item[:35], 20) + item[35:] for item in items]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == {(i, i % 40) for i in range(80)}


def test_odd_rows_and_empty_tables(spark):
    item = " ".join(prose(20))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "short"), (4, item), (4, item), (5, "w " * 90_000 + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    rows = sorted(tuple(r) for r in find_benchmark_passages(docs, benchmark).collect())
    assert rows == [(4, 7, 0, 20, 0), (4, 7, 0, 20, 0), (5, 7, 90_000, 20, 0)]
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert without_benchmark_passages(docs, benchmark).count() == 3


def test_copies_of_short_items(spark):
    texts = ["so What is the  capital of Peru? Yes", "what is the capital", "of Peru? yes and Yes", "the capital of Chile?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "yes"), (2, "Yes"), (3, "")], "item_id long, text string")
    rows = sorted(tuple(r) for r in find_benchmark_passages(docs, benchmark).collect())
    assert rows == [(0, 1, 1, 6, 0), (0, 2, 7, 1, 0), (2, 2, 2, 1, 0), (2, 2, 4, 1, 0)]
    assert {r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()} == {1, 2, 3, 4}
    assert {r.doc_id for r in without_benchmark_passages(docs, benchmark, telling_words=1).collect()} == {1, 3, 4}
