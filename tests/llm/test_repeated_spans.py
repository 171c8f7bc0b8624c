import random

import pytest

from depotlens.llm.repeated_spans import RepeatSettings, remove_repeats, repeated_paths


def plain(rows, width):
    """Every window of every document in one table."""
    first = {}
    texts = {i: [(t or "").encode().split() for j, t in rows if i == j] for i, _ in rows}
    for i in sorted(texts):
        for words in texts[i]:
            for a in range(len(words) - width + 1):
                first.setdefault(tuple(words[a : a + width]), i)
    result = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {a + k for a in range(len(words) - width + 1) if first[tuple(words[a : a + width])] < i for k in range(width)}
        result.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(result)


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(5)]
        rows.append((i * 7 % 150, rng.choice([" ", "\n", " \t"]).join(parts)))
    return [*rows, (900, None), (901, ""), (902, rows[3][1]), (902, rows[3][1]), (903, "a b " * 30_000), (904, "a b " * 500)]


@pytest.mark.parametrize("seed, settings", [
    (1, RepeatSettings(width=13, share=200, block_bytes=2_000)),
    (2, RepeatSettings(width=6, shared=3, share=5_000, block_bytes=100)),
    (3, RepeatSettings()),
])
def test_removed_words_match_a_plain_search(spark, seed, settings):
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(3)
    assert sorted(map(tuple, remove_repeats(docs, settings).collect())) == plain(rows, settings.width)


def test_paths_point_at_equal_words(spark):
    rows = corpus(4)[:150]
    texts = {i: t.split() for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_paths(docs, RepeatSettings(share=300, block_bytes=3_000)).collect()
    assert max(r.edges for r in found) > 3
    for r in found:
        size = r.edges + 12
        assert r.source_id < r.doc_id
        assert texts[r.doc_id][r.first_word :][:size] == texts[r.source_id][r.source_word :][:size]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
