import random

import pyarrow as pa
import pytest

from depotlens.llm import near_duplicates
from depotlens.llm.components import connected_components
from depotlens.llm.near_duplicates import NearSettings, near_duplicate_groups, without_near_duplicates
from depotlens.llm.words import blocks

SPACE = b" \t\n\v\f\r"


def words(text):
    return (text or "").encode().split()


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def shingles(text, width):
    found = words(lower(text))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def groups(texts, width, percent=80):
    """Components by comparing every pair of texts."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def corpus():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice((1, 2, 5, 40, 120)))) for _ in range(120)]
    for _ in range(180):  # chains of copies with a few changed words
        copy = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 1 + len(copy) // 12)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "\n", " \t "]).join(copy))
    texts += ["", None, " \n", "WORD", "word", "É a", "é a", texts[5].upper(), "x " * 60_000]
    return dict(enumerate(texts))


def test_word_hashes_follow_word_borders():
    texts = ["ab cd", "ab", None, "", "cd\x0bab  é", " x", "y ", "z"]
    seen = {}
    for block in blocks(pa.array(["skip", *texts]).slice(1), size=4):
        for i in range(len(block.bounds) - 1):
            hashes = block.hashes[block.bounds[i] : block.bounds[i + 1]].tolist()
            expected = words(texts[block.first + i])
            assert len(hashes) == len(expected)
            for h, w in zip(hashes, expected, strict=True):
                assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen) == 6


@pytest.mark.parametrize("width, piece", [(2, 1000), (5, 2)])
def test_groups_match_all_pairs(spark, monkeypatch, width, piece):
    monkeypatch.setattr(near_duplicates, "PIECE", piece)
    monkeypatch.setattr(near_duplicates, "FREQUENT", 20)  # most texts are rare
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    found = near_duplicate_groups(docs, NearSettings(words=width)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, width)
    kept = without_near_duplicates(docs, NearSettings(words=width))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.doc_id == r.component_id}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted(r.component_id for r in near_duplicate_groups(docs.union(docs)).collect()) == [2, 2, 2, 2]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)}
