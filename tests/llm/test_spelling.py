import random
import re
from collections import Counter

from depotlens.llm.spelling import one_edit_pairs, spelling_variants

SCHEMA = "doc_id long, text string, form string"
COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_force(texts, shortest=6, least=5, times=5):
    counts = Counter(
        "".join(c.lower() if c.isascii() else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return sorted((w, *row) for w, row in rows.items())


def variants(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    return sorted(map(tuple, spelling_variants(docs, **settings).select(COLUMNS).collect()))


def test_composed_automata_accept_all_pairs_once():
    rng = random.Random(2)
    for letters in ("ab", "abcé", "abcdefgh"):
        words = sorted({"".join(rng.choices(letters, k=rng.randrange(7))) for _ in range(150)})
        found = [tuple(sorted(pair)) for pair in one_edit_pairs(words)]
        assert len(found) == len(set(found))
        assert set(found) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_equals_comparing_every_pair(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choices("abÉé", k=rng.randrange(5, 10))) for _ in range(40)]
    texts = []
    for base in bases:
        for _ in range(rng.choice([6, 40, 400])):
            word = list(base)
            for _ in range(rng.choices([0, 1, 2], [8, 3, 1])[0]):
                at = rng.randrange(len(word))
                word[at : at + rng.randrange(2)] = rng.choice(["", "a", "B", "é"])
            texts.append("".join(word))
    texts += ["Colour"] * 300 + ["collour"] * 40 + ["colllour"] * 6
    texts = [" ".join(texts[i::50]) for i in range(50)] + [None, "", "1234 - short", "x_" * 9]
    expected = brute_force(texts)
    assert ("colllour", "collour", "colour", 6, 1, 40) in expected
    assert variants(spark, texts) == expected


def test_very_long_words_with_equal_halves(spark):
    # Made-up runs without meaning, as long as encoded files.
    long = "ab" * 20_000
    texts = [f"{long}a {long}b {long}"] * 6 + [f"{long}b"] * 40
    assert variants(spark, texts) == brute_force(texts)


def test_empty_tables(spark):
    assert variants(spark, []) == []
    assert variants(spark, [None, "a b"]) == []
