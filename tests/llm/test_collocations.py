import random
import re
from collections import Counter

from depotlens.llm.collocations import PhraseSettings, mine_phrases

SCHEMA = "doc_id long, text string, lang string, rank string"


def pieces(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]


def brute_force(rows, words, least, percent, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in pieces(text):
            totals[lang or "und"] += len(piece)
            found.update(tuple(piece[i : i + k]) for k in range(1, words + 1) for i in range(len(piece) - k + 1))
    result = []
    for lang, found in counts.items():
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        scored = []
        for p, a in phrases.items():
            inside = (q for q in phrases if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if any(100 * phrases[q] >= percent * a for q in inside):
                continue
            cuts = [(1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def mined(spark, rows, settings):
    return sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, SCHEMA), settings).collect()))


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["The", "of", "sea", "é", "état", "a-b", "x y", "new", "york", "city"]
    glue = [" ", "  ", "\t", ". ", ",", "\n", " ! "]
    rows = []
    for i in range(160):
        parts = [rng.choice(vocabulary) + rng.choices(glue, [30, 2, 2, 2, 1, 1, 1])[0] for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), "New York city ")
        rows.append((i, "".join(parts), rng.choice(["en", "fr", None]), "other"))
    return rows + [(900, None, "en", None), (901, "", "fr", None), (902, " \t\n", None, None)] + rows[:5]


def test_equals_counting_every_phrase(spark):
    rows = made_up_rows()
    for words, least, percent, top in ((3, 10, 50, 2000), (4, 3, 30, 25), (2, 10, 50, 5)):
        found = mined(spark, rows, PhraseSettings(words, least, percent, top))
        assert found and found == brute_force(rows, words, least, percent, top)


def test_one_hot_phrase_and_a_very_long_text(spark):
    rows = [(1, "to be " * 40_000, "en", None), (2, "or not. " * 30, "en", None)]
    assert mined(spark, rows, PhraseSettings()) == brute_force(rows, 3, 10, 50, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    query = "select (cast(a as decimal(38,0)) * cast(a as decimal(38,0)) * 1000000) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0))) from values (999999999999L, 1000000000039L, 1000000000061L) t(a, l, r)"
    assert spark.sql(query).first()[0] == 10**6 * 999999999999**2 // (1000000000039 * 1000000000061)


def test_no_rows_without_words(spark):
    assert mined(spark, [], PhraseSettings()) == []
    assert mined(spark, [(1, None, "en", None), (2, " . ", None, None)], PhraseSettings()) == []
