import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm.language_id import LanguageSettings, fit_languages, in_known_language, in_pieces, presence
from depotlens.llm.queries import document_languages


def test_presence_equals_sets_of_byte_sequences():
    settings = LanguageSettings(lengths=(1, 2, 3), bits=16)
    texts = ["Abc", "abC", None, "", "é", "ab", "c" * 9, "abcabc"]
    rows = next(presence(pa.array(["x", *texts]).slice(1), settings))
    sizes = [len({t.encode().lower()[i : i + n] for n in (1, 2, 3) for i in range(len(t.encode()) - n + 1)}) if t else 0 for t in texts]
    assert rows.sum(1).tolist() == sizes
    assert (rows[0] == rows[1]).all()


@pytest.mark.parametrize("size", ["sf0.01"])
def test_held_out_accuracy(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").where("lang is not null").collect()}
    tested = [r for r in document_languages(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert len(tested) > 100
    assert sum(r.lang_pred == labels[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in tested)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 %&", None), (4, "the cat", "en"), (4, "the cat", "en"), (6, "il gatto " * 9_000, "it"), (7, "é", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 4, 6, 7]
    assert in_known_language(docs.limit(0)).count() == 0
    assert fit_languages(docs.limit(0)).languages == ()


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "123", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in in_known_language(docs).collect()] == [1]


def test_pieces_cover_every_text():
    texts = ["x", "", "abcdefg", None, "é" * 5, "0123456789"]
    pieces, starts = in_pieces(pa.array(["before", *texts]).slice(1), 4)
    cuts, data = np.frombuffer(pieces.buffers()[1], np.int64), pieces.buffers()[2].to_pybytes()
    raw = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    ends = [*starts[1:], len(raw)]
    assert [b"".join(raw[a:b]).decode() for a, b in zip(starts, ends, strict=True)] == [t or "" for t in texts]
    assert max(map(len, raw)) <= 4


def test_long_texts_of_every_language_stay_and_long_junk_goes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    parts = {}
    for row in docs.where("lang is not null and text is not null").collect():
        parts.setdefault(row.lang, []).append(row.text)
    rng = random.Random(8)  # made-up junk
    rows = [(-i, (" ".join(texts) * 20)[:1_000_000], None) for i, texts in enumerate(parts.values(), 1)]
    rows.append((-99, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=1_000_000)), None))
    assert min(len(text) for _, text, _ in rows) == 1_000_000
    for share in (docs, docs.where("doc_id % 3 = 0")):
        kept = in_known_language(share.union(spark.createDataFrame(rows, docs.schema))).where("doc_id < 0").collect()
        assert sorted(-r.doc_id for r in kept) == list(range(1, len(parts) + 1))


def test_letters_in_no_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 200").select("doc_id", "text", "lang")
    rng = random.Random(2)  # made-up junk
    junk = [(-i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(200)), None) for i in range(1, 21)]
    kept = [r.doc_id for r in in_known_language(docs.union(spark.createDataFrame(junk, docs.schema))).collect()]
    assert sum(i < 0 for i in kept) == 0
    assert len(kept) >= 0.98 * docs.count()
