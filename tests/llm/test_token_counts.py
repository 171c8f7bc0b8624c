import os

import pytest

from depotlens.llm.token_counts import count_tokens, load_tokenizer, text_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "", "one", "it's don't they're " * 60, "a" * 3000, "<|startoftext|> a <|endoftext|>b" * 40, "é́ ̈a\x1cb\x85c " * 200,
    "Σς 12\t34\n\n" * 300, "naïve 𝄞 words, and (brackets)... " * 90, "\n" * 2000, "x" * 700 + " " + "y" * 700,
]


def whole(texts, path=PATH):
    return [len(load_tokenizer(path).encode(t, add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("chunk, overlap", [(100_000, 10), (500, 40), (90, 3)])
@pytest.mark.parametrize("known", [None, {}])
def test_chunks_count_like_the_whole_text(chunk, overlap, known):
    assert text_counts(load_tokenizer(PATH), TEXTS, chunk, overlap, known) == whole(TEXTS)


def test_chunks_of_a_vocabulary_that_keeps_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert text_counts(load_tokenizer(path), TEXTS, 300, 30) == whole(TEXTS, path)


def test_table_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, 5), (2, "two words", 5), (2, "two words", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    assert sorted(map(tuple, count_tokens(docs, PATH).collect())) == [(1, 0, 0), (2, 9, 2), (2, 9, 2)]
    assert count_tokens(docs.limit(0), PATH).count() == 0
