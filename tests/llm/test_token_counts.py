"""Cached token counts against the tokenizer itself."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import queries, token_counts

# Texts made up for the test; one holds the string of a special token.
TEXTS = [None, "", " \n ", "Hello  World", "hello world", "a<|endoftext|>b <|ENDOFTEXT|>", "é é 日本 😀", "It's 12,345", "long words " * 5000]


def count(spark, texts, cache):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    counted = token_counts.count_tokens(docs, queries.word_tokenizer(), cache, drops_white_space=True)
    assert counted.columns == ["doc_id", "digest", "n_bytes", "n_tokens"]
    return {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()}


@pytest.mark.parametrize("few", [token_counts.FEW_MISSES, 1])
def test_counts_and_stored_counts(spark, tmp_out, monkeypatch, few):
    monkeypatch.setattr(token_counts, "FEW_MISSES", few)
    library = Tokenizer.from_str(queries.word_tokenizer().decode())
    want = lambda texts: {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    cache = f"{tmp_out}/cache"
    for texts in ([], TEXTS[:5] * 3, TEXTS[::-1] + ["new one", "new  one"], TEXTS):
        assert count(spark, texts, cache) == want(texts)
    stored = spark.read.parquet(cache)
    # Three texts without a word, and those that differ in white space, share one count.
    assert stored.count() == stored.select("digest").distinct().count() == len(TEXTS) - 2 + 1


def test_only_misses_are_encoded(spark, tmp_out):
    cache = f"{tmp_out}/cache"
    count(spark, TEXTS, cache)
    wrong = spark.read.parquet(cache).withColumn("n_tokens", F.lit(7).cast("long"))
    wrong.write.parquet(f"{tmp_out}/known")
    got = count(spark, [*TEXTS, "unseen"], f"{tmp_out}/known")
    assert {n for i, (_, n) in got.items() if i < len(TEXTS)} == {7} and got[len(TEXTS)][1] != 7


def test_another_tokenizer_has_counts_of_its_own():
    assert token_counts.tokenizer_digest(b"a") != token_counts.tokenizer_digest(b"b")


@pytest.mark.parametrize("known", [token_counts.KNOWN_WORDS, 2])
def test_words_add_up_to_the_text(monkeypatch, known):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", known)
    library = queries.word_tokenizer()
    # Texts made up for the test, with marks and white space that could matter to a tokenizer.
    texts = pa.array([*TEXTS, "a \u0301b \u00a0 c\u2003d", "W\u030a w\u030a ΟΔΟΣ", "don't 'S 've", "\x85x\x00 y\x1c\x1fz", "<|endoftext |><|endoftext|>"])
    for _ in range(2):
        assert token_counts.count_batch(texts, library, True).equals(token_counts.count_batch(texts, library, False))
