"""What every stage of the corpus pipeline keeps."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def story(seed: int, n: int = 120) -> str:
    """Prose made up for the test."""
    words = "the a of and to in is it that was for on as with river road night morning house water people town rain wind".split()
    random_ = random.Random(seed)
    return " ".join(random_.choice(words) + random_.choice(["", "", "s", "ed", "ing"]) for _ in range(n)) + "."


def landed(spark, folder, rows):
    whole = [(i, t, lang, "x", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(whole, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i))


def test_duplicates_repeated_rows_and_missing_ids(spark, tmp_out):
    near = story(1) + " One more word."
    rows = [(5, story(1), None), (3, near, None), (4, story(2), None), (4, story(2), None), (None, story(3), None), (None, story(4), None)]
    rows += [(None, story(5), None), (None, story(5), None), (6, None, None), (7, "", None), (8, "", None)]
    kept = corpus_pipeline.one_of_each_group(spark, landed(spark, tmp_out, rows), tmp_out)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert ids(kept) == [3, 4, 6, 7, 8, None, None, None]


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_filter_without_languages(spark, tmp_out, lang):
    rows = [(i, story(i), lang) for i in range(20)] + [(20, "12 34", None), (21, None, None)]
    kept = ids(corpus_pipeline.known_language(spark, landed(spark, tmp_out, rows), tmp_out))
    assert kept == list(range(22 if lang is None else 20))


def test_benchmark_passages_and_token_ids(spark, tmp_out):
    docs = landed(spark, tmp_out, [(1, story(1), None), (2, story(2) + " " + story(9, 12), None), (None, story(3), None), (4, None, None)])
    spark.createDataFrame([("q", story(9, 12))], "item_id string, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark(spark, docs, tmp_out)
    assert ids(kept) == [1, 4, None]
    coded = corpus_pipeline.token_ids(spark, docs, tmp_out)
    assert coded.count() == 4 and all(r.n_tokens == len(r.token_ids) for r in coded.collect())


def test_no_documents(spark, tmp_out):
    landed(spark, tmp_out, [(1, "x", None)])
    empty = spark.read.parquet(f"{tmp_out}/documents.parquet").limit(0)
    empty.write.parquet(f"{tmp_out}/none/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_out}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_out}/none").count() == 0
