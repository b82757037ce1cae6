"""Runs of repeated words against a plain search over every period."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import periodic_runs, queries


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                length = i - start + p
                stretch = words[start : i + p]
                shorter = any(stretch[q:] == stretch[:-q] for q in range(1, p))
                if length >= max(6, 4 * p) and not shorter:
                    found.append((start, length, p))
                start = i + 1
    return sorted(found)


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(random_: random.Random) -> str:
    words: list[str] = []
    for _ in range(random_.randint(1, 9)):
        words += [random_.choice("abAé"[: random_.randint(1, 4)]) for _ in range(random_.randint(1, 9))] * random_.randint(1, 7)
    return random_.choice(["", " ", "\n"]) + random_.choice([" ", "\t\n"]).join(words) + random_.choice(["", "  "])


def test_runs_equal_a_plain_search():
    random_ = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x\x00 " * 7, *(made_up_text(random_) for _ in range(1500))]
    for text, row in zip(texts, periodic_runs.scan(pa.array(texts, pa.string())).to_pylist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert (row["n_words"], [tuple(r.values()) for r in row["runs"]]) == (len(words), runs), text
        assert row["collapsed"] == without_repeats(words, runs)


@pytest.mark.parametrize("text", ["a " * 300_000, ("a " * 500 + "b ") * 500, " ".join(str(i // 6) for i in range(200_000))])
def test_long_repetitive_texts(text):
    words = text.split()
    row = periodic_runs.scan(pa.array([text])).to_pylist()[0]
    assert row["n_words"] == len(words) and row["collapsed"] == without_repeats(words, [tuple(r.values()) for r in row["runs"]])
    assert len(row["collapsed"].split()) < len(words) / 5


def test_rows_of_the_query(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c"), (2, None), (None, "x " * 8), (1, "a b a b a b a b c")], "doc_id long, text string")
    rows = queries.repeated_stretches(docs.withColumn("runs", F.lit(1))).collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 1, 0, 8, 2, 4000), (2, 0, None, None, None, None), (None, 1, 0, 8, 1, 8000), (1, 1, 0, 8, 2, 4000)]
    assert queries.repeated_stretches(docs.limit(0)).count() == 0
