"""Fill-in-the-middle texts against a plain version, and back to the text they were made from."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from barlake.llm import fill_in_middle

# Texts made up for the test; some hold markers or characters that patterns treat specially.
TEXTS = [None, "", "a", "abc", "one two, three", "é日本 😀x", "a\nb\r\n\nc", "$1 \\2 \\E {3}", "has <M> inside", "<p>", " " * 50, "word " * 30_000, "x" * 200_000]


def plain_version(doc_id: int, text: str, seed: int, rate: int, suffix_first: int) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, chance, layout = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= rate:
        return len(units), "plain", text
    start, stop = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:stop]), "".join(units[stop:])
    if layout % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_plain_version_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(10 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(8)
    turned = fill_in_middle.rearrange(docs, seed=3, rate=80, suffix_first=50)
    got = turned.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"} and len(got) == len(rows)
    for r in got:
        assert (r.n_units, r.form, r.output) == plain_version(r.doc_id, r.text or "", 3, 80, 50), r.doc_id
        assert r.restored == (r.text or "")


def test_parts(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in range(40)], "doc_id long, text string")
    turned = fill_in_middle.rearrange(docs, rate=50).withColumn("cut", fill_in_middle.parts(F.col("output"), F.col("form")))
    for r in turned.collect():
        assert (r.cut is None) == (r.form == "plain") and (r.cut is None or "".join(r.cut) == r.text)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two three")] * 2, "doc_id long, text string")
    first, second = fill_in_middle.rearrange(docs, rate=100).collect()
    assert first == second and first.form != "plain"
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
