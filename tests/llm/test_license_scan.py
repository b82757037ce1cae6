"""License notices: close relatives, whole licenses with changes, and spans against a full alignment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import license_scan

# Notices made up for the test, and the licenses they name.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
    "This work is licensed under the GNU Affero General Public License, version 1.": [],
    "This work is licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
    "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC 2.5.": [],
    "Released under the BSD License.": [],
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "": [],
}


def names(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", license_scan.find_licenses(F.col("text")).alias("found")).orderBy("doc_id").collect()
    return [[m.license for m in r.found] for r in found]


def test_relatives_get_their_own_name_or_none(spark):
    assert names(spark, NOTICES) == list(NOTICES.values())


def test_whole_licenses(spark):
    whole = [(name, text) for name, text in license_scan.license_templates() if len(text) > 600]
    assert len(whole) == 13
    changed = [" ".join(w for i, w in enumerate(text.split()) if i % 500 != 250) for _, text in whole]
    assert names(spark, [f"Some words before. {t} And after." for t in changed]) == [[name] for name, _ in whole]


def longest_common(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


@pytest.mark.parametrize("seed", range(20))
def test_banded_alignment_equals_a_full_one(seed):
    rng = np.random.default_rng(seed)
    template = rng.integers(0, 30, 60)
    text = np.delete(template, rng.integers(0, 60, 3))
    text = np.insert(text, rng.integers(0, len(text), 3), 99)
    text = np.concatenate([np.full(7, 98), text, np.full(5, 97)])
    found = license_scan.align(template, text, 7)
    assert len(found) == longest_common(template.tolist(), text.tolist())
    assert found == sorted(set(found)) and set(text[found]) <= set(template)
