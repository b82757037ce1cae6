"""Text scores against a plain word-pair model, and searches in packed sequences."""

import collections
import math

import numpy as np
import pytest

from barlake.llm import ngram_model
from barlake.llm.elias_fano import EliasFano

# Texts made up for the test; those from HELD on are not learned from.
TEXTS = ["the cat sat", "the cat ran", "the dog sat on the mat", "a dog ran", "", None, "the cat sat on a dog", "xq zv wj kk", "mat the on sat"]
HELD = 6


@pytest.mark.parametrize("values", [[5], [0, 0, 0, 7], [2**63 - 1], list(range(0, 9000, 7)), [1, 2, 2**62, 2**62 + 1], [3] * 200 + [2**40]])
def test_successors(values):
    numbers = np.array(values, np.uint64)
    packed = EliasFano.pack(numbers)
    wanted = np.unique(np.concatenate([numbers, numbers + np.uint64(1), numbers // np.uint64(2), np.array([0, 2**63], np.uint64)]))
    assert packed.unpack().tolist() == values
    assert packed.successor(wanted).tolist() == np.searchsorted(numbers, wanted).tolist()
    begin, end = len(values) // 3, len(values) - len(values) // 4
    assert packed.successor(wanted, begin, end).tolist() == np.clip(np.searchsorted(numbers, wanted), begin, end).tolist()


def plain_model():
    """The probability of a word after another, from counts in dictionaries."""
    lines = [[*(t or "").split(), "<end>"] for t in TEXTS[:HELD]]
    single = collections.Counter(w for ws in lines for w in ws)
    pair = collections.Counter(p for ws in lines for p in zip(["<start>", *ws], ws))
    after = collections.Counter(p[0] for p in pair.elements())
    tokens, once, twice = sum(single.values()), *(sum(n == k for n in single.values()) for k in (1, 2))
    kept = max(once, 1) / (tokens + 1)
    unknown = kept / max(once * (once - 1) / (2 * (twice + 1)), 1)

    def probability(before, word):
        alone = (1 - kept) * single[word] / tokens if single[word] else unknown
        return (pair[before, word] + 30 * alone) / (after[before] + 30)

    return single, probability


@pytest.mark.parametrize("frequent", [2, 1_000_000])
def test_scores_equal_a_plain_model(spark, frequent):
    rows = [(2**60 + i if i else None, t, i >= HELD) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in ngram_model.score_texts(docs, "held", shard_bytes=40, frequent=frequent).collect()}
    assert set(found) == {r[0] for r in rows}
    single, probability = plain_model()
    for doc_id, text, _ in rows:
        words = [*(text or "").split(), "<end>"]
        score = sum(math.log10(probability(*p)) for p in zip(["<start>", *words], words))
        assert math.isclose(found[doc_id].score, score, abs_tol=len(words) / 4096)
    for before in ["<start>", "unknown", *single]:
        assert sum(probability(before, w) for w in single) < 1
