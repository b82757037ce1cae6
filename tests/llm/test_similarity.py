"""Candidate parts, signature trees and document groups against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from barlake.llm.components import connected_components
from barlake.llm.shingle_join import shared_keys, similar_documents
from barlake.llm.signature_tree import bitmap_width, build_tree, similar_pairs


def near_sets(rng, n_groups: int, largest: int) -> list[set[int]]:
    """Made-up sets in groups around a common core, some just above and some just below a threshold."""
    out = []
    for _ in range(n_groups):
        core = rng.integers(0, 2**63, int(rng.integers(1, largest)), dtype=np.uint64)
        for _ in range(4):
            kept = core[rng.random(len(core)) > rng.uniform(0, 0.2)]
            added = rng.integers(0, 2**63, int(rng.uniform(0, 0.1) * len(core)), dtype=np.uint64)
            out.append(set(kept.tolist()) | set(added.tolist()))
    return [s for s in out if s]


def as_arrays(sets: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array([v for s in sets for v in sorted(s)], dtype=np.uint64)
    return values, np.r_[0, np.cumsum([len(s) for s in sets])]


def links(sets: list[set[int]], per_cent: int) -> set[tuple[int, int]]:
    pairs = itertools.combinations(range(len(sets)), 2)
    return {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= per_cent * len(sets[i] | sets[j])}


def groups(n: int, pairs) -> list[int]:
    label = list(range(n))
    for i, j in pairs:
        a, b = label[i], label[j]
        label = [min(a, b) if x in (a, b) else x for x in label]
    return label


@pytest.mark.parametrize("per_cent", [80, 90])
@pytest.mark.parametrize("largest", [8, 30, 300])
def test_similar_sets_share_a_key_and_are_found(per_cent, largest):
    sets = near_sets(np.random.default_rng(largest), 40, largest)
    values, first = as_arrays(sets)
    want = links(sets, per_cent)
    keys = []
    for s in sets:
        v, f = as_arrays([s])
        keys.append(set(shared_keys(v, f, per_cent)[0].tolist()))
    assert all(keys[i] & keys[j] for i, j in want if sets[i] != sets[j])
    found = similar_pairs(build_tree(values, first, bitmap_width(np.diff(first))), None, per_cent)
    assert groups(len(sets), found) == groups(len(sets), want)
    half = len(sets) // 2
    trees = [build_tree(*as_arrays(part), 512) for part in (sets[:half], sets[half:])]
    across = [(i, j + half) for i, j in similar_pairs(*trees, per_cent)]
    assert groups(len(sets), across) == groups(len(sets), [(i, j) for i, j in want if i < half <= j])


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_document_groups(spark):
    """Nulls, empty texts, copies, short texts and columns with clashing names."""
    base = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "other"]), " ".join(base[::-1]),
        None, "", " \n", "one two", "ONE  two", "one three",
    ]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, component long, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, slice_members=60).collect()}
    assert got == {
        0: (96, 0), 1: (96, 0), 2: (96, 0), 3: (96, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (1, 9),
    }
    assert similar_documents(docs.limit(0)).count() == 0
