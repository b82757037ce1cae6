"""Documents linked by the Jaccard similarity of their word shingles.

1. Every document becomes the set of its distinct shingles.  Equal sets are
   one set from here on, so exact copies cost nothing more.
2. Each set gets keys from its smallest members under random orders.  Similar sets
   share a key (all but one pair in 10^9 at the very threshold), others hardly
   ever.  Sets that share one are candidates, and connected candidates form a block.
3. Within a block, signature trees find the similar sets.  A block of many
   sets is cut by size and then into slices that are compared pairwise, each
   pair of slices in its own task.
4. The connected components of the links are the groups of documents.

Nothing is dropped for being frequent, and only as many links are written as it
takes to connect a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.signature_tree import bitmap_width, build_tree, similar_pairs
from barlake.llm.staging import staged
from barlake.llm.token_arrays import hash_runs, hash_words, mix, pieces, runs_within, texts_of, words_of


def shingle_sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin.

    A text of fewer than ``k`` words, but not none, has its whole sequence as one shingle.
    """
    texts = texts_of(column)
    words = words_of(texts)
    hashes, counts = hash_words(texts, words), np.diff(words.first)
    starts = runs_within(words.first, k)
    owner, values = [np.searchsorted(words.first, starts, "right") - 1], [hash_runs(hashes, starts, k)]
    for n in range(1, k):
        short = np.flatnonzero(counts == n)
        owner.append(short)
        values.append(hash_runs(hashes, words.first[short], n))
    owner, values = np.concatenate(owner), np.concatenate(values)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest per set, the same for equal sets."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def size_bands(largest: int, per_cent: int) -> np.ndarray:
    """First size of each band: similar sets lie in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // per_cent + 1)
    return np.array([*starts, starts[-1] * 100 // per_cent + 1])


def shared_keys(values: np.ndarray, first: np.ndarray, per_cent: int, missed: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every distinct set, such that similar sets share a key, and the set of each key.

    The smallest member under a random order of all members is the same in two
    sets with a probability equal to their similarity.  A key combines the smallest
    members under several orders, so sets that are far from similar hardly ever
    share one.  There are so many keys that two sets at the very threshold share
    none with the probability ``missed``; more similar ones share more.
    """
    alike = min(per_cent / 100, 0.999)
    orders = int(np.clip(np.log(0.15) / np.log(alike), 1, 8))
    n_keys = int(np.ceil(np.log(missed) / np.log1p(-(alike**orders))))
    factors = mix(np.arange(1, orders * n_keys + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    filled = np.flatnonzero(np.diff(first))
    members, keys = (values >> np.uint64(20)).astype(np.uint32), np.zeros((n_keys, len(filled)), dtype=np.uint64)
    for k in range(n_keys if len(filled) else 0):
        keys[k] = k
        for factor in factors[k * orders : (k + 1) * orders]:
            keys[k] = mix(keys[k] + np.minimum.reduceat(members * factor, first[filled]))
    ids, once = np.unique(set_ids(values, first)[filled], return_index=True)
    return keys[:, once].ravel().view(np.int64), np.tile(ids, n_keys)


def _describe(column: pa.Array, k: int, per_cent: int) -> pa.Array:
    """Size, digest and size band of each text's set."""
    sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in pieces(column):
        values, first = shingle_sets(column[start:stop], k)
        sizes.append(np.diff(first))
        ids.append(set_ids(values, first))
    n = np.concatenate(sizes)
    band = np.searchsorted(size_bands(int(n.max(initial=1)), per_cent), n, "right")
    return pa.StructArray.from_arrays([pa.array(n), pa.array(np.concatenate(ids)), pa.array(band)], ["n", "id", "band"])


def _candidates(docs: DataFrame, text: str, k: int, per_cent: int) -> DataFrame:
    """Links between each set and the smallest set id that shares a key with it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pieces(batch.column(0), 8 << 20):
                shared, sets = shared_keys(*shingle_sets(batch.column(0)[start:stop], k), per_cent)
                yield pa.RecordBatch.from_arrays([pa.array(shared), pa.array(sets)], ["key", "a"])

    keyed = docs.select(text).mapInArrow(keys, "key long, a long")
    return keyed.select("a", F.min("a").over(Window.partitionBy("key")).alias("b")).where("a != b")


def _links_of_block(k: int, per_cent: int):
    """Links within one pair of slices of a block."""

    def find(block: pa.Table) -> pa.Table:
        trees, ids = [], []
        width = bitmap_width(block["n"].to_numpy())
        slices = block["slice"].to_numpy()
        for s in np.unique(slices):
            part = block.filter(pa.array(slices == s)).sort_by([("n", "ascending"), ("id", "ascending")])
            trees.append(build_tree(*shingle_sets(part["text"].combine_chunks(), k), width))
            ids.append(part["id"].to_numpy())
        if block["other"][0].as_py() == block["one"][0].as_py():
            pairs = similar_pairs(trees[0], None, per_cent)
        else:
            pairs = similar_pairs(trees[0], trees[1], per_cent) if len(trees) > 1 else []
        a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[0][a], "b": ids[-1][b]})

    return find


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    k: int = 5,
    per_cent: int = 80,
    slice_members: int = 4_000_000,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link if ``100 * common >= per_cent * all`` for their sets of
    distinct ``k``-word shingles, ignoring the case of A-Z.  ``component_id`` is
    the smallest id reachable by links.  A document without words links with
    nothing.  Ids must be unique; ``slice_members`` bounds the shingles of one
    side of a comparison, and with it a task's memory.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    described = F.arrow_udf(lambda column: _describe(column, k, per_cent), "struct<n:long,id:long,band:long>")
    sets = docs.select("doc", described("text").alias("s")).select("doc", "s.*")
    sets = staged(sets, "shingle_sets")
    blocks = connected_components(_candidates(docs, "text", k, per_cent))

    shown = sets.groupBy("id").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("band").alias("band"))
    members = shown.join(blocks, shown.id == blocks.node).select("doc", "id", "n", "band", "component")
    whole = members.groupBy("component").agg((F.sum("n") <= slice_members).alias("small"))
    bands = F.when(F.col("small"), F.array(F.lit(0).cast("long"))).otherwise(F.array("band", F.col("band") - 1))
    members = members.join(whole, "component").withColumn("band", F.explode(bands))
    load = members.groupBy("component", "band").agg(
        F.ceil(F.sum("n") / slice_members).alias("slices"), F.count(F.lit(1)).alias("together")
    )
    members = members.join(load.where("together > 1"), ["component", "band"])
    members = members.withColumn("slice", F.pmod("id", "slices")).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    )
    members = members.withColumn("one", F.least("slice", "with")).withColumn("other", F.greatest("slice", "with"))
    keys = ["component", "band", "one", "other"]
    rows = docs.join(members, "doc").select(*keys, "slice", "id", "n", "text")
    links = rows.groupBy(*keys).applyInArrow(_links_of_block(k, per_cent), "a long, b long")

    joined = connected_components(links)
    grouped = sets.join(joined, sets.id == joined.node, "left").select(
        "doc", "n", F.coalesce("component", "id").alias("component")
    )
    least = grouped.where("n > 0").groupBy("component").agg(F.min("doc").alias("least"))
    own = F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc"))
    return grouped.join(least, "component", "left").select(
        F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), own.alias("component_id")
    )
