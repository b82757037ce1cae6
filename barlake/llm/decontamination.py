"""Benchmark items found inside training documents, by winnowing.

Of every run of ``SPAN - GRAM + 1`` neighbouring k-grams, the smallest hash is
kept as a fingerprint.  Two texts that share ``SPAN`` consecutive words share
the fingerprint of that span, so comparing fingerprints finds every such span;
each hit is then extended to the full windows around it and these are compared.
An item with fewer words than ``SPAN`` is one window and is looked up whole.

The benchmark is compared in blocks of bounded size, each sent to the tasks
that read the documents.  The documents are neither shuffled nor sorted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.llm.token_arrays import (
    ALPHANUMERIC,
    hash_runs,
    hash_words,
    list_array,
    pieces,
    runs_within,
    texts_of,
    words_of,
)

SPAN = 10
GRAM = 5


class Fingerprints(NamedTuple):
    """Windows of a block of items: sorted hashes and, per window, the items that hold it."""

    grams: np.ndarray
    windows: dict[int, np.ndarray]
    first: dict[int, np.ndarray]
    items: dict[int, np.ndarray]


def winnow(grams: np.ndarray, at: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Indices into ``at`` of the smallest gram of every ``window`` neighbouring grams of one text."""
    if len(at) < window:
        return np.zeros(0, dtype=np.int64)
    owner = np.searchsorted(first, at, "right")
    starts = np.flatnonzero(owner[: len(at) - window + 1] == owner[window - 1 :])
    best, place = grams[starts].copy(), starts.copy()
    for j in range(1, window):
        other = grams[starts + j]
        lower = other <= best
        best[lower], place[lower] = other[lower], starts[lower] + j
    return np.unique(place)


def index_items(texts: pa.Array) -> Fingerprints:
    """Fingerprints and windows of a block of items; items are known by their position."""
    body = texts_of(texts)
    words = words_of(body, ALPHANUMERIC)
    hashes, owner, lengths = hash_words(body, words), words.text_of(), np.diff(words.first)
    at = runs_within(words.first, GRAM)
    grams = hash_runs(hashes, at, GRAM)
    chosen = np.unique(grams[winnow(grams, at, words.first, SPAN - GRAM + 1)])
    windows, first, items = {}, {}, {}
    for n in [*sorted(set(lengths[(lengths > 0) & (lengths < SPAN)].tolist())), SPAN]:
        starts = runs_within(words.first, n)
        if n < SPAN:
            starts = starts[lengths[owner[starts]] == n]
        pairs = np.stack([hash_runs(hashes, starts, n), owner[starts].astype(np.uint64)], axis=1)
        pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
        windows[n], begin = np.unique(pairs[:, 0], return_index=True)
        first[n], items[n] = np.append(begin, len(pairs)), pairs[:, 1].astype(np.int64)
    return Fingerprints(chosen, windows, first, items)


def _lookup(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value, or -1."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[at] == values, at, -1)


def find_windows(index: Fingerprints, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a window of an item, and the distinct (text, item) pairs."""
    change, pairs = np.zeros(len(hashes) + 1, dtype=np.int64), [np.zeros((0, 2), dtype=np.int64)]
    for n, known in index.windows.items():
        starts = runs_within(first, n)
        if n == SPAN:
            at = runs_within(first, GRAM)
            grams = hash_runs(hashes, at, GRAM)
            prints = winnow(grams, at, first, SPAN - GRAM + 1)
            seeds = at[prints[_lookup(index.grams, grams[prints]) >= 0]]
            around = np.unique(seeds[:, None] - np.arange(SPAN - GRAM + 1))
            starts = np.intersect1d(around, starts, assume_unique=True)
        found = _lookup(known, hash_runs(hashes, starts, n))
        starts, found = starts[found >= 0], found[found >= 0]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + n, -1)
        hits = np.unique(np.stack([np.searchsorted(first, starts, "right") - 1, found], axis=1), axis=0)
        counts = index.first[n][hits[:, 1] + 1] - index.first[n][hits[:, 1]]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item = index.items[n][np.repeat(index.first[n][hits[:, 1]], counts) + within]
        pairs.append(np.stack([np.repeat(hits[:, 0], counts), item], axis=1))
    return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


_RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _scan(index: Fingerprints, ids: pa.Array, column: pa.Array) -> pa.Array:
    n_words, hits, n_hits, items, n_items = [], [], [], [], []
    for start, stop in pieces(column):
        body = texts_of(column[start:stop])
        words = words_of(body, ALPHANUMERIC)
        hit, pairs = find_windows(index, hash_words(body, words), words.first)
        places = np.flatnonzero(hit)
        owner = np.searchsorted(words.first, places, "right") - 1
        n_words.append(np.diff(words.first))
        hits.append(places - words.first[owner])
        n_hits.append(np.bincount(owner, minlength=stop - start))
        items.append(pairs[:, 1])
        n_items.append(np.bincount(pairs[:, 0], minlength=stop - start))
    join = lambda parts: np.concatenate(parts or [np.zeros(0, np.int64)])
    places = list_array(pa.array(join(hits), pa.int32()), join(n_hits))
    named = list_array(ids.take(pa.array(join(items), pa.int64())), join(n_items))
    return pa.StructArray.from_arrays([pa.array(join(n_words), pa.int64()), places, named], ["n_words", "hits", "items"])


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add what every document shares with the benchmark.

    * ``n_words``: words of the document, ignoring the case of A-Z;
    * ``hit_words``: positions of the words that lie in a window of an item;
    * ``item_ids``: distinct ids, as sorted text, of the items with such a window.

    A null text has no words.  An item without words or without an id is not
    looked for.  The items are read in blocks of about ``block_bytes`` of text,
    so a benchmark of any size is compared whole.  Existing columns of these
    names are replaced.
    """
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    found = docs.withColumn("_d_hits", F.array().cast("array<int>")).withColumn("_d_ids", F.array().cast("array<string>"))
    for block in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow()
        ids = part["id"].combine_chunks().cast("string")
        known = docs.sparkSession.sparkContext.broadcast((index_items(part["text"].combine_chunks()), ids))
        scan = F.arrow_udf(lambda column, known=known: _scan(*known.value, column), _RESULT)
        found = (
            found.withColumn("_d_found", scan(F.col(text)))
            .withColumn("n_words", F.col("_d_found.n_words"))
            .withColumn("_d_hits", F.array_union("_d_hits", "_d_found.hits"))
            .withColumn("_d_ids", F.array_union("_d_ids", "_d_found.items"))
        )
    return (
        found.withColumn("hit_words", F.array_sort("_d_hits"))
        .withColumn("item_ids", F.array_sort("_d_ids"))
        .drop("_d_found", "_d_hits", "_d_ids")
    )
