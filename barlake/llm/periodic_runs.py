"""Runs of repeated words: stretches in which a group of words follows itself again and again.

Squares (a group of words followed by itself) are caught with dyadic blocks.  Every
completed block of ``2 ** k`` words, taken at every half block, has a catcher.  As words are
appended, it compares the block with the words that end at the newest one, at every
distance from half a block to a whole one.  An equal suffix is a square whose period
is the distance.  The catchers of one block size are independent, so they advance
together, as arrays over all texts of a batch; windows of words are compared by 64-bit
hashes.  A text of n words costs about n comparisons for each block size.

New squares merge into runs: neighbouring blocks that catch the same period belong to
one run, and a square inside a known run of a shorter period is a repetition of it.  What
remains is extended word by word to its full length, which also proves it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.llm.token_arrays import Texts, Words, coded_words, list_array, mix, pieces, texts_of, words_of

RESULT = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ROW = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _same(ids: np.ndarray, at: int, step: int, period: int) -> int:
    """How many words from ``at`` on (``step`` 1) or before it (-1) equal those one period later."""
    n, size = 0, 64
    limit = len(ids) - period - at if step > 0 else at
    while n < limit:
        size = min(size * 2, limit - n)
        begin = at + n if step > 0 else at - n - size
        equal = ids[begin : begin + size] == ids[begin + period : begin + period + size]
        if not equal.all():
            return n + int(np.argmin(equal if step > 0 else equal[::-1]))
        n += size
    return n


def find_runs(ids: np.ndarray, lengths: np.ndarray, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs of at least ``repeats`` periods and ``shortest`` words, as rows ``(start, length, period)``.

    ``ids`` holds texts end to end, the longest first, and ``lengths`` their numbers of
    words.  Each text ends with an id that occurs nowhere else, so no run crosses it.
    """
    if repeats < 4 or shortest < 6:
        raise ValueError("runs below four periods or six words can lie between the blocks")
    hashes = mix(ids.astype(np.uint64) + np.uint64(1))
    ends = np.append(0, np.cumsum(lengths))
    found, half = [np.zeros((0, 3), dtype=np.int64)], 1
    # Texts too short for a run of the next periods stand behind the others and drop out.
    while size := int(ends[np.searchsorted(-lengths, -repeats * half, "right")]):
        hashes = hashes[:size]
        hashes = mix(hashes[:-half] * _FACTOR + hashes[half:])
        blocks = np.append(hashes, np.zeros(-len(hashes) % half, np.uint64)).reshape(-1, half)
        caught = blocks[:-1, :1] == blocks[1:]
        caught[1:] &= ~caught[:-1]
        row, distance = np.nonzero(caught)
        at, period = row * half, distance + half
        known = np.concatenate(found)
        reach = np.zeros(size, dtype=np.int64)
        np.maximum.at(reach, known[known[:, 0] < size, 0], known[known[:, 0] < size, :2].sum(axis=1))
        new = np.maximum.accumulate(reach)[at] < at + period + 2 * half
        squares = zip(at[new].tolist(), period[new].tolist())
        runs = [(i - before, before + _same(ids, i, 1, p) + p, p) for i, p in squares for before in [_same(ids, i, -1, p)]]
        runs = np.array(runs, dtype=np.int64).reshape(-1, 3)
        found.append(runs[runs[:, 1] >= np.maximum(shortest, repeats * runs[:, 2])])
        half *= 2
    return np.concatenate(found)


def _joined(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text_of = words.text_of()[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    followed = np.append(text_of[1:] == text_of[:-1], False)[: len(text_of)]
    edges = np.zeros(len(texts.data) + 2, dtype=np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends + followed, 1)
    shown = np.cumsum(edges[: len(texts.data)], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    data[ends[followed]] = 0x20
    offsets = np.append(0, np.cumsum(shown))[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[shown]))


def scan(column: pa.Array) -> pa.Array:
    """Number of words, runs and collapsed text of every text of a column."""
    out = [pa.array([], _ROW)]
    for begin, stop in pieces(column):
        texts = texts_of(column[begin:stop])
        words = words_of(texts)
        counts = np.diff(words.first)
        order = np.argsort(-counts, kind="stable")
        # The texts in order of length, each with an id of its own behind it.
        lengths = counts[order] + 1
        ends = np.cumsum(lengths)
        word = np.arange(ends[-1]) + np.repeat(words.first[:-1][order] - (ends - lengths), lengths)
        ids = np.append(coded_words(texts, words).indices.to_numpy().astype(np.int64), 0)[word]
        ids[ends - 1] = -2 - np.arange(len(ends))
        runs = find_runs(ids, lengths)
        place = np.searchsorted(ends, runs[:, 0], "right")
        text, first = order[place], runs[:, 0] - (ends - lengths)[place]
        by_start = np.lexsort((runs[:, 2], first, text))
        text, first, length, period = text[by_start], first[by_start], runs[by_start, 1], runs[by_start, 2]
        repeated = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(repeated, words.first[text] + first + period, 1)
        np.subtract.at(repeated, words.first[text] + first + length, 1)
        kept = np.cumsum(repeated)[:-1] == 0
        columns = [pa.array(x, pa.int64()) for x in (first, length, period)]
        listed = list_array(pa.StructArray.from_arrays(columns, ["start", "length", "period"]), np.bincount(text, minlength=len(counts)))
        collapsed = _joined(texts, words, kept).cast(pa.string())
        out.append(pa.StructArray.from_arrays([pa.array(counts, pa.int64()), listed, collapsed], fields=list(_ROW)))
    return pa.concat_arrays(out)


def describe(text: Column) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` of a text; a null text is empty.

    Words are separated by ASCII white space and compared with their case.  A run is a
    longest stretch of words with one smallest period, at least four periods and six words
    long.  ``collapsed`` holds the words, joined by single spaces, that no run repeats.
    """
    return F.arrow_udf(scan, RESULT)(text)
