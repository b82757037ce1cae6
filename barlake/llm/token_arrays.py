"""Words of many texts at once, as numpy arrays over one byte buffer.

Arrow hands a batch of texts to a Python task as one UTF-8 buffer with
offsets.  The functions here find every word of the batch, hash it and
combine neighbouring hashes without a Python loop over words.  Texts are
read whole; large batches are cut between texts, never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The white space of ASCII: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Spark and Java pattern of the words that ``SPACED`` marks.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_values() -> np.ndarray:
    """A random odd 64-bit value per byte; A-Z share the values of a-z."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
SPACED = np.ones(256, dtype=bool)
SPACED[list(WHITE_SPACE)] = False
# ASCII letters and digits and every byte of a longer character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class Texts(NamedTuple):
    """Texts ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string or binary column."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(column) else Texts(data[:0], np.zeros(1, np.int64))


def pieces(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``max_bytes``, or a single longer text."""
    if not len(column):
        return
    offsets = texts_of(column).offsets
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def words_of(texts: Texts, in_word: np.ndarray = SPACED) -> Words:
    """Maximal runs of the bytes marked in ``in_word`` within each text."""
    data, offsets = texts
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, out=out)


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash per word that ignores the case of A-Z.

    A word's hash is a polynomial in its bytes, taken from prefix sums over
    the whole buffer, so the cost does not depend on the number of words.
    """
    n = len(texts.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[texts.data] * _powers(_BASE, n), out=sums[1:])
    shift = _powers(pow(_BASE, -1, 1 << 64), n + 1)[words.starts]
    return mix((sums[words.ends] - sums[words.starts]) * shift + (words.ends - words.starts).astype(np.uint64))


def hash_runs(hashes: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The hash of ``hashes[i:i + k]`` for every ``i`` in ``at``."""
    out = np.full(len(at), k, dtype=np.uint64)
    for j in range(k):
        out = mix(out * np.uint64(_BASE) + hashes[at + j])
    return out


def runs_within(first: np.ndarray, k: int) -> np.ndarray:
    """Start positions of all runs of ``k`` words that stay inside one text."""
    n = int(first[-1])
    inside = np.ones(n, dtype=bool)
    for j in range(1, k):
        tail = first[1:] - j
        inside[tail[tail >= first[:-1]]] = False
    return np.flatnonzero(inside)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def coded_words(texts: Texts, words: Words) -> pa.DictionaryArray:
    """Every word as an index into the distinct words, which are compared byte by byte."""
    edges = np.zeros(len(texts.data) + 1, dtype=np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    letters = np.ascontiguousarray(texts.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)])
    offsets = np.append(0, np.cumsum(words.ends - words.starts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), buffers).dictionary_encode()
