"""SentencePiece encoding with merge dropout, and decoding.

The vocabulary of a BPE model is read from its file.  Words are segmented by
merging their characters, always the pair with the best score first; with a
``dropout`` above zero a keyed hash skips some candidate merges, so a text has
other segmentations under other seeds, and the same one whenever it is encoded
again with the same seed.  Decoding gives back every text exactly.

Each word has an agenda of candidate merges.  Taking the best one off links its neighbours
and looks up only the two pairs beside it.  Short words advance side by side as arrays, one
merge each at a time; a long word, such as prose without spaces, has a heap of its own.  Every
occurrence of a word skips merges of its own; where it skips none, the word's plain
segmentation is used again.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.llm.token_arrays import list_array, mix, pieces, texts_of

SPACE_MARK = "▁"
# Words with more characters than this have an agenda of their own.
LONG_WORD = 63
_WORDS_AT_ONCE = 1 << 14
_NONE = np.iinfo(np.int32).max
_GONE = np.iinfo(np.int64).min
_MASK = (1 << 64) - 1


class Vocabulary(NamedTuple):
    """``pair_keys`` is a hash table of left id * size + right id, ``pair_ranks`` has the rank of the merged piece.

    Pieces are ranked by their score; ``by_rank`` gives the piece of a rank.
    """

    model: bytes
    size: int
    char_ids: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    by_rank: np.ndarray
    piece_bytes: pa.Array

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two pieces merge into, or ``_NONE``."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -2)
        slot = _slots(keys, len(self.pair_keys))
        found = self.pair_keys[slot]
        out = np.where(found == keys, self.pair_ranks[slot], _NONE)
        other = np.flatnonzero((found != keys) & (found != -1))
        while len(other):
            slot[other] = (slot[other] + 1) & (len(self.pair_keys) - 1)
            found = self.pair_keys[slot[other]]
            same = found == keys[other]
            out[other[same]] = self.pair_ranks[slot[other[same]]]
            other = other[~same & (found != -1)]
        return out


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def _hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Open addressing with a free slot behind every chain; -1 marks a free slot."""
    size = 1 << (8 * len(keys) + 8).bit_length()
    table, stored = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int32)
    waiting, slot = np.arange(len(keys)), _slots(keys, size)
    while len(waiting):
        free = np.flatnonzero(table[slot] == -1)
        _, first = np.unique(slot[free], return_index=True)
        placed = free[first]
        table[slot[placed]], stored[slot[placed]] = keys[waiting[placed]], values[waiting[placed]]
        waiting, slot = np.delete(waiting, placed), (np.delete(slot, placed) + 1) & (size - 1)
    return table, stored


@lru_cache(maxsize=4)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Characters, merges and bytes of the pieces of a serialized BPE model."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    n = source.get_piece_size()
    names = [source.id_to_piece(i) for i in range(n)]
    scores = np.array([source.get_score(i) for i in range(n)])
    special = (source.is_control, source.is_unknown, source.is_byte, source.is_unused)
    plain = {p: i for i, p in enumerate(names) if not any(kind(i) for kind in special)}
    char_ids = np.full(0x110000, -1, dtype=np.int64)
    for piece, i in plain.items():
        if len(piece) == 1:
            char_ids[ord(piece)] = i
    # A space is the mark; the mark itself, as a character of a text, is spelled in bytes.
    char_ids[0x20], char_ids[ord(SPACE_MARK)] = char_ids[ord(SPACE_MARK)], -1
    pairs = [
        (plain[p[:k]] * n + plain[p[k:]], i)
        for p, i in plain.items()
        for k in range(1, len(p))
        if p[:k] in plain and p[k:] in plain
    ]
    keys, merged = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    by_rank = np.argsort(-scores, kind="stable")
    rank = np.empty(n, dtype=np.int64)
    rank[by_rank] = np.arange(n)
    byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    spelled = [bytes([int(p[3:5], 16)]) if source.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(names)]
    return Vocabulary(model, n, char_ids, byte_ids, *_hash_table(keys, rank[merged]), by_rank, pa.array(spelled, pa.binary()))


def _taken(salt: np.ndarray, start: np.ndarray, merged: np.ndarray, dropout: float) -> np.ndarray:
    """Whether a merge is not skipped."""
    place = (start * np.int64(1 << 20) + merged).astype(np.uint64)
    return (mix(salt ^ mix(place)) >> np.uint64(11)) >= np.uint64(int(dropout * (1 << 53)))


class Merges(NamedTuple):
    """The word, the place in it and the resulting piece of every merge."""

    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray


def _merge_short(v: Vocabulary, ids: np.ndarray, agenda: np.ndarray, salt: np.ndarray, dropout: float) -> list[Merges]:
    """Merge the words in the columns of ``ids`` in place; merged-away symbols become ``_GONE``.

    ``agenda`` holds rank * 128 + place of the candidate that begins at each place, so a
    column's minimum is its best merge, the leftmost of equal ones.  The last two rows of
    ``ids`` must be negative, for the neighbours of a word's ends.
    """
    height, width = ids.shape
    row = np.arange(0, height * width, width)
    after = np.repeat(np.minimum(row + width, row[-1]), width) + np.tile(np.arange(width), height)
    before = np.repeat(np.where(row > 0, row - width, row[-1]), width) + np.tile(np.arange(width), height)
    flat, slots = ids.reshape(-1), agenda.reshape(-1)
    done = []
    while True:
        best = agenda.min(axis=0)
        word = np.flatnonzero(best != _NONE)
        if not len(word):
            return done
        best = best[word]
        place, piece = (best & 127).astype(np.int64), v.by_rank[best >> 7]
        done.append(Merges(word, place, piece))
        at = place * width + word
        gone = after[at]
        right, left = after[gone], before[at]
        flat[at], flat[gone] = piece, _GONE
        after[at], before[right] = right, at
        slots[gone] = _NONE
        changed = np.append(at, left)
        rank = v.ranks(np.append(piece, flat[left]), np.append(flat[right], piece))
        start = changed // width
        slots[changed] = np.where(rank == _NONE, _NONE, (rank << 7) + start)
        if dropout:
            good = np.flatnonzero(rank != _NONE)
            skipped = ~_taken(salt[np.append(word, word)[good]], start[good], v.by_rank[rank[good]], dropout)
            slots[changed[good[skipped]]] = _NONE


def _mix_one(x: int) -> int:
    """:func:`mix` for a single number."""
    x ^= x >> 30
    x = x * 0xBF58476D1CE4E5B9 & _MASK
    x ^= x >> 27
    x = x * 0x94D049BB133111EB & _MASK
    return x ^ x >> 31


@lru_cache(maxsize=2)
def _pairs(model: bytes) -> dict[int, int]:
    """The table of merges for single look-ups."""
    v = load_vocabulary(model)
    used = v.pair_keys != -1
    return dict(zip(v.pair_keys[used].tolist(), v.pair_ranks[used].tolist()))


def _merge_long(v: Vocabulary, ids: np.ndarray, salt: int, dropout: float) -> tuple[np.ndarray, Merges]:
    """Merge one word with a heap of candidates; returns its pieces and its merges."""
    n, pairs, by_rank, limit = len(ids), _pairs(v.model), v.by_rank.tolist(), int(dropout * (1 << 53))
    ids, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int]] = []

    def consider(at: int) -> None:
        if at < 0 or after[at] >= n:
            return
        left, right = ids[at], ids[after[at]]
        rank = pairs.get(left * v.size + right) if left >= 0 and right >= 0 else None
        if rank is not None and (not limit or _mix_one(salt ^ _mix_one((at << 20) + by_rank[rank] & _MASK)) >> 11 >= limit):
            heappush(agenda, (rank, at, left, right))

    for at in range(n - 1):
        consider(at)
    merges = []
    while agenda:
        rank, at, left, right = heappop(agenda)
        gone = after[at]
        if ids[at] != left or gone >= n or ids[gone] != right:
            continue
        ids[at], ids[gone], after[at] = by_rank[rank], _GONE, after[gone]
        merges.append((at, ids[at]))
        if after[at] < n:
            before[after[at]] = at
        consider(before[at])
        consider(at)
    start, piece = np.array(merges, dtype=np.int64).reshape(-1, 2).T
    return np.array([i for i in ids if i != _GONE], dtype=np.int64), Merges(np.zeros(len(start), np.int64), start, piece)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i]``, ``starts[i] + 1`` and so on, ``lengths[i]`` numbers each."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Spelled(NamedTuple):
    """Words as characters: word ``i`` is ``chars[first[i]:first[i] + lengths[i]]``.

    ``ranks`` has the rank of the merge of each character with the next of its word.  A
    character without a piece is below zero and is spelled in bytes at the end.
    """

    chars: np.ndarray
    ranks: np.ndarray
    first: np.ndarray
    lengths: np.ndarray

    def take(self, words: np.ndarray) -> Spelled:
        return self._replace(first=self.first[words], lengths=self.lengths[words])


def spell(v: Vocabulary, words: pa.LargeBinaryArray, opening: np.ndarray) -> Spelled:
    """UTF-8 words as characters; an ``opening`` word gets a space in front."""
    data, offsets = texts_of(words)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    inner = np.diff(np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets])
    lengths = inner + opening
    first = np.cumsum(lengths) - lengths
    whole = np.full(lengths.sum(), 0x20, dtype=np.int64)
    whole[_runs(first + opening, inner)] = points
    chars = v.char_ids[whole]
    chars = np.where(chars < 0, -1 - whole, chars)
    ranks = v.ranks(chars, np.append(chars[1:], -1)[: len(chars)])
    ranks[first + lengths - 1] = _NONE
    return Spelled(chars, ranks, first, lengths)


def merge_words(v: Vocabulary, spelled: Spelled, salt: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, Merges]:
    """Piece ids of the words end to end, the number of pieces of each word, and, without dropout, all merges."""
    chars, ranks, first, lengths = spelled
    counts = np.zeros(len(lengths), dtype=np.int64)
    words, found, merges = [], [], [Merges(*(np.zeros(0, np.int64),) * 3)]
    by_length = np.argsort(lengths, kind="stable")
    short = by_length[: np.searchsorted(lengths[by_length], LONG_WORD, "right")]
    for begin in range(0, len(short), _WORDS_AT_ONCE):
        word = short[begin : begin + _WORDS_AT_ONCE]
        place = np.arange(lengths[word[-1]] + 2)[:, None]
        inside = place < lengths[word]
        at = np.minimum(first[word] + place, len(chars) - 1)
        ids, rank = np.where(inside, chars[at], -1), np.where(inside, ranks[at], _NONE)
        agenda = np.where(rank == _NONE, _NONE, (rank << 7) + place).astype(np.int32)
        if dropout:
            start, column = np.nonzero(rank != _NONE)
            skipped = ~_taken(salt[word[column]], start, v.by_rank[rank[start, column]], dropout)
            agenda[start[skipped], column[skipped]] = _NONE
        done = _merge_short(v, ids, agenda, salt[word], dropout)
        if not dropout:
            merges += [Merges(*(x.astype(np.int32) for x in (word[m.word], m.start, m.piece))) for m in done]
        left = (inside & (ids != _GONE)).T
        counts[word] = left.sum(axis=1)
        words.append(word)
        found.append(ids.T[left])
    for w in by_length[len(short) :].tolist():
        ids, merged = _merge_long(v, chars[first[w] : first[w] + lengths[w]], int(salt[w]), dropout)
        merges.append(merged._replace(word=merged.word + w))
        counts[w] = len(ids)
        words.append(np.array([w]))
        found.append(ids)
    ids = np.zeros(counts.sum(), dtype=np.int64)
    if words:
        word = np.concatenate(words)
        ids[_runs((np.cumsum(counts) - counts)[word], counts[word])] = np.concatenate(found)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled_out = [v.byte_ids[list(chr(-1 - i).encode())] for i in ids[unknown].tolist()]
        width = np.ones(len(ids), dtype=np.int64)
        width[unknown] = [len(s) for s in spelled_out]
        counts = np.add.reduceat(np.append(width, 0), np.cumsum(counts) - counts) * (counts > 0)
        ids, is_byte = np.repeat(ids, width), np.repeat(ids < 0, width)
        ids[is_byte] = np.concatenate(spelled_out)
    return ids, counts, Merges(*(np.concatenate(x) for x in zip(*merges)))


def encode_batch(v: Vocabulary, column: pa.Array, dropout: float = 0.0, seed: int = 0) -> pa.ListArray:
    """Piece ids of each text; a null or empty text has none."""
    out = []
    for begin, stop in pieces(column):
        data, offsets = texts_of(column[begin:stop])
        space = data == 0x20
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        filled = offsets[:-1][offsets[:-1] < offsets[1:]]
        starts[filled] = True
        starts = np.flatnonzero(starts)
        bounds = np.append(starts, len(data))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        first = np.searchsorted(starts, offsets)
        opening = np.isin(starts, filled)
        code = coded.indices.to_numpy().astype(np.int64) * 2 + opening
        distinct, which = np.unique(code, return_inverse=True)
        spelled = spell(v, coded.dictionary.take(pa.array(distinct // 2)), distinct % 2)
        ids, counts, merges = merge_words(v, spelled, np.zeros(len(distinct), np.uint64), 0.0)
        if dropout:
            whole = [blake2b(data[a:b], digest_size=8).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            whole = np.frombuffer(b"".join(whole), dtype=np.uint64)
            place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
            salt = mix(np.repeat(whole, np.diff(first)) ^ mix((place + (seed << 32)).astype(np.uint64)))
            order = np.argsort(merges.word, kind="stable")
            start, merged, steps = merges.start[order], merges.piece[order], np.bincount(merges.word, minlength=len(distinct))
            before = np.cumsum(steps) - steps
            skips = np.zeros(len(which), dtype=bool)
            for i in range(0, len(which), _WORDS_AT_ONCE):
                some = which[i : i + _WORDS_AT_ONCE]
                owner = i + np.repeat(np.arange(len(some)), steps[some])
                at = _runs(before[some], steps[some])
                skips[owner[~_taken(salt[owner], start[at], merged[at], dropout)]] = True
            other = np.flatnonzero(skips)
            own_ids, own_counts, _ = merge_words(v, spelled.take(which[other]), salt[other], dropout)
            which[other] = len(distinct) + np.arange(len(other))
            ids, counts = np.append(ids, own_ids), np.append(counts, own_counts)
        tokens = list_array(pa.array(ids.astype(np.int32)), counts).take(pa.array(which))
        per_text = np.add.reduceat(np.append(counts[which], 0), np.minimum(first[:-1], len(which))) * (np.diff(first) > 0)
        out.append(list_array(tokens.flatten(), per_text))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def decode_batch(v: Vocabulary, column: pa.ListArray) -> pa.Array:
    """The texts that were encoded as these piece ids; null gives an empty text."""
    column = column.fill_null([])
    data, ends = texts_of(v.piece_bytes.take(column.flatten()))
    counts = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    bounds, data = ends[np.append(0, np.cumsum(counts))], data.tobytes()
    return pa.array([data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def encode(text: Column, model: bytes, dropout: float = 0.0, seed: int = 0) -> Column:
    """Piece ids of a text under the serialized ``model``, skipping the share ``dropout`` of merges."""
    return F.arrow_udf(lambda c: encode_batch(load_vocabulary(model), c, dropout, seed), "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of piece ids made by :func:`encode`."""
    return F.arrow_udf(lambda c: decode_batch(load_vocabulary(model), c), "string")(ids)
