"""Scores of texts under a word-pair language model kept in Elias-Fano tries.

A trie has two levels: contexts, and for each context the words that follow it,
found through rising pointers.  Followers are keyed relative to their context,
so a look-up searches only the followers of that context.  Keys and pointers are
Elias-Fano sequences and probabilities 16-bit codes.

The tries are spread over the cluster by context.  A block of documents asks for
each distinct word pair once, with how often it saw it in training texts; a trie
is built from what all blocks saw, and answers them; each block then adds up its
documents.  Every word is followed by a word or the end of its text, so the
occurrences of a context are those of the word.  So a frequent word costs one row per block, the
followers of very frequent words are spread over several tries, and no task ever
holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.elias_fano import EliasFano
from barlake.llm.token_arrays import hash_words, mix, pieces, texts_of, words_of

# Hashes of the end of a text, which is predicted like a word, and of its start, a context only.
END, START = np.uint64(1), np.uint64(2)
KEY_BITS = 40
CODE_STEP = 1 / 4096
_U64 = np.uint64


class Counts(NamedTuple):
    """What a trie needs to know of the whole training corpus."""

    tokens: int
    types: int
    singles: int
    doubles: int
    texts: int
    frequent: dict[int, int]

    def unseen(self) -> tuple[float, float]:
        """The probability kept for all unseen words, and that of each of them.

        Their number is estimated from the words seen once and twice (Chao's estimator).
        """
        share = max(self.singles, 1) / (self.tokens + 1)
        return share, share / max(self.singles * (self.singles - 1) / (2 * (self.doubles + 1)), 1)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and text ends, and the number of tokens of each text."""
    texts = texts_of(column)
    words = words_of(texts)
    sizes = np.diff(words.first) + 1
    out = np.full(int(sizes.sum()), END, dtype=np.uint64)
    keep = np.ones(len(out), dtype=bool)
    keep[np.cumsum(sizes) - 1] = False
    out[keep] = hash_words(texts, words)
    return out, sizes


def count_tokens(docs: DataFrame, held_out: str, text: str, frequent: int) -> Counts:
    """Exact counts over all texts that are not held out.

    ``frequent`` is the number of occurrences from which on a word's followers
    are spread over several tries; at most tokens / ``frequent`` words are kept.
    The start of a text counts as such a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pieces(batch.column(0), 4 << 20):
                word, n = np.unique(tokens_of(batch.column(0)[start:stop])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    seen = docs.where(~F.col(held_out)).select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = F.collect_list(F.when((F.col("n") >= frequent) & (F.col("word") != int(END)), F.struct("word", "n")))
    ends = F.max(F.when(F.col("word") == int(END), F.col("n")))
    row = seen.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), ends, top).first()
    followed = {r.word: r.n for r in row[5]}
    if (row[4] or 0) >= frequent:
        followed[int(START)] = row[4]
    return Counts(row[0] or 0, row[1], row[2], row[3], row[4] or 0, followed)


class Trie(NamedTuple):
    """``first`` points from context ``i`` to its followers; ``keys`` are ``i`` and the follower's key in one number."""

    contexts: EliasFano
    first: EliasFano
    keys: EliasFano
    codes: np.ndarray

    @classmethod
    def build(cls, context: np.ndarray, key: np.ndarray, n: np.ndarray, total: np.ndarray, prior: float) -> Trie:
        """From counted pairs sorted by context and key, and the occurrences of each pair's context."""
        contexts, first = np.unique(context, return_index=True)
        sizes = np.diff(np.append(first, len(context)))
        level = np.repeat(np.arange(len(contexts), dtype=np.uint64), sizes)
        codes = np.minimum(np.ceil(-np.log10(n / (total + prior)) / CODE_STEP), 65534).astype(np.uint16)
        return cls(
            EliasFano.pack(contexts), EliasFano.pack(np.append(first, len(context))), EliasFano.pack((level << _U64(KEY_BITS)) | key), codes
        )

    def find(self, context: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The code of each pair, or 65535 if the context never had this follower."""
        if not len(self.codes):
            return np.full(len(key), 65535, dtype=np.uint16)
        # Pairs with one context stand together, so each context is looked up once.
        new = np.append(True, context[1:] != context[:-1])[: len(context)]
        level = np.minimum(self.contexts.successor(context[new]), self.contexts.size - 1)
        inside = self.contexts.at(level) == context[new]
        begin, end = self.first.at(level).astype(np.int64), self.first.at(level + 1).astype(np.int64)
        run = np.cumsum(new) - 1
        wanted = (level.astype(np.uint64)[run] << _U64(KEY_BITS)) | key
        place = np.minimum(self.keys.successor(wanted, begin[run], end[run]), self.keys.size - 1)
        known = inside[run] & (self.keys.at(place) == wanted)
        return np.where(known, self.codes[place], np.uint16(65535))


def _shards(context: np.ndarray, key: np.ndarray, shards: int, frequent: dict[int, int], limit: int) -> np.ndarray:
    """The trie of each pair; the pairs of a frequent context are spread by their follower."""
    spread = np.zeros(len(context), dtype=np.uint64)
    if frequent:
        words = np.array(sorted(frequent), dtype=np.int64).view(np.uint64)
        words.sort()
        slices = np.array([frequent[int(w)] // limit + 1 for w in words.view(np.int64)], dtype=np.uint64)
        at = np.minimum(np.searchsorted(words, context), len(words) - 1)
        spread = np.where(words[at] == context, key % slices[at], _U64(0))
    return (mix(context + spread) % _U64(shards)).astype(np.int64)


class Questions(NamedTuple):
    """The distinct word pairs of a block of texts; equal texts always give the same ones.

    ``word`` holds all distinct words, the end and the start; ``of_context`` and
    ``of_word`` are the places of each pair's words in it.  ``pairs`` puts the
    pairs in the order of their tries, ``to``.
    """

    sizes: np.ndarray
    word: np.ndarray
    of_context: np.ndarray
    of_word: np.ndarray
    of_token: np.ndarray
    key: np.ndarray
    to: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shards: int, frequent: dict[int, int], limit: int) -> Questions:
        tokens, sizes = tokens_of(texts)
        word, place = np.unique(np.append(tokens, START), return_inverse=True)
        place, start = place[:-1], place[-1]
        before = np.append(start, place[:-1])
        before[np.cumsum(sizes)[:-1]] = start
        pair, of_token = np.unique(before * len(word) + place, return_inverse=True)
        of_context, of_word = np.divmod(pair, len(word))
        key = mix(word[of_word]) >> _U64(64 - KEY_BITS)
        to = _shards(word[of_context], key, shards, frequent, limit)
        return cls(sizes, word, of_context, of_word, of_token, key, to, np.argsort(to, kind="stable"))

    def by_trie(self, shards: int) -> list[np.ndarray]:
        """The pairs for each trie, rising by context."""
        return np.split(self.pairs, np.searchsorted(self.to[self.pairs], np.arange(1, shards)))


def _ask(shards: int, frequent: dict[int, int], limit: int):
    """Turn documents into requests to tries and one row per block with its packed texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in pieces(batch.column(2), 8 << 20):
                q = Questions.of(batch.column(2)[start:stop], shards, frequent, limit)
                train = np.repeat(~batch.column(1)[start:stop].to_numpy(zero_copy_only=False), q.sizes)
                seen = np.bincount(q.of_token, weights=train, minlength=len(q.key)).astype(np.uint32)
                block, number = (part << 24) + number, number + 1
                data, offsets = texts_of(batch.column(2)[start:stop])
                named = batch.column(0)[start:stop]
                ids = named.fill_null(0).to_numpy().tobytes() + named.is_valid().to_numpy(zero_copy_only=False).tobytes()
                packed = pa.Codec("zstd", compression_level=3).compress(data.tobytes(), asbytes=True)
                rows = [(-1 - block, block, -1, packed, offsets.tobytes(), ids)]
                for s, p in enumerate(q.by_trie(shards)):
                    if len(p):
                        narrow = q.key[p].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
                        inside, runs = np.unique(q.word[q.of_context[p]], return_counts=True)
                        rows.append((s, block, s, inside.tobytes() + runs.astype(np.int64).tobytes(), narrow.tobytes(), seen[p].tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(_ROW.names, r)) for r in rows], schema=_ROW)

    return ask


_ROW = pa.schema([("to", pa.int64()), ("block", pa.int64()), ("shard", pa.int64()), *[(c, pa.binary()) for c in "abc"]])
_ROW_DDL = "to long, block long, shard long, a binary, b binary, c binary"
_wide = lambda b, width, size: np.pad(np.frombuffer(b, np.uint8).reshape(-1, width), ((0, 0), (0, size - width))).view(f"<u{size}").ravel()


def _values_of(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key among sorted ``keys``, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _answer(frequent: dict[int, int], texts: int, prior: float):
    """Build the trie of one shard from all requests and answer each: a code per pair, the occurrences of each context."""

    def answer(requests: pa.Table) -> pa.Table:
        if requests["to"][0].as_py() < 0:
            return requests
        asked, contexts, keys, seen = [], [], [], []
        for row in requests.to_pylist():
            inside, runs = np.frombuffer(row["a"], np.uint64).reshape(2, -1)
            asked.append(inside)
            contexts.append(np.repeat(inside, runs.astype(np.int64)))
            keys.append(_wide(row["b"], KEY_BITS // 8, 8))
            seen.append(np.frombuffer(row["c"], np.uint32))
        context, key, n = np.concatenate(contexts), np.concatenate(keys), np.concatenate(seen)
        order = np.lexsort((key, context))
        order = order[n[order] > 0]
        context, key, n = context[order], key[order], n[order].astype(np.int64)
        new = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (key[1:] != key[:-1])][: len(key)])
        n, context, key = np.add.reduceat(n, new) if len(new) else n, context[new], key[new]
        distinct, begin = np.unique(context, return_index=True)
        total = np.add.reduceat(n, begin) if len(begin) else n
        # This trie may hold only some followers of a frequent word or of the start; their counts are known.
        known = {**frequent, int(START): texts}
        spread = np.array(list(known), dtype=np.int64).view(np.uint64)
        order, counted = np.argsort(spread), np.array(list(known.values()), dtype=np.int64)
        spread, counted = spread[order], counted[order]
        occurrences = lambda words: np.maximum(_values_of(distinct, total, words), _values_of(spread, counted, words))
        trie = Trie.build(context, key, n, occurrences(context), prior)
        codes = np.split(trie.find(np.concatenate(contexts), np.concatenate(keys)), np.cumsum([len(k) for k in keys])[:-1])
        data = [(c.tobytes(), occurrences(a).tobytes()) for c, a in zip(codes, asked)]
        fixed = [pa.array([-1] * len(data), pa.int64()), requests["block"], requests["shard"]]
        return pa.table([*fixed, *[pa.array(d, pa.binary()) for d in zip(*data)], pa.nulls(len(data), pa.binary())], schema=_ROW)

    return answer


def _add_up(counts: Counts, prior: float, shards: int, limit: int):
    """Scores of the documents of one block from its texts and the answers of all tries."""
    unseen, each = counts.unseen()

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard").to_pylist()
        block, answers = rows[0], rows[1:]
        offsets = np.frombuffer(block["b"], np.int64)
        rows_in = len(offsets) - 1
        ids = pa.array(np.frombuffer(block["c"], np.int64, rows_in), mask=~np.frombuffer(block["c"], bool, offset=8 * rows_in))
        data = pa.decompress(block["a"], int(offsets[-1]), "zstd")
        q = Questions.of(pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(block["b"]), data]), shards, counts.frequent, limit)
        codes, uses = np.empty(len(q.key), np.uint16), np.zeros(len(q.word), np.int64)
        codes[q.pairs] = np.concatenate([np.frombuffer(r["a"], np.uint16) for r in answers])
        by_trie = [p for p in q.by_trie(shards) if len(p)]
        for p, row in zip(by_trie, answers, strict=True):
            uses[np.unique(q.of_context[p])] = np.frombuffer(row["b"], np.int64)
        uses[np.searchsorted(q.word, END)] = counts.texts
        n, occurrences = uses[q.of_word], uses[q.of_context]
        alone = np.where(n > 0, (1 - unseen) * n / max(counts.tokens, 1), each)
        follows = np.where(codes < 65535, 10.0 ** (-CODE_STEP * codes.astype(float)), 0.0)
        model = np.log10(follows + prior / (occurrences + prior) * alone)
        base = np.log10((n + 1) / (counts.tokens + counts.types + 1))
        first = np.cumsum(q.sizes) - q.sizes
        total = lambda per_pair: np.add.reduceat(per_pair[q.of_token], first)
        columns = [q.sizes, total((n > 0).astype(np.int64)), total(base), total(model)]
        return pa.table([ids, *map(pa.array, columns)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    return add_up


def score_texts(
    docs: DataFrame,
    held_out: str,
    id_column: str = "doc_id",
    text: str = "text",
    prior: float = 30.0,
    shard_bytes: int = 16 << 20,
    frequent: int = 1_000_000,
) -> DataFrame:
    """Train on the texts whose ``held_out`` column is false and score all.

    Tokens are words, ignoring the case of A-Z, and one end per text; a null
    text counts as empty.  Columns: the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by single words with one added to each count) and ``score``
    (log10 probability by the model).  A word pair is smoothed with ``prior``
    occurrences by single words; words never seen share the probability of words
    seen once.  Ids are whole numbers or null; rows with equal ids are scored one by one.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(held_out, F.lit(True)).alias("held"), F.col(text).alias("text"))
    counts = count_tokens(rows, "held", "text", frequent)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // shard_bytes) or 1
    asked = rows.mapInArrow(_ask(shards, counts.frequent, frequent), _ROW_DDL)
    answered = asked.groupBy("to").applyInArrow(_answer(counts.frequent, counts.texts, prior), _ROW_DDL)
    schema = "id long, n_tokens long, n_known long, base_score double, score double"
    return answered.groupBy("block").applyInArrow(_add_up(counts, prior, shards, frequent), schema).select(
        F.col("id").alias(id_column), F.lit(counts.tokens).cast("long").alias("train_tokens"), "n_tokens", "n_known", "base_score", "score"
    )
