"""Token sequences on disk in the order in which they are trained on.

Texts are packed into sequences of fixed length.  A keyed permutation gives
every sequence its slot in the training order: a Feistel network over the next
power of four, applied again while the result lies outside the range.  Ranges
of slots are written as shards of fixed stride, so slot ``s`` is found by
arithmetic and a reader can start or resume anywhere.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import staged
from barlake.llm.token_arrays import mix

ROUNDS = 4
# Sequences that are compressed together until they are placed.
TOGETHER = 512


def _compressed(data: bytes, level: int) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index below ``n``; all slots together are 0 to n - 1."""
    half = np.uint64(max((max(n, 2) - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + r) % (1 << 63))) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def pack_sequences(docs: DataFrame, encode: Callable[[list[str]], list[list[int]]], end: int, length: int, text: str = "text") -> DataFrame:
    """Sequences of ``length`` unsigned 16-bit ids, up to ``TOGETHER`` in a row: ``part``, ``number`` of the first, ``sizes``, ``tokens``.

    ``tokens`` is one Zstandard frame of all sequences of a row, which takes less room than one for each.

    Each text is followed by ``end``.  The texts of a partition are packed end
    to end; only its last sequence is filled up with ``end``, beyond
    its size.  A null text counts as empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, np.uint16)

        def rows(tokens: np.ndarray, sizes: list[int]) -> pa.RecordBatch:
            first = range(0, len(sizes), TOGETHER)
            data = [_compressed(tokens[i * length : (i + TOGETHER) * length].tobytes(), 9) for i in first]
            numbers, own = pa.array([number + i for i in first], pa.int64()), pa.array([sizes[i : i + TOGETHER] for i in first], pa.list_(pa.int32()))
            columns = [pa.array(np.full(len(data), part)), numbers, own, pa.array(data, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "number", "sizes", "tokens"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                texts = [t or "" for t in batch.column(0)[start : start + 500].to_pylist()]
                encoded = [np.array([*ids, end], dtype=np.uint16) for ids in encode(texts)]
                rest = np.concatenate([rest, *encoded])
                n = len(rest) // length
                if n:
                    yield rows(rest[: n * length], [length] * n)
                    number, rest = number + n, rest[n * length :]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end, np.uint16)]), [len(rest)])

    return docs.select(text).mapInArrow(pack, "part long, number long, sizes array<int>, tokens binary")


def write_shards(sequences: DataFrame, out_dir: str, key: int, per_shard: int) -> DataFrame:
    """Write packed sequences in training order and return where each one lies.

    ``out_dir`` gets files ``shard-<number>.bin``, each with the sequences of
    ``per_shard`` slots.  A file appears under its name once it is complete, and a
    repeated task writes the same bytes.  The rows returned are ``slot``,
    ``shard``, ``position`` (bytes into the file), ``part``, ``number`` and ``n_tokens``.
    """
    sizes = sequences.groupBy("part").agg(F.sum(F.size("sizes")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = sizes.select("part", before.alias("before"), "n").checkpoint()
    total = offsets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, first, counts, frame in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = pa.input_stream(pa.py_buffer(frame), compression="zstd").read()
                length, n = len(tokens) // len(counts), len(counts)
                slot = permute(np.arange(first, first + n), total, key)
                data = [_compressed(tokens[i * length : (i + 1) * length], 3) for i in range(n)]
                columns = [slot, slot // per_shard, np.full(n, part), np.arange(number, number + n)]
                columns = [*(pa.array(c, pa.int64()) for c in columns), pa.array(counts, pa.int32()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "part", "number", "n_tokens", "tokens"])

    known = sequences.join(F.broadcast(offsets), "part").select("part", "number", F.col("before") + F.col("number"), "sizes", "tokens")
    placed = known.mapInArrow(place, "slot long, shard long, part long, number long, n_tokens int, tokens binary")
    n_shards = max(-(-total // per_shard), 1)
    ordered = placed.repartitionByRange(n_shards, "shard").sortWithinPartitions("slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        attempt, current, file, place = TaskContext.get().taskAttemptId(), None, None, 0
        name = lambda shard: posixpath.join(root, f"shard-{shard:08d}.bin")

        def finish() -> None:
            file.close()
            store.move(f"{name(current)}.{attempt}", name(current))

        for batch in batches:
            positions = []
            for shard, tokens in zip(batch.column(1).to_pylist(), batch.column(5)):
                if shard != current:
                    if file:
                        finish()
                    current, place = shard, 0
                    file = store.open_output_stream(f"{name(shard)}.{attempt}")
                data = pa.input_stream(tokens.as_buffer(), compression="zstd").read()
                positions.append(place)
                place += file.write(data) or len(data)
            columns = [*batch.columns[:2], pa.array(positions, pa.int64()), *batch.columns[2:5]]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "position", "part", "number", "n_tokens"])
        if file:
            finish()

    return staged(ordered.mapInArrow(write, "slot long, shard long, position long, part long, number long, n_tokens int"), "training_order")


def read_sequences(out_dir: str, length: int, per_shard: int, start: int = 0) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``start`` on, read sequentially."""
    store, root = fs.FileSystem.from_uri(out_dir)
    shard, skip = divmod(start, per_shard)
    while store.get_file_info(path := posixpath.join(root, f"shard-{shard:08d}.bin")).type != fs.FileType.NotFound:
        with store.open_input_file(path) as file:
            file.seek(skip * length * 2)
            while data := file.read(length * 2):
                yield np.frombuffer(data, dtype=np.uint16)
        shard, skip = shard + 1, 0
