"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over the bytes of each window, the strongest response of every filter is kept
(max pooling) and a softmax turns the responses into a probability per
language.  A text's probabilities are the mean over all its windows.

The network is trained in numpy on a bounded sample of labelled windows, spread
evenly over the languages; it is then a few hundred kilobytes and travels with
the tasks that predict.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.token_arrays import pieces, texts_of

UNDETERMINED = "und"
WINDOW = 192
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Network(NamedTuple):
    """``filters[w]`` has a row per (offset, byte) and a column per filter of width ``w``."""

    languages: tuple[str, ...]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def _responses(net: Network, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Strongest response per window and filter, and where it occurs."""
    best, places = [], []
    for width, table in net.filters.items():
        n = windows.shape[1] - width + 1
        response = np.take(table[0], windows[:, :n], axis=0)
        for k in range(1, width):
            response += np.take(table[k], windows[:, k : k + n], axis=0)
        places.append(response)
        best.append(response.max(axis=1))
    return np.concatenate(best, axis=1) + net.bias, places


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _by_pairs(net: Network) -> list[np.ndarray]:
    """All filters side by side as tables over two neighbouring bytes, which halves the look-ups."""
    widest = max(net.filters) + max(net.filters) % 2
    padded = [np.pad(t, ((0, widest - w), (0, 0), (0, 0))) for w, t in net.filters.items()]
    table = np.concatenate(padded, axis=2)
    return [(table[k][:, None] + table[k + 1][None]).reshape(1 << 16, -1) for k in range(0, widest, 2)]


def probabilities(net: Network, tables: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    pair = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
    n = pair.shape[1] - 2 * (len(tables) - 1)
    response = np.take(tables[0], pair[:, :n], axis=0, mode="clip")
    for k, table in enumerate(tables[1:], 1):
        response += np.take(table, pair[:, 2 * k : 2 * k + n], axis=0, mode="clip")
    pooled = response.max(axis=1) + net.bias
    return _softmax(np.maximum(pooled, 0) @ net.weights + net.offset)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: tuple[str, ...],
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 8,
    epochs: int = 8,
    rate: float = 0.01,
    seed: int = 1,
) -> Network:
    """Fit the network by Adam on byte windows and the index of their language."""
    rng = np.random.default_rng(seed)
    n, total = len(languages), filters * len(widths)
    net = Network(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths},
        np.zeros(total, np.float32),
        rng.normal(0, 0.3, (total, n)).astype(np.float32),
        np.zeros(n, np.float32),
    )
    for table in net.filters.values():
        table[:, 0] = 0
    parameters = [*net.filters.values(), net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(rng.permutation(len(labels)), max(len(labels) // 64, 1)):
            x, y = windows[batch], labels[batch]
            pooled, places = _responses(net, x)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ net.weights + net.offset)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (pooled > 0)
            gradients = []
            for i, (width, response) in enumerate(zip(net.filters, places)):
                at, g = response.argmax(axis=1), np.zeros_like(net.filters[width])
                for k in range(width):
                    seen = np.take_along_axis(x, at + k, axis=1)
                    np.add.at(g[k], (seen, np.arange(filters)), back[:, i * filters : (i + 1) * filters])
                g[:, 0] = 0
                gradients.append(g)
            gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _as_windows(texts: list[bytes]) -> np.ndarray:
    joined = b"".join(t[:WINDOW].ljust(WINDOW, b"\0") for t in texts)
    return _LOWER[np.frombuffer(joined, np.uint8).reshape(-1, WINDOW)]


def training_windows(docs: DataFrame, text: str, lang: str, per_language: int) -> list[tuple[str, bytes]]:
    """About ``per_language`` windows of each language, sorted, from different texts.

    Every text offers one window from anywhere in it; a hash of the text decides
    which texts are taken.  Copies count once, so a text that is repeated
    without end adds one window at most.
    """
    rows = docs.select(F.col(text).cast("binary").alias("b"), F.col(lang).alias("l")).where("b is not null and l is not null")
    counts = rows.groupBy("l").agg(F.approx_count_distinct(F.xxhash64("b")).alias("n")).collect()
    share = F.lit(1.0)
    for language, n in counts:
        share = F.when(F.col("l") == language, min(per_language / n, 1.0)).otherwise(share)
    chance = F.pmod(F.xxhash64("b"), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("b", F.lit(1)), F.greatest(F.length("b") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    taken = rows.where(chance < share).select("l", F.substring("b", start, F.lit(WINDOW)).alias("b")).distinct()
    return sorted((r.l, bytes(r.b)) for r in taken.collect())


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, **options) -> Network:
    """Train on about ``per_language`` windows of each language of ``docs``.

    Rows without text or language teach nothing.
    """
    taken = training_windows(docs, text, lang, per_language)
    languages = tuple(sorted({language for language, _ in taken})) or (UNDETERMINED,)
    labels = np.array([languages.index(language) for language, _ in taken], dtype=int)
    return train(_as_windows([window for _, window in taken]), labels, languages, **options)


def predict_batch(net: Network, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the most probable language of each text, and its probability."""
    best, score, tables = [], [], _by_pairs(net)
    for start, stop in pieces(column, 1 << 20):
        data, offsets = texts_of(column[start:stop])
        lengths = np.diff(offsets)
        n_windows = np.maximum(-(-lengths // WINDOW), 1)
        first = np.concatenate([[0], np.cumsum(n_windows)])
        windows = np.zeros(first[-1] * WINDOW, np.uint8)
        target = np.repeat(first[:-1] * WINDOW - offsets[:-1], lengths) + np.arange(len(data))
        windows[target] = _LOWER[data]
        windows = windows.reshape(-1, WINDOW)
        p = np.concatenate([probabilities(net, tables, windows[i : i + 64]) for i in range(0, len(windows), 64)])
        used = np.minimum(lengths.repeat(n_windows) - (np.arange(len(p)) - first[:-1].repeat(n_windows)) * WINDOW, WINDOW)
        weighted = np.add.reduceat(p * np.maximum(used, 1)[:, None], first[:-1], axis=0)
        weighted /= weighted.sum(axis=1, keepdims=True)
        best.append(weighted.argmax(axis=1))
        score.append(weighted.max(axis=1))
    return np.concatenate(best or [np.zeros(0, int)]), np.concatenate(score or [np.zeros(0)])


def predict(docs: DataFrame, net: Network, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its probability to every document.

    Only the text is read.  A null text and a text without any letter get
    ``und`` with a score of 0.  Existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def network(column: pa.Array) -> pa.Array:
        best, probability = predict_batch(net, column)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(net.languages, dtype=object)[best], pa.string()), pa.array(probability, pa.float64())],
            ["lang", "score"],
        )

    known: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumn("_lang_known", known).withColumn("_lang_found", network(F.col(text)))
    return (
        out.withColumn(name, F.when(F.col("_lang_known"), F.col("_lang_found.lang")).otherwise(UNDETERMINED))
        .withColumn(score, F.when(F.col("_lang_known"), F.col("_lang_found.score")).otherwise(0.0))
        .drop("_lang_known", "_lang_found")
    )
