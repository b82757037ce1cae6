"""Token counts from a cache of digests.

The number of tokens follows from a text and the tokenizer alone.  A cache table keeps
it under the digests of both, so a text is encoded once, however often it occurs and however
often the corpus is counted.  A count

1. reduces the corpus to its distinct digests and leaves out those in the cache,
2. encodes one text of each digest that is left and appends its count to the cache,
3. joins every row with the cache by its digest.

Digests that hold over a thousandth of all rows, of which there are fewer than a
thousand, are joined by broadcast, so no task gets all copies of a text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import staged
from barlake.llm.token_arrays import SPACE_PATTERN, coded_words, pieces, texts_of, words_of
from barlake.sources.store import read_if_exists

# Up to this many texts to encode, their digests (32 bytes each) go to every task that reads the corpus.
FEW_MISSES = 100_000
# A worker forgets its words when it has met this many.
KNOWN_WORDS = 1_000_000


def tokenizer_digest(tokenizer: bytes) -> str:
    """A name for a tokenizer file together with the version of the library that reads it."""
    import tokenizers

    return hashlib.sha256(tokenizer + tokenizers.__version__.encode()).hexdigest()


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> Callable[[list[str]], list[int]]:
    """A function that gives the number of tokens of each text, without added begin and end tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    library.no_truncation()
    library.no_padding()
    return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _known_words(tokenizer: bytes) -> dict[bytes, int]:
    """Tokens of the short words that this worker has met."""
    return {}


def _word_sizes(words: list[bytes], tokenizer: bytes) -> np.ndarray:
    """Tokens of each distinct word; only words that are new to this worker are encoded."""
    known = _known_words(tokenizer)
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in words if w not in known]
    found = dict(zip(new, _encoder(tokenizer)([w.decode() for w in new])))
    known.update((w, n) for w, n in found.items() if len(w) <= 32)
    return np.array([found[w] if w in found else known[w] for w in words], dtype=np.int64)


def count_batch(column: pa.Array, tokenizer: bytes, drops_white_space: bool) -> pa.Array:
    """The number of tokens of each text.

    If the tokenizer drops white space, no token crosses it, so a text has as many tokens as its
    words together.
    """
    found = [np.zeros(0, dtype=np.int64)]
    for begin, stop in pieces(column):
        if drops_white_space:
            texts = texts_of(column[begin:stop])
            words = words_of(texts)
            coded = coded_words(texts, words)
            sizes = _word_sizes(coded.dictionary.to_pylist(), tokenizer)[coded.indices.to_numpy()]
            found.append(np.diff(np.append(0, np.cumsum(sizes))[words.first]))
        else:
            found.append(np.array(_encoder(tokenizer)([t or "" for t in column[begin:stop].to_pylist()]), dtype=np.int64))
    return pa.array(np.concatenate(found), pa.int64())


def _cached(docs: DataFrame, path: str, version: str) -> DataFrame | None:
    """Stored counts of one tokenizer, one row per digest."""
    cache = read_if_exists(docs.sparkSession, path)
    if cache is None:
        return None
    return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer: bytes, cache: str, text: str = "text", drops_white_space: bool = False
) -> DataFrame:
    """Replace the text of every row by ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the content of a tokenizer file and ``cache`` the folder of the cache table,
    which is made if it is missing.  For a tokenizer that drops white space, texts that differ
    in nothing else share a digest.  A null text is empty and has no tokens.  Repeated rows all stay.
    Runs that count the same texts at the same time may both store them, which does no harm.
    """
    version, spark = tokenizer_digest(tokenizer), docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    normal = F.trim(F.regexp_replace(whole, SPACE_PATTERN, " ")) if drops_white_space else whole
    digest = F.unhex(F.sha2(normal, 256))
    sized = docs.withColumn("n_bytes", F.octet_length(whole).cast("long")).withColumn("_digest", digest)
    rows = staged(sized.drop(text, "n_tokens"), "token_count_rows")
    copies = staged(rows.groupBy(F.col("_digest").alias("digest")).agg(F.count(F.lit(1)).alias("copies")), "token_count_digests")

    stored = _cached(docs, cache, version)
    texts = docs.select(digest.alias("digest"), whole.alias("text"))
    if stored is not None:
        missing = staged(copies.join(stored, "digest", "left_anti").select("digest"), "token_count_misses")
        few = missing.count() <= FEW_MISSES
        texts = texts.join(F.broadcast(missing) if few else missing, "digest", "left_semi")
    count = F.arrow_udf(lambda column: count_batch(column, tokenizer, drops_white_space), "long")
    encoded = texts.groupBy("digest").agg(F.first("text").alias("text")).select("digest", count("text").alias("n_tokens"))
    encoded.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache)

    known = _cached(docs, cache, version).withColumnRenamed("digest", "_digest")
    frequent = copies.where(F.col("copies") > rows.count() / 1000).select(F.col("digest").alias("_digest"))
    frequent = F.broadcast(staged(known.join(F.broadcast(frequent), "_digest", "left_semi"), "token_count_frequent"))
    rare = rows.join(frequent, "_digest", "left_anti").join(known, "_digest")
    return rows.join(frequent, "_digest").unionByName(rare).drop("_digest")
