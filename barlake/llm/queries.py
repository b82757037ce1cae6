"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page or sequence with what its operator found, over the whole table.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    chat_format,
    decontamination,
    fill_in_middle,
    html_extraction,
    language_id,
    license_scan,
    periodic_runs,
    quality_rules,
    sentencepiece_codec,
    shingle_join,
    token_counts,
)
from barlake.llm.ngram_model import score_texts
from barlake.llm.staging import staged
from barlake.llm.training_order import pack_sequences, write_shards
from barlake.sources.store import new_run_dir
from barlake.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 0 of 5 is kept out of the training."""
    docs = table(spark, data_dir, "documents")
    network = language_id.fit(docs.where(fold("doc_id", 5) != 0))
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return language_id.predict(docs.select("doc_id", held_out, "text"), network).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    described = staged(quality_rules.describe(docs).drop("text", "lang"), "document_quality")
    judged = quality_rules.judge(described, quality_rules.language_references(described))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "char_distance", "word_distance")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: counts and SHA-256 digests.

    The first digest covers all turns (role, line feed, text, line feed), the
    second the texts under the loss mask without their escapes.
    """
    turns = chat_format.read_turns(F.col("formatted"))
    masked = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), s.start + 1, s.stop - s.start))
    read = formatted.withColumn("_turns", turns).withColumn(
        "_loss", F.array_join(F.transform(masked, chat_format.unescape), "")
    )
    shown = F.transform("_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(shown, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document also stand in a benchmark item, and in which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").withColumn("text", html_extraction.extract_text(F.col("html")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(table(spark, data_dir, "documents"), k=3, per_cent=90)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in a document, with its coverage and span."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.explode(license_scan.find_licenses(F.col("text"))).alias("match"))
    return found.select("doc_id", "match.*")


def piece_model(path: str | None = None) -> bytes:
    """A serialized BPE model; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encoded_documents(spark: SparkSession, data_dir: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Piece ids of every document with merge dropout, and whether they decode to the same text."""
    model = piece_model()
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn("token_ids", sentencepiece_codec.encode(F.col("text"), model, dropout, seed))
    decoded = encoded.withColumn("_decoded", sentencepiece_codec.decode(F.col("token_ids"), model))
    same = F.col("_decoded") == F.coalesce(F.col("text"), F.lit(""))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("lossless"), "token_ids")


def byte_pair_encoder(path: str | None = None):
    """An encoder of texts by the ranks of a byte-level BPE vocabulary; by default the one in TOKENIZER_DIR."""
    ranks = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    made = []

    def encode(texts: list[str]) -> list[list[int]]:
        if not made:
            pairs = (line.split() for line in ranks.splitlines() if line)
            table_of = {base64.b64decode(token): int(rank) for token, rank in pairs}
            made.append(tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table_of, special_tokens={}))
        return [made[0].encode_ordinary(t) for t in texts]

    return encode


def training_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as shards of 1,024-token sequences in training order; a row per sequence."""
    packed = pack_sequences(table(spark, data_dir, "documents"), byte_pair_encoder(), end=50256, length=1024)
    out_dir = out_dir or new_run_dir(spark, "training_shards")
    return write_shards(staged(packed, "packed_sequences"), out_dir, key=20240229, per_shard=16384)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; fold 2 of 7 and rows without an id are kept out of the training."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(True))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, "held_out").withColumn("held_out", held_out)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic_runs.describe(F.col("text")).alias("found")).select("doc_id", "found.*")
    shown = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    described = found.withColumn("longest", longest).withColumn("runs_sha256", F.sha2(F.array_join(shown, ""), 256))
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return described.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def gap_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, the lengths of its parts, and digests of output and restored text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    turned = fill_in_middle.rearrange(docs).withColumn("cut", fill_in_middle.parts(F.col("output"), F.col("form")))
    return turned.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("cut.prefix").cast("long").alias("prefix_chars"),
        F.length("cut.middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def word_tokenizer(path: str | None = None) -> bytes:
    """The content of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_bytes()


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Pass the same ``cache`` folder again to encode only texts that are new since.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    cache = cache or new_run_dir(spark, "token_count_cache")
    counted = token_counts.count_tokens(docs, word_tokenizer(), cache, drops_white_space=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
