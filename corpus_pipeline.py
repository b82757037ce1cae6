"""From raw documents to token ids, in stages that each write their result.

A stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; the last one adds their token ids.  Every result is written to the
shared folder before the next stage reads it, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontamination, language_id, quality_rules, queries, sentencepiece_codec, shingle_join
from barlake.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters and a recognisable language; all of them if none has a language to learn from."""
    network = language_id.fit(docs)
    if network.languages == (language_id.UNDETERMINED,):
        return docs
    found = language_id.predict(docs, network, name="_language", score="_language_score")
    kept = (F.col("_language") != language_id.UNDETERMINED) & (F.col("_language_score") >= 0.3)
    return found.where(kept).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    described = staged(quality_rules.describe(docs), "corpus_quality")
    return quality_rules.judge(described, quality_rules.language_references(described)).where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id.

    Rows are told apart by their place in the files of ``docs``, so of a row that is repeated one
    stays, and so does a document without an id if it has no duplicate.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select(*docs.columns, place.alias("_place"))
    groups = shingle_join.similar_documents(placed, "_place", k=5, per_cent=80)
    kept = groups.where("_place = component_id").select("_place")
    return placed.join(kept, "_place", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    found = decontamination.find_items(docs, queries.table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their piece ids, segmented with merge dropout."""
    ids = sentencepiece_codec.encode(F.col("text"), queries.piece_model(), dropout=0.1, seed=1)
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
