"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) with the documents that its predecessor kept, and is
written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm.line_dedup import dedup_lines
from cellarflow.llm.near_duplicates import near_duplicate_groups
from cellarflow.llm.packing import pack_documents
from cellarflow.llm.queries import held_out
from cellarflow.llm.source_mix import mix_sources
from cellarflow.llm.storage import broadcast_if_small, saved
from cellarflow.llm.toxicity import score_toxicity
from cellarflow.sources.tables import read_table


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id for each document and the given one in ``_given_id``.

    Rows without a doc_id, and those whose doc_id has different texts, get a hash of doc_id and
    text above all other ids, so that what is decided on one text never touches another. Only
    rows that repeat both share an id.
    """
    text = F.xxhash64("text")
    unclear = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high")
    unclear = saved(unclear.select(F.col("doc_id").alias("_unclear")), "unclear-ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return (
        docs.withColumn("_given_id", F.col("doc_id"))
        .join(broadcast_if_small(unclear), F.col("doc_id") == F.col("_unclear"), "left")
        .withColumn("doc_id", F.when(F.col("doc_id").isNull() | F.col("_unclear").isNotNull(), own).otherwise(F.col("doc_id")))
        .drop("_unclear")
    )


def _as_given(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_given_id")).select(columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(saved(ids.select("doc_id").distinct(), "left-out")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not; labels of a doc_id with different texts are not learned from."""
    apart = _told_apart(docs)
    scores = score_toxicity(apart, read_table(spark, data_dir, "labels"), learn_from=lambda doc_id: ~held_out(doc_id))
    return _as_given(_without(apart, scores.where("score >= 0.5")), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one line of each group of equal and similar lines; a document may end up empty."""
    shorter = dedup_lines(_told_apart(docs))
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return _as_given(shorter.withColumn("n_chars", n_chars), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal and similar documents, and one row of repeated rows."""
    apart = _told_apart(docs)
    kept = _without(apart, near_duplicate_groups(apart).where("not kept"))
    repeated = saved(kept.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_anti")
    again = kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _as_given(once.unionByName(again), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
