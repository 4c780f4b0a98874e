"""The corpus operators over whole tables of a data folder, with production parameters.

Each function takes a session and a folder with the tables documents, pages and labels as
Parquet, and returns a row for each document, page or piece.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import clusters, decontamination, fertility, kd_shards, line_dedup, manifest, near_duplicates, packing, page_text, sketches, source_mix, toxicity, url_rules
from cellarflow.llm.storage import saved
from cellarflow.sources.tables import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that classifiers never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of near-equal bytes, with each document's place in its shard."""
    docs = read_table(spark, data_dir, "documents")
    # Both are the same for equal texts, whose copies may differ in all other metadata.
    length = F.coalesce(F.length("text"), F.lit(0))
    near = {"length": F.log2(length + 1), "bytes_per_character": F.octet_length("text") / F.greatest(length, F.lit(1))}
    sharded = kd_shards.kd_shards(docs, near, shards=24, together=1.0)
    sizes = sharded.select(
        "doc_id",
        kd_shards.document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return kd_shards.number_rows(saved(sizes, "shard-sizes"), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the host and path rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def fertile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, token measures and the verdict on every document."""
    return fertility.judge_fertility(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    found = sketches.fingerprint_documents(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited_text", "utf-8"), 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh by the square root of their bytes, shuffled globally."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids, by checksum, is held out from learning."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=lambda doc_id: ~held_out(doc_id)
    )
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_pages(read_table(spark, data_dir, "pages")).drop("html")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of the texts is in lower case."""
    docs = read_table(spark, data_dir, "documents")
    columns = [F.col(c) for c in manifest.DOCUMENT_COLUMNS]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copied = manifest.row_digest([*columns[:-1], F.when(held_out(F.col("doc_id")), lowered).otherwise(F.col("text"))])
    rows = docs.select("doc_id", "source", manifest.row_digest(columns).alias("leaf"), copied.alias("claimed"))
    return manifest.dataset_manifest(rows).withColumn("verified", F.col("folded_root") == F.col("root"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 finite components in one of 16 clusters."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "utf-8"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
