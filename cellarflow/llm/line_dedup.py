"""Fuzzy line deduplication across all documents by MinHash.

Lines are sets of overlapping character runs. Bands of minimum hashes name candidates with
high recall, exact Jaccard similarity confirms them, and of every group of linked lines only
the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.linking import SKETCH_BYTES, as_sketch, least_matches, linked_groups
from cellarflow.llm.shingles import band_hashes, character_shingles, in_chunks
from cellarflow.llm.storage import broadcast_if_small, let, saved

SHINGLE_CHARACTERS = 8
BANDS, MINIMA_EACH = 12, 4
_MASKS = np.random.default_rng(5).integers(0, 2**32, BANDS * MINIMA_EACH, np.uint32)
_SKETCH_MASKS = np.random.default_rng(6).integers(0, 2**32, SKETCH_BYTES, np.uint32)


def comparable(line: str) -> str:
    """A line as it is compared: in lower case, runs of white space as one space."""
    return " ".join(line.lower().split())


def line_key(line: str) -> int:
    """A 64-bit name for all lines that compare equal."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - 2**63


def line_minima(lines: list[str], masks: np.ndarray) -> np.ndarray:
    """Minimum hashes of each line's character runs, a row for each mask.

    The minimum of the hashes after flipping the bits of a mask belongs to the run whose hash
    is nearest to the mask, which is a fair draw from the set for every mask.
    """
    hashes, starts, counts = character_shingles(lines, SHINGLE_CHARACTERS)
    ranges = np.stack([starts, starts + counts], axis=1).ravel()
    minima = np.empty((len(masks), len(lines)), np.uint64)
    for i, mask in enumerate(masks):
        minima[i] = np.minimum.reduceat(hashes ^ mask, ranges)[::2]
    return minima


def line_bands(lines: list[str]) -> np.ndarray:
    """Bucket hashes of each line's character runs."""
    return band_hashes(line_minima(lines, _MASKS), MINIMA_EACH)


def jaccard(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Similarity of the sets of character runs of comparable lines, ``a[i]`` with ``b[i]``."""
    hashes, starts, counts = character_shingles([*a, *b], SHINGLE_CHARACTERS)
    line = np.repeat(np.arange(len(starts)), counts)
    place = np.arange(len(line)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    # Sorted by pair, run and side, a run in both lines of a pair is two neighbours.
    pair, side = (line % len(a)).astype(np.uint64), (line >= len(a)).astype(np.uint64)
    runs = np.sort(pair << np.uint64(33) | hashes[place].astype(np.uint64) << np.uint64(1) | side)
    runs = runs[np.diff(runs, prepend=~runs[:1]) != 0]
    in_both = runs[1:][runs[1:] >> np.uint64(1) == runs[:-1] >> np.uint64(1)]
    distinct, shared = (np.bincount((r >> np.uint64(33)).astype(np.int64), minlength=len(a)) for r in (runs, in_both))
    return shared / (distinct - shared)


def _signed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, key, bands) of every line with text; a task gives the bands of equal lines about once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, end in in_chunks([t or "" for t in texts], 200_000):
                owners, numbers, keys, fresh = [], [], [], []
                ends = [0]  # of each row's bands, counted in lines that have them
                for doc_id, text in zip(ids[start:end], texts[start:end]):
                    for i, line in enumerate((text or "").split("\n")):
                        if line := comparable(line):
                            key = line_key(line)
                            if key not in seen:
                                seen.add(key)
                                fresh.append(line)
                            owners.append(doc_id)
                            numbers.append(i)
                            keys.append(key)
                            ends.append(len(fresh))
                if len(seen) > 1_000_000:
                    seen.clear()
                if keys:
                    bands = line_bands(fresh) if fresh else np.zeros((0, BANDS), np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32) * BANDS), pa.array(bands.ravel()))
                    columns = [pa.array(c, pa.int64()) for c in (owners, numbers, keys)]
                    yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "line", "key", "bands"])

    return saved(docs.mapInArrow(sign, "doc_id long, line long, key long, bands array<long>"), "lines")


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, repeated): the line numbers, from 0, of lines that another line stands for.

    Only documents with such lines have a row. See ``dedup_lines``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = _signed_lines(docs)

    def texts_of(wanted: DataFrame) -> DataFrame:
        """(key, text) of the lines whose ``key`` is in the saved table ``wanted``."""
        where = lines.join(broadcast_if_small(wanted), "key", "left_semi").groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
        holders = saved(where.select("key", "first.*").groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("wanted")), "line-places")

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = {}
                for text, wanted in zip(batch["text"], batch["wanted"]):
                    split = (text or "").split("\n")
                    found |= {w["key"]: comparable(split[w["line"]]) for w in wanted if w["line"] < len(split)}
                yield pd.DataFrame({"key": pd.Series(found.keys(), dtype="int64"), "text": pd.Series(found.values(), dtype=object)})

        texts = docs.join(broadcast_if_small(holders, 200_000), "doc_id").select("text", "wanted").mapInPandas(cut, "key long, text string")
        return saved(texts, "line-texts").dropDuplicates(["key"])

    def verify(pairs: DataFrame) -> DataFrame:
        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                a, b = batch["text_a"].tolist(), batch["text_b"].tolist()
                for start, end in in_chunks(a, 100_000):
                    alike = jaccard(a[start:end], b[start:end]) >= similarity
                    yield batch.iloc[start:end].loc[alike, ["a", "b"]]

        pairs = saved(pairs, "line-pairs")
        texts = texts_of(saved(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "line-keys"))
        both = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return both.select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")

    def sketches_of(ids: DataFrame) -> DataFrame:
        def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = batch["text"].tolist()
                for start, end in in_chunks(texts, 100_000):
                    found = as_sketch(line_minima(texts[start:end], _SKETCH_MASKS))
                    yield pd.DataFrame({"id": batch["key"].iloc[start:end], "sketch": [row.tobytes() for row in found]})

        return texts_of(ids.withColumnRenamed("id", "key")).mapInPandas(sketch, "id long, sketch binary")

    items = lines.where("size(bands) > 0").select(F.col("key").alias("id"), "bands")
    groups = linked_groups(items, verify, sketches_of, least_matches(similarity))
    place = F.struct("doc_id", "line")
    grouped = lines.select("doc_id", "line", "key").join(broadcast_if_small(saved(groups, "line-groups")), F.col("key") == F.col("id"), "left")
    grouped = grouped.select("doc_id", "line", F.coalesce("component", "key").alias("group"))
    first = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (
        grouped.join(broadcast_if_small(saved(first, "first-lines")), "group")
        .where(place != F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_list("line").alias("repeated"))
    )


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Take every line out of ``text`` that repeats an earlier one, exactly or nearly.

    Two lines are linked when the Jaccard similarity of their runs of eight characters is at
    least ``similarity``, in lower case and with single spaces; links are followed
    transitively. Of each group the line with the lowest doc_id and line number stays (in
    every row of that doc_id, if it repeats). Lines without text stay where they are, and so
    does a row that loses all its lines, with an empty text. NULL texts stay NULL and rows
    with a NULL doc_id stay as they are. All columns are kept; ``removed_lines`` is added or
    replaced.

    Equal lines are told apart by 64-bit hashes, character runs by 32-bit hashes.
    """
    repeated = saved(repeated_lines(docs.where("doc_id is not null"), similarity), "repeated-lines")
    found = repeated.select(F.col("doc_id").alias("_id"), F.col("repeated").alias("_repeated"))

    def without_repeated(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), F.col("_repeated"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i.cast("int"))), "\n")

    text = let(F.split("text", "\n"), without_repeated)
    return (
        docs.drop("removed_lines")
        .join(broadcast_if_small(found, 500_000), F.col("doc_id") == F.col("_id"), "left")
        .withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(text))
        .withColumn("removed_lines", F.coalesce(F.size("_repeated"), F.lit(0)))
        .drop("_id", "_repeated")
    )
