"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of five-word shingles: occurrences times inverse document
frequency, so passages that many documents share count less than a document's own. Near copies
count as one document there; else a large group of them would make its own text common and
hide itself. Improved consistent weighted sampling draws from each set so that two documents draw alike with a probability
equal to their weighted Jaccard similarity. Bands of draws name candidates, whose exact
weighted similarity is then computed from their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.linking import SKETCH_BYTES, as_sketch, least_matches, linked_groups
from cellarflow.llm.shingles import band_hashes, in_chunks, in_slices, word_shingles
from cellarflow.llm.storage import broadcast_if_small, saved

SHINGLE_WORDS = 5
BANDS, DRAWS_EACH = 12, 4
# Documents with an equal one of so many bands are counted once in document frequencies.
COPY_BANDS = 8
# Shingles in a smaller share of all documents count as this rare.
RAREST = 0.001
# Shingles are first counted in so many slots, in blocks that are added up apart from each other.
_SLOT_BITS, _SLOT_BLOCKS = 22, 1024
_DRAW_BITS = 16
_WEIGHT_STEP, _LEAST_WEIGHT, _WEIGHTS = 1.2, 0.5, 64


def common_shingles(docs: DataFrame, share: float = RAREST) -> dict[int, float]:
    """The share of documents that hold a shingle, for all shingles in at least ``share`` of them.

    The shares are exact and do not depend on how the documents are partitioned. A first pass
    counts shingles by slots of a table of fixed size, where a slot has at least the count of
    each of its shingles. A second pass counts only the shingles of slots that reach ``share``.
    """
    total = docs.count()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in in_slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, end in in_chunks(texts):
                yield word_shingles(texts[start:end], SHINGLE_WORDS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << _SLOT_BITS, np.uint32)
        for hashes, _ in hashed(batches):
            np.add.at(slots, _slot(hashes), np.uint32(1))
        blocks = slots.reshape(_SLOT_BLOCKS, -1)
        filled = np.flatnonzero(blocks.any(axis=1))
        # The high bytes are mostly zero and compress well when they lie together.
        planes = [blocks[i].view(np.uint8).reshape(-1, 4).T.tobytes() for i in filled]
        yield pa.record_batch({"block": pa.array(filled, pa.int32()), "counts": pa.array(planes, pa.binary())})

    def add_up(rows: pa.Table) -> pa.Table:
        counts = np.zeros((1 << _SLOT_BITS) // _SLOT_BLOCKS, np.int64)
        for planes in rows["counts"]:
            counts += np.frombuffer(planes.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
        often = np.flatnonzero((counts > 0) & (counts >= share * total))
        return pa.table({"slot": pa.array(often + rows["block"][0].as_py() * len(counts), pa.int32())})

    slots = docs.select("text").mapInArrow(fill, "block int, counts binary").groupBy("block").applyInArrow(add_up, "slot int").toArrow()
    wanted = np.zeros(1 << _SLOT_BITS, bool)
    wanted[slots["slot"].to_numpy()] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def report() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            return pa.record_batch({"shingle": hashes.view(np.int64), "n": counts.astype(np.int64)})

        for hashes, ends in hashed(batches):
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            among = wanted[_slot(hashes)]
            hashes, owner = hashes[among], owner[among]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            found.append(hashes[new])
            size += len(found[-1])
            if size > 1_500_000:
                yield report()
                found, size = [], 0
        if found:
            yield report()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    exact = counts.where(F.col("n") >= share * total).toArrow()
    return {shingle: n / total for shingle, n in zip(exact["shingle"].to_pylist(), exact["n"].to_pylist())}


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class Weights:
    """TF-IDF weights from the shares of ``common_shingles``; all other shingles are in a share of ``rarest``.

    The inverse document frequency is 1 - ln(share), so a shingle in every document weighs 1.
    """

    def __init__(self, shares: dict[int, float], rarest: float = RAREST):
        hashes = np.fromiter(shares, np.int64, len(shares)).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.idf = 1 - np.log(np.append(np.fromiter(shares.values(), float, len(shares))[order], rarest))

    def weigh(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return counts * self.idf[-1]
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return counts * self.idf[np.where(self.hashes[place] == hashes, place, -1)]


@lru_cache(maxsize=1)
def _draw_table() -> np.ndarray:
    """For every weight class and random number, the draw's rank in the upper 32 bits.

    A random number of 16 bits stands for the gamma variables r and c and the uniform b of a
    shingle. With t = floor(ln(weight) / r + b), the rank c / exp(r * (t - b) + r) depends on
    the weight only through t, so equal ranks of a shingle mean equal draws.
    """
    rng = np.random.default_rng(7)
    r, c, b = rng.gamma(2, 1, 1 << _DRAW_BITS), rng.gamma(2, 1, 1 << _DRAW_BITS), rng.random(1 << _DRAW_BITS)
    logs = np.log(_LEAST_WEIGHT) + np.arange(_WEIGHTS)[:, None] * np.log(_WEIGHT_STEP)
    rank = np.log(c) - r * (np.floor(logs / r + b) - b) - r
    places = np.searchsorted(np.unique(rank), rank)
    return (places.astype(np.uint64) << np.uint64(32)).ravel()


def weighted_draws(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, draws: int) -> np.ndarray:
    """Consistent draws, a row for each, from the weighted sets that begin at ``starts``.

    For drawing, weights are rounded to classes a fifth apart.
    """
    table = _draw_table()
    grade = np.rint(np.log(weights / _LEAST_WEIGHT) / np.log(_WEIGHT_STEP)).clip(0, _WEIGHTS - 1).astype(np.uint64) << np.uint64(_DRAW_BITS)
    names = hashes & np.uint64(0xFFFFFFFF)
    factors = np.random.default_rng(3).integers(1, 2**63, draws, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((draws, len(starts)), np.uint64)
    for i, factor in enumerate(factors):
        place = hashes * factor
        place >>= np.uint64(64 - _DRAW_BITS)
        place += grade
        rank = table.take(place.view(np.int64))
        rank |= names
        out[i] = np.minimum.reduceat(rank, starts)
    return out


def _weighted_sets(texts: list[str], weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and how many each text has."""
    hashes, ends = word_shingles(texts, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(hashes))
    return hashes[first], weights.weigh(hashes[first], counts), np.bincount(owner[first], minlength=len(texts))


def weighted_set(text: str, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text in ascending order, with their weights."""
    return _weighted_sets([text], weights)[:2]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The sum of the smaller over the sum of the larger weights of two weighted sets."""
    (hashes, weight), (others, other_weight) = (a, b) if len(a[0]) <= len(b[0]) else (b, a)
    if not len(hashes):
        return float(not len(others))
    place = np.minimum(np.searchsorted(others, hashes), len(others) - 1)
    same = others[place] == hashes
    shared = np.minimum(weight[same], other_weight[place[same]]).sum()
    return float(shared / (weight.sum() + other_weight.sum() - shared))


def _without_near_copies(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` that have words, with one for all that are likely near copies of each other.

    Of documents that draw alike in a band, only the lowest doc_id can stay. Occurrences alone weigh here.
    """
    plain = Weights({})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch["text"].to_pylist()
            for start, end in in_chunks(texts):
                hashes, weight, sizes = _weighted_sets(texts[start:end], plain)
                filled = np.flatnonzero(sizes)
                if len(filled):
                    draws = weighted_draws(hashes, weight, (np.cumsum(sizes) - sizes)[filled], COPY_BANDS * DRAWS_EACH)
                    bands = pa.array(list(band_hashes(draws, DRAWS_EACH)), pa.list_(pa.int64()))
                    yield pa.record_batch({"doc_id": batch["doc_id"][start:end].take(pa.array(filled)), "bands": bands})

    docs = docs.where("doc_id is not null")
    bands = docs.mapInArrow(sign, "doc_id long, bands array<long>").select("doc_id", F.explode("bands").alias("band"))
    leads = bands.groupBy("band").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("leads"))
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).join(leads, "doc_id", "left")
    is_first = F.coalesce("leads", F.lit(0)) >= COPY_BANDS
    others = saved(ids.where(~is_first | (F.col("rows") > 1)).select("doc_id", is_first.alias("repeats")), "near-copies")
    once = docs.join(broadcast_if_small(others.select("doc_id")), "doc_id", "left_anti").select("text")
    repeated = others.where("repeats").select("doc_id")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")).select("text"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of every document: (doc_id, group, kept), a row for each row of ``docs``.

    Documents whose weighted Jaccard similarity is at least ``similarity`` are linked, links
    are followed transitively, and ``group`` is the lowest doc_id of a group; that document is
    the one ``kept`` (of rows that repeat a doc_id, all with it). Equal texts are always one
    group, among them all texts that are empty or NULL; texts of white space only are alike
    only if equal. A NULL doc_id is in no group and kept. Texts under five words are one
    shingle, so they are alike only when their words are equal.
    """
    # Texts are told apart by 128-bit hashes; one document stands for all its exact copies.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = _without_near_copies(docs)
    weights = Weights(common_shingles(counted), max(RAREST, 1 / max(1, counted.count())))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids, texts = batch["doc_id"], batch["text"].to_pylist()
            for start, end in in_chunks(texts):
                part = texts[start:end]
                hashes, weight, sizes = _weighted_sets(part, weights)
                filled = np.flatnonzero(sizes)
                lists: list[np.ndarray | None] = [None] * len(part)
                if len(filled):
                    starts = (np.cumsum(sizes) - sizes)[filled]
                    for i, row in zip(filled, band_hashes(weighted_draws(hashes, weight, starts, BANDS * DRAWS_EACH), DRAWS_EACH)):
                        lists[i] = row
                keys = [xxhash.xxh3_128_digest(t.encode("utf-8", "replace")) for t in part]
                yield pa.record_batch({"doc_id": ids[start:end], "copy_of": pa.array(keys, pa.binary()), "bands": pa.array(lists, pa.list_(pa.int64()))})

    signed = saved(docs.mapInArrow(sign, "doc_id long, copy_of binary, bands array<long>"), "signatures")
    first = signed.where("doc_id is not null").groupBy("copy_of").agg(F.min("doc_id").alias("id"))
    copies = saved(signed.where("doc_id is not null").select("doc_id", "copy_of").join(first, "copy_of").select("doc_id", "id"), "copies")
    items = signed.where("bands is not null").join(copies.where("doc_id = id").select("doc_id").distinct(), "doc_id", "left_semi")

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        wanted = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "pair-ids")
        texts = saved(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"), "pair-texts").dropDuplicates(["doc_id"])

        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                # Many pairs share a text; its set is made once for a part of a batch.
                for start in range(0, len(batch), 2000):
                    part = batch.iloc[start : start + 2000]
                    sets = {}
                    for id_, text in (*zip(part["a"], part["text_a"]), *zip(part["b"], part["text_b"])):
                        if id_ not in sets:
                            sets[id_] = weighted_set(text, weights)
                    alike = [weighted_jaccard(sets[a], sets[b]) >= similarity for a, b in zip(part["a"], part["b"])]
                    yield part.loc[alike, ["a", "b"]]

        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return both.select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long")

    def sketches_of(ids: DataFrame) -> DataFrame:
        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                texts = batch["text"].to_pylist()
                for start, end in in_chunks(texts):
                    hashes, weight, sizes = _weighted_sets(texts[start:end], weights)
                    filled = np.flatnonzero(sizes)  # of rows that repeat an id, some may have no words
                    if len(filled):
                        drawn = as_sketch(weighted_draws(hashes, weight, (np.cumsum(sizes) - sizes)[filled], SKETCH_BYTES))
                        ids = batch["doc_id"][start:end].take(pa.array(filled))
                        yield pa.record_batch({"id": ids, "sketch": pa.array([row.tobytes() for row in drawn], pa.binary())})

        texts = docs.join(broadcast_if_small(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
        return texts.mapInArrow(sketch, "id long, sketch binary").dropDuplicates(["id"])

    groups = linked_groups(items.select(F.col("doc_id").alias("id"), "bands"), verify, sketches_of, least_matches(similarity))
    return (
        copies.join(groups, "id", "left")
        .select("doc_id", F.coalesce("component", "id").alias("group"))
        .withColumn("kept", F.col("doc_id") == F.col("group"))
        .union(signed.where("doc_id is null").select("doc_id", F.lit(None).cast("long"), F.lit(True)))
    )
