"""Groups of similar items: candidates from shared buckets, verified pairs, union-find.

In every bucket each item is first compared with one leader, the lowest id, so a group of alike
items takes work linear in its size. Of what is then still apart, small buckets are compared
whole. For the items of large ones longer sketches are made, a byte for each of 480 minima, which
tell the pairs that can be similar from those that only share a bucket: first only the likeliest
few of each item are verified, which joins most groups, then all the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.storage import broadcast_if_small, saved

Verify = Callable[[DataFrame], DataFrame]

# Buckets with up to so many pairs an item are compared whole.
PAIRS_EACH = 8
# In others, each item first meets so many likely ones and so many that are likely for most.
FIRST_MET = 4
# Sketches have so many bytes, and are compared in blocks of about so many items.
SKETCH_BYTES, BLOCK = 480, 4000
# How many of the bytes are looked at first, and how many fewer than expected may agree there.
_GLANCE, _SLACK = 48, 6


def as_sketch(minima: np.ndarray) -> np.ndarray:
    """A byte for each of an item's minima (a column for each item), as rows for each item."""
    return np.ascontiguousarray((minima.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8).T)


def least_matches(similarity: float) -> int:
    """Fewer equal bytes than this are unlikely (about one in 160) for items of just this similarity."""
    return int(SKETCH_BYTES * similarity - 2.5 * (SKETCH_BYTES * similarity * (1 - similarity)) ** 0.5)


def _with_leaders(members: DataFrame) -> DataFrame:
    """(bucket, id, leader) of all buckets with at least two different ids."""
    ends = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("_last")).where("leader < _last").drop("_last")
    return members.join(broadcast_if_small(saved(ends, "leaders")), "bucket")


def components(edges: DataFrame) -> DataFrame:
    """The lowest id that each id of ``edges`` (a, b) is linked to, as (id, component).

    Distributed union-find by star contraction: in turns, the higher and the lower neighbours
    of every id are hung on its lowest neighbour, until all trees are stars. That takes about
    as many rounds as the logarithm of the longest chain.
    """
    hang = lambda e: e.join(e.groupBy("a").agg(F.min("b").alias("low")), "a")
    # Several pairs from each row, so that what lies below is computed once.
    pairs_of = lambda e, *names: e.select(
        F.explode(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in names])).alias("e")
    ).select("e.*")
    links = saved(edges.where("a != b").select("a", "b"), "links")
    while True:
        low = F.least("low", "a")
        larger = saved(hang(pairs_of(links, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct(), "links")
        links = saved(pairs_of(hang(larger), ("a", "low"), ("b", "low")).where("a > b").distinct(), "links")
        # In a star, every id but the lowest hangs on one id, and nothing hangs on it.
        ends = links.select(F.explode(F.array(*[F.struct(F.col(x).alias("id"), F.lit(n).alias("below")) for x, n in (("a", 1), ("b", 0))])).alias("e"))
        uses = ends.select("e.*").groupBy("id").agg(F.sum("below").alias("times"), F.min("below").alias("least"))
        if uses.where("times > 1 or times = 1 and least = 0").isEmpty():
            break
    roots = links.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _labels(links: DataFrame) -> DataFrame:
    """(id, component): the lowest id at most two links from each id. Equal labels mean one group."""
    ends = F.array(*[F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in (("a", "b"), ("b", "a"), ("a", "a"), ("b", "b"))])
    near = links.select(F.explode(ends).alias("e")).select("e.*")
    low = saved(near.groupBy("id").agg(F.min("other").alias("low")), "lowest-neighbours")
    onward = near.join(low.withColumnRenamed("id", "other"), "other")
    return saved(onward.groupBy("id").agg(F.min("low").alias("component")), "labels")


def groups_of(links: DataFrame) -> DataFrame:
    """(id, component) for all ids of the links (a, b): the lowest id that each is linked to, however far.

    Most groups are stars and get one label at once; union-find then joins the labels that links
    lie between.
    """
    labels = _labels(links)
    label_of = lambda end: labels.select(F.col("id").alias(end), F.col("component").alias("_" + end))
    between = links.join(label_of("a"), "a").join(label_of("b"), "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    between = saved(between.distinct(), "label-links")
    if between.isEmpty():
        return labels
    joined = components(between).select(F.col("id").alias("component"), F.col("component").alias("_joined"))
    return labels.join(joined, "component", "left").select("id", F.coalesce("_joined", "component").alias("component"))


def _likeliest(agree: np.ndarray, most: int) -> np.ndarray:
    """In each row the ``most`` highest places, and in all rows those of the columns with the most pairs.

    The latter find the original of many variants, which is like each of them while they are not
    like each other.
    """
    chosen = np.zeros(agree.shape, bool)
    most = min(most, agree.shape[1])
    np.put_along_axis(chosen, np.argpartition(agree, -most, axis=1)[:, -most:], True, axis=1)
    chosen[:, np.argsort(np.count_nonzero(agree, axis=0))[-most:]] = True
    return chosen


def likely_pairs(members: DataFrame, least: int, most: int | None) -> DataFrame:
    """Pairs (a, b) of items in one bucket but different groups whose sketches agree in ``least`` bytes or more.

    ``members`` has bucket, id, component, sketch, all of the item's ``buckets`` and the bucket's size n. With ``most``, only
    about so many pairs of each item, the likeliest, and as many with central items. A large bucket is dealt out in pairs of blocks.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = int(rows["one"].iloc[0]), int(rows["other"].iloc[0])
        sides = [rows[rows["block"] == block] for block in (one, other)]
        left, right = (np.frombuffer(b"".join(side["sketch"]), np.uint8).reshape(len(side), -1) for side in sides)
        ids, groups = ([side[c].to_numpy() for side in sides] for c in ("id", "component"))
        agree = np.zeros((len(left), len(right)), np.uint8)
        glance = min(_GLANCE, left.shape[1]) if agree.size else 0
        for i in range(glance):
            agree += left[:, i, None] == right[:, i]
        open_ = (agree >= glance * least / max(1, left.shape[1]) - _SLACK) & (groups[0][:, None] != groups[1])
        agree = np.zeros(agree.shape, np.uint16)
        for i in np.flatnonzero(open_.any(axis=1)):
            near = np.flatnonzero(open_[i])
            found = np.count_nonzero(right[near] == left[i], axis=1)
            agree[i, near[found >= least]] = found[found >= least]
        if most and agree.size:
            agree[~(_likeliest(agree, most) | _likeliest(agree.T, most).T)] = 0
        a, b = np.nonzero(agree)
        if len(a):
            # Two items may share several buckets; only the first of those reports the pair.
            # An item's likeliest partner is among the likeliest in every bucket that they share.
            bucket, shared = rows["bucket"].iloc[0], [[set(buckets) for buckets in side["buckets"]] for side in sides]
            first = np.array([min(shared[0][i] & shared[1][j]) == bucket for i, j in zip(a.tolist(), b.tolist())], bool)
            a, b = a[first], b[first]
        a, b = ids[0][a], ids[1][b]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"one": F.least("block", "_with"), "other": F.greatest("block", "_with")}).drop("_with", "n")
    return dealt.groupBy("bucket", "one", "other").applyInPandas(compare, "a long, b long").distinct()


def linked_groups(items: DataFrame, verify: Verify, sketches_of: Callable[[DataFrame], DataFrame], least: int) -> DataFrame:
    """(id, component) of all ids that have a verified link.

    ``items`` has a long ``id`` and ``bands``, an array with a bucket hash for each band; an id may
    repeat with the same bands. ``verify`` takes pairs (a, b), a < b, and returns those that are
    similar, and ``sketches_of`` gives (id, sketch) for a table of ids. Two ids that share a bucket
    end up in one group if they are similar and, in large buckets, their sketches agree in at least
    ``least`` bytes.
    """
    sketches = None
    near = saved(_with_leaders(items.select("id", F.explode("bands").alias("bucket"))), "buckets")
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    links = saved(verify(near.where("leader != id").select(*ordered("leader", "id")).distinct()), "links")
    # Leaders have met all others of their bucket and leave it.
    members = near.where("leader != id").select("bucket", "id")
    for most in (FIRST_MET, None):
        grouped = members.join(_labels(links), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")).distinct()
        sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("same"))
        apart = ((F.col("n").cast("double") * F.col("n") - F.col("same")) / 2).alias("pairs")
        sizes = saved(sizes.select("bucket", "n", apart).where("pairs > 0"), "open-buckets")
        if sizes.isEmpty():
            break
        open_members = saved(grouped.join(broadcast_if_small(sizes), "bucket"), "open-members")
        is_small = F.col("pairs") <= PAIRS_EACH * F.col("n")
        large = open_members.where(~is_small)
        if sketches is None:
            sketches = saved(sketches_of(saved(large.select("id").distinct(), "sketched-ids")), "sketches")
        buckets = large.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
        pairs = likely_pairs(large.drop("pairs").join(buckets.join(sketches, "id"), "id"), least, most)
        small = open_members.where(is_small).select("bucket", "id", "component")
        others = small.select("bucket", F.col("id").alias("_id"), F.col("component").alias("_component"))
        whole = small.join(others, "bucket").where("id < _id and component != _component").select(F.col("id").alias("a"), F.col("_id").alias("b"))
        more = saved(verify(pairs.union(whole).distinct()), "links")
        links = saved(links.union(more), "links")
        members = large.select("bucket", "id")
    return groups_of(links)
