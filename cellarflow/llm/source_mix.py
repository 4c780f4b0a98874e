"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved

# Rates are broadcast up to this many sources; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def _cumulative_poisson(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to far beyond the mean; log steps never underflow."""
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")

    def step(acc: Column, k: Column) -> Column:
        log_p = acc.log_p + F.log(rate) - F.log(k.cast("double"))
        total = acc.total + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(acc.steps, F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc.steps)


def uniform_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    flatten: float = 0.5,
    seed: int = 17,
    id_column: str = "doc_id",
) -> DataFrame:
    """Repeat or leave out documents so that each source gets its target share of the text bytes.

    ``weights`` maps sources to relative shares; sources it does not name are left out.
    Without it a source's share is its own share of the bytes to the power ``flatten``
    (1 keeps the mix, 0 makes all sources equal). The expected number of bytes stays that
    of the input. A document's number of copies is the Poisson quantile, with its source's
    rate as mean, of a hash of its id: the same seed always draws the same copies, and a
    change of weights changes few of them. Rows with equal ids get equal counts.

    Returns the columns of ``docs`` and ``copy`` (1, 2, ...; a column of that name is
    replaced), dealt over the partitions and sorted within them by a hash, so any run of
    rows is a random draw of the mix. A NULL source is a source of its own, named by None
    in ``weights``; a NULL text counts as empty, and every row counts one byte more than
    its text. An empty table stays empty.
    """
    docs = docs.drop("copy")
    group = F.struct(F.col("source")).alias("_group")
    totals = saved(docs.groupBy(group).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes")), "source-bytes")
    if weights is None:
        share = F.pow("bytes", F.lit(float(flatten)))
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("_group.source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(share)
    shares = totals.withColumn("share", share)
    sources, all_bytes, all_shares = shares.agg(F.count("*"), F.sum("bytes"), F.sum("share")).first()
    rate = F.col("share") / F.lit(all_shares or 1.0) * F.lit(all_bytes or 0.0) / F.col("bytes")
    rates = shares.where("share > 0").select("_group", _cumulative_poisson(rate).alias("_chances"))
    if sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = uniform_hash(F.lit(seed), F.col(id_column))
    copies = F.size(F.filter("_chances", lambda p: p <= drawn))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col("copy"))
    return (
        docs.withColumn("_group", group)
        .join(rates, "_group")
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .drop("_group", "_chances")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order", "_copies")
    )
