"""Allow and block lists of hosts and paths, applied to urls by a sorted sweep.

A host is written with its labels reversed (``blog.example.com`` becomes
``com example blog``), so a rule for a host and all its subdomains covers one interval
of the sorted keys, and intervals either nest or lie apart. Urls and rules are merged in
key order; on the way a stack keeps, for every number of labels, the rule host seen last.
Those of them that are a prefix of the url's key are the rules whose interval is open.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorts before every character of a host name, so a host's subdomains follow it directly.
_LABEL_END = "\x01"


def url_host(url: Column) -> Column:
    """The host between ``://`` and the path, A-Z in lower case; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _sorted_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _LABEL_END), F.lit(_LABEL_END))


def judge_urls(
    urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow", rows_per_slice: int = 1_000_000
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    subdomains where the url's path starts with the rule's path. The longest fitting rule
    (host and path together) decides; of two equal rules ``block`` beats ``allow``. Urls
    that no rule fits, among them NULL urls and texts without ``://``, get a NULL rule and
    the ``default`` verdict. Rules with a NULL host or path never fit. Columns of ``urls``
    named like an added column are replaced; repeated rows are all kept.

    The urls are dealt into slices of about ``rows_per_slice`` by a hash of the whole row,
    so one busy host spreads over all of them, and each slice is swept with the whole rule
    list: per url the rules add ``len(rules) / rows_per_slice`` rows.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in added]
    slices = max(1, -(-urls.count() // rows_per_slice))
    by_host = (
        rules.where("host is not null and path is not null")
        .select(
            _sorted_key(F.translate("host", string.ascii_uppercase, string.ascii_lowercase)).alias("key"),
            F.struct(
                (F.length("host") + F.length("path")).alias("size"),
                "verdict",
                F.concat("host", "path").alias("rule"),
                F.col("path").alias("prefix"),
            ).alias("entry"),
        )
        .groupBy("key")
        .agg(F.collect_set("entry").alias("entries"))
        .withColumn("labels", F.size(F.split("key", _LABEL_END)) - 1)
    )
    depth = by_host.agg(F.max("labels")).first()[0] or 0
    page = F.struct(*kept, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    rows = urls.select(F.pmod(F.xxhash64(*kept), F.lit(slices)).alias("slice"), page.alias("page"))
    swept = rows.withColumn("key", _sorted_key(F.col("page.host"))).unionByName(
        by_host.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))),
        allowMissingColumns=True,
    )
    before = Window.partitionBy("slice").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    stack = [
        F.last(F.when(F.col("labels") == n, F.struct("key", "entries")), ignorenulls=True).over(before).alias(f"open_{n}")
        for n in range(1, depth + 1)
    ]
    fitting = [
        F.when(F.startswith(F.col("key"), F.col(f"open_{n}.key")), F.filter(f"open_{n}.entries", lambda r: F.startswith(F.col("page.path"), r.prefix)))
        for n in range(1, depth + 1)
    ]
    none = F.filter(F.array(F.struct(F.lit(0).alias("size"), F.lit("").alias("verdict"), F.lit("").alias("rule"), F.lit("").alias("prefix"))), lambda r: F.lit(False))
    best = F.array_max(F.concat(none, *[F.coalesce(f, none) for f in fitting]))
    return (
        swept.select("key", "page", *stack)
        .where("page is not null")
        .select("page.*", best.alias("best"))
        .select("*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
        .drop("best")
    )
