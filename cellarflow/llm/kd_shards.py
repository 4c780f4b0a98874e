"""Shards of near-equal size from a k-d tree over document metadata.

The tree starts with all documents and splits each node at a weighted median of its
widest metadata dimension until every leaf holds one shard's bytes. Documents close in
their metadata end up in the same shard, and the whole tree is a few hundred numbers that
place any document without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved

# A key holds the coordinate, then a hash of the text, then a hash of the id.
_COORDINATE_BITS, _TEXT_BITS, _ID_BITS = 24, 23, 15
_CELL_BITS = 12


@dataclass
class _Node:
    """A node of the tree and the range of keys that its cut is still searched in.

    The range starts at ``low`` and has cells of 2**``bits`` keys; ``before`` bytes of the
    node lie below it.
    """

    name: int
    shards: int
    first_shard: int
    dimension: str = ""
    total: int = 0
    low: int = 0
    high: int = 0
    bits: int = 0
    before: int = 0
    cut: int = 0
    error: float = float("inf")
    found: bool = False


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text and eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _coordinates(docs: DataFrame, dimensions: Mapping[str, Column]) -> dict[str, Column]:
    """Each dimension as an integer below 2**24; text values are spread by a hash."""
    numeric = {n: c for n, c in dimensions.items() if dict(docs.select(c.alias("c")).dtypes)["c"] != "string"}
    top = (1 << _COORDINATE_BITS) - 1
    found = {n: F.pmod(F.xxhash64(c), F.lit(top)) for n, c in dimensions.items() if n not in numeric}
    if numeric:
        ends = docs.agg(*[f(c.cast("double")).alias(f"{f.__name__}_{n}") for n, c in numeric.items() for f in (F.min, F.max)]).first()
        for n, c in numeric.items():
            low, high = ends[f"min_{n}"] or 0.0, ends[f"max_{n}"] or 0.0
            found[n] = F.floor((F.coalesce(c.cast("double"), F.lit(low)) - low) / ((high - low) or 1.0) * top)
    return found


def _narrow(rows: DataFrame, open_nodes: list[_Node], leaf: float, whole: float) -> None:
    """Weigh up to 4096 cells of every open node's range; go on in the cell that holds the median.

    Copies of one text that weigh up to ``whole`` are not parted.
    """
    cell = F.lit(None).cast("long")
    for n in open_nodes:
        inside = (F.col("node") == n.name) & F.col(n.dimension).between(n.low, n.high)
        cell = F.when(inside, F.shiftright(F.col(n.dimension) - n.low, n.bits)).otherwise(cell)
    cells = rows.select("node", "size", cell.alias("cell")).where("cell is not null").groupBy("node", "cell")
    weighed = sorted(cells.agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(), key=lambda r: r.cell)
    for n in open_nodes:
        wanted, reached = n.total * (n.shards // 2) / n.shards, n.before
        for r in (r for r in weighed if r.node == n.name):
            end = n.low + ((r.cell + 1) << n.bits) - 1
            for cut, weight in ((end - (1 << n.bits), reached), (end, reached + r.size)):
                if abs(weight - wanted) < n.error:
                    n.error, n.cut = abs(weight - wanted), cut
            if reached + r.size >= wanted:
                n.found = n.error <= leaf / 200 or r.n == 1 or n.bits == 0 or (n.bits == _ID_BITS and r.size <= whole)
                n.low, n.high, n.before = end - (1 << n.bits) + 1, end, reached
                break
            reached += r.size
        n.bits = max(n.bits - _CELL_BITS, _ID_BITS if n.bits > _ID_BITS else 0)


def kd_shards(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    together: float = 0.02,
) -> DataFrame:
    """Add ``shard``, 0 to n - 1, to every row; sizes by ``document_size`` come out near equal.

    Give either the number of ``shards`` or ``target_bytes``, the size a leaf should reach.
    ``dimensions`` maps names to metadata expressions, numeric or text; a NULL number counts
    as the smallest value and a NULL text as a value of its own. Rows with equal texts and
    equal metadata share a shard if they fill at most the part ``together`` of one. A shard can be
    off by about half of its largest document, or of the largest such group. An empty table stays
    empty, and a column named shard is replaced.

    Medians are exact to half a percent of a shard: each pass cuts a node's range into up to
    4096 cells, sums the bytes of each cell and goes on within the cell that holds the
    median, so the driver only sees those sums.
    """
    docs = docs.drop("shard")
    tie = F.shiftleft(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << _TEXT_BITS)), _ID_BITS).bitwiseOR(
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << _ID_BITS))
    )
    keys = {n: F.shiftleft(c.cast("long"), _TEXT_BITS + _ID_BITS).bitwiseOR(tie) for n, c in _coordinates(docs, dimensions).items()}
    names = {n: f"key_{i}" for i, n in enumerate(keys)}
    slim = saved(docs.select(document_size(F.col("text")).alias("size"), *[k.alias(names[n]) for n, k in keys.items()]), "shard-keys")
    total = slim.agg(F.sum("size")).first()[0] or 0
    count = shards or max(1, round(total / target_bytes))
    leaf = total / count

    by_key = {names[n]: k for n, k in keys.items()}
    nodes = {0: _Node(0, count, 0)}

    def place(node: _Node, key: Mapping[str, Column], leaf_value: str) -> Column:
        """The tree as nested conditions, giving the named field of the leaf that a row falls into."""
        if 2 * node.name + 1 not in nodes:
            return F.lit(getattr(node, leaf_value))
        left, right = (place(nodes[2 * node.name + i], key, leaf_value) for i in (1, 2))
        return F.when(key[node.dimension] > node.cut, right).otherwise(left)

    level = list(nodes.values())
    while total and (splitting := [n for n in level if n.shards > 1]):
        rows = slim.withColumn("node", place(nodes[0], {k: F.col(k) for k in by_key}, "name"))
        ends = [f(k).alias(f"{f.__name__}_{k}") for k in by_key for f in (F.min, F.max)]
        spans = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("total"), *ends).collect()}
        splitting = [n for n in splitting if n.name in spans]
        for n in splitting:
            span = spans[n.name]
            width = {k: (span[f"max_{k}"] >> (_TEXT_BITS + _ID_BITS)) - (span[f"min_{k}"] >> (_TEXT_BITS + _ID_BITS)) for k in by_key}
            n.dimension = max(width, key=width.get)
            low, high = span[f"min_{n.dimension}"], span[f"max_{n.dimension}"]
            n.bits = max(_ID_BITS, high.bit_length() - _CELL_BITS)
            n.total, n.low, n.high = span.total, low >> n.bits << n.bits, high
        while open_nodes := [n for n in splitting if not n.found]:
            _narrow(rows, open_nodes, leaf, together * leaf)
        level = []
        for n in splitting:
            half = n.shards // 2
            level += [_Node(2 * n.name + 1, half, n.first_shard), _Node(2 * n.name + 2, n.shards - half, n.first_shard + half)]
        nodes |= {n.name: n for n in level}
    return docs.withColumns(by_key).withColumn("shard", place(nodes[0], {k: F.col(k) for k in by_key}, "first_shard")).drop(*by_key)


def number_rows(df: DataFrame, group: str, order: str, rows_per_block: int = 500_000) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``group``, without sorting any group in one task.

    Rows are counted in blocks by a hash of ``order``; each block starts where the counts
    of the blocks before it end.
    """
    largest = df.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-largest // rows_per_block))
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(group, "_block").count().select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)) - 1
    return blocked.join(starts, [group, "_block"]).withColumn("slot", F.col("_start") + place).drop("_start", "_block")
