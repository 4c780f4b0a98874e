"""A Merkle manifest of a dataset: a digest for every row, one root for all, and a proof for each row.

The rows of a source are the leaves of a tree in which every 16 consecutive nodes have one
parent; the trees' roots, in order of their sources, are the leaves of one more tree. Digests
travel by time-forward processing: every node has a label (level, place), and a priority queue
ordered by label hands each parent the digests of its children when its turn comes. A sweep in
the opposite order hands every node what is above it, so each leaf receives its whole proof.

The queue of one block of 4096 leaves fits a task. Between blocks, Spark's sorted shuffle is the
external part of the queue: a block's digest is a leaf of the next, 4096 times smaller sweep.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.llm.storage import saved

FAN_OUT, BLOCK_LEVELS = 16, 3
BLOCK = FAN_OUT**BLOCK_LEVELS
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Around a node on each level up to the root: the digests of the siblings before and after it.
Proof = list[tuple[str, str]]


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over all values in order: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.encode(F.concat(*parts), "utf-8"), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def levels_over(leaves: int) -> int:
    """How many levels of parents it takes until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node by label (level, place), from the leaves in order."""
    queue = [(0, place, 0, leaf) for place, leaf in enumerate(leaves)]
    nodes = {}
    while queue:
        level, place, _, text = heappop(queue)
        while queue and queue[0][:2] == (level, place):
            text += heappop(queue)[3]
        nodes[level, place] = digest(text) if level else text
        if level < levels:
            heappush(queue, (level + 1, place // FAN_OUT, place, nodes[level, place]))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, above: Proof) -> list[Proof]:
    """The proof of every leaf, from the nodes of ``sweep_up`` and the proof of the highest one."""
    queue, proofs = [(-levels, 0, above)], []
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        first = place * FAN_OUT
        run = "".join(nodes.get((-level - 1, first + i), "") for i in range(FAN_OUT))
        for i in range(len(run) // 64):
            heappush(queue, (level + 1, first + i, [(run[: 64 * i], run[64 * i + 64 :]), *proof]))
    return proofs


def root_from(leaf: str, proof: Proof) -> str:
    """The root that a leaf leads to with the siblings of its proof."""
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in the order of each ``tree``, and ``leaves``, the number of its rows.

    Rows are sorted over all tasks; a task knows the place of its first row of a tree from how
    many rows of that tree the tasks before it have.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    at = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's place in its order in the lower 33
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at), "sorted-leaves")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    counts = placed.groupBy(tree, "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(tree).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(tree).alias("_tree"),
        F.col("_task").alias("_of"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(tree)).alias("leaves"),
    )
    same = (F.col("_task") == F.col("_of")) & F.col(tree).eqNullSafe(F.col("_tree"))
    return placed.join(saved(starts, "tree-starts"), same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_tree", "_of", "_shift")


_NODES = "tree long, place long, leaves long, digest string"
_DELIVERED = "tree long, place long, proof array<struct<before:string,after:string>>, subroot string, root string"


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long").alias("block")


def _rise(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, then the blocks' digests as leaves of the next sweep, until each tree has one."""

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        count = int(rows["leaves"].iloc[0])
        levels = min(BLOCK_LEVELS, levels_over(count))
        top = sweep_up(rows["digest"].tolist(), levels)[levels, 0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["place"].iloc[:1] // BLOCK, "leaves": -(-count // BLOCK), "digest": top})

    sweeps = [leaves]
    while (sweeps[-1].agg(F.max("leaves")).first()[0] or 0) > 1:
        nodes = sweeps[-1].select("tree", "place", "leaves", "digest")
        sweeps.append(saved(nodes.groupBy("tree", _block()).applyInPandas(fold, _NODES), "block-digests"))
    return sweeps


def _blocks_with(nodes: DataFrame, above: DataFrame):
    """Each block of ``nodes`` together with the row of ``above`` that has its number as place."""
    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("place").alias("block")))


def _proofs_in(rows: pd.DataFrame, above: pd.DataFrame) -> list[Proof]:
    levels = min(BLOCK_LEVELS, levels_over(int(rows["leaves"].iloc[0])))
    proof = [(p["before"], p["after"]) for p in above["proof"].iloc[0]]
    return sweep_down(sweep_up(rows["digest"].tolist(), levels), levels, proof)


def _descend(sweeps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' tops down to the blocks of the lowest sweep."""

    def hand_down(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        proofs = [[{"before": b, "after": a} for b, a in proof] for proof in _proofs_in(rows, above)]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "proof": proofs, "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})

    for nodes in reversed(sweeps[1:-1]):
        above = saved(_blocks_with(nodes, above).applyInPandas(hand_down, _DELIVERED), "block-proofs")
    return above


def dataset_manifest(rows: DataFrame, id_column: str = "doc_id", source_column: str = "source", digests: tuple[str, str] = ("leaf", "claimed")) -> DataFrame:
    """The manifest of ``rows``: (id, leaf, subroot, root, proof_sha256, folded_root), a row for each.

    ``digests`` names the column with a row's recorded digest and the one with the digest that a
    copy of the row has now. ``folded_root`` is where the copy's digest leads with the recorded
    siblings: it equals ``root`` exactly if the copy is unchanged. ``proof_sha256`` is over all
    siblings, level by level up to the root.

    Leaves ascend by id and, for repeated ids, by digest; NULL ids and the NULL source come
    first. A source with one row has that row's digest as ``subroot``. An empty table has an
    empty manifest.
    """
    leaf, claimed = digests
    slim = saved(rows.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(leaf).alias("digest"), F.col(claimed).alias("claimed")), "leaf-digests")
    sources = _numbered(slim.select("source", F.lit(0).cast("long").alias("tree")).distinct(), "tree", ["source"])
    sources = saved(sources.select("source", F.col("place").alias("tree"), F.col("leaves").alias("trees")), "sources")
    placed = _numbered(slim, "source", ["id", "digest", "claimed"]).withColumnRenamed("source", "_source")
    leaves = saved(placed.join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "source"), "placed-leaves")

    sweeps = _rise(leaves)
    if len(sweeps) == 1:  # every source has one row, if any
        sweeps.append(leaves.select("tree", "place", "leaves", "digest"))
    tops = sweeps[-1].select("tree", "digest").join(sources.select("tree", "trees"), "tree")
    subroots = saved(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("leaves"), "digest"), "subroots")
    upper = _rise(subroots)
    if len(upper) == 1:
        upper.append(subroots)
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    root = upper[-1].select("tree", "place", no_proof.alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def of_sources(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        proofs = [[{"before": b, "after": a} for b, a in proof] for proof in _proofs_in(rows, above)]
        return pd.DataFrame({"tree": rows["place"], "place": 0, "proof": proofs, "subroot": rows["digest"], "root": above["root"].iloc[0]})

    by_source = saved(_blocks_with(subroots, _descend(upper, root)).applyInPandas(of_sources, _DELIVERED), "source-proofs")

    def of_leaves(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        proofs = _proofs_in(rows, above)
        return pd.DataFrame(
            {
                "id": rows["id"],
                "leaf": rows["digest"],
                "subroot": above["subroot"].iloc[0],
                "root": above["root"].iloc[0],
                "proof_sha256": [digest("".join(before + after for before, after in proof)) for proof in proofs],
                "folded_root": [root_from(now, proof) for now, proof in zip(rows["claimed"], proofs)],
            }
        )

    id_type = slim.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _blocks_with(leaves, _descend(sweeps, by_source)).applyInPandas(of_leaves, schema).withColumnRenamed("id", id_column)
