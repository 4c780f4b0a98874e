"""The Merkle manifest against one built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cellarflow.llm import manifest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _runs(nodes):
    return [nodes[i : i + 16] for i in range(0, len(nodes), 16)]


def _proofs(nodes):
    """The top of a list of nodes and every node's siblings, level by level."""
    siblings, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for run, held in zip(_runs(nodes), _runs(holders)):
            for i, leaves in enumerate(held):
                for leaf in leaves:
                    siblings[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        nodes, holders = [_hash("".join(run)) for run in _runs(nodes)], [sum(held, []) for held in _runs(holders)]
    return (nodes or [None])[0], siblings


def _expected(rows):
    found, tops = [], []
    sources = sorted({s for _, s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    for source in sources:
        held = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3]))
        top, proofs = _proofs([r[2] for r in held])
        tops.append(top)
        found.append((held, top, proofs))
    root, above = _proofs(tops)
    out = []
    for (held, top, proofs), upper in zip(found, above):
        for (id_, _, leaf, claimed), proof in zip(held, proofs):
            whole, now = proof + upper, claimed
            for before, after in whole:
                now = _hash(before + now + after)
            out.append((id_, leaf, top, root, _hash("".join(b + a for b, a in whole)), now))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [16, 17, 1], [4096, 4097, 300], [1] * 40])
def test_manifest_equals_one_built_in_memory(spark, sizes):
    rows = []
    for s, size in enumerate(sizes):
        for i in range(size):
            leaf = _hash(f"{s} {i}")
            rows.append((7 * i - 50, f"é{s}" if s else None, leaf, leaf if i % 5 else _hash("changed")))
    rows += [(None, None, _hash("x"), _hash("x")), (6, None, _hash("y"), _hash("y"))] if len(sizes) == 3 else []
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").withColumn("tree", F.lit("kept out"))
    assert sorted((tuple(r) for r in manifest.dataset_manifest(table).collect()), key=str) == _expected(rows)


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (12, "ä:"), (None, "")], "a long, b string")
    found = [r.d for r in rows.select(manifest.row_digest([F.col("a"), F.col("b")]).alias("d")).collect()]
    assert found == [_hash("1:1-"), _hash("1:11:-"), _hash("2:123:ä:"), _hash("-0:")]
