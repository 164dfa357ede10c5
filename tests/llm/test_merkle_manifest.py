"""Manifest roots and witnesses against a tree built level by level, on rows made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from seqlab.llm.merkle_manifest import BLOCK_ROWS, GrowingTree, build_manifest, fold_witness
from seqlab.llm.queries import checked_manifest, document_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node the (earlier, later) siblings of every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            first = i - i % 3
            for leaf in below[i]:
                paths[leaf].append((nodes[first:i], nodes[i + 1:first + 3]))
        nodes = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        below = [sum(below[i:i + 3], []) for i in range(0, len(below), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 26, 27, 28, 100, 243])
def test_growing_tree(size):
    leaves = [str(i) for i in range(size)]
    tree = GrowingTree()
    nodes = [tree.append(x) for x in leaves]
    root, paths = _tree(leaves)
    assert tree.finish() == root
    assert [[(s["before"], s["after"]) for s in n.witness()] for n in nodes] == [[("".join(a), "".join(b)) for a, b in p] for p in paths]


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def test_manifest_equals_a_tree_built_level_by_level(spark):
    rng = random.Random(8)
    sizes = {"large": BLOCK_ROWS * 4 + 1, "exact": BLOCK_ROWS, "": 5, None: 2, "é": 1, "z": 3}
    rows = [(i, f"text {i}\nend", rng.choice(["en", None]), s, i) for s, n in sizes.items() for i in rng.sample(range(10**6), n)]
    rows += [rows[0], (None, None, None, None, None), (rows[3][0], "another text", "en", "large", 1)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))
    got = checked_manifest(frame.withColumn("received", document_digest(changed))).collect()

    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in order}
    trees = {s: _tree([_leaf(r) for r in ordered[s]]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    expected = []
    for source, top in zip(order, tops):
        for row, path in zip(ordered[source], trees[source][1]):
            siblings = _digest(*(x for a, b in path + top for x in a + b))
            expected.append((str(row[0]), _leaf(row), trees[source][0], root, siblings, row[0] is None or row[0] % 2 == 1))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_empty_and_single_row(spark):
    assert checked_manifest(spark.createDataFrame([], SCHEMA).withColumn("received", F.lit(""))).count() == 0
    one = build_manifest(spark.createDataFrame([(1, "s", "ab")], "doc_id long, source string, leaf string"))
    row = one.withColumn("folded", fold_witness(F.lit("cd"), F.col("witness"))).first()
    assert (row.subroot, row.root, row.witness, row.folded) == ("ab", "ab", [], "cd")
