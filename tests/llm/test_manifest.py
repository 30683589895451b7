"""The manifest of a dataset against a plain tree of the same digests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskharbor.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root int, path string"


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([manifest.join_digests(last[i : i + 3]) for i in range(0, len(last), 3)])
    return levels


@pytest.mark.parametrize("leaves", [*range(1, 30), 81, 82, 200, 243])
def test_nodes_stand_where_the_formula_says(leaves):
    levels = levels_over([str(i) for i in range(leaves)])
    log = manifest.postorder(levels[0], manifest.height(leaves))
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[manifest.place(level, i, leaves, len(levels) - 1)] for i in range(len(nodes))] == nodes


def leaf(row):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    return sha256("".join(map(value, row[:5])).encode()).hexdigest()


@pytest.mark.parametrize("levels", [2, 6])
def test_proofs_of_all_documents(spark, levels):
    """Small blocks make several stages out of few rows."""
    sources = [None, "", "a", "é", "z", *(f"s{i}" for i in range(9))]
    rows = [(i, sources[i % 14] if i % 3 else "a", None if i % 5 else "xx", i, "ü\n" * (i % 4) if i % 7 else None, "t", 1, "p") for i in range(120)]
    rows += rows[3:4] + [(None, None, None, None, None, None, None, None)]
    got = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA), later=F.lit("other"), levels=levels).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("path"))
    ).withColumn("wrong", manifest.fold(F.col("later_leaf"), F.col("path"))).collect()
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees[row[1]].append(leaf(row))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    roots = {s: levels_over(trees[s])[-1][0] for s in order}
    root = levels_over([roots[s] for s in order])[-1][0]
    assert sorted((r.leaf, r.subroot, r.root) for r in got) == sorted((leaf(r), roots[r[1]], root) for r in rows)
    assert all(r.folded == root and r.wrong != root for r in got)


def test_single_and_no_document(spark):
    one = spark.createDataFrame([(1, "a", "xx", 3, "abc", "t", 1, "p")], SCHEMA)
    row = manifest.prove_documents(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.prove_documents(one.limit(0)).count() == 0
