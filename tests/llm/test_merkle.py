"""The manifest is compared with a tree that is built level by level in one place."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gridlake.llm import merkle


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings level by level."""
    level, siblings = [(node, [i]) for i, node in enumerate(nodes)], [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 8):
            run = level[at : at + 8]
            for node in run:
                for leaf in node[1]:
                    siblings[leaf] += [other[0] for other in run if other is not node]
            above.append((hashlib.sha256("".join(n for n, _ in run).encode()).hexdigest(), [leaf for _, own in run for leaf in own]))
        level = above
    return level[0][0], siblings


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"a": 65, "b": 1, "é": 7}, {"a": 4096, "b": 4097, "": 100}])
def test_roots_and_witnesses(spark, sizes):
    rows = [(place, name, digest(f"{name} {place}")) for name, size in sizes.items() for place in range(size)]
    leaves = spark.createDataFrame(rows, "id long, name string, leaf string").withColumn("root", F.lit("an earlier column")).repartition(5)
    got = merkle.with_witnesses(leaves, "name", "id")
    assert got.columns == ["id", "name", "leaf", "subroot", "root", "witness"]
    found = {(r["name"], r["id"]): r for r in got.withColumns({"proof": merkle.proof_digest(F.col("witness")), "folded": merkle.fold(F.col("leaf"), F.col("witness"))}).collect()}
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: plain_tree([digest(f"{name} {i}") for i in range(sizes[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    assert len(found) == len(rows)
    for name, upper in zip(names, above, strict=True):
        subroot, siblings = trees[name]
        for place, own in enumerate(siblings):
            row = found[name, place]
            assert (row["subroot"], row["root"], row["folded"]) == (subroot, root, root)
            assert row["proof"] == digest("".join(own + upper))


def test_more_groups_than_a_block_holds(spark):
    leaves = spark.range(5000).select("id", F.format_string("%05d", "id").alias("name"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    roots = merkle.with_witnesses(leaves, "name", "id").select("root", merkle.fold(F.col("leaf"), F.col("witness")).alias("folded")).distinct().collect()
    root, _ = plain_tree([digest(str(i)) for i in range(5000)])
    assert [tuple(r) for r in roots] == [(root, root)]


def test_nulls_repeated_rows_and_changes(spark):
    docs = spark.createDataFrame([(1, "A", None), (1, "A", None), (None, "", "B"), (2, None, "AB")], "id long, x string, y string")
    leaves = docs.withColumn("leaf", merkle.digest_of(F.col("x"), F.col("y")))
    rows = merkle.with_witnesses(leaves, "y", "id").withColumn("changed", merkle.digest_of(F.concat("x", F.lit("!")), F.col("y")))
    checked = rows.select("x", *((merkle.fold(F.col(c), F.col("witness")) == F.col("root")).alias(c) for c in ("leaf", "changed"))).collect()
    assert sorted((str(r["x"]), r["leaf"], r["changed"]) for r in checked) == [("", True, False), ("A", True, False), ("A", True, False), ("None", True, True)]
    assert len({r["leaf"] for r in leaves.collect()}) == 3


def test_empty_table(spark):
    assert merkle.with_witnesses(spark.createDataFrame([], "id long, name string, leaf string"), "name", "id").collect() == []
