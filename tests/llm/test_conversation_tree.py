"""The tree of shared beginnings, against a plain listing of every beginning."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panelkit.llm.conversation_tree import conversation_tree, numbered_turns

# All turns here are made up for the test.
SCHEMA = "path string, conv_id long, turn int, role string, text string, digest int"


def _listed(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        childless = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(node))
        nodes.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                      sum(len(other) == len(node) + 1 for other in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


def _found(spark: SparkSession, rows: list[tuple], alone: list[int] = ()) -> list[tuple]:
    turns = numbered_turns(spark.createDataFrame([("x", *row, 1) for row in rows], SCHEMA))
    more = spark.createDataFrame([(i,) for i in alone], "conv_id long")
    tree = conversation_tree(turns.unionByName(more, allowMissingColumns=True))
    return sorted([tuple(r) for r in tree.collect()], key=repr)


def _random_conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    return {i: [(rng.choice(["user", ""]), rng.choice(["hello", "hello you there", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]
            for i in rng.sample(range(10_000), n)}


@pytest.mark.parametrize("partitions", [1, 8, 61])
def test_equals_a_listing_of_every_beginning(spark, partitions):
    """However many ranges the order is cut into, and however far a node reaches beyond them."""
    convs = _random_conversations(partitions, 250)
    rows = [(i, place if place else None, role or None, text) for i, turns in convs.items() for place, (role, text) in enumerate(turns)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(spark, rows, list(convs)) == _listed(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    """Null values, repeated turns, rows without a conversation and one long conversation."""
    rows = [(1, None, None, None), (1, None, "user", "a b"), (2, 3, "user", "a b"), (2, 3, "user", "a b"), (None, 1, "user", "lost"), (3, 1, "", "")]
    rows += [(4, turn, "user", "word " * (turn % 3)) for turn in range(3000)]
    convs = {1: [("", ""), ("user", "a b")], 2: [("user", "a b")] * 2, 3: [("", "")]}
    small = [row for row in rows if row[0] != 4]
    assert _found(spark, small) == _listed(convs)
    tree = _found(spark, rows)
    assert len(tree) == 1 + 4 + 3000 and max(node[1] for node in tree) == 3000


def test_empty_table(spark):
    assert _found(spark, []) == []


def test_role_and_text_do_not_run_into_each_other(spark):
    turns = numbered_turns(spark.createDataFrame([("x", 1, 1, "us", "er", 1), ("x", 2, 1, "user", "", 1)], SCHEMA))
    assert turns.agg(F.countDistinct("digest")).first()[0] == 2
