"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.storage import stored
from beatline.session import ship_package

# Links that one task thins out at once.
TASK_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeated links and
    links of a node to itself don't matter, and rows with a null end are
    ignored. Returns ``node`` and ``component``, one row per node that has a
    link to another node; an empty link table gives an empty result.

    First every task replaces its share of the links by one per node, since
    a dense group has many more than it needs to hold together. Each round
    then attaches a node's smaller neighbours to the smallest of them,
    then its larger neighbours, until every component is a star around its
    smallest node. Nodes' minima come from a combining aggregate
    and return to the links by a join, so a node with very many links never
    has them gathered in one place.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    ship_package(links.sparkSession)
    edges = stored(ordered.distinct(), "links")
    tasks = _state(edges)[0] // TASK_LINKS + 1
    edges = stored(edges.repartition(tasks).mapInArrow(_thinned, edges.schema), "links")
    state = _state(edges)
    while True:
        edges = stored(_large_star(_small_star(edges)), "links")
        previous, state = state, _state(edges)
        if state == previous:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node straight to the smallest one that these links connect it to."""
    parent: dict = {}

    def root(node):
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(batch[c].to_pylist() for c in ("high", "low")), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if schema:
        nodes = [node for node in parent if root(node) != node]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, schema[0].type), pa.array(map(root, nodes), schema[1].type)], schema=schema)


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the link set: equal before and after a round that changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    larger = both.where("other > node").join(smallest, "node")
    return larger.select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return smallest.select("high", F.col("root").alias("low")).union(moved).distinct()
