"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.corpus import stored

EDGE_SCHEMA = "node long, parent long"

_EDGE_BATCH_SIZE = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component. Input and output are `node, parent`.

    The smallest node has no row of its own. In each iteration, tasks first contract their local
    edges into stars. Each node's other neighbours are then hooked to its smallest neighbour, and
    pointer jumping halves the length of every chain. Edges always point to the smaller node, so a
    hub is never a grouping key, and skewed joins on it can be split.
    """
    while True:
        edges = stored(
            edges.select("node", "parent").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        has_multiple_parents = (F.min("parent") != F.max("parent")).alias("forks")
        nodes = stored(
            edges.groupBy("node").agg(
                F.min("parent").alias("least"), has_multiple_parents
            )
        )
        with_grandparents = nodes.join(
            nodes.selectExpr("node AS least", "least AS further"), "least", "left"
        )
        if not with_grandparents.filter("forks OR further IS NOT NULL").count():
            return nodes.selectExpr("node", "least AS parent")
        multi_parent_edges = edges.join(nodes.filter("forks"), "node")
        hook_edges = multi_parent_edges.filter("parent != least").select(
            "parent", "least"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("further", "least").alias("parent")
        ).union(hook_edges)


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return edges from each node to the smallest node in its component, for an in-memory graph."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        left, right = root[left], root[right]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)
