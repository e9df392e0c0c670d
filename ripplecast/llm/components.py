"""Find connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Neither step adds edges, and a node's neighbours are only ever aggregated to their minimum, so the algorithm tolerates
skew from large components and high-degree nodes. Before each pair of steps, every task contracts its edges locally
in blocks of bounded size, which avoids most of the shuffles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.tables import Stored, write_and_measure

EDGES_PER_BLOCK = 2**19


def connected_components(
    id_pairs: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> Stored:
    """Given a two-column edge list, map each ``doc_id`` to ``component_id``, the smallest id in its component.

    The smallest id of a component has no row of its own.
    """
    endpoints = id_pairs.toDF("one", "other").filter("one != other")
    edges = write_and_measure(
        endpoints.selectExpr(
            "greatest(one, other) AS doc_id", "least(one, other) AS component_id"
        ).distinct()
    )
    while not _is_star_forest((edges := _contract_blocks(edges, edges_per_block)).rows):
        edges = _small_star(_large_star(edges.rows).rows)
    return edges


def _contract_blocks(edges: Stored, edges_per_block: int) -> Stored:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield _contract_to_stars(pa.concat_batches(block))
                block = []
        if block:
            yield _contract_to_stars(pa.concat_batches(block))

    blocks = edges.rows.coalesce(math.ceil(edges.n_rows / edges_per_block) or 1)
    return write_and_measure(
        blocks.mapInArrow(contract_partition, "doc_id bigint, component_id bigint")
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract each component to a star by repeatedly linking roots to smaller roots and compressing paths."""
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"doc_id": ids, "component_id": ids[roots]}).filter(
        ids != ids[roots]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1. Edges always point to the smaller id."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, component_id, false) AS (node, leads_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(leads_down) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> Stored:
    return write_and_measure(
        edges.groupBy(F.col("doc_id").alias(join_key)).agg(
            F.min("component_id").alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> Stored:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined = _min_neighbours(edges, "component_id").attach_to(
        edges, "component_id", "left"
    )
    return write_and_measure(
        joined.selectExpr(
            "doc_id", "coalesce(lowest, component_id) AS component_id"
        ).distinct()
    )


def _small_star(edges: DataFrame) -> Stored:
    """Connect each node and its smaller neighbours to the smallest id in its neighbourhood."""
    joined = _min_neighbours(edges, "doc_id").attach_to(edges, "doc_id")
    new_edges = joined.selectExpr(
        "if(component_id = lowest, doc_id, component_id) AS doc_id",
        "lowest AS component_id",
    )
    return write_and_measure(new_edges.distinct())
