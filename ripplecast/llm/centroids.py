"""Compute subtree sums over a forest of parent edges using centroid decomposition.

A node's mass is the weight of its subtree within its component. The nodes with more than half of a component's mass
form a path from its root to its centroid. The centroid's subtree is summed once, and that total is added to every
node on the path. Removing the centroid leaves components of at most half the mass, so the number of rounds is
logarithmic regardless of the forest's depth or width.

Heavy components are split with joins and aggregations, which distribute each one across tasks. Once a component is
light, a single task runs its remaining rounds in memory, batched with many other components.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.llm.arrays import rebatch_by_key
from ripplecast.llm.tables import Stored, write_and_measure

MAX_LIGHT_MASS = 2**12
KEY_BYTES = 16


def subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    columns: Sequence[str],
    max_light_mass: int = MAX_LIGHT_MASS,
) -> DataFrame:
    """Return ``nodes`` with each of the bigint ``columns`` replaced by its sum over the node's subtree.

    ``nodes`` has the keys ``node``, ``parent`` and ``top`` (the root of its tree), and ``mass``, the subtree sum of any
    positive integer weights. ``paths`` lists the ``(parent, node)`` edges of paths that start at a root, by
    ``path_id``. Every node has the ``path_id`` of a path through it, which identifies the child of a centroid that
    it descends from. ``max_light_mass`` does not affect the result.
    """
    remaining = nodes.withColumns(
        {_added_column_name(name): F.lit(0).cast("bigint") for name in columns}
    )
    light_components = []
    while True:
        heavy_roots = remaining.filter(
            (F.col("node") == F.col("top")) & (F.col("mass") > max_light_mass)
        )
        heavy_masses = write_and_measure(
            heavy_roots.selectExpr("top", "mass AS top_mass"), KEY_BYTES
        )
        if not heavy_masses.n_rows:
            break
        joined = heavy_masses.attach_to(remaining, "top", "left")
        light_components.append(
            joined.filter("top_mass IS NULL").select(remaining.columns)
        )
        remaining = write_and_measure(
            _split(joined.filter("top_mass IS NOT NULL"), paths, columns).select(
                remaining.columns
            )
        ).rows

    def sum_light_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "top"):
            values = np.column_stack([batch[name].to_numpy() for name in columns])
            for name, sums in zip(
                columns,
                decompose(_parent_indices(batch), batch["mass"].to_numpy(), values).T,
            ):
                total = pa.array(sums + batch[_added_column_name(name)].to_numpy())
                batch = batch.set_column(
                    batch.schema.get_field_index(name), batch.schema.field(name), total
                )
            yield batch

    components = (
        reduce(DataFrame.union, light_components, remaining)
        .repartition("top")
        .sortWithinPartitions("top")
    )
    return components.mapInArrow(sum_light_components, components.schema).drop(
        "top", "mass", *map(_added_column_name, columns)
    )


def _added_column_name(column: str) -> str:
    """Return the name of the column that accumulates sums from descendants split off from a node's component."""
    return f"added_{column}"


def _split(nodes: DataFrame, paths: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each heavy component at its centroid, which becomes a light, single-node component."""
    nodes = nodes.withColumn("on_path", F.expr("2 * mass > top_mass"))
    centroid_aggs = F.expr("min_by(node, mass) AS centroid"), F.expr("min(mass) AS cut")
    centroids = write_and_measure(
        nodes.filter("on_path").groupBy("top").agg(*centroid_aggs), 2 * KEY_BYTES
    )

    joined = centroids.attach_to(nodes, "top").withColumn(
        "route", F.struct("top", "path_id")
    )
    joined = write_and_measure(
        _find_branches(centroids, paths)
        .attach_to(joined, "route", "left")
        .drop("route")
    ).rows
    on_path = F.col("on_path")
    is_centroid = F.col("node") == F.col("centroid")
    is_descendant = F.col("branch").isNotNull() & ~on_path
    totals = (
        joined.filter(is_centroid | is_descendant)
        .groupBy("top")
        .agg(*(F.sum(c).alias(f"total_{c}") for c in columns))
    )

    updates = {
        "top": F.when(is_centroid, F.col("node"))
        .when(is_descendant, F.col("branch"))
        .otherwise(F.col("top")),
        "mass": F.when(is_centroid, 1)
        .when(on_path, F.col("mass") - F.col("cut"))
        .otherwise(F.col("mass")),
    }
    for name in columns:
        total = F.col(f"total_{name}")
        increment = (
            F.when(is_centroid, total - F.col(name)).when(on_path, total).otherwise(0)
        )
        updates[_added_column_name(name)] = F.col(_added_column_name(name)) + increment
    return (
        write_and_measure(totals, KEY_BYTES)
        .attach_to(joined, "top")
        .withColumns(updates)
    )


def _find_branches(centroids: Stored, paths: DataFrame) -> Stored:
    """For each component and path that continues below its centroid, return the child that the path passes through."""
    child_edges = centroids.select("top", F.col("centroid").alias("parent")).attach_to(
        paths, "parent"
    )
    return write_and_measure(
        child_edges.selectExpr("struct(top, path_id) AS route", "node AS branch"),
        3 * KEY_BYTES,
    )


def _parent_indices(nodes: pa.RecordBatch) -> np.ndarray:
    """Return the row index of each node's parent, or its own index if it is the root of its component."""
    parent_ids = pc.if_else(
        pc.equal(nodes["node"], nodes["top"]), nodes["node"], nodes["parent"]
    )
    return pc.index_in(parent_ids, nodes["node"]).to_numpy()


def decompose(parents: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Run the full centroid decomposition in memory and return the subtree sums of the rows of ``values``."""
    sums = np.zeros_like(values)
    original_indices = np.arange(len(parents))
    while len(original_indices):
        indices = np.arange(len(original_indices))
        roots = _find_roots(parents)
        on_path = 2 * mass > mass[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False

        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, indices, parents))
        ]
        totals = np.zeros_like(values)
        centroid_mass = np.zeros_like(mass)
        np.add.at(totals, roots[in_centroid_subtree], values[in_centroid_subtree])
        centroid_mass[roots[is_centroid]] = mass[is_centroid]
        sums[original_indices[on_path]] += totals[roots[on_path]]

        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[
            np.where(is_centroid[parents], indices, parents)[keep_mask]
        ]
        original_indices = original_indices[keep_mask]
        values = values[keep_mask]
        mass = (mass - on_path * centroid_mass[roots])[keep_mask]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return parents
