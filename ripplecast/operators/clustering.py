"""Text clustering: encode each tweet's scaled mean word vector and compare the embedding with the cluster centres."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.vectors import (
    double_literal,
    map_vectors,
    to_matrix,
    to_vectors,
    vector_of,
)
from ripplecast.operators.networks import Network
from ripplecast.operators.scaling import MinMaxScaler
from ripplecast.operators.small_tables import collect_bounded
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.session import checkpoint
from ripplecast.sources.versions import Version

# Capped because every row stores a soft assignment for every centre.
MAX_CENTRES = 1_024


def student_t_kernel(squared_distances: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Evaluate the Student-t kernel with ``alpha`` degrees of freedom."""
    return (1 + squared_distances / alpha) ** (-(alpha + 1) / 2)


def normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def target_distribution(q: np.ndarray, masses: Sequence[float]) -> np.ndarray:
    """Sharpen the soft assignments ``q`` into the target distribution.

    Squaring favours confident assignments, and dividing by the cluster masses keeps large clusters from dominating.
    """
    return normalize_rows(q**2 / masses)


def kl_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.maximum((p * np.log(p / q)).sum(axis=1), 0)


@dataclass(frozen=True)
class ScaledMeans:
    """Clustering features: the unweighted mean word vector, with each dimension min-max scaled to [0, 1]."""

    vectors: WordVectors
    ranges: MinMaxScaler

    @classmethod
    def fit(cls, log: DataFrame, vectors: WordVectors) -> "ScaledMeans":
        return cls(
            vectors,
            MinMaxScaler.fit(vectors.with_mean(log), "text_vector", vectors.width),
        )

    @classmethod
    def fit_transform(
        cls,
        log: DataFrame,
        vectors: WordVectors,
        keep_cols: Sequence[Column | str],
        scaler: MinMaxScaler | None = None,
    ) -> tuple["ScaledMeans", DataFrame]:
        """Fit a scaler unless one is given. Return the model, and ``keep_cols`` with the scaled ``text_vector``."""
        means = checkpoint(vectors.with_mean(log).select(*keep_cols, "text_vector"))
        scaler = scaler or MinMaxScaler.fit(means, "text_vector", vectors.width)
        return cls(vectors, scaler), means.withColumn(
            "text_vector", scaler.scaled("text_vector")
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return self.vectors.with_mean(log).withColumn(
            "text_vector", self.ranges.scaled("text_vector")
        )


@dataclass(frozen=True)
class Centres:
    """Cluster centres in ascending id order. ``alpha`` is the degrees of freedom for ``student_t_kernel``."""

    ids: list[int]
    points: np.ndarray
    alpha: float = 1.0

    @classmethod
    def of(cls, table: DataFrame, alpha: float = 1.0) -> "Centres":
        """Collect the centres from a ``(cluster_id, centre)`` table."""
        return cls._from_arrow(
            collect_bounded(table, MAX_CENTRES, "cluster centres"), alpha
        )

    def save(self, version: Version) -> None:
        version.write_small(
            "centres",
            pa.table({"cluster_id": self.ids, "centre": to_vectors(self.points)}),
        )
        version.details["alpha"] = self.alpha

    @classmethod
    def load(cls, version: Version) -> "Centres":
        return cls._from_arrow(version.read_small("centres"), version.details["alpha"])

    @classmethod
    def _from_arrow(cls, table: pa.Table, alpha: float) -> "Centres":
        table = table.sort_by("cluster_id")
        return cls(table["cluster_id"].to_pylist(), to_matrix(table["centre"]), alpha)

    def assign(self, rows: DataFrame, embedding: Column) -> DataFrame:
        """Add ``squared_distances`` and soft assignments ``q`` (arrays with one entry per centre),
        the nearest ``cluster_id`` (lowest id on ties), and its assignment probability as ``confidence``.
        """

        def assign_batch(embeddings: pa.Array) -> pa.Array:
            diffs = (to_matrix(embeddings) - centre for centre in self.points)
            distances = np.column_stack(
                [np.einsum("ij,ij->i", diff, diff) for diff in diffs]
            )
            q = normalize_rows(student_t_kernel(distances, self.alpha))
            columns = [
                to_vectors(distances),
                to_vectors(q),
                np.take(self.ids, distances.argmin(axis=1)),
                q.max(axis=1),
            ]
            return pa.StructArray.from_arrays(
                columns, ["squared_distances", "q", "cluster_id", "confidence"]
            )

        schema = "squared_distances array<double>, q array<double>, cluster_id bigint, confidence double"
        return rows.withColumn(
            "_found", F.arrow_udf(assign_batch, schema)(embedding)
        ).select(*rows.columns, "_found.*")

    def with_targets(self, assignments: DataFrame) -> DataFrame:
        """Add ``masses`` (the sum of ``q`` over all rows), the target distribution ``p``, and
        ``divergence``, KL(p || q). Scans ``assignments`` twice.
        """
        masses = assignments.select(
            vector_of(f"coalesce(sum(q[{j}]), 0)" for j in range(len(self.ids)))
        ).first()[0]
        return assignments.withColumns(
            {
                "masses": vector_of(map(double_literal, masses)),
                "p": map_vectors(lambda q: target_distribution(q, masses), "q"),
                "divergence": map_vectors(
                    lambda q: kl_divergence(target_distribution(q, masses), q)[:, None],
                    "q",
                )[0],
            }
        )

    def per_centre(self, **arrays: str) -> Column:
        """Return a generator expression with one row per ``cluster_id`` and one column per ``name=array_column``."""
        ids = ", ".join(f"{cluster_id}L" for cluster_id in self.ids)
        return F.expr(
            f"inline(arrays_zip(array({ids}), {', '.join(arrays.values())}))"
        ).alias("cluster_id", *arrays)


@dataclass(frozen=True)
class ClusterModel:
    inputs: ScaledMeans
    encoder: Network
    centres: Centres

    def transform(self, log: DataFrame) -> DataFrame:
        """Assign each row to a cluster, adding the columns described in ``Centres.assign``."""
        return self.centres.assign(
            self.inputs.transform(log), self.encoder.apply("text_vector")
        )

    def save(self, version: Version) -> None:
        """Save the model. Word vectors are shared across models, so they're saved separately and passed to ``load``."""
        version.details["vector_fingerprint"] = self.inputs.vectors.fingerprint
        version.details["input_ranges"] = self.inputs.ranges._asdict()
        self.encoder.save(version, "cluster_encoder")
        self.centres.save(version)

    @classmethod
    def load(cls, version: Version, vectors: WordVectors) -> "ClusterModel":
        if vectors.fingerprint != version.details["vector_fingerprint"]:
            raise ValueError(
                f"The clusters in {version.path} were learned from other word vectors"
            )
        inputs = ScaledMeans(vectors, MinMaxScaler(**version.details["input_ranges"]))
        return cls(
            inputs, Network.load(version, "cluster_encoder"), Centres.load(version)
        )
