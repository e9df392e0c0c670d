"""Feature importance by ablation: rescore every row with each feature group zeroed out."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.labels import label
from ripplecast.operators.candidates import CandidateScores, evaluate_candidates
from ripplecast.operators.networks import Network
from ripplecast.session import checkpoint


def feature_groups(names: Sequence[str]) -> dict[str, list[int]]:
    """Map each group to its feature indices. Numbered features, such as text vector components, share a group."""
    groups = defaultdict(list)
    for index, name in enumerate(names):
        groups[name.rstrip("0123456789").removesuffix("_")].append(index)
    return dict(groups)


def evaluate_feature_ablation(
    df: DataFrame,
    networks: Mapping[str, Network],
    groups: Mapping[str, Sequence[int]],
    tie_decimals: int,
) -> DataFrame:
    """Return the ``evaluate`` metrics and ``mean_score_change`` for each ``target`` and zeroed ``feature_group``.

    ``df`` is a labelled log with ``features``, and ``networks`` is keyed by target. Scoring takes a single pass.
    """

    def score_ablations(features: np.ndarray, labels: np.ndarray) -> CandidateScores:
        scores = []
        for indices in [[], *groups.values()]:
            masked = features.copy()
            masked[:, indices] = 0
            scores += [network(masked)[:, -1] for network in networks.values()]
        baseline, ablated = np.hsplit(np.column_stack(scores), [len(networks)])
        return CandidateScores(
            ablated,
            np.tile(labels, len(groups)),
            np.abs(ablated - np.tile(baseline, len(groups))),
        )

    examples = checkpoint(
        df.select("features", F.array(*map(label, networks)).alias("labels"))
    )
    target_idx = F.col("candidate") % len(networks)
    group_idx = F.floor(F.col("candidate") / len(networks)).cast("int")
    metrics = evaluate_candidates(examples, score_ablations, tie_decimals).select(
        F.lit(list(networks))[target_idx].alias("target"),
        F.lit(list(groups))[group_idx].alias("feature_group"),
        "*",
        F.expr("change_sum / n_rows AS mean_score_change"),
    )
    return checkpoint(metrics.drop("candidate", "change_sum"))
