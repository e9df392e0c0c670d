"""A sparse rule ensemble (Friedman and Popescu, 2008): an interpretable classifier that runs as plain SQL.

A forest of shallow trees generates candidate rules, one for the path to each node. Lasso logistic regression then
weights the rules and drops most of them. Both are fitted on the executors, on all labelled rows.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED
from ripplecast.functions.vectors import to_matrix, to_vectors
from ripplecast.llm.lasso import fit_lasso
from ripplecast.llm.tables import Stored, write_and_measure
from ripplecast.operators.shards import Shards
from ripplecast.session import checkpoint

ROWS_PER_TASK = 25_000
SPLIT_CANDIDATES = 256
# Each task returns a rules-by-rules matrix, so merge only a few results at a time.
FAN_IN = 8
_BRANCH = re.compile(
    r"^ {4}( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)

# Each condition is ((feature index, comparison operator), threshold).
Conditions = list[tuple[tuple[int, str], float]]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as ``intercept`` plus the weights of all matching rules (SQL predicates)."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        n_trees: int = 24,
        max_conditions: int = 4,
        penalty: float = 1e-3,
        seed: int = DEFAULT_SEED,
    ) -> "RuleEnsemble":
        """Fit on the rows where ``label_col`` is 0 or 1. ``features`` must be non-null numeric SQL expressions.

        Duplicate rows all count. If either class is missing or no feature separates them, the model has no rules and
        predicts the smoothed proportion of label 1 for every row, which is 0.5 for empty input.
        """
        feature_array = F.array(
            *(F.expr(feature).cast("double") for feature in features)
        )
        labelled = df.select(
            feature_array.alias("x"), F.col(label_col).cast("double").alias("label")
        ).filter("label IN (0, 1)")
        examples = write_and_measure(labelled.groupBy("x", "label").count())
        class_counts = dict(examples.rows.groupBy("label").sum("count").collect())
        baseline = cls(
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
        )
        if len(class_counts) < 2:
            return baseline

        # Repartition and sort by value so the trees do not depend on the input partitioning.
        partitioned = examples.rows.repartition(
            _n_tasks(examples), "x"
        ).sortWithinPartitions("x", "label")
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_conditions,
            maxBins=SPLIT_CANDIDATES,
            weightCol="count",
            seed=seed,
        ).fit(_as_vectors(checkpoint(partitioned)))
        rules = parse_tree_paths(forest.toDebugString)
        if not rules:
            return baseline

        # Aggregate rows that match the same rules into one weighted example to keep each lasso pass cheap.
        indicators = examples.rows.withColumn(
            "x", _rule_indicators(list(rules.values()))
        )
        patterns = write_and_measure(
            indicators.groupBy("x", "label").sum("count").toDF("x", "y", "n")
        )
        sorted_patterns = patterns.rows.coalesce(
            _n_tasks(patterns)
        ).sortWithinPartitions("x", "y")
        with Shards(sorted_patterns, _n_tasks(patterns), FAN_IN).cached() as shards:
            intercept, weights = fit_lasso(
                shards, len(rules), penalty, baseline.intercept
            )
        return cls(
            intercept,
            {
                rule.format(*features): w
                for rule, w in zip(rules, weights.tolist())
                if w
            },
        )

    def sql(self) -> str:
        """Return the probability of label 1 as a SQL expression, with rules ordered by descending absolute weight."""
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        terms = [
            f"{self.intercept!r}D",
            *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in sorted_rules),
        ]
        return "1 / (1 + exp(-(\n  {}\n)))".format("\n  + ".join(terms))

    def score(self) -> Column:
        return F.expr(self.sql())


def parse_tree_paths(debug_string: str) -> dict[str, Conditions]:
    """Parse a forest's ``toDebugString`` into distinct paths, keyed by their SQL with ``{i}`` in place of feature i."""
    rules, path = {}, []
    for indent, feature, comparison, threshold in _BRANCH.findall(debug_string):
        path[len(indent) :] = [((int(feature), comparison), float(threshold))]
        # A later condition on the same feature in the same direction is tighter, so it replaces the earlier one.
        conditions = sorted(dict(path).items())
        rules[
            " AND ".join(
                f"{{{index}}} {op} {value!r}D" for (index, op), value in conditions
            )
        ] = conditions
    return dict(sorted(rules.items()))


def _rule_indicators(rules: Sequence[Conditions]) -> Column:
    """Return a 0/1 indicator per rule for the feature array ``x``.

    Uses a UDF because this many candidate rules in SQL would generate megabytes of code to compile.
    """

    def evaluate_rules(features: pa.Array) -> pa.Array:
        columns = to_matrix(features).T.copy()
        masks_by_rule = (
            [
                (columns[index] > threshold) == (op == ">")
                for (index, op), threshold in rule
            ]
            for rule in rules
        )
        return to_vectors(
            np.stack([np.all(masks, axis=0) for masks in masks_by_rule]).T.view(np.int8)
        )

    return F.arrow_udf(evaluate_rules, "array<tinyint>")("x")


def _n_tasks(examples: Stored) -> int:
    return math.ceil(examples.n_rows / ROWS_PER_TASK)


def _as_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("x")).drop("x")
