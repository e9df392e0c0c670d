"""Resample a corpus to target domain weights with soft domain membership, using only DataFrame operations.

Document i has n(i) tokens and belongs to domain d with posterior probability p(i, d). At sampling rate r(i), it
contributes an expected r(i) n(i) p(i, d) tokens to d. The rates minimise the sum over domains of
(expected - target)^2 / available, subject to 0 <= r <= ``max_rate``, using accelerated projected gradient descent
(Beck and Teboulle, 2009). Each step is one aggregation over a narrow table; the rates stay on the executors, and only
per-domain totals are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED, uniform
from ripplecast.functions.vectors import double_literal, vector_of
from ripplecast.llm.domains import DomainClassifier
from ripplecast.llm.tables import document_key, write_and_measure

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 10
MAX_RATE = 16.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with per-domain token ``targets`` and ``expected`` token counts."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    n_steps: int

    def missed(self, tolerance: float = 0.01) -> list[str]:
        """Return the domains that miss their target by more than both one token and the relative ``tolerance``."""
        return [
            d
            for d, target in self.targets.items()
            if abs(self.expected[d] - target) > max(tolerance * target, 1)
        ]

    def draw(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return ``rates`` with ``n_copies``, an unbiased stochastic rounding of each rate."""
        return self.rates.withColumn(
            "n_copies",
            F.floor(F.col("rate") + uniform("mixing", seed, "key")).cast("int"),
        )

    def resample(self, documents: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Repeat each row of the fitted documents ``n_copies`` times, preserving its id and all other columns."""
        copy_counts = write_and_measure(
            self.draw(seed).filter("n_copies != 1").select("key", "n_copies")
        )
        keyed_df = documents.select(
            F.struct("*").alias("row"), document_key().alias("key")
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.coalesce("n_copies", F.lit(1))))
        return (
            keyed_df.join(copy_counts.sized, "key", "left")
            .select("row", copies)
            .select("row.*")
        )


@dataclass(frozen=True)
class Mixer:
    """Fits sampling rates from a corpus's soft domain memberships and the tokens ``available`` per domain.

    Null and empty texts have no tokens, and their rate is determined by the priors. Long texts are not truncated,
    and texts with equal posteriors get the same rate. Duplicate rows all count and share one random draw.
    A null id is treated like any other id, and extra columns are ignored. With no domains or no tokens, as in an
    empty table, every rate is 1. Thousands of domains are supported, including domains with a single document.
    """

    memberships: DataFrame
    available: dict[str, float]

    @classmethod
    def of(cls, documents: DataFrame, classifier: DomainClassifier) -> "Mixer":
        memberships = write_and_measure(classifier.memberships(documents)).rows
        (totals,) = _domain_totals(memberships, len(classifier.domains), "1")
        return cls(memberships, dict(zip(classifier.domains, totals)))

    def tempered_weights(self, power: float) -> dict[str, float]:
        """Weight each non-empty domain by its token count raised to ``power``: 1 is proportional, 0 is uniform."""
        return {
            domain: tokens**power
            for domain, tokens in self.available.items()
            if tokens > 0
        }

    def reachable_tokens(
        self,
        weights: Mapping[str, float],
        total_tokens: float,
        max_rate: float = MAX_RATE,
    ) -> dict[str, float]:
        """Allocate ``total_tokens`` by ``weights``, capping each domain at ``max_rate`` times its available tokens.

        A capped domain's shortfall is redistributed to the others in proportion to their weights, so a single
        spurious label does not shrink the mixture.
        """
        shares = {
            domain: share for domain, share in self._shares(weights).items() if share
        }
        targets, remaining_share = {}, 1.0
        for domain in sorted(
            shares, key=lambda domain: self.available[domain] / shares[domain]
        ):
            requested = (
                total_tokens * shares[domain] / max(remaining_share, shares[domain])
            )
            targets[domain] = min(requested, max_rate * self.available[domain])
            total_tokens = total_tokens - targets[domain]
            remaining_share = remaining_share - shares[domain]
        return targets

    def tempered(
        self, power: float, size: float = 1.0, max_rate: float = MAX_RATE
    ) -> Mixture:
        """Fit a mixture of ``size`` times the corpus's tokens, matching ``tempered_weights`` as closely as possible."""
        targets = self.reachable_tokens(
            self.tempered_weights(power), size * sum(self.available.values()), max_rate
        )
        return self.fit(targets, sum(targets.values()), max_rate)

    def fit(
        self,
        weights: Mapping[str, float],
        total_tokens: float | None = None,
        max_rate: float = MAX_RATE,
        tolerance: float = 1e-4,
        max_steps: int = 300,
    ) -> Mixture:
        """Fit sampling rates that yield ``total_tokens`` (default: the corpus total) in proportion to ``weights``.

        Domains missing from ``weights`` get a target of 0. Optimisation stops once the projected gradient is below
        ``tolerance`` times the mean rate, or after ``max_steps``. Any ``missed`` targets are logged as a warning.
        """
        shares = self._shares(weights)
        corpus_tokens = sum(self.available.values())
        total_tokens = corpus_tokens if total_tokens is None else total_tokens
        targets = {domain: share * total_tokens for domain, share in shares.items()}
        if not corpus_tokens:
            return Mixture(
                self.memberships.withColumn("rate", F.lit(1.0)),
                targets,
                dict(self.available),
                0,
            )

        initial_rate = min(total_tokens / corpus_tokens, max_rate)
        state = self.memberships.withColumns(
            {"rate": F.lit(initial_rate), "ahead": F.lit(initial_rate)}
        )
        expected = lookahead = [
            initial_rate * tokens for tokens in self.available.values()
        ]
        step, squared_step_norm = 0, math.inf
        while (
            step < max_steps
            and math.sqrt(squared_step_norm / corpus_tokens) > tolerance * initial_rate
        ):
            # With token-weighted rates and residuals normalised by available tokens, a step size of 1 never overshoots.
            residuals = [
                (n - targets[d]) / max(self.available[d], 1)
                for d, n in zip(self.available, lookahead)
            ]
            state = _take_gradient_step(
                state, residuals, max_rate, momentum=step / (step + 3)
            )
            step += 1
            if step % STEPS_PER_CHECKPOINT == 0:
                state = write_and_measure(state).rows
            expected, lookahead, squared_updates = _domain_totals(
                state, len(targets), "rate", "ahead", "move * move"
            )
            squared_step_norm = sum(squared_updates)
        mixture = Mixture(
            state.drop("ahead", "move"),
            targets,
            dict(zip(self.available, expected)),
            step,
        )
        if missed := mixture.missed():
            logger.warning(
                "After %d steps with rates up to %g, these miss their targets: %s",
                step,
                max_rate,
                missed,
            )
        return mixture

    def _shares(self, weights: Mapping[str, float]) -> dict[str, float]:
        total = sum(weights.values())
        if (
            weights.keys() - self.available.keys()
            or min(weights.values(), default=0) < 0
            or weights
            and not total
        ):
            raise ValueError(
                f"Expected weights of 0 or more, not all 0, for some of {list(self.available)}"
            )
        return {
            domain: weights.get(domain, 0) / (total or 1) for domain in self.available
        }


def _take_gradient_step(
    state: DataFrame, residuals: list[float], max_rate: float, momentum: float
) -> DataFrame:
    """Take one gradient step from the look-ahead point and clip the rates to [0, ``max_rate``]."""
    terms = F.zip_with(
        "posteriors",
        vector_of(map(double_literal, residuals)),
        lambda p, residual: p * residual,
    )
    gradient = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    updated_df = state.withColumn(
        "new",
        F.least(F.greatest(F.col("ahead") - gradient, F.lit(0.0)), F.lit(max_rate)),
    )
    new = F.col("new")
    updates = {
        "rate": new,
        "ahead": new + momentum * (new - F.col("rate")),
        "move": new - F.col("ahead"),
    }
    return updated_df.withColumns(updates).drop("new")


def _domain_totals(
    state: DataFrame, n_domains: int, *weight_exprs: str
) -> list[list[float]]:
    """Return per-domain token totals for each SQL expression, using the expression as the document weight."""
    posteriors = state.select(
        "*", F.posexplode("posteriors").alias("domain", "posterior")
    )
    sums = (
        F.expr(f"sum({weight_expr} * n_rows * n_tokens * posterior)")
        for weight_expr in weight_exprs
    )
    # Partial aggregation emits one row per domain per task, so a single task can do the final aggregation.
    totals = {
        domain: values
        for domain, *values in posteriors.groupBy("domain")
        .agg(*sums)
        .coalesce(1)
        .collect()
    }
    return [
        [totals[domain][k] if totals else 0.0 for domain in range(n_domains)]
        for k in range(len(weight_exprs))
    ]
