"""Generate synthetic positives for rare engagements with a GAN (Goodfellow et al., 2014).

The GAN trains on features scaled to the range of tanh, and generated rows are scaled back, so nothing is clipped.
Adversarial losses are a poor measure of sample quality, so after every epoch the generated rows are compared with
held-out positives using a two-sample statistic, which drives model selection and early stopping.

A run can last a thousand epochs, each with megabytes of state. The executors therefore store, evaluate and save that
state, and the driver only receives a few metrics per epoch and one state at the end.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplecast.functions.draws import DEFAULT_SEED, random_normal_vector
from ripplecast.functions.losses import MIN_LOG_PROBABILITY, negative_log_probability
from ripplecast.functions.vectors import to_float32
from ripplecast.learning.checkpoints import Checkpoints
from ripplecast.learning.discrepancy import Waves, squared_discrepancy
from ripplecast.learning.epochs import (
    EpochResult,
    TrainingSchedule,
    run_epoch_on_executors,
)
from ripplecast.learning.feature_ranges import FeatureRanges
from ripplecast.learning.gradients import (
    Adam,
    Dense,
    State,
    backward,
    forward,
    from_network,
    initial_state,
    build_layers,
    to_network,
)
from ripplecast.learning.moments import Moments
from ripplecast.learning.selection import EarlyStopping, select_best_state
from ripplecast.operators.held import Held
from ripplecast.operators.networks import Network, save_held
from ripplecast.operators.shards import Shards, sum_totals, choose_shard_count
from ripplecast.session import run_concurrently
from ripplecast.sources.versions import Version

logger = logging.getLogger(__name__)

NOISE_WIDTH = 100
SYNTHESIZER_WIDTHS = (256, 256, 256)
DISCRIMINATOR_WIDTHS = (256, 128, 64)
SYNTHESIZER_SCHEDULE = TrainingSchedule(
    epochs=1_000, batch_size=16, learning_rate=4e-4, patience=20
)
# Minimum relative decrease in discrepancy for an epoch to count as an improvement.
MIN_GAIN = 0.01
# Each epoch is evaluated on as many synthetic rows as there are held-out rows, clamped to these bounds.
MIN_JUDGED_ROWS, MAX_JUDGED_ROWS = 2_048, 65_536
# Batch statistics need at least this many synthetic rows, even if the real batch is smaller.
MIN_SYNTHETIC_ROWS = 32
ADAM_MOMENTUM, AVERAGING_PACE = 0.5, 0.2
CORRELATION_WEIGHT = 0.2
MIN_STDDEV = 1e-3
RANDOM_WEIGHT_SHARE, CALIBRATION_ROWS = 0.1, 4_096
DEFAULT_SYNTHETIC_RATIO = 0.5
_AVERAGED_PREFIX = "averaged_"


@dataclass(frozen=True)
class GameRules:
    """Hyperparameters for GAN training.

    The discriminator is updated in one of every ``discriminator_period`` epochs, at ``discriminator_pace`` times the
    learning rate. Freezing it lets the generator catch up, but also lets the generator overfit to the frozen
    discriminator. A ``moment_weight`` above 0 adds a moment-matching loss on the means, standard deviations and
    correlations of the real rows (Salimans et al., 2016).

    The generator's output activation is tanh. Without ``map_features``, the GAN trains on unscaled features. The
    discriminator then relies on out-of-range values that the generator cannot produce, and gives little useful signal.

    Each step uses ``batch_share`` of the positives across all shards. The per-shard batch size is at least the
    schedule's batch size, and is capped at ``max_batch_size`` if set.
    """

    discriminator_period: int = 1
    discriminator_pace: float = 2.0
    moment_weight: float = 1.0
    map_features: bool = True
    batch_share: float = 0.0125
    max_batch_size: int | None = None

    def batch_size(self, n_positives: int, min_size: int) -> int:
        size = max(
            int(self.batch_share * n_positives / choose_shard_count(n_positives)),
            min_size,
        )
        return min(size, self.max_batch_size or size)


class GanEpochReport(NamedTuple):
    """An epoch's mean metrics and selection status. A score is the discriminator's probability that a row is real."""

    epoch: int
    real_score: float
    real_loss: float
    synthetic_score: float
    synthetic_loss: float
    synthesizer_loss: float
    discrepancy: float
    is_kept: bool = False
    n_misses: int = 0


class AdversarialPair(NamedTuple):
    """The generator (``synthesizer``) and discriminator, which operate on features scaled by ``ranges`` if set."""

    synthesizer: Network
    discriminator: Network
    ranges: FeatureRanges | None

    @property
    def feature_maker(self) -> Network:
        """The network that maps noise to features in their original scale."""
        return (
            self.synthesizer.then(self.ranges.outward)
            if self.ranges
            else self.synthesizer
        )

    @property
    def feature_critic(self) -> Network:
        """The network that maps features in their original scale to a discriminator score."""
        return (
            self.ranges.inward.then(self.discriminator)
            if self.ranges
            else self.discriminator
        )

    def save(self, version: Version) -> None:
        self.synthesizer.save(version, "synthesizer")
        self.discriminator.save(version, "discriminator")
        version.details["ranges"] = self.ranges and self.ranges._asdict()

    @classmethod
    def load(cls, version: Version) -> "AdversarialPair":
        ranges = version.details.get("ranges")
        networks = Network.load(version, "synthesizer"), Network.load(
            version, "discriminator"
        )
        return cls(*networks, ranges and FeatureRanges(**ranges))


class RemoteAdversarialPair(NamedTuple):
    """An epoch's ``AdversarialPair`` stored on the executors, which save it in the same format as a local pair."""

    pair: Held[AdversarialPair]
    ranges: FeatureRanges | None

    def save(self, version: Version) -> None:
        names = "synthesizer", "discriminator"
        jobs = (
            partial(save_held, self.pair.map(attrgetter(name)), version, name)
            for name in names
        )
        run_concurrently(version.spark, *jobs)
        version.details["ranges"] = self.ranges and self.ranges._asdict()


def fit_synthesizer(
    positives: DataFrame,
    n_positives: int,
    schedule: TrainingSchedule = SYNTHESIZER_SCHEDULE,
    settings: GameRules = GameRules(),
    held_out: DataFrame | None = None,
    on_epoch: Callable[[RemoteAdversarialPair, GanEpochReport], None] | None = None,
    checkpoints: Checkpoints | None = None,
) -> tuple[AdversarialPair | None, list[GanEpochReport]]:
    """Train a GAN on ``(row_id, features)`` rows. Return the pair that best matches ``held_out``, and the history.

    Validation falls back to the training rows if there are no held-out rows. Without training rows, the pair is None.
    """
    if not n_positives:
        logger.warning("There are no positive rows to imitate")
        return None, []
    schedule = replace(
        schedule, batch_size=settings.batch_size(n_positives, schedule.batch_size)
    )
    raw_shards, checkpoints = (
        Shards.of(positives, ["features"], n_positives, schedule.seed),
        checkpoints or Checkpoints(),
    )
    ranges = FeatureRanges.fit(raw_shards.rows) if settings.map_features else None
    to_remote = partial(Held.of, positives.sparkSession)

    with _scale_to_ranges(ranges, raw_shards).packed(schedule.rows_per_round) as shards:
        gan = _Game.imitating(Moments.of(shards), schedule.learning_rate, settings)
        evaluator = _Judge.of(
            _build_validation_shards(held_out, ranges, schedule.seed) or shards,
            gan,
            schedule.seed,
        )

        def train_epoch(state: State | Held[State], epoch: int) -> EpochResult:
            def with_averages(
                result: EpochResult, previous_state: State
            ) -> EpochResult:
                return result._replace(
                    state=result.state
                    | gan.averages(previous_state, result.state, epoch)
                )

            step = partial(
                gan.step, critic_learns=(epoch - 1) % settings.discriminator_period == 0
            )
            remote_state = to_remote(state)
            remote_result = run_epoch_on_executors(
                shards, remote_state.map(_drop_averaged_weights), step, schedule, epoch
            )
            fields = (
                remote_result.combine(remote_state, with_averages).map(tuple).stored()
            )
            return EpochResult(
                fields.map(itemgetter(0)), *fields.map(itemgetter(1, 2)).fetch()
            )

        def build_pair(state: State) -> AdversarialPair:
            return AdversarialPair(
                gan.averaged_maker(state), to_network(gan.critic, state), ranges
            )

        def evaluate_epoch(result: EpochResult, epoch: int) -> GanEpochReport:
            discrepancy = (
                to_remote(result.state)
                .map(gan.averaged_maker)
                .map(evaluator.discrepancy)
                .fetch()
            )
            return GanEpochReport(epoch, *result.mean_losses.tolist(), discrepancy)

        history = [GanEpochReport(**report) for report in checkpoints.reports]
        best_state = select_best_state(
            checkpoints.epochs(
                gan.starting_state(schedule.seed), train_epoch, schedule.epochs
            ),
            evaluate_epoch,
            lambda report: -report.discrepancy,
            history,
            EarlyStopping(schedule.patience, MIN_GAIN),
            checkpoints,
            on_epoch
            and (
                lambda state, report: on_epoch(
                    RemoteAdversarialPair(to_remote(state).map(build_pair), ranges),
                    report,
                )
            ),
        )
    return (
        build_pair(best_state.fetch() if isinstance(best_state, Held) else best_state),
        history,
    )


def _drop_averaged_weights(state: State) -> State:
    return {
        name: values
        for name, values in state.items()
        if not name.startswith(_AVERAGED_PREFIX)
    }


def _scale_to_ranges(ranges: FeatureRanges | None, shards: Shards) -> Shards:
    scaled = (
        shards.select(ranges.inward.apply("features").alias("features"))
        if ranges
        else shards
    )
    return scaled.select(to_float32("features"))


def _build_validation_shards(
    held_out: DataFrame | None, ranges: FeatureRanges | None, seed: int
) -> Shards | None:
    n_rows = 0 if held_out is None else held_out.count()
    return (
        _scale_to_ranges(ranges, Shards.of(held_out, ["features"], n_rows, seed))
        if n_rows
        else None
    )


class _Judge(NamedTuple):
    """Evaluates a generator against a precomputed summary of the real rows. Fixed noise keeps epochs comparable."""

    waves: Waves
    real: np.ndarray
    n_rows: int
    seed: int

    @classmethod
    def of(cls, real: Shards, gan: "_Game", seed: int) -> "_Judge":
        random_features = Waves.draw(gan.mean, gan.deviation, seed)
        return cls(
            random_features,
            random_features.over_table(real),
            min(max(real.n_rows, MIN_JUDGED_ROWS), MAX_JUDGED_ROWS),
            seed,
        )

    def discrepancy(self, generator: Network) -> float:
        noise = np.random.default_rng([self.seed, 0, 1]).standard_normal(
            (self.n_rows, NOISE_WIDTH), np.float32
        )
        return squared_discrepancy(self.real, self.waves.over_rows(generator(noise)))


@dataclass(frozen=True)
class _Game:
    """GAN trainer holding the generator (``maker``), the discriminator (``critic``) and the real data's moments."""

    maker: list[Dense]
    critic: list[Dense]
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray
    learning_rate: float
    rules: GameRules

    @classmethod
    def imitating(
        cls, real: Moments, learning_rate: float, settings: GameRules
    ) -> "_Game":
        n_features = len(real.mean)
        stddev = real.deviation + MIN_STDDEV
        generator = build_layers(
            "maker", [NOISE_WIDTH, *SYNTHESIZER_WIDTHS, n_features], "relu", "tanh"
        )
        discriminator = build_layers(
            "critic",
            [n_features, *DISCRIMINATOR_WIDTHS, 1],
            "leaky_0.2",
            "sigmoid",
            normalised=False,
        )
        moments = (real.mean, stddev, real.covariance / np.outer(stddev, stddev))
        return cls(
            generator,
            discriminator,
            *(values.astype(np.float32) for values in moments),
            learning_rate,
            settings,
        )

    def starting_state(self, seed: int) -> State:
        """Initialise a random discriminator, and a generator in which each feature increases with its own noise input.

        The hidden units have staggered activation thresholds, so the discriminator's gradients can reshape a feature,
        e.g. into the two modes of a binary flag, within a few hundred steps. Dense random initialisation takes far
        longer. The output layer is calibrated to approximate the real means and standard deviations.
        """
        rng = np.random.default_rng(seed)
        state, (first, *hidden, output) = (
            initial_state(self.maker + self.critic, rng),
            self.maker,
        )
        units = np.arange(first.outputs)
        unit_group, feature = np.divmod(units, output.outputs)
        sign = (-1) ** unit_group
        for layer in self.maker:
            layer.weights(state)[:] *= RANDOM_WEIGHT_SHARE
        first.weights(state)[units, feature % NOISE_WIDTH] += sign
        state[f"{first.name}.norm_shift"][:] = (
            sign * np.linspace(-1, 1, unit_group[-1] + 1)[unit_group]
        )
        for layer in hidden:
            layer.weights(state)[units, units] += 1
            state[f"{layer.name}.norm_shift"][:] = 1
        output.weights(state)[feature, units] += sign

        noise = rng.standard_normal((CALIBRATION_ROWS, NOISE_WIDTH), np.float32)
        target_mean = self.mean.clip(-0.9, 0.9)
        pre_activations = (
            forward(self.maker[:-1], state, noise, rng)[0] @ output.weights(state).T
        )
        gain = np.minimum(
            self.deviation / (1 - target_mean**2), 1
        ) / pre_activations.std(axis=0)
        output.weights(state)[:] *= gain[:, None]
        state[f"{output.name}.bias"][:] = np.arctanh(
            target_mean
        ) - gain * pre_activations.mean(axis=0)
        return state

    def averages(self, previous_state: State, new_state: State, epoch: int) -> State:
        """Return the moving average of the generator's weights, used for evaluation and saving (Yazici et al., 2019).

        GAN training oscillates around its equilibrium, so the average is closer to it than any single epoch.
        """
        alpha = max(AVERAGING_PACE, 1 / epoch)
        current = from_network(self.maker, to_network(self.maker, new_state))
        return {
            _AVERAGED_PREFIX
            + key: alpha * x
            + (1 - alpha) * previous_state.get(_AVERAGED_PREFIX + key, 0)
            for key, x in current.items()
        }

    def averaged_maker(self, state: State) -> Network:
        return to_network(
            [
                layer._replace(name=_AVERAGED_PREFIX + layer.name)
                for layer in self.maker
            ],
            state,
        )

    def step(
        self,
        state: State,
        rng: np.random.Generator,
        real: np.ndarray,
        critic_learns: bool,
    ) -> list[float]:
        noise = rng.standard_normal(
            (max(len(real), MIN_SYNTHETIC_ROWS), NOISE_WIDTH), np.float32
        )
        synthetic, generator_traces = forward(self.maker, state, noise, rng)
        real_scores, real_traces = forward(self.critic, state, real, rng)
        synthetic_scores, synthetic_traces = forward(self.critic, state, synthetic, rng)

        _, adversarial_grad = backward(
            synthetic_traces,
            state,
            synthetic_scores - 1,
            from_logits=True,
            to_weights=False,
        )
        output_grad = adversarial_grad + self.rules.moment_weight * self._moment_slope(
            synthetic
        )
        gradients, _ = backward(generator_traces, state, output_grad, to_input=False)
        Adam(self.learning_rate, ADAM_MOMENTUM, name="maker").update(state, gradients)
        if critic_learns:
            backward_inputs = (
                (real_traces, (real_scores - 1) / len(real)),
                (synthetic_traces, synthetic_scores / len(synthetic)),
            )
            gradients = sum_totals(
                backward(traces, state, errors, from_logits=True, to_input=False)[0]
                for traces, errors in backward_inputs
            )
            learning_rate = self.learning_rate * self.rules.discriminator_pace
            Adam(learning_rate, ADAM_MOMENTUM, name="critic").update(state, gradients)

        metrics = (
            real_scores,
            _negative_log_probability(real_scores),
            synthetic_scores,
            _negative_log_probability(1 - synthetic_scores),
            _negative_log_probability(synthetic_scores),
        )
        return [values.mean() * len(real) for values in metrics]

    def _moment_slope(self, synthetic: np.ndarray) -> np.ndarray:
        """Return the gradient of the squared errors in the batch's means, standard deviations and correlations.

        Each half of the batch uses the other half's correlation error. Using its own would reward
        shrinking the values, since that also reduces the sampling noise.
        """
        standardised = (synthetic - self.mean) / self.deviation
        mean = standardised.mean(axis=0)
        stddev = standardised.std(axis=0) + MIN_STDDEV
        halves = np.array_split(standardised, 2)
        correlation_errors = [
            half.T @ half / len(half) - self.correlation for half in halves
        ]
        correlation_grads = [
            half @ error for half, error in zip(halves, reversed(correlation_errors))
        ]
        grad = (
            mean
            + (standardised - mean) * (1 - 1 / stddev)
            + CORRELATION_WEIGHT * np.concatenate(correlation_grads)
        )
        return grad / self.deviation


def _negative_log_probability(scores: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(scores, math.exp(MIN_LOG_PROBABILITY), dtype=np.float64))


def synthetic_count(n_positives: int, ratio: float = DEFAULT_SYNTHETIC_RATIO) -> int:
    if ratio < 0:
        raise ValueError(f"The synthetic ratio must not be negative, but is {ratio}")
    return math.floor(Fraction(str(ratio)) * n_positives)


def synthesize(
    spark: SparkSession, generator: Network, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``(synthetic_id, label, features)`` rows. A row's noise depends only on the seed and its id."""
    noise = random_normal_vector(generator.widths[0], seed, "id")
    return spark.range(n_rows, numPartitions=choose_shard_count(n_rows)).select(
        F.col("id").alias("synthetic_id"),
        F.lit(1).alias("label"),
        generator.apply(noise).alias("features"),
    )


def measure_losses(
    real: DataFrame, synthetic: DataFrame, discriminator: Network
) -> DataFrame:
    """Return one row with ``n_real``, the scores and losses of a ``GanEpochReport``, and ``discriminator_loss``."""
    is_real, score = F.col("is_real"), F.col("score")
    return (
        _union_real_and_synthetic(real, synthetic)
        .select(is_real, discriminator.apply("features")[0].alias("score"))
        .select(
            F.count_if(is_real).alias("n_real"),
            F.avg(F.when(is_real, score)).alias("real_score"),
            F.avg(F.when(is_real, negative_log_probability(score))).alias("real_loss"),
            F.avg(F.when(~is_real, score)).alias("synthetic_score"),
            F.avg(F.when(~is_real, negative_log_probability(1 - score))).alias(
                "synthetic_loss"
            ),
            F.avg(F.when(~is_real, negative_log_probability(score))).alias(
                "synthesizer_loss"
            ),
        )
        .withColumn("discriminator_loss", F.expr("real_loss + synthetic_loss"))
    )


def measure_fidelity(
    real: DataFrame, synthetic: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's real and synthetic mean and stddev, and the fraction of real values outside [-1, 1]."""
    values = _union_real_and_synthetic(real, synthetic).select(
        "is_real", F.posexplode("features").alias("feature_index", "value")
    )
    summary = values.groupBy("feature_index").agg(
        F.expr("avg(value) FILTER (WHERE is_real) AS real_mean"),
        F.expr("stddev_pop(value) FILTER (WHERE is_real) AS real_deviation"),
        F.expr("avg(int(abs(value) > 1)) FILTER (WHERE is_real) AS unreachable_share"),
        F.expr("avg(value) FILTER (WHERE NOT is_real) AS synthetic_mean"),
        F.expr("stddev_pop(value) FILTER (WHERE NOT is_real) AS synthetic_deviation"),
    )
    return summary.select(
        F.lit(list(feature_names))[F.col("feature_index")].alias("feature"), "*"
    )


def measure_tails(
    real: DataFrame, synthetic: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the counts ``n_real`` and ``n_synthetic`` per feature and order-of-magnitude ``band``.

    Band 0 covers (-1, 1), band 1 covers [1, 10), band 2 covers [10, 100), and so on. Negative bands mirror these.
    """
    values = _union_real_and_synthetic(real, synthetic).select(
        "is_real", F.posexplode("features").alias("feature_index", "value")
    )
    band = F.expr(
        "int(if(abs(value) < 1, 0, signum(value) * (floor(log10(abs(value))) + 1))) AS band"
    )
    counts = F.expr("count_if(is_real) AS n_real"), F.expr(
        "count_if(NOT is_real) AS n_synthetic"
    )
    summary = values.groupBy("feature_index", band).agg(*counts)
    return summary.select(
        F.lit(list(feature_names))[F.col("feature_index")].alias("feature"), "*"
    )


def _union_real_and_synthetic(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    return real.selectExpr("features", "true AS is_real").union(
        synthetic.selectExpr("features", "false")
    )
