"""Deterministic splits, class rebalancing and word dropout. Rows are identified by a unique ``row_id``."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.draws import (
    DEFAULT_SEED,
    items_at,
    random_bigint,
    sample_positions,
    uniform,
)
from ripplecast.functions.labels import label
from ripplecast.functions.tokens import TEXT_COLUMN
from ripplecast.operators.order_statistics import compute_order_statistics
from ripplecast.operators.word_vectors import ROW_KEY, WordVectors
from ripplecast.session import shuffle_partitions

DEFAULT_TRAIN_RATIO = 0.8
DEFAULT_WORD_KEEP_RATE = 0.3
COPIES_PER_CHUNK = 4_096


@dataclass(frozen=True)
class TrainSplit:
    """A predicate that selects the training rows, with total and training row counts per class.

    Each row gets a random number derived from its id, and rows at or below an exact threshold are used
    for training. Split sizes are therefore exact, and applying the split is a filter with no shuffle.
    """

    is_train: Column
    class_rows: dict[int, int]
    class_train_rows: dict[int, int]

    @property
    def n_train(self) -> int:
        return sum(self.class_train_rows.values())

    @property
    def n_validation(self) -> int:
        return sum(self.class_rows.values()) - self.n_train

    @property
    def split_name(self) -> Column:
        return (
            F.when(self.is_train, "train").otherwise("validation").alias("split_name")
        )


def parse_ratio(ratio: float) -> Fraction:
    """Validate the ratio and parse it as an exact decimal fraction, so that 0.29 of 100 rows is 29, not 28."""
    if not 0 < ratio <= 1:
        raise ValueError(f"The training ratio must lie in (0, 1], not {ratio}")
    return Fraction(str(ratio))


def random_split(
    rows: DataFrame, ratio: float = DEFAULT_TRAIN_RATIO, seed: int = DEFAULT_SEED
) -> TrainSplit:
    """Randomly assign exactly floor(ratio * N) of the N rows to the training set."""
    fraction = parse_ratio(ratio)
    return _split(rows, F.lit(0), lambda n: math.floor(fraction * n), seed)


def split_by_class(
    rows: DataFrame,
    class_col: Column,
    ratio: float = DEFAULT_TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> TrainSplit:
    """Stratify by a low-cardinality integer column, with exactly floor(ratio * n + 1/2) training rows per class."""
    fraction = parse_ratio(ratio)
    return _split(
        rows, class_col, lambda n: math.floor(fraction * n + Fraction(1, 2)), seed
    )


def _split(
    rows: DataFrame, class_col: Column, train_size: Callable[[int], int], seed: int
) -> TrainSplit:
    random_value = random_bigint("split", seed, "row_id")
    class_stats = compute_order_statistics(
        rows.select(class_col.alias("series"), random_value.alias("value")),
        lambda n: [train_size(n) - 1] if train_size(n) else [],
    )
    thresholds = {
        class_id: value
        for class_id, stats in class_stats.items()
        for value in stats.at_rank.values()
    }
    class_counts = {class_id: stats.n_values for class_id, stats in class_stats.items()}
    is_train = F.coalesce(
        random_value <= value_by_class(class_col, thresholds), F.lit(False)
    )
    return TrainSplit(
        is_train,
        class_counts,
        {class_id: train_size(n) for class_id, n in class_counts.items()},
    )


def value_by_class(class_col: Column, values: Mapping[int, int]) -> Column:
    """Look up each row's class in ``values``, returning a bigint, or null if the class is missing."""
    entries = ", ".join(f"{class_id}, {value}L" for class_id, value in values.items())
    return F.try_element_at(
        F.expr(f"CAST(map({entries}) AS MAP<INT, BIGINT>)"), class_col
    )


def with_class_weights(log: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Explode each log row by target, adding ``label``, ``class_rows`` and the inverse-frequency ``weight``."""
    n_rows, *positive_counts = log.select(
        F.count("*"), *(F.count_if(label(name) == 1) for name in targets)
    ).first()
    target_structs = [
        F.struct(
            F.lit(name).alias("target"),
            label(name).alias("label"),
            value_by_class(label(name), {0: n_rows - n, 1: n}).alias("class_rows"),
        )
        for name, n in zip(targets, positive_counts)
    ]
    return log.select("*", F.inline(F.array(*target_structs))).withColumn(
        "weight", 1 / F.col("class_rows")
    )


@dataclass(frozen=True)
class ClassBalancer:
    """Resamples with replacement so that ``label`` values 0 and 1 are equally frequent.

    Each row's expected copy count is stochastically rounded: up with probability equal to its fractional
    part, otherwise down. This matches N weighted draws in expectation, with lower variance and no shuffle.
    """

    class_rows: dict[int, int]

    @classmethod
    def fit(cls, rows: DataFrame) -> "ClassBalancer":
        class_counts = rows.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        return cls({class_id: n for class_id, n in enumerate(class_counts) if n})

    @property
    def rows_per_class(self) -> float:
        return sum(self.class_rows.values()) / max(len(self.class_rows), 1)

    @property
    def log_odds_added(self) -> float:
        """The amount by which a model trained on the resampled rows overestimates the log odds of label 1."""
        return (
            math.log(self.class_rows[0] / self.class_rows[1])
            if len(self.class_rows) == 2
            else 0.0
        )

    def with_copies(self, rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add ``expected_copies`` and ``copies``, the expected and actual number of times each row is sampled."""
        expected = self.rows_per_class / value_by_class(F.col("label"), self.class_rows)
        copies = F.floor(expected + uniform("balance", seed, "row_id"))
        return rows.withColumns({"expected_copies": expected, "copies": copies})

    def resample(self, rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return one row per sampled copy, keyed by ``row_id`` and a zero-based ``copy`` index."""
        chunks = (
            self.with_copies(rows, seed)
            .filter("copies > 0")
            .withColumn(
                "_first",
                F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}))"),
            )
        )
        # Rows of a very rare class are heavily oversampled, so spread their copies across tasks to avoid skew.
        if self.rows_per_class > COPIES_PER_CHUNK * min(
            self.class_rows.values(), default=1
        ):
            chunks = chunks.repartition(
                shuffle_partitions(rows.sparkSession), "row_id", "_first"
            )
        copy_index = F.expr(
            f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, copies) - 1)) AS copy"
        )
        return chunks.select(*rows.columns, copy_index)


def with_dropout_mean(
    rows: DataFrame,
    tokens_col: str,
    vectors: WordVectors,
    keep_rate: float = DEFAULT_WORD_KEEP_RATE,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Average word vectors over the array ``tokens_col``, applying dropout independently per key and position.

    Adds ``kept_positions`` and ``text_vector``, which is all zeros if no in-vocabulary token is kept.
    """
    sampled_df = rows.withColumn(
        "kept_positions", sample_positions(F.col(tokens_col), keep_rate, seed, *keys)
    )
    dropout_df = sampled_df.withColumn(
        TEXT_COLUMN, items_at(F.col(tokens_col), F.col("kept_positions"))
    )
    return vectors.with_mean(dropout_df, keys).drop(TEXT_COLUMN, "n_known")
