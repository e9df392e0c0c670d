"""Incrementally updated token and co-occurrence counts, for retraining word vectors without rescanning the logs."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ripplecast.learning.glove import GloveSettings, fit_to_counts
from ripplecast.operators.cooccurrence import DEFAULT_WINDOW, count_cooccurrences
from ripplecast.operators.vocabulary import count_tokens, number_tokens
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.plans.model_folder import ModelFolder
from ripplecast.sources.summed_table import SummedTable
from ripplecast.sources.versions import VersionedFolder


@dataclass(frozen=True)
class CooccurrenceStore:
    """Stores counts in separate tables per ``window`` size, since weights from different sizes must not be summed."""

    folder: VersionedFolder
    window: int = DEFAULT_WINDOW

    @property
    def tokens(self) -> SummedTable:
        return SummedTable(
            self.folder.child(f"window_{self.window}", "tokens"), ["token"]
        )

    @property
    def pairs(self) -> SummedTable:
        return SummedTable(
            self.folder.child(f"window_{self.window}", "pairs"), ["token_a", "token_b"]
        )

    def add(self, log: DataFrame, delivery: str) -> None:
        """Add a delivery's counts idempotently.

        Tokens are written first, so both tokens of every stored pair exist even if the job is interrupted.
        """
        self.tokens.add(count_tokens(log), delivery)
        self.pairs.add(count_cooccurrences(log, self.window), delivery)

    def train_word_vectors(
        self, models: ModelFolder, settings: GloveSettings = GloveSettings()
    ) -> WordVectors:
        """Train and save word vectors on the counts of all deliveries added so far.

        The vectors are not tied to a single log, so updating models from one log does not retrain them.
        """
        if settings.window != self.window:
            raise ValueError(
                f"The stored pairs have the window {self.window}, not {settings.window}"
            )
        vectors = fit_to_counts(
            lambda: number_tokens(self.tokens.read()), self.pairs.read(), settings
        )
        with models.word_vectors().new_version(
            counts=self.folder.path, trained_with=asdict(settings)
        ) as version:
            vectors.save(version)
        return WordVectors.load(version)
