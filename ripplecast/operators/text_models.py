"""Three sentence embedding models for tweets: TF-IDF, SIF and DAN.

Each model's ``transform`` adds ``n_known`` and ``text_vector`` to a log. It uses only fitted state,
so a row's vector does not depend on the other rows in the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from ripplecast.operators.common_component import MODES, CommonComponent
from ripplecast.operators.networks import Network
from ripplecast.operators.vocabulary import TermStatistics
from ripplecast.operators.word_vectors import ROW_KEY, WeightedVectors, WordVectors
from ripplecast.session import run_concurrently
from ripplecast.sources.versions import Version


@dataclass(frozen=True)
class TfIdfText:
    """Averages word vectors with normalised TF-IDF weights. Term frequency applies in both the weight and the mean."""

    name: ClassVar[str] = "TFIDF"
    vectors: WordVectors
    terms: TermStatistics

    @classmethod
    def fit(cls, log: DataFrame, vectors: WordVectors) -> "TfIdfText":
        return cls(vectors, TermStatistics.fit(log, vectors))

    @property
    def width(self) -> int:
        return self.vectors.width

    @cached_property
    def _weighted(self) -> WeightedVectors:
        idf = self.terms.table.selectExpr("token", "idf AS weight")
        return self.vectors.weighted(idf, self.terms.unseen_idf, as_tfidf=True)

    def term_weights(self, log: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
        """Return ``(keys, token, tf, idf, weight)`` for each row's known tokens, with weights L2-normalised per row."""
        return self._weighted.terms(log, keys).withColumnRenamed("token_weight", "idf")

    def transform(self, log: DataFrame) -> DataFrame:
        return self._weighted.pool(log)

    def save(self, version: Version) -> None:
        run_concurrently(
            version.spark,
            lambda: self.vectors.save(version),
            lambda: self.terms.save(version),
        )

    @classmethod
    def load(cls, version: Version) -> "TfIdfText":
        return cls(WordVectors.load(version), TermStatistics.load(version))


@dataclass(frozen=True)
class SifMeans:
    """Averages word vectors with smooth inverse frequency (SIF) weights, which downweight common tokens."""

    vectors: WordVectors
    terms: TermStatistics

    @classmethod
    def fit(cls, log: DataFrame, vectors: WordVectors) -> "SifMeans":
        return cls(vectors, TermStatistics.fit(log, vectors))

    @cached_property
    def _weighted(self) -> WeightedVectors:
        return self.vectors.weighted(
            self.terms.table.selectExpr("token", "sif_weight AS weight"), default=1.0
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return self._weighted.pool(log)


@dataclass(frozen=True)
class SifText:
    """Projects the SIF mean onto the corpus's common component, or subtracts that projection in ``remove`` mode."""

    name: ClassVar[str] = "SIF"
    means: SifMeans
    component: CommonComponent
    mode: str = "project"

    @classmethod
    def fit(
        cls, log: DataFrame, vectors: WordVectors, mode: str = "project"
    ) -> "SifText":
        if mode not in MODES:
            raise ValueError(f"Unknown SIF mode {mode!r}; choose from {MODES}")
        means = SifMeans.fit(log, vectors)
        return cls(
            means,
            CommonComponent.fit(means.transform(log), "text_vector", vectors.width),
            mode,
        )

    @property
    def width(self) -> int:
        return self.means.vectors.width

    def transform(self, log: DataFrame) -> DataFrame:
        return self.means.transform(log).withColumn(
            "text_vector", self.component.part("text_vector", self.mode)
        )

    def save(self, version: Version) -> None:
        run_concurrently(
            version.spark,
            lambda: self.means.vectors.save(version),
            lambda: self.means.terms.save(version),
        )
        version.details["sif"] = {
            "mode": self.mode,
            "component": self.component._asdict(),
        }

    @classmethod
    def load(cls, version: Version) -> "SifText":
        metadata = version.details["sif"]
        means = SifMeans(WordVectors.load(version), TermStatistics.load(version))
        return cls(means, CommonComponent(**metadata["component"]), metadata["mode"])


@dataclass(frozen=True)
class EncodedText:
    """Embeds text using the last hidden layer of a deep averaging network (DAN) trained for one target."""

    name: ClassVar[str] = "DAN"
    vectors: WordVectors
    encoder: Network

    @property
    def width(self) -> int:
        return self.encoder.widths[-2]

    def transform(self, log: DataFrame) -> DataFrame:
        embedding = self.encoder.without_output_layer().apply("text_vector")
        return self.vectors.with_mean(log).withColumn("text_vector", embedding)

    def with_probability(self, log: DataFrame) -> DataFrame:
        """Like ``transform``, but also add the encoder's text-only engagement ``probability``."""
        outputs = {
            "probability": self.encoder.apply("text_vector")[1],
            "text_vector": self.encoder.without_output_layer().apply("text_vector"),
        }
        return self.vectors.with_mean(log).withColumns(outputs)

    def save(self, version: Version) -> None:
        self.vectors.save(version)
        self.encoder.save(version, "text_encoder")
        version.details["encoder_fingerprint"] = self.encoder.fingerprint

    @classmethod
    def load(cls, version: Version) -> "EncodedText":
        return cls(WordVectors.load(version), Network.load(version, "text_encoder"))


TextModel = TfIdfText | SifText | EncodedText
TEXT_MODELS = {model.name: model for model in (TfIdfText, SifText, EncodedText)}


def get_text_model_class(name: str) -> type[TextModel]:
    if name.upper() not in TEXT_MODELS:
        raise ValueError(
            f"Unknown text model {name!r}; choose from {list(TEXT_MODELS)}"
        )
    return TEXT_MODELS[name.upper()]
