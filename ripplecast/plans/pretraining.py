"""Pretraining jobs that use only text features. Each job saves its model and returns it reloaded from storage."""

from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplecast.functions.labels import engagement_class
from ripplecast.functions.vectors import mean_squared_error, to_float32
from ripplecast.learning.autoencoder import (
    WHOLE_STAGE,
    AutoencoderInputs,
    AutoencoderSettings,
    fit_autoencoder,
    saved_stages,
)
from ripplecast.learning.checkpoints import Checkpoints
from ripplecast.learning.deep_clusters import CLUSTER_SCHEDULE, fit_deep_clusters
from ripplecast.learning.epochs import TrainingSchedule
from ripplecast.learning.glove import GloveSettings, fit_word_vectors
from ripplecast.learning.kmeans import DEFAULT_CLUSTERS
from ripplecast.learning.text_encoder import TEXT_ENCODER_SCHEDULE, fit_text_encoder
from ripplecast.operators.clustering import ClusterModel, ScaledMeans
from ripplecast.operators.log_digest import LogDigest
from ripplecast.operators.networks import Network
from ripplecast.operators.sampling import DEFAULT_TRAIN_RATIO, split_by_class
from ripplecast.operators.scaling import MinMaxScaler
from ripplecast.operators.shards import Shards
from ripplecast.operators.text_models import EncodedText
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.plans.lineage import get_retraining_reasons
from ripplecast.plans.model_folder import ModelFolder
from ripplecast.session import run_concurrently
from ripplecast.sources.versions import Version


def vector_inputs(digest: LogDigest, settings: GloveSettings) -> dict:
    return {"texts": digest.texts, "settings": asdict(settings)}


def train_word_vectors(
    log: DataFrame,
    models: ModelFolder,
    settings: GloveSettings = GloveSettings(),
    digest: LogDigest | None = None,
) -> WordVectors:
    """Train and save GloVe word vectors. As in the other jobs, a precomputed ``digest`` avoids an extra log scan."""
    vectors, digest = run_concurrently(
        log.sparkSession,
        lambda: fit_word_vectors(log, settings),
        lambda: digest or LogDigest.of(log),
    )
    inputs = vector_inputs(digest, settings)
    with models.word_vectors().new_version(
        settings=asdict(settings), inputs=inputs
    ) as version:
        vectors.save(version)
    return WordVectors.load(models.word_vectors().require())


def load_or_train_vectors(log: DataFrame, models: ModelFolder) -> WordVectors:
    """Load the latest word vectors, or train them if none exist.

    Saved vectors are reused regardless of their training data, since they may come from a larger log.
    """
    latest = models.word_vectors().latest()
    return WordVectors.load(latest) if latest else train_word_vectors(log, models)


def encoder_inputs(
    digest: LogDigest,
    vectors: WordVectors,
    target: str,
    train_ratio: float,
    schedule: TrainingSchedule,
) -> dict:
    return {
        "word vectors": vectors.fingerprint,
        "training rows": [digest.rows, train_ratio, schedule.seed],
        "texts": digest.texts,
        "labels": digest.labels[target],
        "schedule": asdict(schedule),
    }


def train_text_encoder(
    log: DataFrame,
    vectors: WordVectors,
    models: ModelFolder,
    target: str,
    train_ratio: float = DEFAULT_TRAIN_RATIO,
    schedule: TrainingSchedule = TEXT_ENCODER_SCHEDULE,
    digest: LogDigest | None = None,
) -> EncodedText:
    """Train a text encoder and save it with its word vectors, since it is incompatible with any others."""
    folder = models.text_encoder(target)
    inputs = encoder_inputs(
        digest or LogDigest.of(log), vectors, target, train_ratio, schedule
    )
    fitted = fit_text_encoder(
        log, vectors, target, train_ratio, schedule, Checkpoints(folder, inputs)
    )
    history = [report._asdict() for report in fitted.history]
    with folder.new_version(
        inputs=inputs, built_on=models.links_to_vectors(vectors), history=history
    ) as version:
        EncodedText(vectors, fitted.network).save(version)
    return EncodedText.load(folder.require())


def load_or_train_encoder(
    log: DataFrame,
    vectors: WordVectors,
    models: ModelFolder,
    target: str,
    train_ratio: float,
    seed: int,
    digest: LogDigest | None = None,
) -> EncodedText:
    """Load the saved encoder if it matches ``vectors`` and this split of ``log``, otherwise train a new one.

    The saved encoder's training schedule is ignored in the comparison.
    """
    latest = models.text_encoder(target).latest()
    digest = digest or LogDigest.of(log)
    schedule = replace(TEXT_ENCODER_SCHEDULE, seed=seed)
    inputs = encoder_inputs(digest, vectors, target, train_ratio, schedule)
    del inputs["schedule"]
    if get_retraining_reasons(models, latest, inputs):
        return train_text_encoder(
            log, vectors, models, target, train_ratio, schedule, digest
        )
    return EncodedText.load(latest)


class ClusterPretraining:
    """Trains the autoencoder and deep clustering model for one log. Inputs are prepared lazily and reused."""

    def __init__(
        self,
        log: DataFrame,
        vectors: WordVectors,
        models: ModelFolder,
        settings: AutoencoderSettings = AutoencoderSettings(),
    ) -> None:
        self.log = log
        self.vectors = vectors
        self.models = models
        self.settings = settings

    @property
    def rows(self) -> DataFrame:
        """The prepared rows: ``row_id``, ``engagement_class``, ``is_train`` and the scaled mean vector ``inputs``."""
        return self._inputs.rows

    def train_autoencoder(self, stop_after: str = WHOLE_STAGE) -> dict[str, Version]:
        """Train the stages that have no checkpoint yet, and return the checkpoints by stage."""
        folder = self.models.autoencoder(self.settings.tied)
        return fit_autoencoder(
            lambda: self._inputs, self.vectors, folder, self.settings, stop_after
        )

    def reconstructions(self) -> DataFrame:
        """Apply the saved autoencoder and return each row's ``split_name``, ``code``, ``reconstruction`` and MSE values."""
        version = self.train_autoencoder()[WHOLE_STAGE]
        encoder = Network.load(version, "encoder")
        decoder = Network.load(version, "decoder")
        encoded_df = self.rows.withColumn("code", encoder.apply("inputs"))
        return encoded_df.withColumn("reconstruction", decoder.apply("code")).select(
            "row_id",
            F.expr("if(is_train, 'train', 'validation') AS split_name"),
            "code",
            "reconstruction",
            mean_squared_error("inputs", "reconstruction", self.vectors.width).alias(
                "reconstruction_mse"
            ),
            F.lit(version.details["validation_mse"])
            .cast("double")
            .alias("validation_mse"),
        )

    def train_clusters(
        self, k: int = DEFAULT_CLUSTERS, schedule: TrainingSchedule = CLUSTER_SCHEDULE
    ) -> ClusterModel:
        encoder = Network.load(self.train_autoencoder()[WHOLE_STAGE], "encoder")
        layers = self.settings.encoder_layers(self.vectors.width)
        folder = self.models.clusters(self.settings.tied)
        digest = LogDigest.of(self.log)
        inputs = {
            "texts": digest.texts,
            "labels": digest.labels,
            "clusters": k,
            "schedule": asdict(schedule),
        }
        inputs |= {
            "autoencoder": [encoder.fingerprint, self.settings.recipe(self.vectors)]
        }
        fitted = fit_deep_clusters(
            self._inputs.train,
            layers,
            encoder,
            k,
            schedule,
            Checkpoints(folder, inputs),
        )
        history = [epoch._asdict() for epoch in fitted.history]
        with folder.new_version(schedule=asdict(schedule), history=history) as version:
            ClusterModel(self._inputs.scaler, fitted.encoder, fitted.centres).save(
                version
            )
        return ClusterModel.load(folder.require(), self.vectors)

    @cached_property
    def _inputs(self) -> AutoencoderInputs:
        """The scaled and split inputs. Reuses the scaler of any saved stage, since its weights depend on that scaling."""
        log = self.log.withColumn("engagement_class", engagement_class())
        train_ratio = self.settings.train_ratio
        seed = self.settings.schedule.seed
        checkpoints = saved_stages(
            self.models.autoencoder(self.settings.tied), self.vectors, self.settings
        )
        saved_scaler = next(
            (
                MinMaxScaler(**version.details["input_ranges"])
                for version in checkpoints.values()
            ),
            None,
        )
        (scaler, scaled_df), split = run_concurrently(
            log.sparkSession,
            lambda: ScaledMeans.fit_transform(
                log, self.vectors, ["row_id", "engagement_class"], saved_scaler
            ),
            lambda: split_by_class(log, F.col("engagement_class"), train_ratio, seed),
        )
        inputs_df = scaled_df.withColumn("is_train", split.is_train).withColumnRenamed(
            "text_vector", "inputs"
        )
        train_shards = Shards.of(
            inputs_df.filter("is_train"),
            [to_float32("inputs"), "engagement_class"],
            split.n_train,
            seed,
        )
        return AutoencoderInputs(scaler, inputs_df, split, train_shards)
