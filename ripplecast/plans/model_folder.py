"""Directory layout for saved models, so that jobs can run independently without overwriting each other's output."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ripplecast.operators.text_models import get_text_model_class
from ripplecast.operators.word_vectors import WordVectors
from ripplecast.schema import get_target
from ripplecast.sources.prediction_files import validate_variant
from ripplecast.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class ModelFolder:
    """Resolves the ``VersionedFolder`` for each stage, rejecting unknown target, text model and variant names."""

    root: VersionedFolder

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> "ModelFolder":
        """Return the model folder at ``path``, defaulting to a new folder in the shared scratch space."""
        return cls(
            VersionedFolder(spark, path.rstrip("/"))
            if path
            else VersionedFolder.scratch(spark, "models")
        )

    def word_vectors(self) -> VersionedFolder:
        return self.root.child("word_vectors")

    def text_encoder(self, target: str) -> VersionedFolder:
        return self.root.child("text_encoder", get_target(target).name)

    def autoencoder(self, tied: bool) -> VersionedFolder:
        return self.root.child("autoencoder", "tied" if tied else "untied")

    def clusters(self, tied: bool) -> VersionedFolder:
        return self.root.child("clusters", "tied" if tied else "untied")

    def features(self, text_model: str, *targets: str) -> VersionedFolder:
        """Return the feature statistics folder, which is shared by targets trained on the same split."""
        return self.root.child(
            "features",
            "-".join(get_target(name).name for name in targets),
            _lowercase_model_name(text_model),
        )

    def synthesizer(self, target: str, text_model: str) -> VersionedFolder:
        return self.root.child(
            "synthesizer", get_target(target).name, _lowercase_model_name(text_model)
        )

    def classifier(self, target: str, text_model: str, variant: str) -> VersionedFolder:
        name = f"{_lowercase_model_name(text_model)}_{validate_variant(variant)}"
        return self.root.child("classifier", get_target(target).name, name)

    def link_to(self, version: Version) -> str:
        """Return a lineage link to ``version``. It is relative to the root, so it stays valid if the folder is moved."""
        return version.path.removeprefix(f"{self.root.path}/")

    def links_to_vectors(self, vectors: WordVectors) -> list[str]:
        """Return a single link if ``vectors`` match this folder's latest word vectors, otherwise an empty list."""
        latest = self.word_vectors().latest()
        return (
            [self.link_to(latest)]
            if latest and WordVectors.fingerprint_in(latest) == vectors.fingerprint
            else []
        )

    def follow(self, link: str) -> Version:
        stage_path, version_name = link.rsplit("/", 1)
        return self.root.child(stage_path).require(version_name)


def get_latest_finished_version(folder: VersionedFolder) -> Version | None:
    """Return the latest version, skipping intermediate training checkpoints."""
    return next(
        (
            version
            for version in folder.newest_first()
            if version.details.get("finished", True)
        ),
        None,
    )


def get_best_available_version(folder: VersionedFolder) -> Version:
    """Return the latest finished version, ignoring runs in progress, or the latest checkpoint if none has finished."""
    return get_latest_finished_version(folder) or folder.require()


def _lowercase_model_name(text_model: str) -> str:
    return get_text_model_class(text_model).name.lower()
