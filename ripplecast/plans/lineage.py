"""Lineage tracking and staleness checks for saved models.

Each stage saves two metadata fields with its model. ``inputs`` records digests of the log data it reads, its settings,
and fingerprints of upstream models. ``built_on`` links to the versions of the upstream stages in the same folder.
A model is up to date if its recorded inputs match the expected inputs and no upstream model has been replaced.
"""

import json
from collections.abc import Mapping

from ripplecast.plans.model_folder import ModelFolder, get_latest_finished_version
from ripplecast.sources.versions import Version


class OutdatedModelError(ValueError):
    """Raised when a model's training data or upstream models have been replaced."""


def find_changed_inputs(version: Version, inputs: Mapping[str, object]) -> list[str]:
    """Return the names of the ``inputs`` that are missing from, or differ from, those recorded in ``version``."""
    expected = json.loads(json.dumps(inputs))
    recorded = version.details.get("inputs", {})
    return [
        name
        for name, value in expected.items()
        if name not in recorded or recorded[name] != value
    ]


def find_replaced_stages(models: ModelFolder, version: Version) -> list[str]:
    """Return the paths of direct and transitive upstream stages whose model changed since ``version`` was built.

    Unfinished training runs and reruns that reproduce the previous model do not count as replacements.
    """
    replaced = set()
    for link in version.details.get("built_on", ()):
        stage_path = link.rsplit("/", 1)[0]
        upstream = models.follow(link)
        if _model_identity(
            get_latest_finished_version(models.root.child(stage_path)) or upstream
        ) != _model_identity(upstream):
            replaced.add(stage_path)
        replaced.update(find_replaced_stages(models, upstream))
    return sorted(replaced)


def require_current(models: ModelFolder, version: Version) -> Version:
    if replaced := find_replaced_stages(models, version):
        raise OutdatedModelError(
            f"{version.path} was built on earlier {', '.join(replaced)}; train it again"
        )
    return version


def get_retraining_reasons(
    models: ModelFolder, version: Version | None, inputs: Mapping[str, object]
) -> list[str]:
    """Return the reasons ``version`` must be retrained for ``inputs``, or an empty list if it can be reused."""
    if version is None:
        return ["no finished model"]
    input_changes = [f"other {name}" for name in find_changed_inputs(version, inputs)]
    return input_changes or [
        f"replaced {stage_path}" for stage_path in find_replaced_stages(models, version)
    ]


def _model_identity(version: Version) -> tuple:
    """Return a key for comparing models. Imported word vectors have no inputs, so their own metadata identifies them."""
    return version.details.get("inputs"), version.details.get("word_vectors")
