"""Training resumed from a checkpoint must produce exactly the same result as an uninterrupted run."""

from pathlib import Path

import numpy as np
import pytest

from ripplecast.learning.checkpoints import Checkpoints, TrainingStopped
from ripplecast.learning.epochs import EpochResult, TrainingSchedule
from ripplecast.learning.gradients import build_layers
from ripplecast.learning.synthesizer import fit_synthesizer
from ripplecast.learning.text_encoder import fit_text_encoder
from ripplecast.operators.shards import Shards
from ripplecast.sources.versions import MANIFEST, VersionedFolder
from tests.support import make_log, make_vectors

SHORT_SCHEDULE = TrainingSchedule(epochs=3, batch_size=16, learning_rate=0.01)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


def run_three_epochs(checkpoints):
    """Run a stub trainer that sums epoch numbers, and return the epochs that were trained rather than restored."""
    trained_epochs = []

    def train(state, epoch):
        trained_epochs.append(epoch)
        return EpochResult({"sum": state["sum"] + epoch}, 1, np.float64(0))

    *_, last_result = checkpoints.epochs(
        {"sum": np.zeros((1, 2), np.float32)}, train, limit=3
    )
    assert (
        last_result.state["sum"].tolist() == [[6, 6]]
        and last_result.state["sum"].dtype == np.float32
    )
    return trained_epochs


def test_resumes_only_when_inputs_match(folder):
    runs = [run_three_epochs(Checkpoints(folder, {"seed": seed})) for seed in (1, 2, 1)]
    assert runs == [[1, 2, 3], [1, 2, 3], []]


@pytest.mark.parametrize(
    ("file", "damage"),
    [(MANIFEST, Path.unlink), ("state.parquet", lambda path: path.write_text(""))],
)
def test_partial_checkpoint_is_treated_as_missing(folder, file, damage):
    run_three_epochs(Checkpoints(folder))
    damage(next(Path(folder.path).rglob(f"v000002/{file}")))
    assert run_three_epochs(Checkpoints(folder)) == [2, 3]
    assert Checkpoints(folder).starts == [1, 2, 2]


def assert_resumes(fit, folder):
    """Assert that a resumed run matches an uninterrupted one. ``fit(checkpoints)`` must return (network, history)."""
    with pytest.raises(TrainingStopped, match="2 epochs saved"):
        fit(Checkpoints(folder, should_stop=lambda epoch, _: epoch == 3))
    (resumed, history), (uninterrupted, expected_history) = fit(
        Checkpoints(folder)
    ), fit(Checkpoints())
    assert (resumed.fingerprint, history) == (
        uninterrupted.fingerprint,
        expected_history,
    )
    assert Checkpoints(folder).starts == [1, 1, 2]
    assert (
        fit(Checkpoints(folder, should_stop=lambda *_: True))[0].fingerprint
        == uninterrupted.fingerprint
    )


def test_synthesizer_resumes_from_checkpoint(spark, folder):
    positives_df = spark.range(40).selectExpr(
        "id AS row_id", "array(double(id), sin(id)) AS features"
    )

    def fit(checkpoints):
        gan, history = fit_synthesizer(
            positives_df, 40, SHORT_SCHEDULE, checkpoints=checkpoints
        )
        return gan.feature_maker, history

    assert_resumes(fit, folder)


def test_text_encoder_resumes_from_checkpoint(spark, folder):
    log_df = make_log(
        spark, *[{"text_tokens": "a a b", "like_ts": 1}, {"text_tokens": "b b"}] * 20
    )
    vectors = make_vectors(spark, a=(1, 0), b=(0, 1))
    assert_resumes(
        lambda checkpoints: fit_text_encoder(
            log_df, vectors, "like", 1, SHORT_SCHEDULE, checkpoints
        ),
        folder,
    )
