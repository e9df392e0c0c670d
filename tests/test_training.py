"""End-to-end tests for training and prediction, evaluated on the held-out week."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ripplecast import cli
from ripplecast.learning.epochs import TrainingSchedule
from ripplecast.plans.delivery import hold_out_last_files
from ripplecast.plans.model_folder import ModelFolder, get_best_available_version
from ripplecast.queries import prediction
from ripplecast.schema import TARGETS
from tests.support import (
    assert_same_rows,
    column,
)

SHORT_SCHEDULE = TrainingSchedule(epochs=2, batch_size=64, learning_rate=1e-3)


def load_held_out_labels(data_dir):
    log = pq.read_table(f"{data_dir}/test_log.parquet").to_pandas().set_index("row_id")
    return log[[target.timestamp for target in TARGETS]].notna().astype(int)


def read_csv(path):
    return pd.concat(
        pd.read_csv(part_file, dtype={"Tweet_Id": str, "User_ID": str})
        for part_file in Path(path).glob("*.csv")
    )


def test_unfinished_retraining_does_not_replace_active_model(spark):
    folder = ModelFolder.at(spark).classifier("like", "TFIDF", "gan")
    active_versions = []
    for version_number, finished in enumerate((False, True, False, True)):
        with folder.new_version(number=version_number, history=[], finished=finished):
            pass
        active_versions.append(get_best_available_version(folder).details["number"])
    assert active_versions == [0, 1, 1, 3]


def test_prediction_rejects_unknown_option_values(spark, tiny):
    for option in ({"target": "fav"}, {"text_model": "bag"}, {"variant": "maybe"}):
        with pytest.raises(ValueError, match="Unknown"):
            prediction.predict_to_csv(spark, tiny, **option)


def test_prediction_upsert_is_idempotent(spark, tiny, tmp_path):
    first_df, second_df = (
        prediction.upsert_predictions(spark, tiny, str(tmp_path)).drop("merge_result")
        for _ in range(2)
    )
    assert_same_rows(second_df.toArrow(), first_df.toArrow())


@pytest.mark.parametrize("command", ["synthesizer", "classifier"])
def test_cli_requires_languages_option(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--log", "log", "--models", "models", "--target", "reply"])
    assert "required: --languages" in capsys.readouterr().err


def test_holds_out_last_20_percent_of_files_by_part_number():
    assert hold_out_last_files([f"part-{n:05d}" for n in (30, 2, 4, 5, 9, 7)]) == (
        [2, 4, 5, 7],
        [9, 30],
    )
    assert hold_out_last_files([]) == ([], [])
