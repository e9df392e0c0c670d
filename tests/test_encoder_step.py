"""The text encoder's word vectors are frozen, so training does not need their gradient."""

from types import SimpleNamespace

import numpy as np

from ripplecast.learning import text_encoder
from ripplecast.learning.gradients import backward


def test_step_updates_weights_without_computing_input_gradient(monkeypatch):
    rng = np.random.default_rng(0)
    input_gradients = []
    batch = rng.standard_normal((8, 3), np.float32), np.arange(8) % 2

    def backward_spy(*args, **kwargs):
        gradients, input_gradient = backward(*args, **kwargs)
        input_gradients.append(input_gradient)
        return gradients, input_gradient

    monkeypatch.setattr(text_encoder, "backward", backward_spy)
    monkeypatch.setattr(text_encoder, "_noisy_means", lambda *_: batch)
    monkeypatch.setattr(
        text_encoder,
        "run_epoch",
        lambda columns, state, step, *_: step(state, rng, *columns),
    )
    learner = text_encoder._build_learner(
        None, SimpleNamespace(width=3), text_encoder.TEXT_ENCODER_SCHEDULE, 0.0
    )
    state = {name: values.copy() for name, values in learner.start.items()}
    learner.train(state, 1)
    assert len(input_gradients) == 1 and input_gradients[0] is None
    assert not np.array_equal(state["layer1.weights"], learner.start["layer1.weights"])
