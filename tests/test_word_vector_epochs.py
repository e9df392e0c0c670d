"""Tests that word vectors are collected to the driver only after the final epoch."""

from ripplecast.learning.glove import GloveSettings, fit_word_vectors
from tests.support import make_log


def test_bytes_collected_to_driver_are_independent_of_epoch_count(
    spark, collected_bytes
):
    log = make_log(spark, *({"text_tokens": f"a{i} b{i} c"} for i in range(50)))

    def measure_collected_bytes(n_epochs):
        collected_bytes.clear()
        fit_word_vectors(log, GloveSettings(epochs=n_epochs))
        return sum(collected_bytes)

    assert measure_collected_bytes(4) == measure_collected_bytes(1)
