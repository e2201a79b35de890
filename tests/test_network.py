"""Test the network kernels against a layer-by-layer reference implementation and finite differences."""

import tracemalloc

import numpy as np
import pytest

from smearlab.kernels import network
from smearlab.kernels.architecture import Architecture
from smearlab.kernels.buffers import reused_buffers
from tests.pictures import reference_score


def make_random_weights(architecture):
    """Return weights that all differ from their initial values, with batch norm gammas of both signs."""
    rng = np.random.default_rng(0)
    weights = architecture.initial_weights(1) + rng.normal(
        0, 0.1, architecture.parameter_count
    )
    for name, tensor in architecture.tensors(weights).items():
        if name.endswith("gamma"):
            tensor[:] = rng.uniform(0.5, 1, len(tensor)) * (-1) ** np.arange(
                len(tensor)
            )
    return weights


@pytest.fixture(params=[1, 1_500, 10**6], ids=["rows", "strips", "batches"])
def any_strips(request, monkeypatch):
    monkeypatch.setattr(network, "_STRIP_VALUES", request.param)


@pytest.mark.parametrize(
    ("size", "parameters"), [(24, 110_785), (64, 684_225), (128, 3_305_665)]
)
def test_parameter_count(size, parameters):
    assert Architecture(size).parameter_count == parameters


@pytest.mark.parametrize(
    "settings",
    [
        {"image_size": 21},
        {"image_size": 2048},
        {"conv_filters": ()},
        {"dense_units": 0},
        {"dropout_rate": 1},
    ],
)
def test_rejects_invalid_and_oversized_architectures(settings):
    with pytest.raises(ValueError):
        Architecture(**settings)


@pytest.mark.parametrize("wider", [0, 7])
@pytest.mark.parametrize(
    ("size", "filters"), [(4, (3,)), (22, (2, 3, 4)), (29, (4, 3, 5)), (33, (3, 2))]
)
def test_scores_match_reference_implementation(size, wider, filters, any_strips):
    architecture = Architecture(size, filters, 6, image_width=size + wider)
    weights = make_random_weights(architecture).astype(np.float32)
    images = np.random.default_rng(2).integers(0, 256, (5, *architecture.sides, 3))
    scorer = network.Scorer(architecture, weights)
    scores = scorer(images / 255)
    assert scores == pytest.approx(
        [reference_score(architecture.tensors(weights), image) for image in images],
        abs=1e-5,
    )
    assert scorer(images[3:4] / 255)[0] == scores[3]


@pytest.mark.parametrize("height", [25, 31])
def test_gradient_matches_finite_differences(any_strips, height):
    architecture = Architecture(25, (2, 3, 2), 5, image_height=height)
    weights = make_random_weights(architecture)
    labels = np.array([0, 1, 1])
    loss_weights = np.array([0.3, 0.5, 0.2])
    images = np.random.default_rng(3).random((3, height, 25, 3))
    images[:, :9] = 0.5

    def compute_loss_and_gradient(params):
        rng = np.random.default_rng(4)
        scores, gradient = network.compute_scores_and_gradient(
            architecture, params.copy(), images, labels, loss_weights, rng
        )
        return -loss_weights @ np.log(np.where(labels, scores, 1 - scores)), gradient

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (
            compute_loss_and_gradient(weights + step)[0]
            - compute_loss_and_gradient(weights - step)[0]
        )
        / 2e-6
        for step in steps
    ]
    gradient = compute_loss_and_gradient(weights)[1]
    assert np.abs(architecture.tensors(gradient)["conv1/kernel"]).max() > 1e-3
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("piece_values", [1, 10**6])
def test_reused_buffers_do_not_leak_state_between_steps(
    any_strips, monkeypatch, piece_values
):
    architecture = Architecture(
        conv_filters=(4, 6, 8), dense_units=8, image_height=27, image_width=32
    )
    weights = make_random_weights(architecture).astype(np.float32)

    def run_step(batch_size):
        rng = np.random.default_rng(batch_size)
        images = rng.random((batch_size, *architecture.sides, 3))
        return network.compute_scores_and_gradient(
            architecture,
            weights,
            images,
            np.arange(batch_size) % 2,
            np.ones(batch_size),
            rng,
        )

    batch_sizes = (3, 7, 2)
    baseline_results = [run_step(batch_size) for batch_size in batch_sizes]
    monkeypatch.setattr(network, "_PIECE_VALUES", piece_values)
    with reused_buffers():
        reused_buffer_results = [run_step(batch_size) for batch_size in batch_sizes]
    for actual, expected in zip(reused_buffer_results, baseline_results):
        assert np.array_equal(np.concatenate(actual), np.concatenate(expected))


def test_step_stores_no_float_masks_or_input_gradients_and_does_not_mutate_images():
    architecture = Architecture(64)
    weights = architecture.initial_weights(1)

    def measure_peak_memory(batch_size):
        rng = np.random.default_rng(batch_size)
        images = rng.random((batch_size, *architecture.sides, 3), np.float32)
        inputs = images.copy()
        tracemalloc.start()
        try:
            with reused_buffers():
                network.compute_scores_and_gradient(
                    architecture,
                    weights,
                    inputs,
                    np.arange(batch_size) % 2,
                    np.ones(batch_size),
                    rng,
                )
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert np.array_equal(inputs, images)
        return peak

    assert (measure_peak_memory(48) - measure_peak_memory(16)) / 32 < 1_800_000


@pytest.mark.parametrize("draws", [1, 7, 10**6])
def test_dropout_mask_is_independent_of_rng_chunk_size(monkeypatch, draws):
    monkeypatch.setattr(network, "_DRAWS", draws)
    expected = (
        np.random.default_rng(5).bit_generator.random_raw(27).view(np.uint16)[:105]
        >= 2**14
    )
    assert np.array_equal(
        network._dropout_mask(np.random.default_rng(5), (3, 5, 7), 0.25, 1).ravel(),
        expected,
    )


def test_scorer_reuses_buffers_from_first_call():
    architecture = Architecture(64)
    scorer = network.Scorer(architecture, architecture.initial_weights(1))
    images = np.random.default_rng(6).random((32, *architecture.sides, 3), np.float32)
    tracemalloc.start()
    try:
        first_scores = scorer(images)
        retained_bytes, first_peak = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        second_scores = scorer(images[3:])
        second_peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert second_peak - retained_bytes < first_peak / 4
    assert np.array_equal(second_scores, first_scores[3:])
