"""Using extra cores parallelizes each training step without changing its result."""

import threading

import numpy as np
import pytest

from smearlab.kernels import network
from smearlab.kernels.architecture import Architecture
from smearlab.kernels.cores import side_by_side, working_on
from smearlab.kernels.resample import to_tensor
from tests.test_network import make_random_weights


@pytest.mark.parametrize(
    ("cores", "own"), [(0.5, 12), (1, 12), (1.5, 8), (2, 6), (40, 6)]
)
def test_splits_work_with_helper_thread_and_preserves_order(cores, own):
    helper_started = threading.Event()

    def task(item):
        if item == own:
            helper_started.set()
        assert item or own == 12 or helper_started.wait(60)
        return item, threading.current_thread() is threading.main_thread()

    with working_on(cores):
        assert list(side_by_side(task, range(12))) == [
            (item, item < own) for item in range(12)
        ]


def test_helper_thread_exception_propagates_to_caller():
    barrier = threading.Barrier(2)

    def task(item):
        barrier.wait(60)
        return 1 / item

    with working_on(2), pytest.raises(ZeroDivisionError):
        list(side_by_side(task, [1, 0]))


@pytest.mark.parametrize("strip_values", [1, 20_000, 160_000])
@pytest.mark.parametrize("cores", [1.5, 2])
def test_training_step_is_bitwise_identical_across_core_counts(
    monkeypatch, cores, strip_values
):
    monkeypatch.setattr(network, "_STRIP_VALUES", strip_values)
    architecture = Architecture(dense_units=8, image_height=45, image_width=48)
    weights = make_random_weights(architecture).astype(np.float32)

    def run_step(batch_size):
        rng = np.random.default_rng(batch_size)
        images = rng.random((batch_size, *architecture.sides, 3))
        result = network.compute_scores_and_gradient(
            architecture,
            weights,
            images,
            np.arange(batch_size) % 2,
            np.ones(batch_size),
            rng,
        )
        return np.concatenate(result).tobytes()

    batch_sizes = (9, 24, 1)
    expected = [run_step(batch_size) for batch_size in batch_sizes]
    with working_on(cores):
        assert [run_step(batch_size) for batch_size in batch_sizes] == expected
