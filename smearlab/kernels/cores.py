"""Parallelise a training step across cores left idle by the other tasks in its round.

A replica's steps are sequential, so Spark can only run it as a single task. Within a step, images pass through a block
independently, and NumPy releases the GIL while processing them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import get_ident

from smearlab.kernels.buffers import Memory, reused_buffers

# The task's main thread plus one worker thread.
MAX_CORES = 2

# Core count, thread pool and buffer pool by thread ID. A plain dict, because this module is pickled for the executors.
_CORE_ALLOCATIONS: dict[int, tuple[float, ThreadPoolExecutor, Memory]] = {}


@contextmanager
def working_on(cores: float) -> Iterator[None]:
    """Enter a :func:`reused_buffers` context in which :func:`side_by_side` uses up to ``cores`` cores on average."""
    buffer_pool = {}
    with reused_buffers(buffer_pool), ThreadPoolExecutor(1) as thread_pool:
        _CORE_ALLOCATIONS[get_ident()] = (
            min(max(cores, 1), MAX_CORES),
            thread_pool,
            buffer_pool,
        )
        try:
            yield
        finally:
            del _CORE_ALLOCATIONS[get_ident()]


def side_by_side(work: Callable, items: Iterable) -> Iterator:
    """Map ``work`` over ``items``, submitting the last ones to the worker thread. Any not started in time run inline.

    Results are yielded in input order, so floating-point sums are identical on any number of cores.
    """
    items = list(items)
    cores, thread_pool, buffer_pool = _CORE_ALLOCATIONS.get(
        get_ident(), (1, None, None)
    )
    num_inline = math.ceil(len(items) / cores)

    def run_in_worker(item: object) -> object:
        with reused_buffers(buffer_pool):
            return work(item)

    futures = [
        thread_pool.submit(run_in_worker, item) for item in reversed(items[num_inline:])
    ]
    yield from map(work, items[:num_inline])
    for item in items[num_inline:]:
        future = futures.pop()
        yield work(item) if future.cancel() else future.result()
