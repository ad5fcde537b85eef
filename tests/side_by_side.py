"""Run a module's test cases concurrently, since single-threaded query planning dominates on small tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `run(case)` for each selected test in the requesting module and yield the futures keyed by test ID."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.nodeid: pool.submit(run, item.callspec.params["case"])
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)
