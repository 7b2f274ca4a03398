"""Run a module's test cases concurrently, since jobs on small tables spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Fixture helper: submit ``check(name)`` for each selected test in the module and yield the futures by name."""
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    names = [
        callspec.params["name"]
        for callspec in callspecs
        if callspec and "name" in callspec.params
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)
