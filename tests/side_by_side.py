"""Pytest plugin that runs a module's ``side_by_side`` tests concurrently in a thread pool.

Spark jobs on small tables spend most of their time in single-threaded query planning, so this makes the suite several
times faster. A marked test may use its parameters, session-scoped fixtures, ``spark`` and ``tmp_path``; the last two
are isolated per test.
"""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from tests.support import new_session_with_config

MAX_WORKERS = 6


def _bind_test_arguments(
    test: pytest.Function, get_fixture: Callable[[str], object]
) -> Callable[[], None]:
    args = dict(test.callspec.params) if hasattr(test, "callspec") else {}
    args["spark"] = new_session_with_config(
        get_fixture("root_session"), args.get("spark", {})
    )
    args["tmp_path"] = get_fixture("tmp_path_factory").mktemp("test")
    param_names = inspect.signature(test.function).parameters
    return partial(
        test.function,
        **{
            name: args[name] if name in args else get_fixture(name)
            for name in param_names
        }
    )


class ConcurrentTestRunner:
    """Run all marked tests in a module during setup of the first one, then report each outcome separately."""

    def __init__(self):
        self.outcomes: dict[pytest.Function, Future] = {}

    @pytest.fixture(autouse=True)
    def run_marked_tests(self, request):
        if (
            request.node.get_closest_marker("side_by_side")
            and request.node not in self.outcomes
        ):
            with ThreadPoolExecutor(MAX_WORKERS) as pool:
                for test in request.session.items:
                    if test.path == request.node.path and test.get_closest_marker(
                        "side_by_side"
                    ):
                        self.outcomes[test] = pool.submit(
                            _bind_test_arguments(test, request.getfixturevalue)
                        )

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if pyfuncitem not in self.outcomes:
            return None
        self.outcomes[pyfuncitem].result()
        return True
