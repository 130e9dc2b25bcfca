"""Run a module's `concurrent` tests in parallel, since a single small job leaves cores idle.

Each test gets its own `tmp_path` and `folder` and shares all other fixtures. Tests that change
session settings, patch code or capture logs must therefore not be marked `concurrent`.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_TESTS = 8
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(autouse=True)
def run_concurrent_tests(request):
    """Run all of the module's `concurrent` tests during setup of the first one."""
    if (
        request.node.get_closest_marker("concurrent")
        and _OUTCOME_KEY not in request.node.stash
    ):
        with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
            for test in request.session.items:
                if test.module is request.module and test.get_closest_marker(
                    "concurrent"
                ):
                    test.stash[_OUTCOME_KEY] = pool.submit(
                        test.function, **_resolve_arguments(test, request)
                    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a test that has already run instead of rerunning it."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _resolve_arguments(test, request) -> dict:
    path = request.getfixturevalue("tmp_path_factory").mktemp("concurrent")
    overrides = {"tmp_path": path, "folder": str(path / "out")}
    if hasattr(test, "callspec"):
        overrides |= test.callspec.params
    param_names = inspect.signature(test.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }
