"""Concurrent execution of parametrized test cases.

On small tables, single-threaded query planning dominates the runtime, so several queries can run in parallel.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import wraps


def run_cases_concurrently(test_func):
    """Run all selected cases in a thread pool when the first one starts, and report each result separately.

    Apart from its parametrized arguments, the test may only use fixtures shared by all its cases.
    """
    futures = {}

    @wraps(test_func)
    def wrapper(request, **kwargs):
        if not futures:
            with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
                for case in request.session.items:
                    if case.function is wrapper:
                        futures[case.nodeid] = pool.submit(
                            test_func, **{**kwargs, **case.callspec.params}
                        )
        futures[request.node.nodeid].result()

    signature = inspect.signature(test_func)
    request_param = inspect.Parameter(
        "request", inspect.Parameter.POSITIONAL_OR_KEYWORD
    )
    wrapper.__signature__ = signature.replace(
        parameters=[request_param, *signature.parameters.values()]
    )
    return wrapper
