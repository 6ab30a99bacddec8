"""Run parametrized test cases concurrently, because a single case leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_together(request, test_name, run_case, workers=5):
    """Submit `run_case` with each selected case's parameters and yield the futures by case name."""
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and item.originalname == test_name
    ]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        yield {
            item.name: pool.submit(run_case, **item.callspec.params)
            for item in selected
        }
