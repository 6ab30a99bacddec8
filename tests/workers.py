"""Distribute test files across worker processes, each with its own Spark session.

On tiny tables, Spark jobs are dominated by query planning, which uses only one core.
"""

import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from contextlib import redirect_stdout
from itertools import groupby
from multiprocessing import get_context

import pytest


def run_in_workers(session):
    """Run the tests in parallel and return True, or return None to fall back to a serial run."""
    config = session.config
    by_file = groupby(session.items, key=lambda item: str(item.path))
    files = [(path, {item.nodeid for item in items}) for path, items in by_file]
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))), len(files)
    )
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    with ProcessPoolExecutor(num_workers, get_context("spawn")) as pool:
        # Submit in reverse order so the slowest file, currently collected last, starts first.
        for future in as_completed(
            [pool.submit(_run_file, *file) for file in reversed(files)]
        ):
            for data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True


class _ReportRecorder:
    """Pytest plugin that runs only the selected tests and records reports for the main process."""

    def __init__(self, selected):
        self.selected = selected
        self.reports = []
        self.config = None

    def pytest_collection_modifyitems(self, config, items):
        self.config = config
        items[:] = [item for item in items if item.nodeid in self.selected]

    def pytest_runtest_logreport(self, report):
        hook = self.config.hook
        self.reports.append(
            hook.pytest_report_to_serializable(config=self.config, report=report)
        )


def _run_file(path, selected):
    recorder = _ReportRecorder(selected)
    with open(os.devnull, "w") as devnull, redirect_stdout(devnull):
        exit_code = pytest.main([path, "-p", "no:cacheprovider"], plugins=[recorder])
    if {report["nodeid"] for report in recorder.reports} != selected:
        raise RuntimeError(f"Not all tests of {path} were run: {exit_code!r}")
    return recorder.reports
