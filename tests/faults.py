"""Fault injection helpers for testing that jobs recover from a crash."""

import re
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.sources import files
from shoptrail.sources.tables import ImmutableTable

# Matches the path segments that are unique to each write attempt.
_ATTEMPT_PATTERN = r"(v\d+-|versions/\d+/)?[0-9a-f]{32}"


class Stop(Exception):
    """Raised to simulate an application crash."""


def run_with_crash_after_each_write(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], object]
) -> int:
    """Rerun a job until it succeeds, injecting a crash after the first write to each path.

    After a release, writes to the same tables trigger a crash again.
    Returns the number of injected crashes.
    """
    seen_paths: set[str] = set()
    crash_paths: list[str] = []

    def inject_crash(write_fn: Callable, get_path: Callable[..., str]) -> Callable:
        def write_then_crash(*args: object, **kwargs: object) -> None:
            write_fn(*args, **kwargs)
            path_pattern = re.sub(_ATTEMPT_PATTERN, "*", get_path(*args))
            if path_pattern.endswith("/releases/*"):
                seen_paths.difference_update(
                    {
                        seen
                        for seen in seen_paths
                        if seen.endswith("*") and seen != path_pattern
                    }
                )
            if path_pattern not in seen_paths:
                seen_paths.add(path_pattern)
                crash_paths.append(path_pattern)
                raise Stop(path_pattern)

        return write_then_crash

    with monkeypatch.context() as patch:
        patch.setattr(
            ImmutableTable,
            "write",
            inject_crash(ImmutableTable.write, lambda table, df: table.path),
        )
        patch.setattr(
            files,
            "write_text",
            inject_crash(files.write_text, lambda spark, path, text: path),
        )
        patch.setattr(
            files, "touch", inject_crash(files.touch, lambda spark, path: path)
        )
        for _ in range(100):
            try:
                job()
            except Stop:
                continue
            except StreamingQueryException as error:
                if "faults.Stop" not in str(error):
                    raise
            else:
                return len(crash_paths)
    raise AssertionError("the job never got through")
