"""All runnable jobs by name, for the command line: every public function of a job module that needs only a session and a folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from adpulse.jobs import audits, checkpoints, generate, merges, refresh, streams, summaries

Job = Callable[[SparkSession, str], DataFrame]


def _jobs(module: ModuleType) -> dict[str, Job]:
    found = {}
    for name, value in vars(module).items():
        if inspect.isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(value)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed == ["spark", "base_dir"] and signature.return_annotation == "DataFrame":
                found[name] = value
    return found


JOBS: dict[str, Job] = {name: job for module in (summaries, checkpoints, audits, merges, refresh, generate, streams) for name, job in _jobs(module).items()}
