"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file in this folder states in plain SQL what the job of the
same name returns, over views named after the tables. Tests run it on DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` shipped with the jobs."""
    return resources.files("adpulse.jobs").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("adpulse.jobs").iterdir() if p.name.endswith(".sql"))
