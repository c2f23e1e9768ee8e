"""DuckDB SQL that states what a job returns, used to test the Spark jobs.

Each ``<job>.sql`` file reads the pipeline tables as views under their own
names and returns the job's expected rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
