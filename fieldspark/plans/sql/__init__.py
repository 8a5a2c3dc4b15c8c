"""Reference SQL (DuckDB dialect) stating what some jobs compute, used to test them."""

from __future__ import annotations

from pathlib import Path


def statement(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text()
