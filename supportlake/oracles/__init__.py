"""Reference SQL (DuckDB dialect) stating what each job returns, over the input tables as views.

Each ``NAME.sql`` file states one job's result independently of Spark; tests run
it in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")
