"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is the body of one query over the raw input tables,
registered as views under their own names.  The shared definitions in
``_common.sql`` (staging coercion and the star tables) are prepended as
common table expressions, so a body starts with ``SELECT`` or with further
``, name AS (...)`` definitions.  Tests run the jobs and these queries on the
same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    common = (HERE / "_common.sql").read_text().strip()
    body = (HERE / f"{name}.sql").read_text().strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return f"{common}{joiner}{body}"


def all_queries() -> dict[str, str]:
    return {n: load(n) for n in names()}
