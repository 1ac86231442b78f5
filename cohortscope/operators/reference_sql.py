"""Reference SQL for the queries, in DuckDB's dialect, used to test the Spark operators.

Each ``sql/<name>.sql`` file holds one SELECT over the raw tables ``mortgages``, ``applicants`` and
``consumer_events`` or over other named results. Its first line lists those it reads, as
``-- uses: a, b``. :func:`reference_sql` inlines them as common table expressions, so every
query becomes one self-contained statement. The SQL states results at the event level, without
the reductions the Spark operators use, so the two are independent formulations.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        deps = tuple(d.strip() for d in first[len("-- uses:") :].split(",") if d.strip())
        return deps, rest.strip().rstrip(";")
    return (), text.strip().rstrip(";")


def _ordered_dependencies(name: str, seen: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    deps: list[str] = []
    _ordered_dependencies(name, deps)
    body = _read(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
