"""DuckDB SQL for the jobs, written independently of the Spark code.

Each ``sql/<name>.sql`` file is one SELECT over the raw feed tables
(``country_ref``, ``customer_feed``, ``product_feed``, ``order_lines``) or
over other files, which it lists on a ``-- needs:`` first line.  ``query``
assembles a file and everything it needs into one statement, so the jobs can
be checked against a second engine over the same tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = tuple(n.strip() for n in line[len("-- needs:"):].split(",") if n.strip())
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def query(name: str) -> str:
    """One DuckDB statement computing ``name``."""
    return compose(_read(name)[1], _read(name)[0])


def compose(body: str, needs: tuple[str, ...] | list[str]) -> str:
    """One DuckDB statement: ``body`` preceded by everything it needs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _read(n)[0]:
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    for n in needs:
        if n not in order:
            visit(n)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order]
    if not ctes:
        return body
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return "WITH " + ",\n".join(ctes) + "\n" + body
