"""Reference SQL for DuckDB, one file per query in ``sql/``, used by the tests as an independent oracle.

Each file is a complete DuckDB query over the tables registered as views
under their own names (``feed_one``, ``feed_two``, ``listing_updates``,
``zip_places``, ``review_decisions``). Files may start with the shared
cleaning views by including ``-- include: <name>`` lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append(_expand((SQL_DIR / "shared" / (line.split(": ", 1)[1].strip() + ".sql")).read_text()))
        else:
            lines.append(line)
    return "\n".join(lines)


def query_sql(name: str) -> str:
    """The query's SQL with shared views included; a file marked ``-- recursive`` gets WITH RECURSIVE."""
    text = _expand((SQL_DIR / f"{name}.sql").read_text())
    if text.startswith("-- recursive"):
        text = text.replace("WITH ", "WITH RECURSIVE ", 1)
    return text


def all_queries() -> dict[str, str]:
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
