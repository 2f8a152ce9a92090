"""Reference SQL (DuckDB dialect) stating what each batch job returns.

``layers.sql`` defines every layer over the raw tables registered as views
``invoice_lines``, ``countries`` and ``lookups``; each ``<job>.sql`` is the
final SELECT (or further WITH entries, starting with a comma, then the
SELECT).  Tests run these in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str, folder: str | Path | None = None) -> str:
    """Full DuckDB SQL for job ``name`` (its file taken from ``folder`` if given)."""
    layers = (_HERE / "layers.sql").read_text()
    body = (Path(folder) if folder else _HERE).joinpath(f"{name}.sql").read_text()
    return layers.rstrip() + ("" if body.lstrip().startswith(",") else "\n") + body


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")
