"""Plain SQL statements of what some queries return, kept beside their code.

Each ``<name>.sql`` file in this folder states one query's result over the
Bronze tables, written for DuckDB. Tests run them next to the Spark jobs to
check the jobs independently. Statements may name the Silver and Gold results
(``silver_strict``, ``silver_traced``, ``gold_fx``, ...) as relations; those
are supplied as common table expressions by :func:`statement`.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Derived relations a statement may use, each defined by its own file.
_DERIVED = ("silver_strict", "silver_traced", "gold_fx", "flag_high_value", "gold_invoices", "sap_current_state",
            "current_invoices")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b(from|join)\s+{name}\b", text, re.IGNORECASE) is not None


def statement(name: str) -> str:
    """The full SQL of ``name``, with the derived relations it uses defined first."""
    body = (_HERE / f"{name}.sql").read_text()
    needed: list[str] = []

    def visit(text: str) -> None:
        for dep in _DERIVED:
            if dep != name and dep not in needed and _uses(text, dep):
                visit((_HERE / f"{dep}.sql").read_text())
                needed.append(dep)

    visit(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{(_HERE / f'{dep}.sql').read_text().strip().rstrip(';')}\n)"
                      for dep in needed)
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
