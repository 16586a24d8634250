"""Reference SQL (DuckDB dialect) stating what some queries return.

The ``.sql`` files beside this module are written independently of the
DataFrame code, over the stored tables as views named after them, and
the tests compare both. A file whose first line reads ``-- uses: a, b``
is given the named silver definitions as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SILVER_DEFINITIONS = {
    "silver_matches": "silver_matches",
    "silver_participants": "silver_participants",
    "silver_units": "silver_units",
    "silver_unit_items": "silver_unit_items",
    "silver_traits": "silver_traits",
}


def _read(stem: str) -> str:
    return (_HERE / f"{stem}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [name.strip() for name in first[len("-- uses:"):].split(",") if name.strip()]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(stem: str) -> str:
    """The runnable SQL of ``<stem>.sql`` with its silver dependencies inlined."""
    text = _read(stem)
    uses = _uses(text)
    body = _strip_comments(text)
    if not uses:
        return body
    ctes = ",\n".join(f"{name} AS ({_strip_comments(_read(SILVER_DEFINITIONS[name]))})" for name in uses)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
