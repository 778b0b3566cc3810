"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

Each ``<query>.sql`` file is one statement over views named after the input
tables. A first line ``-- uses: a b`` prepends the shared fragments ``a.sql``
and ``b.sql`` (common table expressions), in that order; a later line
``-- uses-inline: c`` is replaced by fragment ``c.sql`` in place.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def query_sql(name: str) -> str:
    """The full SQL statement of query ``name``, shared fragments included."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    parts = []
    if first.startswith("-- uses:"):
        parts = [_text(f) for f in first[len("-- uses:") :].split()]
    else:
        rest = body
    lines = []
    for line in rest.splitlines():
        if line.startswith("-- uses-inline:"):
            lines.extend(_text(f) for f in line[len("-- uses-inline:") :].split())
        else:
            lines.append(line)
    return "\n".join(parts + lines)


def available() -> list[str]:
    """Names of the queries that have SQL (fragments excluded)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text(encoding="utf-8")
            if not text.startswith("-- Shared"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
