"""DuckDB SQL stating the expected result of queries that plain SQL can express; used by the tests."""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map query name to the text of its ``<name>.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
