"""Reference queries in DuckDB SQL, used to verify the output of some jobs.

Each file is named after its job and reads the input tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
