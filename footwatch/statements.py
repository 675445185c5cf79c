"""Plain SQL statements of what the reports and jobs return, in DuckDB's dialect.

They are written for clarity rather than scale, with joins where the operators avoid them, and the
tests compare the two. Each lives in a ``.sql`` file beside the code that it describes, assumes the
default run date, and may use the terms in ``definitions.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEFINITIONS_PATH = _PACKAGE_DIR / "definitions.sql"


def list_statement_files() -> dict[str, Path]:
    """The file of each statement, by the name of its report or job."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _DEFINITIONS_PATH
    }


def prepend_definitions(query: str) -> str:
    """A query with the shared terms put in front, ready to run over the source tables."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """The complete statement of a report or job."""
    return prepend_definitions(list_statement_files()[name].read_text(encoding="utf-8"))
