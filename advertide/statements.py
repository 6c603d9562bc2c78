"""Reference SQL queries, in DuckDB's dialect, for the jobs that return exact results.

Each is stored next to its job as ``<job>.sql`` and builds on ``definitions.sql``. They are written
for clarity and share no code with the jobs, so the tests use them to cross-check job output.
"""

from pathlib import Path
from types import ModuleType

import advertide

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def prepend_definitions(query: str) -> str:
    """Prepend the shared definitions to a query, so that it runs on views of the input tables."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_statements(package: ModuleType) -> dict[str, str]:
    """Load a package's reference queries as executable SQL, keyed by job name."""
    return {
        path.stem: prepend_definitions(path.read_text(encoding="utf-8"))
        for path in sorted(Path(package.__file__).parent.rglob("*.sql"))
        if path != _DEFINITIONS_PATH
    }


def load_library_statements() -> dict[str, str]:
    """Load the reference query for every job in this library that has one."""
    return load_statements(advertide)
