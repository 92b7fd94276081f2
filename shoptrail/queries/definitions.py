"""Reference SQL for the queries, used to validate results on a single machine.

The files use the DuckDB dialect and refer to the input tables by name. A ``$other``
placeholder expands to the query in ``other.sql``, wrapped as a subquery.
"""

from collections.abc import Sequence
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"


def load_sql(name: str, search_dirs: Sequence[Path] = ()) -> str:
    """Load ``<name>.sql`` and expand its placeholders, checking ``search_dirs`` before ``SQL_DIR``."""
    candidate_paths = (directory / f"{name}.sql" for directory in search_dirs)
    path = next(filter(Path.exists, candidate_paths), SQL_DIR / f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_sql(identifier, search_dirs)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
