"""Reference SQL statements, stored alongside the queries, that define their expected results.

Each statement is a single DuckDB ``SELECT`` over the source tables. It can declare dependencies on
other statements in a comment line that starts with ``-- uses:``.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlStatementRegistry:
    """Registry of statements under ``<package>/sql/`` in the library and any extra directories."""

    def __init__(self, *extra_dirs: Path):
        self._files = {
            file.stem: file
            for directory in (_PLANS_DIR, *extra_dirs)
            for file in directory.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return the statement as self-contained SQL, with all dependencies included as CTEs."""
        ctes = (
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._with_used(name).items()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _with_used(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text(encoding="utf-8")
        sql_by_name: dict[str, str] = {}
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                sql_by_name |= self._with_used(dependency)
        return sql_by_name | {name: sql}
