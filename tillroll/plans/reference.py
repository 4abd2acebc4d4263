"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names, and over the shared views in ``sql/views``.  The
tests run it next to the Spark job and compare the two results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


def _shared_views(sql: str, found: dict[str, str]) -> dict[str, str]:
    """The shared views that ``sql`` reads, each after those that it reads itself."""
    for path in sorted((SQL_FOLDER / "views").glob("*.sql")):
        if path.stem not in found and re.search(rf"\b{path.stem}\b", sql):
            view = path.read_text()
            found = {**_shared_views(view, found), path.stem: view}
    return found


def reference_sql(name: str) -> str:
    report = (SQL_FOLDER / f"{name}.sql").read_text()
    if not (views := _shared_views(report, {})):
        return report
    own = re.sub(r"\A(--.*\n)*WITH\s", ",\n", report)  # the report's own parts follow the shared views
    return "WITH " + ",\n".join(f"{view} AS (\n{sql})" for view, sql in views.items()) + f"\n{own}"


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
