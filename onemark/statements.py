"""Reference SQL implementations of the queries, in DuckDB's dialect.

A query's statement is ``sql/<query>.sql`` in the query's own package. It is written for clarity,
not for scale, and the tests compare the Spark job against it. Statements may refer by name to the
shared CTEs in ``onemark/sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def statement_for(query: Callable) -> str | None:
    """Return the query's reference SQL with the CTEs it depends on, or None if it has no SQL."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return with_definitions(path.read_text("utf-8")) if path.is_file() else None


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs that the statement references, in dependency order."""
    shared_ctes = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in (files("onemark") / "sql").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
