"""Reference implementations of the named queries in DuckDB SQL.

The tests compare each query with the statement of the same name. A statement may reference the
input tables and, by name, any other statement in this package. Statements are written to be easy
to verify rather than to scale.
"""

import re
from importlib import resources

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION = re.compile(r"-- reading (\w+) as (\w+)")


def has_statement(name: str) -> bool:
    """Return whether this package contains a SQL statement with the given name."""
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs.

    A first-line directive such as ``-- reading logged_requests as raw_requests`` makes the
    dependencies read ``logged_requests`` wherever they reference ``raw_requests``.
    """
    sql = _text(name)
    substitutions = {
        relation: replacement for replacement, relation in _SUBSTITUTION.findall(sql)
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for relation in _RELATION.findall(query):
            source = substitutions.get(relation, relation)
            if relation not in ctes and has_statement(source):
                collect_dependencies(_text(source))
                ctes[relation] = _text(source)

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(
        f"{relation} AS (\n{query})" for relation, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
