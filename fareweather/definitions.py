"""Reference definitions of each query in DuckDB SQL.

The statements live in ``sql/`` next to the query code. They are deliberately unoptimized, so they
serve as an independent check on the Spark plans. A first line of ``-- uses: a, b`` declares a
statement's dependencies; ``$name`` inlines another statement, evaluated over the tables in scope.
"""

from pathlib import Path
from string import Template

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the raw tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        template = Template(sql)
        inlined = {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
        ctes[cte_name] = template.safe_substitute(inlined)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
