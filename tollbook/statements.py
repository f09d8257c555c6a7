"""Reference implementations of the named queries in plain SQL.

The statements live in the `sql` folder next to each package's queries and run on DuckDB, against
views named after the input tables. They favour clarity over speed, and the tests compare the Spark
jobs with them. A `-- uses: a, b` directive on the first line includes other statements as CTEs;
`a as cdr_pool` substitutes `a` for that input table in all subsequent CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Return the full SQL for a statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        header = sql.partition("\n")[0]
        for entry in (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else ()
        ):
            dependency, _, alias = entry.strip().partition(" as ")
            add_cte(dependency)
            if alias:
                ctes.setdefault(alias, f"SELECT * FROM {dependency}\n")
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
