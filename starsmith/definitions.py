"""Reference SQL definitions of job results.

Most jobs have a `sql/<job>.sql` file next to their code that defines the expected result in DuckDB
SQL, without optimizing for scale. These files document the business rules, and the tests validate
the jobs against them. Within a file, `$name` references the result of another definition.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def expand_sql_references(sql: str) -> str:
    """Replace every `$name` in a statement with that definition as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{get_definition_sql(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def get_definition_sql(name: str) -> str:
    """Return a self-contained query that computes a job's result from the source tables."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return expand_sql_references(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL definition named {name!r}")


def list_definition_names() -> list[str]:
    """List all definition names, including helpers referenced only by other definitions."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))
