"""DuckDB SQL equivalents of the queries, written against views named after the input tables."""

from pathlib import Path
from string import Template

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def equivalent_sql(query_name: str) -> str:
    """Return the SQL statement for ``query_name`` with all fragments expanded."""
    return expand_sql_fragments(
        (_SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with the contents of ``sql/parts/<name>.sql``."""
    template = Template(sql.strip())
    fragments = {
        name: equivalent_sql(f"parts/{name}") for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
