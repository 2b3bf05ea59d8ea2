"""Reference DuckDB SQL for some of the corpus queries. Tests validate the Spark results against it."""

from pathlib import Path


def get_sql_definition(query_name: str) -> str:
    """Return the reference SQL for a function in :mod:`tillstar.llm.queries`. It expects views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
