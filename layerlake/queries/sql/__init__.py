"""Reference DuckDB queries that define the expected output of the jobs with the same names.

Each input table must be registered as a view. The tests compare job output with these queries.
"""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by job name."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text()) for entry in sql_files
        )
    )
