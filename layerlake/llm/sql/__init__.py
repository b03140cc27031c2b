"""DuckDB reference queries that define the expected output of the corpus jobs of the same name.

Each query expects one view per input table. The tests compare job output against these queries.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement from ``<name>.sql``."""
    return (files(__name__) / f"{name}.sql").read_text()
