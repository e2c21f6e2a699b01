"""DuckDB reference implementations of the corpus queries, used to verify results in tests.

They favour clarity over speed and assume that `doc_id` is unique.
"""

from importlib.resources import files


def corpus_sql(name: str) -> str:
    """Load a self-contained SQL statement that reads views named after the corpus tables."""
    return files("tillroll.llm").joinpath("sql", f"{name}.sql").read_text("utf-8")
