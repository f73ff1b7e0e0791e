"""The warehouse jobs and marts.

Every public job takes ``(spark, tables_dir, ...)``, where ``tables_dir`` holds
the input tables as ``<name>.parquet``, and returns a DataFrame.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, over the input tables as views.

    Used as an independent check of the Spark jobs: both run over the same
    tables and must return the same rows.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
