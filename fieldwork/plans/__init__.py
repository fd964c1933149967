"""End-to-end jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, over tables registered by name.

    These statements are written for DuckDB and serve as an independent check of the
    Spark jobs; they are not used to run them.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
