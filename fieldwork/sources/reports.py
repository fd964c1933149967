"""Report files: CSV with a header and no index column, read back under the same schema.

Leading and trailing spaces, commas, doubled quotes and accents survive the round
trip because white-space trimming is off and quotes are escaped by doubling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def read_report(spark, path: str, schema) -> DataFrame:
    """Read a report folder written by ``write_report``."""
    return spark.read.csv(path, schema=schema, multiLine=True, **CSV_OPTIONS)


def write_report(df: DataFrame, path: str, order_by: Sequence[str], single_file: bool = True) -> DataFrame:
    """Write ``df`` ordered by ``order_by`` as CSV and return the rows read back from the file.

    ``single_file=True`` gives one CSV; the sort then runs in one task, so keep it for
    reports whose size is bounded, such as one row per run. Otherwise globally sorted
    part files are written in parallel (read back in order as one table).
    """
    out = df.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").csv(path, **CSV_OPTIONS)
    return read_report(df.sparkSession, path, df.schema)


def write_reports_by(df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Write one CSV folder per value of ``keys`` (``<key>=<value>/``) and read the rows back.

    Every task writes its own sorted file into each folder, so a frequent key is no bottleneck.
    """
    df.sortWithinPartitions(*keys, *order_by).write.mode("errorifexists").partitionBy(
        *keys
    ).csv(path, **CSV_OPTIONS)
    spark = df.sparkSession
    data_cols = [f for f in df.schema.fields if f.name not in keys]
    back = spark.read.csv(path, schema=StructType(data_cols + [df.schema[k] for k in keys]), multiLine=True, **CSV_OPTIONS)
    return back.select(*df.columns)
