"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldwork.session import run_folder

# Lets Spark delete the shuffle files of a query as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder, and read from there.

    What follows starts from these files: a lost executor costs their reading, not the
    work before them, and several readers share one computation. The shuffle files behind
    them are of no more use and go at once, so a job of many steps needs no more disk than
    its largest step.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
