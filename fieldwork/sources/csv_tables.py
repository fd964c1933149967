"""Rating and catalogue tables from header CSV under explicit schemas.

Fields may hold commas, doubled quotes and accents; nothing is trimmed, so titles
keep trailing spaces byte for byte. Reads stay splittable (no multi-line mode), so
large CSV files are read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators.ratings import RATING_COLUMNS, invalid_reason

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV under ``schema``; unparsable fields become null."""
    return spark.read.csv(path, schema=schema, **CSV_OPTIONS)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV readable by ``read_csv_table``."""
    df.write.mode("errorifexists").csv(path, **{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})


def ingest_ratings(spark: SparkSession, ratings_path: str, movies_path: str, out_dir: str) -> DataFrame:
    """Read ratings and movies CSV, quarantine invalid ratings with a reason, write clean tables.

    Clean ratings are the distinct valid rows (exact repeats collapse; rows that
    differ in any column stay). Returns the clean ratings as written.
    """
    ratings = read_csv_table(spark, ratings_path, RATINGS_SCHEMA)
    movies = read_csv_table(spark, movies_path, MOVIES_SCHEMA)
    checked = ratings.withColumn("reason", invalid_reason())
    checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS).distinct().write.mode("errorifexists").parquet(
        f"{out_dir}/ratings"
    )
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    movies.write.mode("errorifexists").parquet(f"{out_dir}/movies")
    return spark.read.parquet(f"{out_dir}/ratings")
