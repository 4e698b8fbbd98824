"""The raw tables of a data set: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs of the ratings service: layout A (text dump), layout B (CSV dump)
# and the web service's logs.
LAYOUT_A = ("film_list", "film_votes")
LAYOUT_B = ("movie_meta", "movie_ratings")
WEB_LOGS = ("web_sessions", "web_requests", "shown_log", "form_log")
RAW_TABLES = LAYOUT_A + LAYOUT_B + WEB_LOGS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be opened at path; only its footer is read."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False
    return True


def append_new(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Append the rows whose keys the table at path lacks, and return the whole table.

    Appending the same rows again adds nothing, so a job that failed half way,
    or is run twice, leaves each row once. Nothing stored is ever rewritten.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        rows = rows.join(stored, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys], "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at the path, and not for another fault."""
    return error.getCondition() == "PATH_NOT_FOUND"
