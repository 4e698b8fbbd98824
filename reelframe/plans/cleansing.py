"""Cleansing jobs over a data set folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import cleanse as C
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources.tables import read_table


def _meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_meta")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed layout B catalog (movieId, year, title)."""
    return C.cleanse_csv_catalog(_meta(spark, data_dir), _ratings(spark, data_dir))


def csv_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed layout B ratings (userId, movieId, rating)."""
    raw = _ratings(spark, data_dir)
    return C.cleanse_csv_ratings(C.cleanse_csv_catalog(_meta(spark, data_dir), raw), raw)


def cleanse_delimited_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout A catalog lines split into id, release year and bare title."""
    return C.cleanse_delimited_catalog(read_table(spark, data_dir, "film_list"))


def cleanse_delimited_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout A rating lines, typed and unfiltered."""
    return C.cleanse_delimited_ratings(read_table(spark, data_dir, "film_votes"))


def cleanse_csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout B catalog: non-adult, dated, voted movies popular in the raw ratings."""
    return csv_catalog(spark, data_dir)


def cleanse_csv_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout B ratings restricted to the cleansed catalog and to 1-5 stars."""
    return csv_ratings(spark, data_dir)


def popular_items(spark: SparkSession, data_dir: str, above: int = C.MIN_RATINGS) -> DataFrame:
    """Movies with more than ``above`` raw rating rows."""
    return C.popular_items(_ratings(spark, data_dir), above)


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie in the cleansed layout B ratings."""
    raw = _ratings(spark, data_dir)
    return C.cleansed_rating_counts(C.cleanse_csv_catalog(_meta(spark, data_dir), raw), raw)


def type_csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw layout B catalog row with typed fields, before any filter."""
    return C.type_csv_catalog(_meta(spark, data_dir))


def catalog_drop_reasons(spark: SparkSession, data_dir: str, dropped_path: str | None = None) -> DataFrame:
    """How many raw catalog rows each cleansing rule removes, and how many are kept.

    The removed rows are written with their reason to a new table at
    ``dropped_path``, by default under the checkpoint folder.
    """
    reasons = materialize(C.catalog_reasons(_meta(spark, data_dir), _ratings(spark, data_dir)), "catalog-reasons")
    reasons.where("reason != 'kept'").write.parquet(dropped_path or new_work_dir(spark, "dropped-catalog"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def rating_drop_reasons(spark: SparkSession, data_dir: str, dropped_path: str | None = None) -> DataFrame:
    """How many raw rating rows are dropped as uncatalogued or out of range, and kept.

    The dropped rows are written with their reason to a new table at
    ``dropped_path``, by default under the checkpoint folder.
    """
    raw = _ratings(spark, data_dir)
    catalog = materialize(C.cleanse_csv_catalog(_meta(spark, data_dir), raw), "catalog")
    C.dropped_ratings(catalog, raw).write.parquet(dropped_path or new_work_dir(spark, "dropped-ratings"))
    return (
        C.rating_reasons(catalog, raw)
        .groupBy("reason")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed layout B catalog with one row per movie id."""
    return C.dedupe_catalog(csv_catalog(spark, data_dir))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ratings keeping only each user's latest rating of a movie."""
    raw = _ratings(spark, data_dir)
    return C.dedupe_ratings(C.cleanse_csv_catalog(_meta(spark, data_dir), raw), raw)
