"""Reports that break ratings down, and the differences between two published data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import breakdowns as B
from reelframe.plans.publishing import cleansed
from reelframe.plans.reports import movie_rating_summary
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources import published
from reelframe.sources.tables import read_table


def _catalog_and_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_meta"), read_table(spark, data_dir, "movie_ratings")


def genre_summary(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Movies, ratings, distinct raters and mean rating of every genre.

    Catalog rows with a malformed genre list are written to a new table at
    ``quarantine_path``, by default under the checkpoint folder.
    """
    meta, ratings = _catalog_and_ratings(spark, data_dir)
    B.malformed_genres(meta).write.parquet(quarantine_path or new_work_dir(spark, "malformed-genres"))
    return B.genre_summary(materialize(B.movie_genres(meta, ratings), "movie-genres"), ratings)


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by genre, release decade and month, with every subtotal."""
    meta, ratings = _catalog_and_ratings(spark, data_dir)
    return B.rating_cube(materialize(B.movie_genres(meta, ratings), "movie-genres"), ratings)


def rolling_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's mean rating over the last 30 days, for every day on which it was rated."""
    return B.rolling_movie_means(read_table(spark, data_dir, "movie_ratings"))


def popularity_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's mean rating next to that of the movies about as popular."""
    return B.popularity_peers(materialize(movie_rating_summary(spark, data_dir), "rating-summary"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who began rating in a month still rate in each later one."""
    return B.rater_retention(read_table(spark, data_dir, "movie_ratings"))


def dataset_changes(
    spark: SparkSession, data_dir: str, old_until: str = "2024-01-01", new_from: str = "2020-01-01", out_dir: str | None = None
) -> DataFrame:
    """What changed between the data set published from ratings before ``old_until`` and the one from ``new_from`` on.

    Both are published under ``out_dir`` as ``old`` and ``new``, by default in a fresh folder under the checkpoint
    folder. A copy of the old one, brought up to date from the changes alone, is stored beside them as ``updated``.
    """
    meta, ratings = _catalog_and_ratings(spark, data_dir)
    target = (out_dir or new_work_dir(spark, "dataset-versions")).rstrip("/")
    midnight = lambda day: F.timestamp_seconds(F.unix_date(F.to_date(F.lit(day))) * 86_400)
    parts = {"old": ratings.where(F.col("rated_at") < midnight(old_until)), "new": ratings.where(F.col("rated_at") >= midnight(new_from))}
    rows = {}
    for name, part in parts.items():
        published.publish_dataset(spark, *cleansed("B", meta, part), f"{target}/{name}")
        rows[name] = published.reloaded_rows(*published.load_published(spark, f"{target}/{name}"))
    changes = materialize(B.row_changes(rows["old"], rows["new"]), "changes")
    updated = B.with_changes(rows["old"], changes)  # not stored: each table below is made from its own rows only
    of = lambda table, schema: updated.where(F.col("table") == table).select(*[c.split()[0] for c in schema.split(", ")])
    published.publish_dataset(
        spark, of(published.CATALOG_NAME, published.CATALOG_SCHEMA), of(published.RATINGS_NAME, published.RATINGS_SCHEMA), f"{target}/updated"
    )
    return changes
