"""Reporting jobs over a data set folder: ratings, catalog quality and web traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.operators import stats as T
from reelframe.plans.cleansing import csv_catalog
from reelframe.sources.tables import RAW_TABLES, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog movie: ratings, distinct raters and mean rating, with title and year."""
    return T.movie_rating_summary(csv_catalog(spark, data_dir), _t(spark, data_dir, "movie_ratings"))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 20, min_raters: int = 100) -> DataFrame:
    """The k best-rated catalog movies among those with at least min_raters raters."""
    return T.top_rated_movies(movie_rating_summary(spark, data_dir), k, min_raters)


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed ratings per release year: rows, movies and mean rating."""
    return T.year_summary(csv_catalog(spark, data_dir), _t(spark, data_dir, "movie_ratings"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw layout B user: rows, movies, mean valid rating, first and last time."""
    return T.user_activity(_t(spark, data_dir, "movie_ratings"))


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie pairs rated more than once, with their values."""
    return T.conflicting_ratings(_t(spark, data_dir, "movie_ratings"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows whose movie is missing from the raw catalog, per layout and movie."""
    a = T.orphan_ratings(
        _t(spark, data_dir, "film_votes"),
        T.lenient_catalog_ids(_t(spark, data_dir, "film_list"), "movie_id"),
        "A",
    )
    b = T.orphan_ratings(
        _t(spark, data_dir, "movie_ratings"),
        T.lenient_catalog_ids(_t(spark, data_dir, "movie_meta"), "id"),
        "B",
    )
    return a.unionByName(b)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values of both raw layouts with their row counts and validity."""
    a = T.rating_histogram(_t(spark, data_dir, "film_votes"), "A", 1.0)
    b = T.rating_histogram(_t(spark, data_dir, "movie_ratings"), "B", 0.5)
    return a.unionByName(b)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie of the raw ratings."""
    return T.approx_distinct_raters(_t(spark, data_dir, "movie_ratings"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of valid ratings per movie."""
    return T.approx_rating_quantiles(_t(spark, data_dir, "movie_ratings"))


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with at least 1% of all raw rating rows."""
    return T.heavy_hitter_movies(_t(spark, data_dir, "movie_ratings"))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day of the raw ratings."""
    return T.approx_daily_users(_t(spark, data_dir, "movie_ratings"))


def monthly_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings per movie per UTC month, with running totals."""
    return T.monthly_movie_counts(_t(spark, data_dir, "movie_ratings"))


def daily_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and known, unknown and anonymous sessions per UTC day."""
    return T.daily_active_sessions(_t(spark, data_dir, "web_requests"), _t(spark, data_dir, "web_sessions"))


def shown_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies shown to the same session more than once."""
    return T.shown_duplicates(_t(spark, data_dir, "shown_log"))


def catalog_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout A titles whose trailing year is missing or malformed."""
    return T.catalog_year_gaps(_t(spark, data_dir, "film_list"))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's requests, shown movies and form fields in one ordered list."""
    return T.session_timeline(
        _t(spark, data_dir, "web_requests"), _t(spark, data_dir, "shown_log"), _t(spark, data_dir, "form_log")
    )


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's requests split into bursts of activity."""
    return T.request_sessions(_t(spark, data_dir, "web_requests"))


def late_form_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form fields that arrived after a field sent later than them."""
    return T.late_form_rows(_t(spark, data_dir, "form_log"))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blank texts and distinct values of every raw column."""
    return T.raw_profile({name: _t(spark, data_dir, name) for name in RAW_TABLES})
