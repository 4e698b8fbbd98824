"""Cleansing of the two raw layouts into a catalog and a ratings table.

Layout A is a text dump: catalog lines whose title carries the release year,
and rating lines that pass through unfiltered. Layout B is a CSV dump: a dirty
catalog that is typed leniently and filtered, and ratings restricted to the
surviving catalog and to the 1-5 star range.

Nothing is deduplicated unless a function says so: a catalog id listed twice
gives two catalog rows and doubles that movie's cleansed ratings.

Scale notes. The ratings table is the big one and one movie can hold a large
share of it. Counts per movie use partial (map-side) aggregation, so a hot
movie costs one row per task before the shuffle. Reports that only need
per-movie totals aggregate the ratings first and join the small per-movie
result to the catalog, instead of joining every rating row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.parsing import lenient_bool, lenient_int
from reelframe.functions.titles import release_year, strip_year, title_year

CATALOG_COLUMNS = ("movieId", "year", "title")
RATINGS_COLUMNS = ("userId", "movieId", "rating")

# Cleansing thresholds of layout B: strictly more than this many votes and raw
# rating rows, and ratings from 1 to 5 stars inclusive.
MIN_VOTES = 10
MIN_RATINGS = 10
LOWEST_RATING = 1.0
HIGHEST_RATING = 5.0

# The order in which catalog rules are applied; a row gets the first it fails.
CATALOG_REASONS = ("bad_id", "no_year", "adult", "few_votes", "unpopular", "kept")


# ---------------------------------------------------------------- layout A


def cleanse_delimited_catalog(film_list: DataFrame) -> DataFrame:
    """Layout A catalog: ids that are lenient 32-bit integers, year split off the title."""
    movie_id = lenient_int("movie_id", "int")
    return film_list.where(movie_id.isNotNull()).select(
        movie_id.cast("bigint").alias("movieId"),
        title_year("title").alias("year"),
        strip_year("title").alias("title"),
    )


def cleanse_delimited_ratings(film_votes: DataFrame) -> DataFrame:
    """Layout A ratings: typed and passed through, nulls, orphans and repeats included."""
    return film_votes.select(
        F.col("user_id").cast("bigint").alias("userId"),
        F.col("movie_id").cast("bigint").alias("movieId"),
        F.col("rating").cast("double").alias("rating"),
    )


# ---------------------------------------------------------------- layout B


def type_csv_catalog(movie_meta: DataFrame, *more: str) -> DataFrame:
    """Every raw layout B catalog row with lenient typed fields, before any filter; ``more`` names raw columns to keep."""
    return movie_meta.select(
        F.col("id").alias("raw_id"),
        lenient_int("id", "bigint").alias("movieId"),
        release_year("release_date").alias("year"),
        lenient_bool("adult").alias("adult"),
        lenient_int("vote_count", "bigint").alias("votes"),
        F.col("title"),
        *more,
    )


def raw_rating_counts(movie_ratings: DataFrame) -> DataFrame:
    """Rows per movie over the raw ratings, repeats and invalid values included."""
    return movie_ratings.groupBy(F.col("movie_id").alias("movieId")).agg(
        F.count(F.lit(1)).alias("n")
    )


def popular_items(movie_ratings: DataFrame, above: int = MIN_RATINGS) -> DataFrame:
    """Movies with more than ``above`` raw rating rows, and that row count."""
    return raw_rating_counts(movie_ratings).where(F.col("n") > above)


def _catalog_rules(typed: DataFrame, min_votes: int) -> dict[str, F.Column]:
    return {
        "bad_id": F.col("movieId").isNull(),
        "no_year": F.col("year").isNull(),
        "adult": F.coalesce(F.col("adult"), F.lit(True)),
        "few_votes": F.coalesce(F.col("votes") <= min_votes, F.lit(True)),
    }


def cleanse_csv_catalog(
    movie_meta: DataFrame,
    movie_ratings: DataFrame,
    min_votes: int = MIN_VOTES,
    min_ratings: int = MIN_RATINGS,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Layout B catalog: dated, non-adult, voted movies that are popular in the raw ratings.

    Each qualifying row is kept, so repeated rows and ids stay repeated. The
    popularity test is a semi-join against per-movie counts, which never
    multiplies catalog rows. ``more`` names raw columns to keep.
    """
    typed = type_csv_catalog(movie_meta, *more)
    rules = _catalog_rules(typed, min_votes)
    keep = ~(rules["bad_id"] | rules["no_year"] | rules["adult"] | rules["few_votes"])
    popular = popular_items(movie_ratings, min_ratings).select("movieId")
    return typed.where(keep).join(popular, "movieId", "left_semi").select(*CATALOG_COLUMNS, *more)


def catalog_reasons(
    movie_meta: DataFrame,
    movie_ratings: DataFrame,
    min_votes: int = MIN_VOTES,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Every raw catalog row with the first cleansing rule it fails, or 'kept'.

    The dropped rows form the catalog's quarantine; the 'kept' rows equal
    ``cleanse_csv_catalog``.
    """
    typed = type_csv_catalog(movie_meta)
    rules = _catalog_rules(typed, min_votes)
    popular = popular_items(movie_ratings, min_ratings).select(
        "movieId", F.lit(True).alias("_popular")
    )
    reason = F.when(rules["bad_id"], "bad_id")
    for name in ("no_year", "adult", "few_votes"):
        reason = reason.when(rules[name], name)
    reason = reason.when(F.col("_popular").isNull(), "unpopular").otherwise("kept")
    return (
        typed.join(popular, "movieId", "left")
        .withColumn("reason", reason)
        .drop("_popular")
    )


def valid_rating(rating: F.Column | str, lo: float = LOWEST_RATING, hi: float = HIGHEST_RATING) -> F.Column:
    """A rating that is a number from lo to hi inclusive; NaN and null fail."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(~F.isnan(r) & (r >= lo) & (r <= hi), F.lit(False))


def cleanse_csv_ratings(
    catalog: DataFrame,
    movie_ratings: DataFrame,
    lo: float = LOWEST_RATING,
    hi: float = HIGHEST_RATING,
) -> DataFrame:
    """Layout B ratings joined to every catalog row of their movie, then kept from lo to hi.

    A movie listed twice in the catalog doubles its ratings. The range filter
    is pushed below the join, so only valid rows are shuffled. The catalog side
    is one row per catalog row; adaptive execution broadcasts it when it is
    small and splits a hot movie's partition otherwise.
    """
    ratings = movie_ratings.where(valid_rating("rating", lo, hi)).select(
        F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating"
    )
    return ratings.join(catalog.select("movieId"), "movieId").select(*RATINGS_COLUMNS)


def catalog_copies(catalog: DataFrame) -> DataFrame:
    """How many catalog rows each movie id has: one row per distinct id."""
    return catalog.groupBy("movieId").agg(F.count(F.lit(1)).alias("copies"))


def cleansed_rating_counts(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Rows per movie in the cleansed ratings, computed without materialising them.

    Valid raw rows are counted per movie first (partial aggregation), then
    multiplied by the movie's number of catalog rows, which is exactly how many
    times the cleansing join repeats each of them.
    """
    valid = (
        movie_ratings.where(valid_rating("rating"))
        .groupBy(F.col("movie_id").alias("movieId"))
        .agg(F.count(F.lit(1)).alias("valid"))
    )
    return valid.join(catalog_copies(catalog), "movieId").select(
        "movieId", (F.col("valid") * F.col("copies")).alias("n")
    )


def rating_reasons(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and reason: 'not_catalogued', 'out_of_range' or 'kept'.

    Raw rows are aggregated per (movie, in range) before meeting the catalog's
    distinct ids, so the join sees one or two rows per movie, not every rating.
    """
    per_movie = movie_ratings.groupBy(
        F.col("movie_id").alias("movieId"), valid_rating("rating").alias("in_range")
    ).agg(F.count(F.lit(1)).alias("rows"))
    known = catalog.select("movieId").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), "not_catalogued")
        .when(~F.col("in_range"), "out_of_range")
        .otherwise("kept")
    )
    return per_movie.join(known, "movieId", "left").select(
        "movieId", reason.alias("reason"), "rows"
    )


def dropped_ratings(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Every raw rating row that cleansing drops, with all its columns and the reason, as in ``rating_reasons``."""
    known = catalog.select(F.col("movieId").alias("movie_id")).distinct()
    unknown = movie_ratings.join(known, "movie_id", "left_anti").withColumn("reason", F.lit("not_catalogued"))
    invalid = movie_ratings.where(~valid_rating("rating")).join(known, "movie_id", "left_semi")
    return unknown.unionByName(invalid.withColumn("reason", F.lit("out_of_range")))


def latest_per_pair(movie_ratings: DataFrame) -> DataFrame:
    """The raw row with the greatest rated_at per (user, movie).

    Ties on rated_at take the greatest rating, NaN counting as greatest, which
    is Spark's ordering of doubles. A max over a (time, rating) struct is a
    plain partial aggregation, so repeats collapse before the shuffle.
    """
    return movie_ratings.groupBy(
        F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId")
    ).agg(F.max(F.struct("rated_at", "rating")).alias("_latest")).select(
        "userId", "movieId", F.col("_latest.rating").alias("rating")
    )


def dedupe_ratings(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Cleansed ratings with one row per (user, movie): the latest raw rating, if in range."""
    latest = latest_per_pair(movie_ratings).where(valid_rating("rating"))
    ids = catalog.select("movieId").distinct()
    return latest.join(ids, "movieId", "left_semi").select(*RATINGS_COLUMNS)


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One catalog row per movie id; year and title always come from the same input row.

    The kept row is the smallest (title, year) pair, nulls last, so the choice
    is repeatable.
    """
    smallest = F.min_by(
        F.struct("year", "title"),
        F.struct(F.col("title").isNull(), "title", F.col("year").isNull(), "year"),
    )
    return catalog.groupBy("movieId").agg(smallest.alias("_row")).select(
        "movieId", "_row.year", "_row.title"
    )
