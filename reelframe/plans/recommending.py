"""Model jobs: fit factors, score, fold sessions in, and recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.parsing import is_finite
from reelframe.operators import factors as M
from reelframe.operators import sessions as S
from reelframe.operators.cleanse import (
    cleanse_csv_catalog,
    cleanse_csv_ratings,
    cleanse_delimited_catalog,
    cleanse_delimited_ratings,
    cleansed_rating_counts,
    valid_rating,
)
from reelframe.operators.evaluation import compare_with_popular
from reelframe.plans.sessions import current_ratings, parsed_form, validated_requests
from reelframe.runtime import materialize
from reelframe.sources.published import load_published
from reelframe.sources.tables import read_table


def cleansed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The layout B catalog and ratings the model is trained on.

    The catalog (one row per catalog entry) is written once and read back:
    the ratings, the candidates and the titles of the results all use it, and
    it rests on a popularity count over every raw rating.
    """
    raw = read_table(spark, data_dir, "movie_ratings")
    catalog = materialize(cleanse_csv_catalog(read_table(spark, data_dir, "movie_meta"), raw), "catalog")
    return catalog, cleanse_csv_ratings(catalog, raw)


def rating_counts(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    """Rows of each movie in the cleansed ratings, counted before they meet the catalog and written once."""
    return materialize(cleansed_rating_counts(catalog, read_table(spark, data_dir, "movie_ratings")), "candidate-counts")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known session's usable ratings: (sessionId, movieId, rating)."""
    return S.session_profiles(current_ratings(spark, data_dir))


def busiest_session(profile_rows: DataFrame) -> str | None:
    """The session with the most profile rows (ties: smallest id), used when none is named."""
    top = (
        profile_rows.groupBy("sessionId")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("sessionId").asc())
        .limit(1)
        .collect()
    )
    return top[0].sessionId if top else None


def session_profile(spark: SparkSession, data_dir: str, session_id: str | None) -> DataFrame:
    """(movieId, rating) of one session; the busiest one when no id is given."""
    rows = profiles(spark, data_dir)
    chosen = session_id if session_id is not None else busiest_session(rows)
    return rows.where(F.col("sessionId") == F.lit(chosen)).select("movieId", "rating")


def fit_factors(spark: SparkSession, data_dir: str, blocks: int = M.BLOCKS) -> DataFrame:
    """User and item factors fitted to the cleansed ratings."""
    _, ratings = cleansed(spark, data_dir)
    return M.factor_table(M.fit_als(ratings, blocks=blocks))


def holdout_rmse(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Accuracy of the factor model on a seeded held-out share of the cleansed ratings.

    One row: train_rows, test_rows, scored_rows, rmse and baseline_rmse (the
    error of always predicting the mean training rating), so model quality
    can be followed as the data grows.
    """
    _, ratings = cleansed(spark, data_dir)
    return M.holdout_errors(ratings, test_fraction)


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, since: str = "2024-01-01", blocks: int = M.BLOCKS
) -> DataFrame:
    """Whether recommendations find more of the movies that users like later than a list of the most-rated movies.

    The model is trained on the ratings before ``since`` (UTC) and judged on the others.
    """
    raw = read_table(spark, data_dir, "movie_ratings")
    catalog = cleanse_csv_catalog(read_table(spark, data_dir, "movie_meta"), raw)
    ratings = raw.where(valid_rating("rating")).select(
        F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating", "rated_at"
    )
    ratings = materialize(ratings.join(catalog, "movieId", "left_semi"), "dated-ratings")
    earlier = F.col("rated_at") < F.timestamp_seconds(F.unix_date(F.to_date(F.lit(since))) * 86_400)
    return compare_with_popular(ratings.where(earlier), ratings.where(~earlier), blocks=blocks)


def score_pairs(spark: SparkSession, data_dir: str, blocks: int = M.BLOCKS) -> DataFrame:
    """Every cleansed rating with the fitted model's prediction."""
    _, ratings = cleansed(spark, data_dir)
    return M.score_pairs(M.fit_als(ratings, blocks=blocks), ratings)


def fold_in_profile(
    spark: SparkSession, data_dir: str, session_id: str | None = None, blocks: int = M.BLOCKS
) -> DataFrame:
    """Session vectors folded in against fixed item factors; all sessions when none is named."""
    _, ratings = cleansed(spark, data_dir)
    rows = profiles(spark, data_dir)
    if session_id is not None:
        rows = rows.where(F.col("sessionId") == F.lit(session_id))
    return M.fold_in(rows, M.item_vectors(M.fit_als(ratings, blocks=blocks)))


def candidate_items(
    spark: SparkSession, data_dir: str, session_id: str | None = None, above: int = M.CANDIDATE_MIN_RATINGS
) -> DataFrame:
    """Movies with more than ``above`` rating rows, counting the session's own profile rows."""
    _, ratings = cleansed(spark, data_dir)
    profile = session_profile(spark, data_dir, session_id)
    rows = ratings.select("movieId").unionByName(profile.select("movieId"))
    return M.candidate_counts(rows).where(F.col("n") > above)


def recommend(
    spark: SparkSession, data_dir: str, session_id: str | None = None, k: int = 20, blocks: int = M.BLOCKS
) -> DataFrame:
    """Top k for one session by refitting with its profile added; an empty profile gives no rows."""
    catalog, ratings = cleansed(spark, data_dir)
    profile = materialize(session_profile(spark, data_dir, session_id), "profile")
    if profile.isEmpty():
        return spark.createDataFrame([], "rank INT, movieId BIGINT, title STRING, year INT, prediction DOUBLE")
    counts = rating_counts(spark, data_dir, catalog)
    return M.recommend_refit(catalog, ratings, profile, k, blocks=blocks, counts=counts)


def recommend_published(
    spark: SparkSession,
    published_dir: str,
    given: list[tuple[int, float]],
    k: int = 40,
    fmt: str = "parquet",
    blocks: int = M.BLOCKS,
) -> DataFrame:
    """Top k of a published data set for a visitor who hands over their ratings as (movieId, rating)."""
    if not given:
        raise ValueError("recommending needs at least one rating")
    catalog, ratings = load_published(spark, published_dir, fmt)
    return M.recommend_refit(catalog, ratings, spark.createDataFrame(given, "movieId BIGINT, rating DOUBLE"), k, blocks=blocks)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10, blocks: int = M.BLOCKS) -> DataFrame:
    """The k popular movies most like each movie, by the angle between their factors."""
    catalog, ratings = cleansed(spark, data_dir)
    return M.similar_items(M.fit_als(ratings, blocks=blocks), rating_counts(spark, data_dir, catalog), k)


def tune_factors(spark: SparkSession, data_dir: str, blocks: int = M.BLOCKS) -> DataFrame:
    """Held-out error of the factor model for several ranks and regularisations, the best one marked."""
    _, ratings = cleansed(spark, data_dir)
    return M.compare_settings(materialize(ratings, "ratings"), blocks=blocks)


def recommend_sessions(spark: SparkSession, data_dir: str, k: int = 20, blocks: int = M.BLOCKS) -> DataFrame:
    """Top k for every session with ratings from one fit and per-session fold-in."""
    catalog, ratings = cleansed(spark, data_dir)
    model, counts = M.fit_als(ratings, blocks=blocks), rating_counts(spark, data_dir, catalog)
    return M.recommend_sessions(catalog, ratings, profiles(spark, data_dir), k, model=model, counts=counts)


def recommend_delimited(spark: SparkSession, data_dir: str, k: int = 20, blocks: int = M.BLOCKS) -> DataFrame:
    """As recommend_sessions, with the layout A catalog and a model trained on the layout A ratings."""
    catalog = cleanse_delimited_catalog(read_table(spark, data_dir, "film_list"))
    ratings = cleanse_delimited_ratings(read_table(spark, data_dir, "film_votes"))
    return M.recommend_sessions(catalog, ratings, profiles(spark, data_dir), k, model=M.fit_als(ratings, blocks=blocks))


def recommend_unrated(spark: SparkSession, data_dir: str, k: int = 20, blocks: int = M.BLOCKS) -> DataFrame:
    """As recommend_sessions, never offering a movie the session has a rating for."""
    catalog, ratings = cleansed(spark, data_dir)
    return M.recommend_sessions(
        catalog,
        ratings,
        profiles(spark, data_dir),
        k,
        exclude=current_ratings(spark, data_dir),
        model=M.fit_als(ratings, blocks=blocks),
        counts=rating_counts(spark, data_dir, catalog),
    )


def request_recommendations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k for every served recommend request, from the session's ratings as of the request.

    A session's rating of a movie at the request's time is its latest 'ok'
    form value sent no later than the request; values outside 1 to 5 count
    as withdrawn. One fit serves every request, and each request's vector is
    folded in from the ratings in force when it was sent.
    """
    catalog, ratings = cleansed(spark, data_dir)
    asks = (
        validated_requests(spark, data_dir)
        .where((F.col("route") == S.ROUTE_RECOMMEND) & (F.col("status") == "ok"))
        .select(F.col("requestId").alias("askId"), "sessionId", F.col("sent_at").alias("at"))
    )
    r = F.col("rating")
    versions = M.rating_versions(parsed_form(spark, data_dir).where(F.col("status") == "ok")).where(
        is_finite(r) & (r >= 1.0) & (r <= 5.0)
    )
    recs = M.recommend_as_of(catalog, ratings, versions, asks, k, counts=rating_counts(spark, data_dir, catalog))
    return recs.join(asks.select("askId", "sessionId"), "askId").select(
        F.col("askId").alias("requestId"), "sessionId", "rank", "movieId", "title", "year", "prediction"
    )
