"""Ratings broken down by genre, release decade, time and popularity.

Ratings are counted by movie first, so that what follows works on sums and a hot
movie is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.genres import genre_names
from reelframe.operators.cleanse import cleanse_csv_catalog, valid_rating
from reelframe.operators.stats import SKETCH_LG_K, utc_day


def is_blank(text: str) -> F.Column:
    return F.col(text).isNull() | (F.trim(text) == "")


def malformed_genres(movie_meta: DataFrame) -> DataFrame:
    """Raw catalog rows whose genre list is there but cannot be read."""
    lists = movie_meta.where(~is_blank("genres")).select("genres").distinct()
    bad = lists.where(genre_names("genres").isNull())
    return movie_meta.join(bad, "genres", "left_semi")


def movie_genres(movie_meta: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Each cleansed movie once for each of its genres: movieId, genre, decade. A movie without any has genre null."""
    catalog = cleanse_csv_catalog(movie_meta, movie_ratings, more=("genres",))
    decade = (F.floor(F.min("year") / 10) * 10).cast("int")
    movies = catalog.groupBy("movieId").agg(decade.alias("decade"))
    lists = catalog.select("movieId", "genres").distinct().select("movieId", genre_names("genres").alias("genres"))
    genres = lists.select("movieId", F.explode("genres").alias("genre")).distinct()
    return movies.join(genres, "movieId", "left").select("movieId", "genre", "decade")


def genre_summary(genres: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Movies, ratings from 1 to 5, distinct raters and mean rating of every genre."""
    rated = movie_ratings.where(valid_rating("rating")).groupBy(F.col("movie_id").alias("movieId"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    by_user = genres.join(rated, "movieId").groupBy("genre", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = by_user.groupBy(F.col("genre").alias("_genre")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("raters"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
    movies = genres.groupBy("genre").agg(F.count_distinct("movieId").alias("movies"))
    none = F.lit(0).cast("bigint")
    return movies.join(found, F.col("genre").eqNullSafe(F.col("_genre")), "left").select(
        "genre", "movies", F.coalesce("n", none).alias("n"), F.coalesce("raters", none).alias("raters"), "mean_rating"
    )


def rating_cube(genres: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Ratings by genre, decade and month with all subtotals; raters are estimated from merged sketches.

    A movie with several genres counts in each, so totals over genres are taken
    from the movies themselves, not from the sums of their genres.
    """
    month = F.trunc(utc_day("rated_at"), "month").alias("month")
    monthly = movie_ratings.where(valid_rating("rating")).groupBy(F.col("movie_id").alias("movieId"), month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("raters")
    )
    sums = [F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating"), F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters")]
    by_genre = genres.join(monthly, "movieId")
    by_movie = genres.select("movieId", "decade").distinct().join(monthly, "movieId")
    g, d, m = F.col("genre"), F.col("decade"), F.col("month")
    inner = by_genre.groupingSets([[g, d, m], [g, d], [g, m], [g]], g, d, m).agg(*sums)
    outer = by_movie.cube("decade", "month").agg(*sums).where("n > 0")
    return inner.withColumn("all_genres", F.lit(False)).unionByName(
        outer.withColumns({"genre": F.lit(None).cast("string"), "all_genres": F.lit(True)})
    ).select("genre", "decade", "month", "all_genres", "n", "mean_rating", "raters")


def rolling_movie_means(movie_ratings: DataFrame, days: int = 30) -> DataFrame:
    """Number and mean of each movie's ratings from 1 to 5 over the last ``days`` days, for every day with any."""
    daily = movie_ratings.where(valid_rating("rating")).groupBy(F.col("movie_id").alias("movieId"), utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    recent = Window.partitionBy("movieId").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    summed = daily.select("movieId", "day", F.sum("n").over(recent).alias("n"), F.sum("total").over(recent).alias("total"))
    return summed.select("movieId", "day", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


def popularity_peers(summary: DataFrame) -> DataFrame:
    """Every rated movie next to the plain mean of the movies whose number of ratings is within 5% of its own.

    Movies are summed up by their number of ratings. With running sums over these
    numbers, the movies within a range are a difference of two of them. K
    different numbers take at least K * K / 2 ratings, so they are few.
    """
    rated = summary.where("n > 0")
    sizes = rated.groupBy("n").agg(F.count(F.lit(1)).alias("movies"), F.sum(F.col("mean_rating").cast("decimal(20,14)")).alias("means"))
    at = lambda place, kind, of, sign: [place.alias("place"), F.lit(kind).alias("kind"), of.alias("of"), F.lit(sign).alias("sign")]
    n, no = F.col("n"), F.lit(None)
    asked = sizes.select(*at(F.floor(n * 21 / 20), 1, n, 1)).unionAll(sizes.select(*at(F.ceil(n * 19 / 20) - 1, 1, n, -1)))
    rows = sizes.select(*at(n, 0, no.cast("bigint"), 0), "movies", "means").unionByName(asked, allowMissingColumns=True)
    upward = Window.orderBy("place", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("of", "sign", *[F.coalesce(F.sum(c).over(upward), F.lit(0)).alias(c) for c in ("movies", "means")]).where("of IS NOT NULL")
    signed = lambda c: F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))
    near = running.groupBy(F.col("of").alias("n")).agg(*[F.sum(signed(c)).alias(c) for c in ("movies", "means")])
    peers = F.col("movies") - 1
    mean = F.when(peers > 0, (F.col("means").cast("double") - F.col("mean_rating")) / peers)
    return rated.join(near, "n").select("movieId", "n", "mean_rating", peers.cast("bigint").alias("peers"), mean.alias("peer_mean"))


def rater_retention(movie_ratings: DataFrame) -> DataFrame:
    """How many of the users who began in a month rate again in each later month."""
    months = movie_ratings.groupBy("user_id").agg(F.collect_set(F.trunc(utc_day("rated_at"), "month")).alias("months"))
    cohorts = months.select(F.array_min("months").alias("cohort"), "months")
    size = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    active = cohorts.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    return active.join(size, "cohort").select("cohort", since, "size", "active", (F.col("active") / F.col("size")).alias("share"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Different rows whose number of copies differs, with the copies in ``new`` minus those in ``old`` as ``change``."""
    signed = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    return signed.groupBy(*old.columns).agg(F.sum("change").alias("change")).where("change != 0")


def with_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows after copies were added and removed as ``row_changes`` lists them."""
    counted = rows.withColumn("change", F.lit(1)).unionByName(changes)
    copies = counted.groupBy(*rows.columns).agg(F.sum("change").alias("copies")).where("copies > 0")
    return copies.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("copies")
