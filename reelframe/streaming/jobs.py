"""Streaming jobs over the logs and the rating feed.

Each job reads its input table as a Structured Streaming source, processes it
in micro-batches with a checkpoint, and keeps its result in exactly-once batch
logs (see ``batch_log``). Rerunning a job with the same ``work_dir`` resumes
from its checkpoint: only input that arrived since is processed. The returned
DataFrame is the current state read from the logs.

Each function takes (spark, data_dir) like every other job. ``source``
replaces the input table with another Parquet file or folder of the same
columns (new files are picked up on the next run), ``work_dir`` names where
checkpoints and logs live (a fresh folder under the session's checkpoint
folder by default), and ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.parsing import decimal_number, is_finite
from reelframe.operators import cleanse as C
from reelframe.operators import factors as M
from reelframe.operators import sessions as S
from reelframe.operators.stats import utc_day, utc_hour_start
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources.tables import read_table, table_exists, table_path
from reelframe.streaming.batch_log import (
    BATCH_COLUMN,
    for_each_batch,
    read_log,
    run_available,
    stream_source,
    write_batch,
)

LATEST_SCHEMA = "sessionId STRING, movieId BIGINT, rating DOUBLE, seq BIGINT"
QUARANTINE_SCHEMA = "seq BIGINT, sessionId STRING, field STRING, entered STRING, reason STRING"
COUNTS_SCHEMA = "movieId BIGINT, n BIGINT, last_rated_at TIMESTAMP"
DAILY_SCHEMA = "day DATE, n BIGINT, rated BIGINT, total DOUBLE"
HOURLY_SCHEMA = "hour_start TIMESTAMP, route STRING, session_id STRING, n BIGINT"
SHOWN_SCHEMA = "sessionId STRING, items ARRAY<STRUCT<seq: BIGINT, movie_id: BIGINT>>"
WAITING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
COUNTED_SCHEMA = "movieId BIGINT, n BIGINT"
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE"
RECS_SCHEMA = "sessionId STRING, rank INT, movieId BIGINT, title STRING, year INT, prediction DOUBLE"
TOUCHED_SCHEMA = "sessionId STRING"


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return (work_dir or new_work_dir(spark, purpose)).rstrip("/")


def _source(data_dir: str, table: str, source: str | None) -> str:
    return source or table_path(data_dir, table)


# ------------------------------------------------------------ form fields


def run_form_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Stream form fields into the session ratings log and the quarantine log.

    Per micro-batch, accepted fields of known sessions are reduced to the
    highest seq per (session, movie) and merged into the ratings log; every
    other field goes to the quarantine log with its reason.
    """
    work = _work(spark, work_dir, "form-stream")
    known = S.known_sessions(read_table(spark, data_dir, "web_sessions")).withColumn("_known", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_form(batch).join(known, "sessionId", "left")
        accepted = parsed.where((F.col("status") == "ok") & F.col("_known").isNotNull())
        latest = accepted.groupBy("sessionId", "movieId").agg(
            F.max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
        )
        write_batch(latest, f"{work}/ratings", batch_id)
        write_batch(quarantine_rows(batch, known), f"{work}/quarantine", batch_id)

    stream = stream_source(spark, _source(data_dir, "form_log", source), max_files_per_trigger)
    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    return work


def quarantine_rows(form: DataFrame, known: DataFrame) -> DataFrame:
    """Form rows that do not end as an accepted rating, with the reason."""
    considered = S.is_rating_field("field") & F.col("entered").isNotNull()
    movie_id = S.field_movie_id("field")
    parses = movie_id.isNotNull() & is_finite(decimal_number("entered"))
    rows = form.select(
        "seq", F.col("session_id").alias("sessionId"), "field", "entered",
        F.coalesce(considered, F.lit(False)).alias("_considered"),
        F.coalesce(parses, F.lit(False)).alias("_parses"),
    ).join(known, "sessionId", "left")
    reason = (
        F.when(~F.col("_considered"), "not_rating")
        .when(~F.col("_parses"), "rejected")
        .when(F.col("_known").isNull(), "unknown_session")
    )
    return rows.select("seq", "sessionId", "field", "entered", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def latest_from_log(log: DataFrame) -> DataFrame:
    """Current rating per (session, movie): the highest seq over all batches."""
    return log.groupBy("sessionId", "movieId").agg(F.max_by("rating", "seq").alias("rating"))


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each known session's latest rating per movie, kept current from the form stream."""
    work = run_form_stream(spark, data_dir, work_dir, source, max_files_per_trigger)
    return latest_from_log(read_log(spark, f"{work}/ratings", LATEST_SCHEMA))


def stream_form_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Form fields from the stream that are not ratings, are malformed, or come from unknown sessions."""
    work = run_form_stream(spark, data_dir, work_dir, source, max_files_per_trigger)
    return read_log(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


# ------------------------------------------------------------ rating feed


def _latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values stored by the most recent batch that updated it."""
    latest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_rating_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running rows per movie and latest rated_at over the rating stream, late rows included.

    A streaming aggregation in update mode keeps one state row per movie in
    the checkpointed state store and emits only the movies a batch changed.
    """
    work = _work(spark, work_dir, "rating-counts")
    stream = stream_source(spark, _source(data_dir, "movie_ratings", source), max_files_per_trigger)
    counts = stream.groupBy(F.col("movie_id").alias("movieId")).agg(
        F.count(F.lit(1)).alias("n"), F.max("rated_at").alias("last_rated_at")
    )
    run_available(
        for_each_batch(counts, lambda b, i: write_batch(b, f"{work}/counts", i), "update"),
        f"{work}/checkpoint",
    )
    return _latest_per_key(read_log(spark, f"{work}/counts", COUNTS_SCHEMA), ["movieId"], ["n", "last_rated_at"])


def daily_rating_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ratings per UTC day from the stream, late rows included however late.

    Each micro-batch is reduced to sums per day; the log of these sums is added
    up on reading, so no state waits for late rows and none is lost.
    """
    work = _work(spark, work_dir, "daily-ratings")
    stream = stream_source(spark, _source(data_dir, "movie_ratings", source), max_files_per_trigger)
    valid = C.valid_rating("rating", 0.5, 5.0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(utc_day("rated_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(valid, 1)).alias("rated"),
            F.sum(F.when(valid, F.col("rating").cast("double"))).alias("total"),
        )
        write_batch(sums, f"{work}/daily", batch_id)

    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    days = read_log(spark, f"{work}/daily", DAILY_SCHEMA).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("n", "rated", "total")]
    )
    return days.select("day", "n", "rated", F.try_divide("total", "rated").alias("mean_rating"))


# ------------------------------------------------------------ web logs


def hourly_route_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests and distinct sessions per route and UTC hour, late requests in their own hour.

    Each micro-batch is pre-aggregated to (hour, route, session) counts; the
    hourly totals and distinct sessions are one aggregation over that log, so
    no state has to be kept for hours that may still receive late rows.
    """
    work = _work(spark, work_dir, "hourly-routes")
    stream = stream_source(spark, _source(data_dir, "web_requests", source), max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(utc_hour_start("sent_at").alias("hour_start"), "route", "session_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        write_batch(partial, f"{work}/hourly", batch_id)

    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    log = read_log(spark, f"{work}/hourly", HOURLY_SCHEMA)
    return log.groupBy("hour_start", "route").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count_distinct("session_id").alias("sessions")
    )


def stream_shown_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each session's shown movie ids in seq order, appended batch by batch from the stream."""
    work = _work(spark, work_dir, "shown-history")
    stream = stream_source(spark, _source(data_dir, "shown_log", source), max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.groupBy(F.col("session_id").alias("sessionId")).agg(
            F.collect_list(F.struct("seq", "movie_id")).alias("items")
        )
        write_batch(pages, f"{work}/shown", batch_id)

    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    log = read_log(spark, f"{work}/shown", SHOWN_SCHEMA)
    merged = log.groupBy("sessionId").agg(F.array_sort(F.flatten(F.collect_list("items"))).alias("_items"))
    shown = F.transform("_items", lambda i: i["movie_id"])
    return merged.select(
        "sessionId", shown.alias("shown"), F.size(F.array_distinct(shown)).cast("bigint").alias("distinct_shown")
    )


# ------------------------------------------------------------ published data set


def incremental_cleanse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Published layout B ratings kept equal to a full cleanse as rating increments arrive.

    An increment reads its own rows and what the one before it left: the rows
    counted so far for each movie that passes the static catalog rules, and the
    waiting ratings of those not popular enough yet. A movie waits with few
    ratings by definition, so neither grows with the feed. Ratings of catalogued
    movies are published, which includes the waiting ones of a movie that has
    just entered the catalog.
    """
    work = _work(spark, work_dir, "incremental-cleanse")
    meta = read_table(spark, data_dir, "movie_meta")
    typed = C.type_csv_catalog(meta)
    rules = (
        typed.movieId.isNotNull() & typed.year.isNotNull()
        & F.coalesce(~typed.adult, F.lit(False)) & F.coalesce(typed.votes > C.MIN_VOTES, F.lit(False))
    )
    eligible = materialize(typed.where(rules).select(*C.CATALOG_COLUMNS), "eligible-movies")

    def left_by(table: str, schema: str, batch_id: int) -> DataFrame:
        return read_log(spark, f"{work}/{table}", schema).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
        added = C.raw_rating_counts(rows).join(eligible, "movieId", "left_semi")
        counts = left_by("counts", COUNTED_SCHEMA, batch_id - 1).unionByName(added)
        write_batch(counts.groupBy("movieId").agg(F.sum("n").alias("n")), f"{work}/counts", batch_id)
        popular = left_by("counts", COUNTED_SCHEMA, batch_id).where(F.col("n") > C.MIN_RATINGS)
        catalog = eligible.join(popular, "movieId", "left_semi")
        write_batch(catalog, f"{work}/catalog", batch_id)
        ratings = left_by("waiting", WAITING_SCHEMA, batch_id - 1).unionByName(rows.where(C.valid_rating("rating")))
        write_batch(C.cleanse_csv_ratings(catalog, ratings), f"{work}/ratings", batch_id)
        unpopular = eligible.join(popular, "movieId", "left_anti").select(F.col("movieId").alias("movie_id"))
        write_batch(ratings.join(unpopular, "movie_id", "left_semi"), f"{work}/waiting", batch_id)

    stream = stream_source(spark, _source(data_dir, "movie_ratings", source), max_files_per_trigger)
    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    return read_log(spark, f"{work}/ratings", RATINGS_SCHEMA).drop(BATCH_COLUMN)


# ------------------------------------------------------------ recommendations


def saved_model(path: str, ratings: DataFrame) -> ALSModel:
    """The factor model at path, fitted and saved there on the first call."""
    if not table_exists(ratings.sparkSession, f"{path}/itemFactors"):
        M.fit_als(ratings).write().overwrite().save(path)
    return ALSModel.load(path)


def stream_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, k: int = 20,
) -> DataFrame:
    """Each session's top k recommendations, refreshed whenever its form fields arrive.

    The factor model is fitted once to the cleansed ratings before the stream
    starts, and kept in ``work_dir``, so that a resumed stream goes on with it. Each micro-batch merges its accepted fields into the session
    ratings log, then folds in and ranks again only the sessions it touched.
    The result per session comes from the last batch that touched it, so
    after the whole stream it equals the one-shot recommendations for every
    session.
    """
    work = _work(spark, work_dir, "stream-recommendations")
    raw = read_table(spark, data_dir, "movie_ratings")
    catalog = materialize(C.cleanse_csv_catalog(read_table(spark, data_dir, "movie_meta"), raw), "catalog")
    ratings = C.cleanse_csv_ratings(catalog, raw)
    counts = materialize(C.cleansed_rating_counts(catalog, raw), "candidate-counts")
    model = saved_model(f"{work}/model", ratings)
    known = S.known_sessions(read_table(spark, data_dir, "web_sessions")).withColumn("_known", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_form(batch).join(known, "sessionId", "left")
        accepted = parsed.where((F.col("status") == "ok") & F.col("_known").isNotNull())
        latest = accepted.groupBy("sessionId", "movieId").agg(
            F.max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
        )
        write_batch(latest, f"{work}/ratings", batch_id)
        touched = latest.select("sessionId").distinct()
        write_batch(touched, f"{work}/touched", batch_id)
        current = latest_from_log(
            read_log(spark, f"{work}/ratings", LATEST_SCHEMA).where(F.col(BATCH_COLUMN) <= batch_id)
        ).join(touched, "sessionId", "left_semi")
        recs = M.recommend_sessions(catalog, ratings, S.session_profiles(current), k, model=model, counts=counts)
        write_batch(recs, f"{work}/recommendations", batch_id)

    stream = stream_source(spark, _source(data_dir, "form_log", source), max_files_per_trigger)
    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    last_touch = read_log(spark, f"{work}/touched", TOUCHED_SCHEMA).groupBy("sessionId").agg(
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    recs = read_log(spark, f"{work}/recommendations", RECS_SCHEMA)
    return recs.join(last_touch, ["sessionId", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)
