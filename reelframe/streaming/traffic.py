"""Streaming jobs over the web logs and the rating feed whose results late rows still correct.

Each micro-batch is reduced to parts that can be joined in any order, and kept
in a log (see ``batch_log``). No row is ever dropped for being late, and no
state is held back for it: a late row changes what is read from the log. What
can be reported so far is stored with every batch; the functions named
``reported_...`` read it while the stream runs. Parameters are those of ``jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.operators import sessions as S
from reelframe.operators import timelines as T
from reelframe.operators.stats import utc_day, utc_hour_start
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources.tables import read_table, table_path
from reelframe.streaming.batch_log import BATCH_COLUMN, for_each_batch, read_log, run_available, stream_source, write_batch

REQUEST = "STRUCT<sent_at: TIMESTAMP, request_id: BIGINT, route: STRING>"
PARTS = f"sessionId STRING, first_at TIMESTAMP, last_at TIMESTAMP, requests BIGINT, last {REQUEST}"
VISITS = "sessionId STRING, first_at TIMESTAMP, last_at TIMESTAMP, requests BIGINT, exit_route STRING"
OFFERS = "seq BIGINT, sessionId STRING, movieId BIGINT, at TIMESTAMP"
RATED = "sessionId STRING, movieId BIGINT, at TIMESTAMP"
FOLLOWED = "seq BIGINT, rated BOOLEAN"
HOURLY = "hour_start TIMESTAMP, movieId BIGINT, n BIGINT"
CHARTS = "window_end TIMESTAMP, rank INT, movieId BIGINT, n BIGINT"


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return (work_dir or new_work_dir(spark, purpose)).rstrip("/")


def _up_to(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The log as it was after a batch, so that a batch run again sees what it saw at first."""
    return read_log(spark, path, schema).where(F.col(BATCH_COLUMN) <= batch_id)


# ------------------------------------------------------------ visits


def visit_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every visit of the web log with the route on which it ended; a visit ends with 30 minutes of silence.

    While the stream runs, each batch reports the visits that have ended by the
    latest request seen. A late request may lengthen a reported visit or join two.
    """
    work = _work(spark, work_dir, "visits")
    gap = F.expr(T.VISIT_GAP)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(T.part_visits(batch), f"{work}/parts", batch_id)
        parts = _up_to(spark, f"{work}/parts", PARTS, batch_id)
        latest = lambda df: df.agg(F.max("last_at")).first()[0]
        now, before = latest(parts), latest(parts.where(F.col(BATCH_COLUMN) < batch_id))
        if now is None:
            return
        ended = F.col("last_at") + gap < F.lit(now)
        due = ended & (F.col("last_at") + gap >= F.lit(before)) if before else ended
        sessions = parts.where((F.col(BATCH_COLUMN) == batch_id) | due).select("sessionId").distinct()
        visits = T.whole_visits(parts.join(sessions, "sessionId", "left_semi"))
        # A session without a finished visit is reported with nulls, which replaces what was reported of it before.
        write_batch(sessions.join(visits.where(ended), "sessionId", "left"), f"{work}/reports", batch_id)

    stream = stream_source(spark, source or table_path(data_dir, "web_requests"), max_files_per_trigger)
    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    return T.whole_visits(read_log(spark, f"{work}/parts", PARTS))


def reported_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    """The visits reported as ended so far, each session as its last report has it."""
    return _latest(read_log(spark, f"{work_dir.rstrip('/')}/reports", VISITS), "sessionId").where("first_at IS NOT NULL")


def _latest(log: DataFrame, key: str) -> DataFrame:
    """The rows that the last batch to report a key stored for it."""
    last = log.groupBy(key).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return log.join(last, [key, BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


# ------------------------------------------------------------ offers and ratings


def offer_followups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    sources: tuple[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per day, how many offered movies were followed by a rating within an hour, read from two streams at once.

    ``sources`` replaces the shown movies and the form fields. An offer looks for
    ratings seen so far, and a rating for offers seen so far, so it does not matter
    which comes first or how late; each side reads only the hours it can meet.
    """
    work = _work(spark, work_dir, "followups")
    shown, form = sources or (table_path(data_dir, "shown_log"), table_path(data_dir, "form_log"))
    web_sessions = read_table(spark, data_dir, "web_sessions")
    offers = stream_source(spark, shown, max_files_per_trigger).select(
        F.lit(True).alias("offer"), "seq", F.col("session_id").alias("sessionId"), F.col("movie_id").alias("movieId"), F.col("shown_at").alias("at")
    )
    ratings = S.parse_form(stream_source(spark, form, max_files_per_trigger)).where("status = 'ok'").select(
        F.lit(False).alias("offer"), "seq", "sessionId", "movieId", F.col("sent_at").alias("at")
    )

    def near(rows: DataFrame, others: DataFrame, back: str, ahead: str) -> DataFrame:
        """Rows that any of the others can meet in time."""
        low, high = others.agg(F.min("at") - F.expr(back), F.max("at") + F.expr(ahead)).first()
        return rows.where(F.col("at").between(F.lit(low), F.lit(high))) if low else rows.limit(0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("offer").drop("offer"), f"{work}/offers", batch_id)
        rated = batch.where("NOT offer").select("sessionId", "movieId", "at").distinct()
        write_batch(rated.join(S.known_sessions(web_sessions), "sessionId", "left_semi"), f"{work}/ratings", batch_id)
        all_offers, all_ratings = _up_to(spark, f"{work}/offers", OFFERS, batch_id), _up_to(spark, f"{work}/ratings", RATED, batch_id)
        now, earlier = F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id
        new_offers, new_ratings = (df.where(now).drop(BATCH_COLUMN) for df in (all_offers, all_ratings))
        old_offers = near(all_offers.where(earlier).drop(BATCH_COLUMN), new_ratings, "INTERVAL 60 MINUTES", "INTERVAL 0 MINUTES")
        met = T.followed_offers(new_offers, near(all_ratings.drop(BATCH_COLUMN), new_offers, "INTERVAL 0 MINUTES", "INTERVAL 60 MINUTES"))
        write_batch(met.unionByName(T.followed_offers(old_offers, new_ratings)), f"{work}/followed", batch_id)

    run_available(for_each_batch(offers.unionByName(ratings), handle), f"{work}/checkpoint")
    return reported_followups(spark, work)


def reported_followups(spark: SparkSession, work_dir: str) -> DataFrame:
    """Offers, and those followed by a rating, per day as far as both streams have been read."""
    work = work_dir.rstrip("/")
    followed = read_log(spark, f"{work}/followed", FOLLOWED).groupBy("seq").agg(F.max("rated").alias("rated"))
    offers = read_log(spark, f"{work}/offers", OFFERS).join(followed, "seq", "left")
    return offers.groupBy(utc_day("at").alias("day")).agg(
        F.count(F.lit(1)).alias("offers"), F.count("rated").alias("active"), F.count_if("rated").alias("rated")
    )


# ------------------------------------------------------------ charts


def count_spans(counts: DataFrame, hours: int) -> DataFrame:
    """How many ratings each movie has in the ``hours`` before a full hour: movieId, first, last, n.

    ``counts`` has (hour, movieId, n), hours numbered. A count holds for all full hours from
    first to last, so a movie has at most two rows for each hour in which it was rated.
    """
    change = lambda at, n: F.struct((F.col("hour") + at).alias("first"), n.alias("n"))
    changes = counts.select("movieId", F.inline(F.array(change(1, F.col("n")), change(hours + 1, -F.col("n")))))
    by_time = Window.partitionBy("movieId").orderBy("first")
    sums = changes.groupBy("movieId", "first").agg(F.sum("n").alias("n"))
    spans = sums.select("movieId", "first", (F.lead("first").over(by_time) - 1).alias("last"), F.sum("n").over(by_time).alias("n"))
    return spans.where("n > 0")


def top_at_every_end(spans: DataFrame, ends: DataFrame, k: int) -> DataFrame:
    """The k movies with the highest counts at each end, ties by movie id: end, rank, movieId, n.

    How many movies have each count tells which counts can reach a chart; only those movies are ranked.
    """
    at_ends = spans.select(F.explode(F.sequence("first", "last")).alias("end"), "movieId", "n")
    higher = Window.partitionBy("end").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    movies = at_ends.groupBy("end", "n").agg(F.count(F.lit(1)).alias("movies")).withColumn("above", F.coalesce(F.sum("movies").over(higher), F.lit(0)))
    bars = movies.where(F.col("above") < k).groupBy("end").agg(F.min("n").alias("bar")).join(ends, "end", "left_semi")
    order = Window.partitionBy("end").orderBy(F.col("n").desc(), "movieId")
    near = at_ends.join(F.broadcast(bars), "end").where("n >= bar")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def trending_movies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None, k: int = 10, hours: int = 24,
) -> DataFrame:
    """For every hour, the k movies with the most ratings in the ``hours`` before it, from the rating stream.

    A batch is counted by hour and movie, and then renews the charts that its hours belong to.
    """
    work = _work(spark, work_dir, "charts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(utc_hour_start("rated_at").alias("hour_start"), F.col("movie_id").alias("movieId")).agg(F.count(F.lit(1)).alias("n"))
        write_batch(counts, f"{work}/hourly", batch_id)
        hour = (F.unix_micros("hour_start") / T.HOUR).cast("bigint")
        log = _up_to(spark, f"{work}/hourly", HOURLY, batch_id).select(hour.alias("hour"), "movieId", "n", BATCH_COLUMN)
        new = log.where(F.col(BATCH_COLUMN) == batch_id).select("hour").distinct()
        renewed = new.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours)).alias("end")).distinct()
        read = renewed.select(F.explode(F.sequence(F.col("end") - hours, F.col("end") - 1)).alias("hour")).distinct()
        spans = materialize(count_spans(log.join(F.broadcast(read), "hour", "left_semi"), hours), "chart-counts")
        charts = top_at_every_end(spans, renewed, k)
        write_batch(charts.select(F.timestamp_micros(F.col("end") * T.HOUR).alias("window_end"), "rank", "movieId", "n"), f"{work}/charts", batch_id)

    stream = stream_source(spark, source or table_path(data_dir, "movie_ratings"), max_files_per_trigger)
    run_available(for_each_batch(stream, handle), f"{work}/checkpoint")
    return reported_charts(spark, work)


def reported_charts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest chart of every hour."""
    return _latest(read_log(spark, f"{work_dir.rstrip('/')}/charts", CHARTS), "window_end")
