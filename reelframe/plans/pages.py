"""Paging and sampling jobs: what the service offers visitors to rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import sampling as M
from reelframe.operators import sessions as S
from reelframe.operators.ordering import positions_within
from reelframe.plans.cleansing import csv_catalog
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources.tables import append_new, read_table, table_exists

DEFAULT_SEED = 42
SHOWN_COLUMNS = ("seq", "session_id", "movie_id", "shown_at")


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded Bernoulli sample of about a tenth of the catalog."""
    return M.sample_fraction(csv_catalog(spark, data_dir), fraction, seed)


def sample_expected(spark: SparkSession, data_dir: str, size: int = 30, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded Bernoulli sample of the catalog with about ``size`` rows expected."""
    return M.sample_expected(csv_catalog(spark, data_dir), size, seed)


def browse_page(spark: SparkSession, data_dir: str, n: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random page of catalog movies; nothing is recorded."""
    return M.browse_page(csv_catalog(spark, data_dir), n, seed)


def next_pages(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = DEFAULT_SEED, page: int = 1, offered_path: str | None = None
) -> DataFrame:
    """A page of unseen catalog movies for every known session.

    The pages are appended as shown movies to the table at ``offered_path``, by
    default in a fresh folder under the checkpoint folder. Movies of lower page
    numbers stored there count as shown, so page 2 goes on where page 1 ended,
    and running one page again gives the same movies and appends nothing.
    """
    path = offered_path or new_work_dir(spark, "offered-pages")
    shown = read_table(spark, data_dir, "shown_log").select(*SHOWN_COLUMNS)
    if table_exists(spark, path):
        shown = shown.unionByName(spark.read.parquet(path).where(F.col("page") < page).select(*SHOWN_COLUMNS))
    catalog = materialize(csv_catalog(spark, data_dir), "catalog")
    pages = materialize(M.next_pages(catalog, read_table(spark, data_dir, "web_sessions"), shown, n, seed), "next-pages")
    append_new(offered_rows(pages, shown).withColumn("page", F.lit(page)), path, "page", "session_id", "movie_id")
    return pages


def request_pages(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = DEFAULT_SEED, store_dir: str | None = None
) -> DataFrame:
    """Every page request of the web log answered in order with movies its session has not been shown.

    Answers are kept as ``answers`` under ``store_dir``, by default a fresh folder
    under the checkpoint folder, and each request is answered once: a later run
    returns the stored answer, whatever the catalog holds by then, and counts its
    movies as shown. New sessions and offered movies follow from the answers, as
    ``opened_sessions`` and ``offered_movies``; the logs themselves are never rewritten.
    """
    store = (store_dir or new_work_dir(spark, "request-pages")).rstrip("/")
    stored = lambda name: spark.read.parquet(f"{store}/{name}") if table_exists(spark, f"{store}/{name}") else None
    asked = read_table(spark, data_dir, "web_requests").where(F.col("route") == S.ROUTE_LOAD)
    known = read_table(spark, data_dir, "web_sessions").select("session_id")
    shown = read_table(spark, data_dir, "shown_log").select("session_id", "movie_id")
    waiting = asked
    if (answered := stored("answers")) is not None:
        waiting = asked.join(answered.select(F.col("requestId").alias("request_id")), "request_id", "left_anti")
        known = known.unionByName(answered.where("isNew").select(F.col("sessionId").alias("session_id")))
        shown = shown.unionByName(answered.select(F.col("sessionId").alias("session_id"), F.explode("movieIds").alias("movie_id")))
    catalog = materialize(csv_catalog(spark, data_dir), "catalog")
    new = materialize(M.request_pages(catalog, S.resolve_sessions(waiting, known), shown, n, seed), "new-answers")
    answers = append_new(new, f"{store}/answers", "requestId")
    append_new(S.opened_sessions(asked, answers), f"{store}/opened_sessions", "session_id")
    offers = answers.select(F.col("requestId").alias("request_id"), F.col("sessionId").alias("session_id"), F.posexplode("movieIds").alias("place", "movie_id"))
    last = read_table(spark, data_dir, "shown_log").select("seq")
    if (offered := stored("offered_movies")) is not None:
        offers = offers.join(offered.select("request_id"), "request_id", "left_anti")
        last = last.unionByName(offered.select("seq"))
    base = F.coalesce(last.select(F.max("seq")).scalar(), F.lit(0))
    numbered = positions_within(offers.join(asked.select("request_id", "sent_at"), "request_id"), [], ["request_id", "place"], name="_n")
    rows = numbered.select((base + F.col("_n")).alias("seq"), "session_id", "movie_id", F.col("sent_at").alias("shown_at"), "request_id")
    materialize(rows, "new-offers").write.mode("append").parquet(f"{store}/offered_movies")
    return answers


def offered_rows(pages: DataFrame, shown_log: DataFrame, shown_at: F.Column | None = None) -> DataFrame:
    """Pages as rows of the shown table, with seq numbers after its current ones.

    Rows are appended in (session, movie) order within the batch; arrival
    order between sessions of one batch carries no meaning.
    """
    base = shown_log.select(F.max("seq")).scalar()
    numbered = positions_within(pages.select("sessionId", "movieId"), [], ["sessionId", "movieId"], name="_n")
    return numbered.select(
        (F.coalesce(base, F.lit(0)) + F.col("_n")).alias("seq"),
        F.col("sessionId").alias("session_id"),
        F.col("movieId").alias("movie_id"),
        (shown_at if shown_at is not None else F.current_timestamp()).alias("shown_at"),
    )


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as one JSON record per row."""
    return M.catalog_records(csv_catalog(spark, data_dir))
