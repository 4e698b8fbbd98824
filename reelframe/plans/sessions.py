"""Session jobs over a data set folder: parsing forms, session state, request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.functions.parsing import lenient_int
from reelframe.operators import sessions as S
from reelframe.operators import timelines
from reelframe.plans.cleansing import csv_catalog
from reelframe.runtime import new_work_dir
from reelframe.sources.tables import append_new, read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def parsed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_form(_table(spark, data_dir, "form_log"))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per known session and movie."""
    return S.latest_ratings(parsed_form(spark, data_dir), _table(spark, data_dir, "web_sessions"))


def parse_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted rating fields turned into (seq, sessionId, movieId, rating, status)."""
    return parsed_form(spark, data_dir).drop("sent_at")


def session_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known session and movie, how often the rating was changed, with its first and last value."""
    return S.rating_changes(parsed_form(spark, data_dir), _table(spark, data_dir, "web_sessions"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known session's current rating per movie; the last submitted value wins."""
    return current_ratings(spark, data_dir)


def session_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map view of each known session's current ratings."""
    return S.session_rating_maps(current_ratings(spark, data_dir))


def submit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current ratings of each session, with year and title from the catalog."""
    return S.describe_ratings(current_ratings(spark, data_dir), csv_catalog(spark, data_dir))


def classify_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form entry classified as stop, skip, accept, out of range or invalid."""
    return S.classify_entries(_table(spark, data_dir, "form_log")).drop("field")


def accepted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the accepted entries before its first stop."""
    return S.accepted_entries(_table(spark, data_dir, "form_log"))


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.validate_requests(
        _table(spark, data_dir, "web_requests"),
        _table(spark, data_dir, "web_sessions"),
        parsed_form(spark, data_dir),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's outcome: served, new session, unknown session or no ratings."""
    return validated_requests(spark, data_dir).select("requestId", "route", "status")


def resolve_sessions(spark: SparkSession, data_dir: str, opened_path: str | None = None) -> DataFrame:
    """Every request with its session, new sessions opened for missing or unknown ids.

    The new sessions are recorded once in a table of their own at
    ``opened_path``, by default in a fresh folder under the checkpoint folder.
    """
    requests = _table(spark, data_dir, "web_requests")
    resolved = S.resolve_sessions(requests, _table(spark, data_dir, "web_sessions"))
    append_new(S.opened_sessions(requests, resolved), opened_path or new_work_dir(spark, "opened-sessions"), "session_id")
    return resolved


def shown_movies(spark: SparkSession, data_dir: str, recorded: tuple[str, ...] = ()) -> DataFrame:
    """The log of shown movies together with pages recorded since, by the tables that ``next_pages`` and ``request_pages`` append to."""
    shown = _table(spark, data_dir, "shown_log").select("seq", "session_id", "movie_id")
    for path in recorded:
        shown = shown.unionByName(spark.read.parquet(path).select("seq", "session_id", "movie_id"))
    return shown


def shown_history(spark: SparkSession, data_dir: str, recorded: tuple[str, ...] = ()) -> DataFrame:
    """Each session's shown movies in arrival order, recorded pages included."""
    return S.shown_history(shown_movies(spark, data_dir, recorded))


def unseen_counts(spark: SparkSession, data_dir: str, recorded: tuple[str, ...] = ()) -> DataFrame:
    """Per known session, how many catalog movies it has not been shown, neither in the log nor on recorded pages."""
    return S.unseen_counts(
        _table(spark, data_dir, "web_sessions"), shown_movies(spark, data_dir, recorded), csv_catalog(spark, data_dir)
    )


def hidden_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings that the listing hides because the movie is not in the catalog."""
    raw_ids = _table(spark, data_dir, "movie_meta").select(lenient_int("id").alias("movieId"))
    return S.hidden_ratings(current_ratings(spark, data_dir), csv_catalog(spark, data_dir), raw_ids)


def shown_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: movies shown, how many were rated, and the share rated."""
    return S.shown_conversion(_table(spark, data_dir, "shown_log"), current_ratings(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each step: created, shown, rated, recommended."""
    return S.session_funnel(
        _table(spark, data_dir, "web_sessions"),
        _table(spark, data_dir, "shown_log"),
        current_ratings(spark, data_dir),
        validated_requests(spark, data_dir),
    )


def attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted rating with the page request that it answers: the session's latest one before it."""
    return timelines.attributed_ratings(
        parsed_form(spark, data_dir), _table(spark, data_dir, "web_sessions"), _table(spark, data_dir, "web_requests")
    )


def peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions active at the same time on each day, and when that was."""
    return timelines.peak_sessions(_table(spark, data_dir, "web_requests"))
