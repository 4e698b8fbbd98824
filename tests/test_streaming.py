"""Streaming jobs: fed in several files, stopped and restarted, equal to one run over the whole table."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelframe.plans import cleansing_sql, recommending, reports_sql, sessions_sql
from reelframe.streaming import jobs as J
from reelframe.streaming import traffic as V
from tests.oracle import assert_matches

PARTS = 4


def stage(spark, data_dir: str, table: str, order: str | None, scratch: str) -> list[str]:
    """Split a table into PARTS files in the given order (stored order if None); returns their paths."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    key = F.col(order) if order else F.monotonically_increasing_id()
    parts = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(key)))
    files = []
    for i in range(1, PARTS + 1):
        out = os.path.join(scratch, f"slice-{table}-{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return files


def feed(files: list[str], source: str) -> None:
    """Put files into the source folder, each with a later modification time than the last."""
    os.makedirs(source, exist_ok=True)
    for path in files:
        target = os.path.join(source, f"{len(os.listdir(source)):03d}.parquet")
        shutil.copy(path, target)
        now = time.time() + len(os.listdir(source))
        os.utime(target, (now, now))


def stopped_and_resumed(spark, job, data_dir, table, order, scratch):
    """Run the job on the first half of the files, then resume it after the rest arrive."""
    files = stage(spark, data_dir, table, order, scratch)
    source, work = os.path.join(scratch, f"source-{table}"), os.path.join(scratch, "work")
    feed(files[: PARTS // 2], source)
    job(spark, data_dir, work_dir=work, source=source, max_files_per_trigger=1).collect()
    feed(files[PARTS // 2 :], source)
    return job(spark, data_dir, work_dir=work, source=source, max_files_per_trigger=1)


CASES = [
    (J.stream_latest_ratings, "form_log", "seq", sessions_sql.LATEST_RATINGS_SQL),
    (J.stream_form_quarantine, "form_log", "seq", sessions_sql.FORM_QUARANTINE_SQL),
    (J.stream_shown_history, "shown_log", "seq", sessions_sql.STREAMED_SHOWN_HISTORY_SQL),
    (J.stream_rating_counts, "movie_ratings", None, reports_sql.STREAMED_RATING_COUNTS_SQL),
    (J.daily_rating_counts, "movie_ratings", None, reports_sql.DAILY_RATING_COUNTS_SQL),
    (J.hourly_route_counts, "web_requests", "request_id", reports_sql.HOURLY_ROUTE_COUNTS_SQL),
    (J.incremental_cleanse, "movie_ratings", None, cleansing_sql.CSV_RATINGS_SQL),
    (V.visit_outcomes, "web_requests", None, sessions_sql.VISITS_SQL),
    (V.trending_movies, "movie_ratings", None, reports_sql.TRENDING_MOVIES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,table,order,sql", CASES, ids=IDS)
def test_restarted_stream_equals_whole_table(spark, tiny, scratch_dir, job, table, order, sql):
    assert_matches(stopped_and_resumed(spark, job, tiny, table, order, scratch_dir), tiny, sql)


@pytest.mark.parametrize("job,table,order,sql", CASES, ids=IDS)
def test_restarted_stream_on_odd_rows(spark, odd, scratch_dir, job, table, order, sql):
    assert_matches(stopped_and_resumed(spark, job, odd, table, order, scratch_dir), odd, sql)


def test_daily_counts_keep_rows_however_late(spark, scratch_dir):
    # made-up feed: a day, then a row 29 days on, then more rows for the first day, one of them years later
    source = os.path.join(scratch_dir, "feed")
    batches = [
        [(1, 1, 4.0, "2024-01-01 10:00:00")],
        [(1, 2, 5.0, "2024-01-30 10:00:00")],
        [(2, 1, 1.0, "2024-01-01 11:00:00"), (3, 1, float("nan"), "2024-01-01 23:59:59")],
        [(1, 1, 3.0, "2026-05-05 00:00:00")],
        [(4, 1, 4.0, "2024-01-01 00:00:00")],
    ]
    files = []
    for i, rows in enumerate(batches):
        out = os.path.join(scratch_dir, f"batch-{i}")
        df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at STRING")
        df.select("user_id", "movie_id", "rating", F.to_timestamp("rated_at").alias("rated_at")).coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    feed(files, source)
    work = os.path.join(scratch_dir, "work")
    got = {
        str(r.day): (r.n, r.rated, r.mean_rating)
        for r in J.daily_rating_counts(spark, "", work_dir=work, source=source, max_files_per_trigger=1).collect()
    }
    assert got == {"2024-01-01": (4, 3, 3.0), "2024-01-30": (1, 1, 5.0), "2026-05-05": (1, 1, 3.0)}


def test_rerun_without_new_files_changes_nothing(spark, tiny, scratch_dir):
    files = stage(spark, tiny, "movie_ratings", None, scratch_dir)
    source, work = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "work")
    feed(files, source)
    J.stream_rating_counts(spark, tiny, work_dir=work, source=source).collect()
    again = J.stream_rating_counts(spark, tiny, work_dir=work, source=source)
    assert_matches(again, tiny, reports_sql.STREAMED_RATING_COUNTS_SQL)


def test_streamed_recommendations_equal_one_shot(spark, tiny, scratch_dir):
    streamed = stopped_and_resumed(spark, J.stream_recommendations, tiny, "form_log", "seq", scratch_dir).collect()
    once = recommending.recommend_sessions(spark, tiny).collect()

    def key(r):
        return (r.sessionId, r["rank"])

    got, want = sorted(streamed, key=key), sorted(once, key=key)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert (a.sessionId, a["rank"]) == (b.sessionId, b["rank"])
        assert abs(a.prediction - b.prediction) < 1e-6


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_followed_offers_from_two_streams(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    # stored order for one stream and the reverse for the other, so that each side is late at times
    shown, form = stage(spark, data_dir, "shown_log", None, scratch_dir), stage(spark, data_dir, "form_log", "seq", scratch_dir)[::-1]
    sources = tuple(os.path.join(scratch_dir, name) for name in ("shown", "form"))
    run = lambda: V.offer_followups(spark, data_dir, os.path.join(scratch_dir, "work"), sources, max_files_per_trigger=1)
    feed(shown[:3], sources[0])
    feed(form[:1], sources[1])
    halfway = run().collect()
    assert sum(r.offers for r in halfway) > 0 and all(r.rated <= r.active <= r.offers for r in halfway)
    feed(shown[3:], sources[0])
    feed(form[1:], sources[1])
    assert_matches(run(), data_dir, sessions_sql.OFFER_FOLLOWUPS_SQL)


def requests_feed(spark, scratch_dir, batches):
    """Made-up requests of session s: one file for each batch of (request_id, minute, route)."""
    files = []
    for i, rows in enumerate(batches):
        out = os.path.join(scratch_dir, f"requests-{i}")
        df = spark.createDataFrame(rows, "request_id BIGINT, minute INT, route STRING")
        at = F.timestamp_seconds(F.col("minute") * 60 + 1_767_225_600)
        df.select("request_id", F.lit("s").alias("session_id"), "route", at.alias("sent_at")).coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return files


def test_late_requests_correct_reported_visits(spark, scratch_dir):
    batches = [[(1, 0, "/"), (2, 10, "/a"), (3, 60, "/b")], [(4, 200, "/c")], [(5, 35, "/late")]]
    files, source, work = requests_feed(spark, scratch_dir, batches), os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "work")
    reports = []
    for file in files:
        feed([file], source)
        visits = V.visit_outcomes(spark, "", work_dir=work, source=source).collect()
        reports.append(sorted((r.requests, r.exit_route) for r in V.reported_visits(spark, work).collect()))
    assert reports == [[(2, "/a")], [(1, "/b"), (2, "/a")], [(4, "/b")]]  # the late one joins two visits
    assert sorted((r.requests, r.exit_route) for r in visits) == [(1, "/c"), (4, "/b")]


def test_chart_counts_hold_for_spans_of_hours(spark):
    # made-up counts: movie 1 is rated in hours 10 and 12, movie 2 in hour 11, and charts look 3 hours back
    counts = spark.createDataFrame([(10, 1, 1), (12, 1, 2), (11, 2, 1)], "hour BIGINT, movieId BIGINT, n BIGINT")
    spans = V.count_spans(counts, 3)
    assert sorted(map(tuple, spans.collect())) == [(1, 11, 12, 1), (1, 13, 13, 3), (1, 14, 15, 2), (2, 12, 14, 1)]
    ends = spark.createDataFrame([(12,), (13,), (14,)], "end BIGINT")
    best = V.top_at_every_end(spans, ends, 1).select("end", "rank", "movieId", "n")
    assert sorted(map(tuple, best.collect())) == [(12, 1, 1, 1), (13, 1, 1, 3), (14, 1, 1, 2)]
