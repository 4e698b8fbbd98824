"""Reporting jobs against plain SQL, and the approximate ones against exact counts."""

from __future__ import annotations

import math

import pytest

from reelframe.plans import reports as P
from reelframe.plans import reports_sql as S
from tests.oracle import assert_matches, duck

CASES = [
    (P.movie_rating_summary, S.MOVIE_RATING_SUMMARY_SQL),
    (P.top_rated_movies, S.TOP_RATED_MOVIES_SQL),
    (P.year_summary, S.YEAR_SUMMARY_SQL),
    (P.user_activity, S.USER_ACTIVITY_SQL),
    (P.conflicting_ratings, S.CONFLICTING_RATINGS_SQL),
    (P.orphan_ratings, S.ORPHAN_RATINGS_SQL),
    (P.rating_histogram, S.RATING_HISTOGRAM_SQL),
    (P.heavy_hitter_movies, S.HEAVY_HITTER_MOVIES_SQL),
    (P.monthly_movie_counts, S.MONTHLY_MOVIE_COUNTS_SQL),
    (P.daily_active_sessions, S.DAILY_ACTIVE_SESSIONS_SQL),
    (P.shown_duplicates, S.SHOWN_DUPLICATES_SQL),
    (P.catalog_year_gaps, S.CATALOG_YEAR_GAPS_SQL),
    (P.session_timeline, S.SESSION_TIMELINE_SQL),
    (P.request_sessions, S.REQUEST_SESSIONS_SQL),
    (P.late_form_rows, S.LATE_FORM_ROWS_SQL),
    (P.raw_profile, S.RAW_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_tiny(spark, tiny, job, sql):
    assert_matches(job(spark, tiny), tiny, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_top_rated_with_a_low_bar_has_rows(spark, small):
    from reelframe.operators import stats as T

    rows = T.top_rated_movies(P.movie_rating_summary(spark, small), k=5, min_raters=1).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    means = [r.mean_rating for r in rows]
    assert means == sorted(means, reverse=True)


def test_approx_distinct_raters_within_bounds(spark, small):
    exact = dict(duck(small).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY movie_id").fetchall())
    got = {r.movieId: r.raters for r in P.approx_distinct_raters(spark, small).collect()}
    assert set(got) == set(exact)
    for movie, true in exact.items():
        if true <= 100:
            assert got[movie] == true
        else:
            assert abs(got[movie] - true) <= 0.05 * true


def test_approx_daily_users_within_bounds(spark, small):
    exact = dict(duck(small).execute(
        "SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) FROM movie_ratings GROUP BY 1"
    ).fetchall())
    got = {r.day: r.users for r in P.approx_daily_users(spark, small).collect()}
    assert set(got) == set(exact)
    for day, true in exact.items():
        assert abs(got[day] - true) <= 0.05 * true


def test_approx_quantiles_are_present_values_near_the_exact_rank(spark, odd):
    values = {}
    for movie, rating in duck(odd).execute(
        "SELECT movie_id, rating FROM movie_ratings WHERE isfinite(rating) AND rating BETWEEN 0.5 AND 5"
    ).fetchall():
        values.setdefault(movie, []).append(rating)
    got = {r.movieId: (r.q25, r.q50, r.q75) for r in P.approx_rating_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for movie, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, q in zip((0.25, 0.5, 0.75), got[movie]):
            assert q in vs
            want = math.ceil(p * n)
            lo = vs.index(q) + 1
            hi = n - vs[::-1].index(q)
            assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1


def test_bursts_end_after_more_than_thirty_minutes(spark):
    from datetime import datetime, timedelta

    from reelframe.operators.stats import request_sessions

    start = datetime(2026, 1, 5, 9, 50)
    gap, tick = timedelta(minutes=30), timedelta(microseconds=1)
    times = {
        "exactly": [start, start + gap],
        "just over": [start, start + gap + tick],
        "across hours": [start + k * gap for k in range(6)],
        "twice an hour": [start + timedelta(minutes=k) for k in (10, 11, 50, 51, 75, 140)],
    }
    rows = [(s, at, f"/{k % 2}") for s, all_ in times.items() for k, at in enumerate(all_)]
    found = request_sessions(spark.createDataFrame(rows, "session_id string, sent_at timestamp, route string")).collect()
    sizes = lambda s: [(r.requests, r.routes) for r in sorted(found, key=lambda r: r.first_at) if r.sessionId == s]
    assert sizes("exactly") == [(2, 2)] and sizes("just over") == [(1, 1), (1, 1)]
    assert sizes("across hours") == [(6, 2)]
    assert sizes("twice an hour") == [(2, 2), (3, 2), (1, 1)]


def test_profile_counts_odd_values_and_lists_columns_of_empty_tables(spark):
    from reelframe.operators import stats as T

    nan, schema = float("nan"), "`a.b` STRING, c STRING, x DOUBLE, n BIGINT, m BIGINT"
    rows = [("", "k", nan, 1, 1), (" \t", None, nan, 1, 2), (None, None, 0.0, None, 3), ("k", "K", -0.0, 1, 4), ("k", "k", None, 1, 4)]
    tables = {"full": spark.createDataFrame(rows, schema), "empty": spark.createDataFrame([], schema)}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in T.raw_profile(tables).collect()}
    assert got == {
        ("full", "a.b"): (5, 1, 2, 3), ("full", "c"): (5, 2, 0, 2), ("full", "x"): (5, 1, 0, 2),
        ("full", "n"): (5, 1, 0, 1), ("full", "m"): (5, 0, 0, 4),
        **{("empty", c): (0, 0, 0, 0) for c in ("a.b", "c", "x", "n", "m")},
    }


def test_profile_holds_no_more_for_a_value_in_a_wide_table(spark):
    from reelframe.operators import stats as T

    wide = spark.createDataFrame([], ", ".join(f"c{i} STRING" for i in range(20)))
    plan = T.raw_profile({"wide": wide})._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "HashAggregate(" in line]
    assert keys and all(len(k.split(", ")) <= 2 for k in keys)
