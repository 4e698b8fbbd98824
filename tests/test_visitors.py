"""Visitors' ratings as training data, expiry of sessions, and recommendations judged on later ratings."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from reelframe.operators import visitors
from reelframe.plans import recommending, sessions
from reelframe.plans import sessions_sql as S
from reelframe.plans import visitors as P
from reelframe.sources.tables import read_table
from tests.oracle import assert_matches


def test_session_ids_stay_and_avoid_real_users(spark, scratch_dir):
    path = f"{scratch_dir}/users"
    named = lambda *names: spark.createDataFrame([(n,) for n in names], "sessionId STRING")
    raters = spark.createDataFrame([(-2,), (-5,), (7,), (-(2**40),)], "userId BIGINT")
    first = {r.sessionId: r.userId for r in visitors.session_users(named("b", "c", "c"), raters, path).collect()}
    assert first == {"b": -1, "c": -3}
    more = {r.sessionId: r.userId for r in visitors.session_users(named("a", "c", "d"), raters, path).collect()}
    assert more == first | {"a": -4, "d": -6}
    assert visitors.session_users(named(), raters, path).count() == 4


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_session_ages_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches(P.expire_sessions(spark, data_dir), data_dir, S.SESSION_AGES_SQL)


def test_expired_sessions_leave_nothing(spark, odd, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    now = datetime(2026, 2, 20, tzinfo=timezone.utc)
    ages = P.expire_sessions(spark, odd, first, "10 DAYS", now).collect()
    gone = {r.sessionId for r in ages if r.expired}
    assert gone and len(gone) < len(ages)
    for name in visitors.ACTIVE_AT:
        before = Counter(r for r in read_table(spark, odd, name).collect() if r.session_id not in gone)
        assert Counter(read_table(spark, first, name).collect()) == before
    assert {r.sessionId for r in sessions.latest_ratings(spark, first).collect()}.isdisjoint(gone)
    again = P.expire_sessions(spark, first, second, "10 DAYS", now).collect()
    assert sorted(again) == sorted(r for r in ages if not r.expired)


def test_a_session_idle_for_exactly_the_limit_stays(spark):
    now = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = [("edge", now - timedelta(days=30)), ("over", now - timedelta(days=30, microseconds=1)), ("now", now)]
    tables = {n: spark.createDataFrame(rows if n == "web_sessions" else [], f"session_id STRING, {at} TIMESTAMP") for n, at in visitors.ACTIVE_AT.items()}
    latest = spark.createDataFrame([], "sessionId STRING, movieId BIGINT, rating DOUBLE")
    found = visitors.session_ages(tables, latest, "30 DAYS", None)
    assert {r.sessionId: (r.expired, r.shown, r.ratings) for r in found.collect()} == {"edge": (False, 0, 0), "over": (True, 0, 0), "now": (False, 0, 0)}


def test_recommendations_are_judged_on_later_ratings(spark, small):
    found = recommending.evaluate_recommendations(spark, small).collect()
    assert [r.k for r in found] == [5, 10, 20] and found[0].users > 0
    for fewer, more in zip(found, found[1:]):
        assert fewer.model_hits <= more.model_hits and fewer.popular_hits <= more.popular_hits <= more.liked
