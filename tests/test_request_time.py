"""Ratings in force at a request's time, and the fold-in from them, against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

RANK = 4
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up form values: (seq, sessionId, movieId, rating, minute sent). Session
# "a" has a late arrival (seq 4 sent before seq 3), a tie in sent time, and a
# withdrawn value (9.0); "b" rates a movie without a vector; "c" asks before
# rating anything.
FORM = [
    (1, "a", 1, 4.0, 0),
    (2, "a", 2, 2.0, 5),
    (3, "a", 1, 5.0, 10),
    (4, "a", 1, 1.0, 8),
    (5, "a", 3, 3.0, 10),
    (6, "a", 3, 4.0, 10),
    (7, "a", 2, 9.0, 20),
    (8, "b", 4, 5.0, 1),
    (9, "b", 99, 3.0, 2),
    (10, "b", 5, 1.0, 30),
    (11, "c", 5, 2.0, 50),
    (12, "a", 2, 3.0, 30),
    (13, "a", 1, 2.0, 60),
    (14, "a", 4, 5.0, 200),
    (15, "a", 3, 9.0, 239),
]
# Asks at and between the moments values change, on both sides of full hours, and in hours without
# a change: one per (id, session, minute).
ASKS = [
    (100, "a", -1), (101, "a", 0), (102, "a", 5), (103, "a", 8), (104, "a", 9), (105, "a", 10),
    (106, "a", 20), (107, "a", 25), (108, "a", 30), (109, "b", 1), (110, "b", 2), (111, "b", 40),
    (112, "c", 10), (113, "c", 50), (114, "a", 10),
    (115, "a", 59), (116, "a", 60), (117, "a", 130), (118, "a", 199), (119, "a", 239), (120, "a", 240), (121, "b", 500),
]


def in_force_now(session: str, minute: int) -> dict[int, float]:
    """The highest-seq value per movie among those sent by then, valid values only."""
    best: dict[int, tuple[int, float]] = {}
    for seq, s, movie, rating, sent in FORM:
        if s == session and sent <= minute and (movie not in best or seq > best[movie][0]):
            best[movie] = (seq, rating)
    return {m: r for m, (_, r) in best.items() if 1.0 <= r <= 5.0}


@pytest.fixture(scope="module")
def item_table():
    rng = np.random.default_rng(11)
    return {m: rng.normal(size=RANK) for m in range(1, 6)}


def test_requests_after_the_last_form_row_match_session_recommendations(spark, small):
    from pyspark.sql import functions as F

    from reelframe.plans import recommending as R
    from reelframe.sources.tables import read_table

    by_request = R.request_recommendations(spark, small)
    last_form = read_table(spark, small, "form_log").groupBy(F.col("session_id").alias("sessionId")).agg(
        F.max("sent_at").alias("last_sent")
    )
    sent = read_table(spark, small, "web_requests").select(F.col("request_id").alias("requestId"), "sent_at")
    late = (
        by_request.join(sent, "requestId").join(last_form, "sessionId")
        .where(F.col("sent_at") >= F.col("last_sent"))
        .select("requestId", "sessionId", "rank", "movieId", "prediction")
        .collect()
    )
    assert late
    per_session = {(r.sessionId, r["rank"]): r for r in R.recommend_sessions(spark, small).collect()}
    for r in late:
        once = per_session[(r.sessionId, r["rank"])]
        assert once.movieId == r.movieId
        assert abs(once.prediction - r.prediction) < 1e-6

    rows = by_request.collect()
    per_request: dict[int, list] = {}
    for r in rows:
        per_request.setdefault(r.requestId, []).append(r)
    for got in per_request.values():
        got.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
        preds = [r.prediction for r in got]
        assert preds == sorted(preds, reverse=True)
