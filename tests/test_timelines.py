"""Nearest rows in time and active sessions, on small made-up timelines with ties and hour edges."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelframe.operators import timelines as T

START = datetime(2026, 1, 5, 9, 0)
TICK = timedelta(microseconds=1)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_equals_looking_at_every_fact(spark, later):
    draw = random.Random(3)
    # times on a coarse grid, so that many are equal and many lie on the edge of an hour
    moment = lambda: START + timedelta(minutes=20 * draw.randrange(40)) + draw.choice([-1, 0, 0, 1]) * TICK
    events = [(k, draw.choice("abc"), moment()) for k in range(300)]
    facts = [(k, draw.choice("ab"), moment()) for k in range(60)]
    kind = "id BIGINT, who STRING, at TIMESTAMP"
    found = T.nearest(spark.createDataFrame(events, kind), spark.createDataFrame(facts, kind), ["who"], "at", F.struct("at", "id"), "fact", later)
    got = {r.id: r.fact and (r.fact["at"], r.fact["id"]) for r in found.collect()}
    pick, fits = (min, lambda a, b: a >= b) if later else (max, lambda a, b: a <= b)
    assert got == {k: pick([(t, f) for f, w, t in facts if w == who and fits(t, at)], default=None) for k, who, at in events}


def peaks(spark, requests):
    rows = [(k, s, at, "/") for k, (s, at) in enumerate(requests)]
    found = T.peak_sessions(spark.createDataFrame(rows, "request_id BIGINT, session_id STRING, sent_at TIMESTAMP, route STRING"))
    return sorted((str(r.day), r.peak, r.peak_at) for r in found.collect())


def test_peaks_count_both_ends_of_an_activity(spark):
    half = timedelta(minutes=30)
    assert peaks(spark, [("a", START), ("b", START + half)]) == [("2026-01-05", 2, START + half)]
    assert peaks(spark, [("a", START), ("b", START + half + TICK)]) == [("2026-01-05", 1, START)]
    assert peaks(spark, []) == [] and peaks(spark, [(None, START)]) == []


def test_activity_past_midnight_counts_on_both_days(spark):
    late, midnight = datetime(2026, 1, 5, 23, 45), datetime(2026, 1, 6)
    assert peaks(spark, [("a", late)]) == [("2026-01-05", 1, late), ("2026-01-06", 1, midnight)]
    assert peaks(spark, [("a", midnight - timedelta(minutes=30) - TICK)]) == [("2026-01-05", 1, midnight - timedelta(minutes=30) - TICK)]
