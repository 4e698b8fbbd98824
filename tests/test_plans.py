"""Physical plan choices that matter at scale: checked broadcast and per-group limits."""

from __future__ import annotations

import numpy as np
from reelframe.operators import sampling


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_vectors(spark, sessions: int, movies: int):
    rng = np.random.default_rng(5)
    cand = spark.createDataFrame(
        [(m, [float(v) for v in rng.normal(size=4)]) for m in range(movies)], "movieId BIGINT, features ARRAY<FLOAT>"
    )
    vecs = spark.createDataFrame(
        [(f"s{i}", [float(v) for v in rng.normal(size=4)]) for i in range(sessions)],
        "sessionId STRING, features ARRAY<DOUBLE>",
    )
    return vecs, cand


def test_seen_movies_are_removed_before_pages_become_rows(spark):
    # made-up logs: one session has seen all movies but two
    catalog = spark.createDataFrame([(m, 2000, f"t{m}") for m in range(50)], "movieId BIGINT, year INT, title STRING")
    shown = spark.createDataFrame([("a", m) for m in range(48)] * 2, "session_id STRING, movie_id BIGINT")
    pages = sampling.next_pages(catalog, spark.createDataFrame([("a",), ("b",)], "session_id STRING"), shown, n=5)
    assert "LeftAnti" not in plan_text(pages)
    rows = pages.collect()
    assert {r.movieId for r in rows if r.sessionId == "a"} == {48, 49}
    assert len({r.movieId for r in rows if r.sessionId == "b"}) == 5
