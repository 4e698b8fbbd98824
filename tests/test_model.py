"""Factor model: fit laws, exact fold-in, blocked scoring against brute force, planted taste."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelframe.functions.linalg import BestScores

CATALOG_SCHEMA = "movieId BIGINT, year INT, title STRING"
RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE"


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings with a planted taste: users like movies of their own parity."""
    rows = [
        (u, m, 5.0 if u % 2 == m % 2 else 1.0)
        for u in range(1, 201)
        for m in range(40)
        if (u * 7 + m * 3) % 5 != 0
    ]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    catalog = spark.createDataFrame([(m, 2000, f"movie {m}") for m in range(40)], CATALOG_SCHEMA)
    profile = spark.createDataFrame([(m, 5.0 if m % 2 == 0 else 1.0) for m in range(10)], "movieId BIGINT, rating DOUBLE")
    return ratings, catalog, profile


def test_planted_fixture_size(planted):
    assert planted[0].count() == 6400


def test_movies_too_short_to_be_among_the_best_are_not_scored():
    # made-up vectors: 290 movies are long enough to be among a session's best 5, the others are far too short
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20_300, 4))
    vectors *= np.where(np.arange(20_300) % 70 == 0, 1, 1e-3)[:, None]
    sessions = rng.normal(size=(6, 4))
    columns = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            columns.append(other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    best = BestScores(sessions.view(Counted), np.full(6, 5))
    for low in range(0, len(vectors), 5000):
        best.add(np.arange(low, min(low + 5000, len(vectors))), vectors[low : low + 5000])
    best.settle()
    for k, x in enumerate(sessions):
        assert list(best.movies[best.slots == k]) == list(np.argsort(-(vectors @ x))[:5])
    assert sum(columns) < 5000


def test_recommend_shapes_on_tables(spark, small):
    from reelframe.plans import recommending as R

    catalog, ratings = R.cleansed(spark, small)
    candidates = {r.movieId for r in R.candidate_items(spark, small).collect()}
    got = R.recommend(spark, small, k=20).collect()
    assert 0 < len(got) <= 20
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert {r.movieId for r in got} <= candidates
    preds = [r.prediction for r in got]
    assert all(math.isfinite(p) for p in preds) and preds == sorted(preds, reverse=True)
    unknown = R.recommend(spark, small, session_id="no such session")
    assert unknown.count() == 0


def test_holdout_report_on_tables(spark, small):
    from reelframe.plans import recommending as R

    row = R.holdout_rmse(spark, small).first()
    _, ratings = R.cleansed(spark, small)
    assert row.train_rows + row.test_rows == ratings.count()
    assert math.isfinite(row.rmse) and math.isfinite(row.baseline_rmse)


def test_delimited_recommendations_follow_their_catalog(spark, small):
    from reelframe.plans import recommending as R

    found = R.recommend_delimited(spark, small, k=5).toPandas()
    assert len(found) and found.groupby("sessionId")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
