"""Samples and pages: sizes, repeatability, and the never-repeat rule for pages."""

from __future__ import annotations

import json
import os
import math
from collections import Counter

import pytest

from reelframe.operators import sampling as M
from reelframe.plans import cleansing, pages, sessions

CATALOG_SCHEMA = "movieId BIGINT, year INT, title STRING"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_fraction_is_a_repeatable_sub_multiset(spark, small):
    catalog = cleansing.csv_catalog(spark, small)
    full = rows(catalog)
    a = rows(pages.sample_fraction(spark, small, 0.1, 7))
    b = rows(pages.sample_fraction(spark, small, 0.1, 7))
    assert a == b
    assert not (a - full)
    n = sum(full.values())
    assert abs(sum(a.values()) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_sample_does_not_depend_on_partitioning(spark, small):
    catalog = cleansing.csv_catalog(spark, small)
    assert rows(M.sample_fraction(catalog, 0.3, 3)) == rows(M.sample_fraction(catalog.repartition(5), 0.3, 3))


def test_repeated_rows_are_drawn_independently(spark):
    # made-up catalog: one row repeated 400 times
    catalog = spark.createDataFrame([(1, 2000, "Same")] * 400, CATALOG_SCHEMA)
    kept = M.sample_fraction(catalog, 0.5, 1).count()
    assert 0 < kept < 400
    assert abs(kept - 200) <= 4 * math.sqrt(400 * 0.25)


def test_sample_expected_sizes(spark, small):
    catalog = cleansing.csv_catalog(spark, small)
    n = catalog.count()
    got = pages.sample_expected(spark, small, 30, 11).count()
    assert abs(got - 30) <= 4 * math.sqrt(30 * (1 - 30 / n))
    few = spark.createDataFrame([(i, 2000, f"t{i}") for i in range(12)], CATALOG_SCHEMA)
    assert M.sample_expected(few, 30, 1).count() == 12
    assert M.sample_expected(few.limit(0), 30, 1).count() == 0


def test_browse_page_size_and_repeatability(spark, small, tiny):
    catalog = rows(cleansing.csv_catalog(spark, small))
    page = rows(pages.browse_page(spark, small, 20, 5))
    assert sum(page.values()) == 20
    assert not (page - catalog)
    assert page == rows(pages.browse_page(spark, small, 20, 5))
    assert page != rows(pages.browse_page(spark, small, 20, 6))
    assert pages.browse_page(spark, tiny, 1000, 5).count() == cleansing.csv_catalog(spark, tiny).count()


@pytest.mark.parametrize("unseen,expected", [(30, 20), (29, 20), (5, 5), (0, 0)])
def test_next_pages_fill_up_to_what_is_left(spark, unseen, expected):
    # made-up data: a catalog of 40 movies, one session already shown 40 - unseen of them
    catalog = spark.createDataFrame([(i, 2000, f"t{i}") for i in range(40)], CATALOG_SCHEMA)
    sessions = spark.createDataFrame([("s1",), ("s2",)], "session_id STRING")
    shown = spark.createDataFrame(
        [(k, "s1", m) for k, m in enumerate(list(range(40 - unseen)) * 2)] or [(0, "x", -1)],
        "seq BIGINT, session_id STRING, movie_id BIGINT",
    )
    got = M.next_pages(catalog, sessions, shown, 20, 3).collect()
    mine = [r.movieId for r in got if r.sessionId == "s1"]
    assert len(mine) == expected == len(set(mine))
    assert not set(mine) & set(range(40 - unseen))
    assert len([r for r in got if r.sessionId == "s2"]) == 20


def test_next_pages_never_repeat_and_exhaust_the_catalog(spark):
    # made-up data: paging one session through a 45-movie catalog
    catalog = spark.createDataFrame([(i, 2000, f"t{i}") for i in range(45)], CATALOG_SCHEMA)
    sessions = spark.createDataFrame([("s",)], "session_id STRING")
    shown = spark.createDataFrame([], "seq BIGINT, session_id STRING, movie_id BIGINT, shown_at TIMESTAMP")
    seen = []
    for _ in range(4):
        page = M.next_pages(catalog, sessions, shown, 20, 9)
        got = [r.movieId for r in page.collect()]
        assert not set(got) & set(seen)
        seen += got
        shown = spark.createDataFrame(shown.collect() + pages.offered_rows(page, shown).collect(), shown.schema)
    assert sorted(seen) == list(range(45))


def test_requests_share_out_the_unseen_movies(spark):
    # made-up data: 45 movies, of which session s was shown 20; n is a new session
    catalog = spark.createDataFrame([(i, 2000, f"t{i}") for i in range(45)], CATALOG_SCHEMA)
    shown = spark.createDataFrame([(k, "s", k) for k in range(20)], "seq BIGINT, session_id STRING, movie_id BIGINT")
    requests = [(1, "s", False), (2, "n", True), (3, "s", False), (4, "s", False)]
    asked = spark.createDataFrame(requests, "requestId BIGINT, sessionId STRING, isNew BOOLEAN")
    got = {r.requestId: r for r in M.request_pages(catalog, asked, shown, 20, 3).collect()}
    assert {k: (r.unseen, r.offered, len(r.movieIds)) for k, r in got.items()} == {
        1: (25, 20, 20), 2: (45, 20, 20), 3: (5, 5, 5), 4: (0, 0, 0)
    }
    assert sorted(got[1].movieIds + got[3].movieIds) == list(range(20, 45))
    assert M.request_pages(catalog, asked.limit(0), shown).count() == 0
    assert [r.offered for r in M.request_pages(catalog.limit(0), asked, shown).collect()] == [0] * 4


def test_answered_requests_are_stored_once(spark, odd, tmp_path):
    first = rows(pages.request_pages(spark, odd, store_dir=str(tmp_path)).selectExpr("requestId", "sessionId", "unseen", "string(movieIds)"))
    stored = lambda name: rows(spark.read.parquet(str(tmp_path / name)))
    offered, opened = stored("offered_movies"), stored("opened_sessions")
    assert sum(offered.values()) > 0 and max(Counter((row[1], row[2]) for row in offered).values()) == 1
    assert {s for s, _ in opened} == {s for _, s, _, _ in first if s and s.startswith("new-")}
    again = rows(pages.request_pages(spark, odd, store_dir=str(tmp_path)).selectExpr("requestId", "sessionId", "unseen", "string(movieIds)"))
    assert again == first and stored("offered_movies") == offered and stored("opened_sessions") == opened


def test_answers_stay_when_the_catalog_changes(spark, tiny, tmp_path):
    ratings = os.path.join(tiny, "movie_ratings.parquet")
    for name in ("movie_meta", "web_sessions", "web_requests", "shown_log"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    os.symlink(ratings, tmp_path / "movie_ratings.parquet")
    store = str(tmp_path / "store")
    answers = lambda: rows(pages.request_pages(spark, str(tmp_path), store_dir=store).selectExpr("requestId", "sessionId", "string(movieIds)"))
    first, offered = answers(), rows(spark.read.parquet(f"{store}/offered_movies"))
    os.unlink(tmp_path / "movie_ratings.parquet")
    spark.read.parquet(ratings).where("movie_id % 10 != 1").write.parquet(str(tmp_path / "movie_ratings.parquet"))
    assert rows(cleansing.csv_catalog(spark, str(tmp_path))) != rows(cleansing.csv_catalog(spark, tiny))
    assert answers() == first and rows(spark.read.parquet(f"{store}/offered_movies")) == offered


def test_recorded_pages_are_part_of_the_history(spark, tiny, tmp_path):
    single, asked = str(tmp_path / "pages"), str(tmp_path / "answers")
    pages.next_pages(spark, tiny, 2, offered_path=single)
    pages.request_pages(spark, tiny, 3, store_dir=asked)
    paths = (single, f"{asked}/offered_movies")
    before = {r.sessionId: r.movieIds for r in sessions.shown_history(spark, tiny).collect()}
    after = {r.sessionId: r.movieIds for r in sessions.shown_history(spark, tiny, paths).collect()}
    extra = Counter(r.session_id for path in paths for r in spark.read.parquet(path).collect())
    assert sum(extra.values()) > 0 and set(after) == set(before) | set(extra)
    for session, movies in after.items():
        assert len(movies) == len(before.get(session, [])) + extra[session]
    # movies of answered requests come after those shown before, in the order in which they were offered
    offered = {r.requestId: r for r in spark.read.parquet(f"{asked}/answers").collect()}
    history = {r.sessionId: r.movieIds for r in sessions.shown_history(spark, tiny, paths[1:]).collect()}
    for session, movies in history.items():
        answers = [m for k in sorted(offered) if offered[k].sessionId == session for m in offered[k].movieIds]
        assert movies == before.get(session, []) + answers


def test_offered_pages_are_stored_once_and_go_on(spark, tiny, tmp_path):
    path = str(tmp_path / "offered")
    pairs = lambda page: {(r.sessionId, r.movieId) for r in pages.next_pages(spark, tiny, 2, page=page, offered_path=path).collect()}
    first = pairs(1)
    assert first == pairs(1) and spark.read.parquet(path).count() == len(first) > 0
    second = pairs(2)
    assert not first & second
    stored = spark.read.parquet(path)
    assert stored.count() == len(first) + len(second) == stored.select("seq").distinct().count()


def test_catalog_records_round_trip(spark, odd):
    catalog = cleansing.csv_catalog(spark, odd)
    back = Counter(
        (d["movieId"], d["year"], d["title"])
        for d in (json.loads(r.record) for r in pages.catalog_records(spark, odd).collect())
    )
    assert back == rows(catalog)
