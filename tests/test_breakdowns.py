"""Breakdowns of the ratings against plain SQL, and the differences between two published data sets."""

from __future__ import annotations

import pytest

from reelframe.functions.genres import names_in
from reelframe.operators import breakdowns as O
from reelframe.plans import breakdowns as B
from reelframe.plans import breakdowns_sql as S
from tests.oracle import assert_matches, duck, spark_rows

CASES = [
    (B.genre_summary, S.GENRE_SUMMARY_SQL),
    (B.rolling_movie_means, S.ROLLING_MOVIE_MEANS_SQL),
    (B.popularity_peers, S.POPULARITY_PEERS_SQL),
    (B.rater_retention, S.RATER_RETENTION_SQL),
    (B.dataset_changes, S.DATASET_CHANGES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_cube_has_every_subtotal_with_raters_within_bounds(spark, small):
    key = lambda row: tuple(str(v) for v in row[:4])
    exact = {key(r): r[4:] for r in duck(small).execute(S.EXACT_RATING_CUBE_SQL).fetchall()}
    got = {key(r): tuple(r)[4:] for r in B.rating_cube(spark, small).collect()}
    assert set(got) == set(exact)
    for k, (n, mean, raters) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - mean) < 1e-9
        assert got[k][2] == raters if raters <= 100 else abs(got[k][2] - raters) <= 0.05 * raters


def test_genre_lists():
    assert names_in(" [ {'name':\"Children's\" , 'id': 3},{'id': 4, 'name': 'War'} ]") == ["Children's", "War"]
    assert names_in("[]") == []
    for bad in ("[{'id': 3, 'name': 'Comedy'}", "{'name': 'Comedy'}", "[{'id': 3}]", "[{'name': 3}]", "['Comedy']", "Comedy", "", None, "[" * 9999):
        assert names_in(bad) is None


def test_malformed_lists_are_set_aside(spark):
    # made-up lists: null and empty ones are not malformed
    rows = [(1, "[{'id': 3, 'name': 'Comedy'}]"), (2, "[{'id': 3, 'name'"), (3, None), (4, " "), (5, "[]"), (6, "[{'id': 3, 'name'")]
    assert sorted(r.id for r in O.malformed_genres(spark.createDataFrame(rows, "id BIGINT, genres STRING")).collect()) == [2, 6]


def test_copies_are_added_and_removed_in_one_shuffle(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, None), (3, "c")], "id BIGINT, title STRING")
    new = spark.createDataFrame([(1, "a"), (None, None), (None, None), (2, ""), (3, "c")], "id BIGINT, title STRING")
    changes = spark.createDataFrame(O.row_changes(old, new).collect(), "id BIGINT, title STRING, change BIGINT")
    updated = O.with_changes(old, changes)
    assert updated._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert spark_rows(updated) == spark_rows(new)
