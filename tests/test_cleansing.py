"""Cleansing jobs against their plain-SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from reelframe.plans import cleansing as P
from reelframe.plans import cleansing_sql as S
from reelframe.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (P.cleanse_delimited_catalog, S.DELIMITED_CATALOG_SQL),
    (P.cleanse_delimited_ratings, S.DELIMITED_RATINGS_SQL),
    (P.cleanse_csv_catalog, S.CSV_CATALOG_SQL),
    (P.cleanse_csv_ratings, S.CSV_RATINGS_SQL),
    (P.popular_items, S.POPULAR_ITEMS_SQL),
    (P.rating_counts, S.CLEANSED_RATING_COUNTS_SQL),
    (P.type_csv_catalog, S.TYPED_CATALOG_SQL),
    (P.catalog_drop_reasons, S.CATALOG_DROP_REASONS_SQL),
    (P.rating_drop_reasons, S.RATING_DROP_REASONS_SQL),
    (P.dedupe_ratings, S.DEDUPED_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_tiny(spark, tiny, job, sql):
    assert_matches(job(spark, tiny), tiny, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_dropped_rows_are_kept_with_their_reason(spark, odd, tmp_path):
    for job, raw in ((P.catalog_drop_reasons, "movie_meta"), (P.rating_drop_reasons, "movie_ratings")):
        path = str(tmp_path / raw)
        report = {r.reason: r.rows for r in job(spark, odd, path).collect()}
        stored = spark.read.parquet(path)
        assert {r.reason: r["count"] for r in stored.groupBy("reason").count().collect()} == {
            reason: n for reason, n in report.items() if reason != "kept"
        }
        assert sum(report.values()) == read_table(spark, odd, raw).count()
