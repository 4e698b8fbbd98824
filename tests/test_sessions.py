"""Session jobs against their plain-SQL statements, plus properties of resolved sessions."""

from __future__ import annotations

import pytest

from reelframe.plans import sessions as P
from reelframe.plans import sessions_sql as S
from tests.oracle import assert_matches

CASES = [
    (P.parse_form, S.PARSED_FORM_SQL),
    (P.latest_ratings, S.LATEST_RATINGS_SQL),
    (P.session_rating_changes, S.SESSION_RATING_CHANGES_SQL),
    (P.session_rating_maps, S.SESSION_RATING_MAPS_SQL),
    (P.submit_ratings, S.SUBMITTED_RATINGS_SQL),
    (P.classify_entries, S.CLASSIFIED_ENTRIES_SQL),
    (P.accepted_entries, S.ACCEPTED_ENTRIES_SQL),
    (P.validate_requests, S.VALIDATED_REQUESTS_SQL),
    (P.shown_history, S.SHOWN_HISTORY_SQL),
    (P.unseen_counts, S.UNSEEN_COUNTS_SQL),
    (P.hidden_ratings, S.HIDDEN_RATINGS_SQL),
    (P.shown_conversion, S.SHOWN_CONVERSION_SQL),
    (P.session_funnel, S.SESSION_FUNNEL_SQL),
    (P.attribute_ratings, S.ATTRIBUTED_RATINGS_SQL),
    (P.peak_sessions, S.PEAK_SESSIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_tiny(spark, tiny, job, sql):
    assert_matches(job(spark, tiny), tiny, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_resolved_sessions_are_new_exactly_when_unknown(spark, odd):
    from reelframe.sources.tables import read_table

    resolved = P.resolve_sessions(spark, odd)
    requests = read_table(spark, odd, "web_requests")
    known = {r[0] for r in read_table(spark, odd, "web_sessions").select("session_id").collect()}
    rows = resolved.collect()
    assert len(rows) == requests.count()
    by_request = {r.request_id: r.session_id for r in requests.collect()}
    new_ids = [r.sessionId for r in rows if r.isNew]
    assert len(new_ids) == len(set(new_ids))
    assert not set(new_ids) & known
    for r in rows:
        given = by_request[r.requestId]
        assert r.isNew == (given is None or given not in known)
        if not r.isNew:
            assert r.sessionId == given
    again = {(r.requestId, r.sessionId) for r in P.resolve_sessions(spark, odd).collect()}
    assert again == {(r.requestId, r.sessionId) for r in rows}


def test_new_sessions_are_recorded_once(spark, odd, tmp_path):
    path = str(tmp_path / "opened")
    resolved = [P.resolve_sessions(spark, odd, path) for _ in range(2)][0]
    stored = [r.session_id for r in spark.read.parquet(path).collect()]
    assert len(stored) == len(set(stored)) and set(stored) == {r.sessionId for r in resolved.where("isNew").collect()}
