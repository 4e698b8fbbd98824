"""Plain-SQL statements of the session jobs' results, for tests (DuckDB dialect)."""

from __future__ import annotations

from reelframe.plans.sql_parts import CSV_CATALOG, LATEST_RATINGS, PARSED_FORM, lenient_int_sql

_NUMBER = (
    "TRY_CAST(CASE WHEN regexp_full_match(translate(regexp_replace(entered, '^\\s+|\\s+$', '', 'g'), "
    "'０１２３４５６７８９', '0123456789'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN translate(regexp_replace(entered, '^\\s+|\\s+$', '', 'g'), '０１２３４５６７８９', '0123456789') END AS DOUBLE)"
)

CLASSIFIED = f"""classified AS (
  SELECT seq, session_id AS sessionId, field, number,
         CASE WHEN entered = '' THEN 'stop'
              WHEN number = 0 THEN 'skip'
              WHEN isfinite(number) AND number BETWEEN 1 AND 5 THEN 'accept'
              WHEN isfinite(number) THEN 'out_of_range'
              ELSE 'invalid' END AS status
  FROM (SELECT *, {_NUMBER} AS number FROM form_log))"""

PARSED_FORM_SQL = f"WITH {PARSED_FORM} SELECT seq, sessionId, movieId, rating, status FROM parse_form"

LATEST_RATINGS_SQL = f"WITH {LATEST_RATINGS} SELECT sessionId, movieId, rating FROM latest_ratings"

SESSION_RATING_CHANGES_SQL = f"""
WITH {LATEST_RATINGS},
ordered AS (
  SELECT sessionId, movieId, seq, rating, lag(rating) OVER (PARTITION BY sessionId, movieId ORDER BY seq) AS before
  FROM parse_form
  WHERE status = 'ok' AND sessionId IN (SELECT session_id FROM web_sessions))
SELECT sessionId, movieId, count(*) FILTER (WHERE before <> rating) AS changes,
       arg_min(rating, seq) AS first_rating, arg_max(rating, seq) AS last_rating
FROM ordered GROUP BY sessionId, movieId
"""

SESSION_RATING_MAPS_SQL = f"""
WITH {LATEST_RATINGS}
SELECT sessionId, map_from_entries(list(struct_pack(k := movieId, v := rating))) AS ratings,
       CAST(count(*) AS INTEGER) AS n
FROM latest_ratings GROUP BY sessionId
"""

SUBMITTED_RATINGS_SQL = f"""
WITH {LATEST_RATINGS}, {CSV_CATALOG}
SELECT l.sessionId, l.movieId, c.year, c.title, l.rating
FROM latest_ratings l JOIN csv_catalog c ON l.movieId = c.movieId
"""

CLASSIFIED_ENTRIES_SQL = f"""
WITH {CLASSIFIED}
SELECT seq, sessionId, status, CASE WHEN status = 'accept' THEN number END AS rating FROM classified
"""

ACCEPTED_ENTRIES_SQL = f"""
WITH {CLASSIFIED},
stops AS (SELECT sessionId, min(seq) AS first_stop FROM classified WHERE status = 'stop' GROUP BY sessionId)
SELECT c.sessionId, c.seq,
       CAST(regexp_replace(substr(c.field, 3), '^\\s+|\\s+$', '', 'g') AS BIGINT) AS movieId,
       c.number AS rating
FROM classified c LEFT JOIN stops s ON c.sessionId = s.sessionId
WHERE c.status = 'accept' AND (s.first_stop IS NULL OR c.seq < s.first_stop)
  AND starts_with(c.field, 'm_')
  AND regexp_full_match(regexp_replace(substr(c.field, 3), '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
  AND TRY_CAST(regexp_replace(substr(c.field, 3), '^\\s+|\\s+$', '', 'g') AS BIGINT) IS NOT NULL
"""

VALIDATED_REQUESTS_SQL = f"""
WITH {PARSED_FORM},
known AS (SELECT DISTINCT session_id FROM web_sessions),
first_ok AS (SELECT sessionId, min(sent_at) AS first_ok FROM parse_form WHERE status = 'ok' GROUP BY sessionId)
SELECT r.request_id AS requestId, r.route,
       CASE WHEN r.route = '/' THEN 'ok'
            WHEN r.route = '/loadMovies/' THEN CASE WHEN k.session_id IS NULL THEN 'new_session' ELSE 'ok' END
            WHEN r.route = '/submitRatings/' THEN CASE WHEN k.session_id IS NULL THEN 'unknown_session' ELSE 'ok' END
            WHEN r.route = '/recommend/' THEN
              CASE WHEN k.session_id IS NULL THEN 'unknown_session'
                   WHEN f.first_ok IS NULL OR f.first_ok > r.sent_at THEN 'no_ratings'
                   ELSE 'ok' END
       END AS status
FROM web_requests r
LEFT JOIN known k ON r.session_id = k.session_id
LEFT JOIN first_ok f ON r.session_id = f.sessionId
"""

SHOWN_HISTORY_SQL = """
SELECT session_id AS sessionId, list(movie_id ORDER BY seq) AS movieIds,
       CAST(count(*) AS INTEGER) AS shown, CAST(count(DISTINCT movie_id) AS INTEGER) AS distinctShown
FROM shown_log GROUP BY session_id
"""

UNSEEN_COUNTS_SQL = f"""
WITH {CSV_CATALOG},
ids AS (SELECT DISTINCT movieId FROM csv_catalog),
seen AS (SELECT session_id, count(DISTINCT movie_id) AS n FROM shown_log
         WHERE movie_id IN (SELECT movieId FROM ids) GROUP BY session_id)
SELECT s.session_id AS sessionId, (SELECT count(*) FROM ids) - coalesce(seen.n, 0) AS unseen
FROM (SELECT DISTINCT session_id FROM web_sessions) s LEFT JOIN seen ON s.session_id = seen.session_id
"""

HIDDEN_RATINGS_SQL = f"""
WITH {LATEST_RATINGS}, {CSV_CATALOG}
SELECT sessionId, movieId, rating,
       movieId IN (SELECT {lenient_int_sql('id')} FROM movie_meta WHERE {lenient_int_sql('id')} IS NOT NULL) AS in_raw
FROM latest_ratings WHERE movieId NOT IN (SELECT movieId FROM csv_catalog)
"""

SHOWN_CONVERSION_SQL = f"""
WITH {LATEST_RATINGS},
shown AS (SELECT DISTINCT session_id AS sessionId, movie_id AS movieId FROM shown_log),
per AS (
  SELECT s.sessionId, count(*) AS shown,
         count(*) FILTER (WHERE (s.sessionId, s.movieId) IN (SELECT (sessionId, movieId) FROM latest_ratings)) AS rated
  FROM shown s GROUP BY s.sessionId),
unshown AS (
  SELECT sessionId, count(*) AS n FROM latest_ratings l
  WHERE NOT EXISTS (SELECT 1 FROM shown s WHERE s.sessionId = l.sessionId AND s.movieId = l.movieId)
  GROUP BY sessionId)
SELECT per.sessionId, per.shown, per.rated, coalesce(unshown.n, 0) AS rated_unshown,
       per.rated / per.shown AS rate
FROM per LEFT JOIN unshown ON per.sessionId = unshown.sessionId
"""

SESSION_FUNNEL_SQL = f"""
WITH {LATEST_RATINGS},
ids AS (SELECT DISTINCT session_id FROM web_sessions)
SELECT 'created' AS stage, count(*) AS sessions FROM ids
UNION ALL SELECT 'shown', count(*) FROM ids WHERE session_id IN (SELECT session_id FROM shown_log)
UNION ALL SELECT 'rated', count(*) FROM ids WHERE session_id IN (SELECT sessionId FROM latest_ratings)
UNION ALL SELECT 'recommended', count(*) FROM ids WHERE session_id IN (
  SELECT r.session_id FROM web_requests r
  WHERE r.route = '/recommend/'
    AND EXISTS (SELECT 1 FROM parse_form f WHERE f.status = 'ok' AND f.sessionId = r.session_id AND f.sent_at <= r.sent_at))
"""

FORM_QUARANTINE_SQL = f"""
WITH {PARSED_FORM}
SELECT f.seq, f.session_id AS sessionId, f.field, f.entered,
       CASE WHEN NOT starts_with(f.field, 'm_') OR f.entered IS NULL THEN 'not_rating'
            WHEN p.status = 'rejected' THEN 'rejected'
            WHEN NOT EXISTS (SELECT 1 FROM web_sessions w WHERE w.session_id = f.session_id) THEN 'unknown_session'
       END AS reason
FROM form_log f LEFT JOIN parse_form p ON p.seq = f.seq
WHERE reason IS NOT NULL
"""

STREAMED_SHOWN_HISTORY_SQL = """
SELECT session_id AS sessionId, list(movie_id ORDER BY seq) AS shown,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS distinct_shown
FROM shown_log GROUP BY session_id
"""

ATTRIBUTED_RATINGS_SQL = f"""
WITH {PARSED_FORM},
ratings AS (SELECT * FROM parse_form WHERE status = 'ok' AND sessionId IN (SELECT session_id FROM web_sessions))
SELECT r.seq, r.sessionId, r.movieId, arg_max(q.request_id, (q.sent_at, q.request_id)), max(q.sent_at)
FROM ratings r LEFT JOIN web_requests q
  ON q.session_id = r.sessionId AND q.route = '/loadMovies/' AND q.sent_at <= r.sent_at
GROUP BY r.seq, r.sessionId, r.movieId
"""

VISITS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN sent_at - lag(sent_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM web_requests WHERE session_id IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY sent_at, request_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY session_id ORDER BY sent_at, request_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT session_id AS sessionId, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS requests,
       arg_max(route, (sent_at, request_id)) AS exit_route
FROM numbered GROUP BY session_id, visit
"""

PEAK_SESSIONS_SQL = f"""
WITH active AS (SELECT first_at AS low, last_at + INTERVAL 30 MINUTE AS high FROM ({VISITS_SQL})),
days AS (SELECT unnest(generate_series(min(date_trunc('day', low)), max(high), INTERVAL 1 DAY)) AS moment FROM active),
instants AS (SELECT low AS moment FROM active UNION SELECT moment FROM days),
levels AS (SELECT moment, count(*) AS n FROM instants JOIN active ON moment BETWEEN low AND high GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM levels GROUP BY 1
"""

OFFER_FOLLOWUPS_SQL = f"""
WITH {PARSED_FORM},
ratings AS (SELECT * FROM parse_form WHERE status = 'ok' AND sessionId IN (SELECT session_id FROM web_sessions)),
followed AS (
  SELECT o.seq, bool_or(r.movieId = o.movie_id) AS rated
  FROM shown_log o JOIN ratings r
    ON r.sessionId = o.session_id AND r.sent_at BETWEEN o.shown_at AND o.shown_at + INTERVAL 60 MINUTE
  GROUP BY o.seq)
SELECT CAST(shown_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS offers, count(f.seq) AS active, count(*) FILTER (WHERE rated) AS rated
FROM shown_log LEFT JOIN followed f USING (seq) GROUP BY 1
"""

SESSION_AGES_SQL = f"""
WITH {LATEST_RATINGS},
times AS (
  SELECT session_id, created_at AS active FROM web_sessions
  UNION ALL SELECT session_id, sent_at FROM web_requests
  UNION ALL SELECT session_id, shown_at FROM shown_log
  UNION ALL SELECT session_id, sent_at FROM form_log),
seen AS (SELECT session_id, max(active) AS last_seen FROM times GROUP BY session_id)
SELECT session_id AS sessionId, last_seen, last_seen < (SELECT max(active) FROM times) - INTERVAL 30 DAY AS expired,
       (SELECT count(*) FROM shown_log s WHERE s.session_id = w.session_id) AS shown,
       (SELECT count(*) FROM latest_ratings l WHERE l.sessionId = w.session_id) AS ratings
FROM web_sessions w JOIN seen USING (session_id)
"""
