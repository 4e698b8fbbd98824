"""Plain-SQL statements of the reporting jobs' results, for tests (DuckDB dialect)."""

from __future__ import annotations

from reelframe.plans.sql_parts import CSV_CATALOG, isnan_sql, lenient_int_sql, valid_rating_sql

_NAN = isnan_sql("rating")

_VALID_B = valid_rating_sql("rating", 0.5, 5.0)

MOVIE_RATING_SUMMARY_SQL = f"""
WITH {CSV_CATALOG},
reps AS (SELECT movieId, arg_min({{'t': title, 'y': year}}, (title IS NULL, title)) AS r
         FROM csv_catalog GROUP BY movieId),
per AS (SELECT movie_id AS movieId, count(*) AS n, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
        FROM movie_ratings WHERE {valid_rating_sql('rating')} GROUP BY movie_id)
SELECT reps.movieId, reps.r.t AS title, reps.r.y AS year, coalesce(per.n, 0) AS n,
       coalesce(per.raters, 0) AS raters, per.mean_rating
FROM reps LEFT JOIN per ON reps.movieId = per.movieId
"""

TOP_RATED_MOVIES_SQL = f"""
WITH summary AS ({MOVIE_RATING_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n DESC, movieId) AS INTEGER) AS rank,
       movieId, title, year, mean_rating, raters
FROM summary WHERE raters >= 100
ORDER BY mean_rating DESC, n DESC, movieId LIMIT 20
"""

YEAR_SUMMARY_SQL = f"""
WITH {CSV_CATALOG}
SELECT c.year, count(*) AS n, count(DISTINCT c.movieId) AS movies, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN csv_catalog c ON r.movie_id = c.movieId
WHERE {valid_rating_sql('r.rating')}
GROUP BY c.year
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id AS userId, count(*) AS n, count(DISTINCT movie_id) AS movies,
       avg(rating) FILTER (WHERE {_VALID_B}) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings GROUP BY user_id
"""

CONFLICTING_RATINGS_SQL = f"""
SELECT user_id AS userId, movie_id AS movieId, count(*) AS n, count(DISTINCT rating) AS distinct_values,
       min(CASE WHEN NOT {_NAN} THEN rating END) AS min_rating,
       max(CASE WHEN NOT {_NAN} THEN rating END) AS max_rating,
       arg_max({{'r': rating}}, (rated_at, rating IS NOT NULL, coalesce({_NAN}, false), rating)).r AS latest_rating
FROM movie_ratings GROUP BY user_id, movie_id HAVING count(*) > 1
"""

ORPHAN_RATINGS_SQL = f"""
SELECT 'A' AS layout, movie_id AS movieId, count(*) AS n, count(DISTINCT user_id) AS users
FROM film_votes
WHERE movie_id NOT IN (SELECT {lenient_int_sql('movie_id')} FROM film_list WHERE {lenient_int_sql('movie_id')} IS NOT NULL)
GROUP BY movie_id
UNION ALL
SELECT 'B', movie_id, count(*), count(DISTINCT user_id)
FROM movie_ratings
WHERE movie_id NOT IN (SELECT {lenient_int_sql('id')} FROM movie_meta WHERE {lenient_int_sql('id')} IS NOT NULL)
GROUP BY movie_id
"""

RATING_HISTOGRAM_SQL = f"""
SELECT layout, value, is_nan, count(*) AS n,
       coalesce(isfinite(value) AND value >= lowest AND value <= 5, false) AS valid
FROM (
  SELECT 'A' AS layout, 1.0 AS lowest, CASE WHEN {_NAN} THEN NULL ELSE CAST(rating AS DOUBLE) END AS value,
         coalesce({_NAN}, false) AS is_nan FROM film_votes
  UNION ALL
  SELECT 'B', 0.5, CASE WHEN {_NAN} THEN NULL ELSE rating END, coalesce({_NAN}, false) FROM movie_ratings)
GROUP BY layout, lowest, value, is_nan
"""

HEAVY_HITTER_MOVIES_SQL = """
SELECT movie_id AS movieId, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY movie_id
HAVING count(*) / (SELECT count(*) FROM movie_ratings) >= 0.01
"""

MONTHLY_MOVIE_COUNTS_SQL = """
SELECT movieId, month, n, sum(n) OVER (PARTITION BY movieId ORDER BY month) AS cumulative
FROM (SELECT movie_id AS movieId, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
             count(*) AS n
      FROM movie_ratings GROUP BY 1, 2)
"""

DAILY_ACTIVE_SESSIONS_SQL = """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(DISTINCT session_id) FILTER (WHERE session_id IN (SELECT session_id FROM web_sessions)) AS known,
       count(DISTINCT session_id) FILTER (WHERE session_id NOT IN (SELECT session_id FROM web_sessions)) AS unknown,
       count(*) FILTER (WHERE session_id IS NULL) AS anonymous
FROM web_requests GROUP BY 1
"""

SHOWN_DUPLICATES_SQL = """
SELECT session_id AS sessionId, movie_id AS movieId, count(*) AS times, min(seq) AS first_seq, max(seq) AS last_seq
FROM shown_log GROUP BY 1, 2 HAVING count(*) > 1
"""

CATALOG_YEAR_GAPS_SQL = """
SELECT movie_id AS raw_id, title AS raw_title, left(title, greatest(length(title) - 7, 0)) AS title
FROM film_list WHERE title IS NOT NULL AND NOT regexp_matches(title, ' \\([0-9]{4}\\)$')
"""

SESSION_TIMELINE_SQL = """
SELECT sessionId, row_number() OVER (PARTITION BY sessionId ORDER BY "at", kind, id) AS pos, "at", kind, detail
FROM (
  SELECT session_id AS sessionId, sent_at AS "at", 'request' AS kind, route AS detail, request_id AS id
  FROM web_requests WHERE session_id IS NOT NULL
  UNION ALL SELECT session_id, shown_at, 'shown', CAST(movie_id AS VARCHAR), seq FROM shown_log
  UNION ALL SELECT session_id, sent_at, 'form', field, seq FROM form_log)
"""

REQUEST_SESSIONS_SQL = """
WITH marked AS (
  SELECT session_id, sent_at, route,
         CASE WHEN lag(sent_at) OVER w IS NULL OR sent_at - lag(sent_at) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM web_requests WHERE session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY sent_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY sent_at, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM marked)
SELECT session_id AS sessionId, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS requests,
       count(DISTINCT route) AS routes
FROM numbered GROUP BY session_id, burst
"""

LATE_FORM_ROWS_SQL = """
SELECT seq, sessionId, sent_at, high_water,
       CAST(floor((epoch_us(high_water) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT seq, session_id AS sessionId, sent_at,
             max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM form_log)
WHERE sent_at < high_water
"""


def raw_profile_sql(columns: dict[str, list[tuple[str, bool]]]) -> str:
    """The profile of the given tables: {table: [(column, is_text), ...]}."""
    parts = []
    for table, cols in columns.items():
        for name, is_text in cols:
            empties = f"count(*) FILTER (WHERE regexp_full_match(\"{name}\", '\\s*'))" if is_text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) - count(\"{name}\") AS nulls, CAST({empties} AS BIGINT) AS empties, "
                f"count(DISTINCT \"{name}\") AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMNS = {
    "film_list": [(c, True) for c in ("movie_id", "title", "release_date", "video_release", "url", "genre_flags")],
    "film_votes": [("user_id", False), ("movie_id", False), ("rating", False), ("stamp", False)],
    "movie_meta": [(c, True) for c in (
        "id", "imdb_id", "title", "original_title", "release_date", "adult", "vote_count",
        "vote_average", "popularity", "original_language", "runtime", "genres", "overview")],
    "movie_ratings": [("user_id", False), ("movie_id", False), ("rating", False), ("rated_at", False)],
    "web_sessions": [("session_id", True), ("created_at", False)],
    "web_requests": [("request_id", False), ("session_id", True), ("route", True), ("sent_at", False)],
    "shown_log": [("seq", False), ("session_id", True), ("movie_id", False), ("shown_at", False)],
    "form_log": [("seq", False), ("session_id", True), ("field", True), ("entered", True), ("sent_at", False)],
}

RAW_PROFILE_SQL = raw_profile_sql(RAW_COLUMNS)

STREAMED_RATING_COUNTS_SQL = """
SELECT movie_id AS movieId, count(*) AS n, max(rated_at) AS last_rated_at FROM movie_ratings GROUP BY movie_id
"""

DAILY_RATING_COUNTS_SQL = f"""
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE {_VALID_B}) AS rated,
       avg(rating) FILTER (WHERE {_VALID_B}) AS mean_rating
FROM movie_ratings GROUP BY 1
"""

HOURLY_ROUTE_COUNTS_SQL = """
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, route,
       count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM web_requests GROUP BY 1, 2
"""

TRENDING_MOVIES_SQL = """
WITH hourly AS (SELECT date_trunc('hour', rated_at AT TIME ZONE 'UTC') AS h, movie_id, count(*) AS n FROM movie_ratings GROUP BY 1, 2),
totals AS (
  SELECT h + to_hours(CAST(k AS BIGINT)) AS window_end, movie_id, CAST(sum(n) AS BIGINT) AS n
  FROM hourly, range(1, 25) AS r(k) GROUP BY 1, 2)
SELECT window_end, CAST(row_number() OVER w AS INTEGER) AS rank, movie_id AS movieId, n
FROM totals WINDOW w AS (PARTITION BY window_end ORDER BY n DESC, movie_id) QUALIFY rank <= 10
"""
