"""Plain-SQL statements of what the jobs in ``breakdowns`` return, for tests (DuckDB dialect)."""

from __future__ import annotations

from reelframe.plans.reports_sql import MOVIE_RATING_SUMMARY_SQL
from reelframe.plans.sql_parts import CSV_CATALOG, TYPED_META, valid_rating_sql

_VALID = valid_rating_sql("rating")

#: Holds for well-formed lists, whose names are in single quotes and hold none.
_GENRES = f"""{CSV_CATALOG.replace("         title\n  FROM movie_meta", "         title, genres\n  FROM movie_meta").replace(
    "SELECT movieId, year, title FROM typed_meta", "SELECT movieId, year, title, genres FROM typed_meta")},
movies AS (SELECT movieId, CAST(floor(min(year) / 10) * 10 AS INTEGER) AS decade FROM csv_catalog GROUP BY movieId),
named AS (SELECT DISTINCT movieId, unnest(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1)) AS genre FROM csv_catalog),
movie_genres AS (SELECT movies.movieId, genre, decade FROM movies LEFT JOIN named USING (movieId)),
valid AS (SELECT movie_id AS movieId, user_id, rating, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
          FROM movie_ratings WHERE {_VALID})"""

GENRE_SUMMARY_SQL = f"""
WITH {_GENRES}
SELECT genre, count(DISTINCT g.movieId) AS movies, count(v.movieId) AS n, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM movie_genres g LEFT JOIN valid v USING (movieId) GROUP BY genre
"""

#: The same as the cube, with exact raters in place of estimates.
EXACT_RATING_CUBE_SQL = f"""
WITH {_GENRES}
SELECT genre, decade, month, false AS all_genres, count(*) AS n, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters
FROM movie_genres JOIN valid USING (movieId)
GROUP BY GROUPING SETS ((genre, decade, month), (genre, decade), (genre, month), (genre))
UNION ALL
SELECT NULL, decade, month, true, count(*), avg(rating), count(DISTINCT user_id)
FROM movies JOIN valid USING (movieId) GROUP BY CUBE (decade, month) HAVING count(*) > 0
"""

ROLLING_MOVIE_MEANS_SQL = f"""
WITH valid AS (SELECT movie_id, rating, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM movie_ratings WHERE {_VALID}),
days AS (SELECT DISTINCT movie_id, day FROM valid)
SELECT d.movie_id AS movieId, d.day, count(*) AS n, avg(rating) AS mean_rating
FROM days d JOIN valid v ON v.movie_id = d.movie_id AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.movie_id, d.day
"""

POPULARITY_PEERS_SQL = f"""
WITH summary AS (SELECT * FROM ({MOVIE_RATING_SUMMARY_SQL}) WHERE n > 0)
SELECT a.movieId, a.n, a.mean_rating, count(b.movieId) AS peers, avg(b.mean_rating) AS peer_mean
FROM summary a LEFT JOIN summary b ON a.movieId != b.movieId AND 20 * abs(a.n - b.n) <= a.n
GROUP BY a.movieId, a.n, a.mean_rating
"""

RATER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', rated_at AT TIME ZONE 'UTC') AS month FROM movie_ratings),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, size,
       count(*) AS active, count(*) / size AS share
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, size
"""


def _version(name: str, condition: str) -> str:
    part = f"(SELECT * FROM movie_ratings WHERE {condition})"
    popular = f"SELECT movie_id FROM {part} GROUP BY movie_id HAVING count(*) > 10"
    return f"""{name}_catalog AS (
  SELECT movieId, year, title FROM typed_meta
  WHERE movieId IS NOT NULL AND year IS NOT NULL AND adult = false AND votes > 10 AND movieId IN ({popular})),
{name} AS (
  SELECT 'movies_metadata' AS "table", movieId, year, title, NULL AS userId, NULL AS rating FROM {name}_catalog
  UNION ALL
  SELECT 'ratings', movie_id, NULL, NULL, user_id, rating FROM {part} JOIN {name}_catalog ON movie_id = movieId WHERE {_VALID})"""


DATASET_CHANGES_SQL = f"""
WITH {TYPED_META},
{_version("old", "rated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")},
{_version("new", "rated_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00'")}
SELECT "table", movieId, year, title, userId, rating, CAST(sum(change) AS BIGINT) AS change
FROM (SELECT *, -1 AS change FROM old UNION ALL SELECT *, 1 FROM new)
GROUP BY ALL HAVING sum(change) != 0
"""
