"""Shared pieces of the plain-SQL statements that restate each job's result.

The statements are written for DuckDB over views named after the raw tables.
They state what a job returns in the simplest correct form, so tests can
compare the Spark plan with them. They are never used to compute results.
"""

from __future__ import annotations


def strip_sql(expr: str) -> str:
    """Remove leading and trailing white space."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def lenient_int_sql(expr: str, type_name: str = "BIGINT") -> str:
    """Text read as a plain decimal number, truncated toward zero; junk gives NULL."""
    t = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS {type_name}) END"
    )


def lenient_bool_sql(expr: str) -> str:
    w = f"lower({strip_sql(expr)})"
    return (
        f"CASE WHEN {w} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {w} IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


def isnan_sql(expr: str) -> str:
    """NaN test by text form: DuckDB can fold isnan() to false from Parquet statistics."""
    return f"(lower(CAST({expr} AS VARCHAR)) LIKE '%nan')"


def valid_rating_sql(expr: str, lo: float = 1.0, hi: float = 5.0) -> str:
    return f"coalesce(NOT {isnan_sql(expr)} AND {expr} BETWEEN {lo} AND {hi}, false)"


TYPED_META = f"""typed_meta AS (
  SELECT id AS raw_id,
         {lenient_int_sql('id')} AS movieId,
         {lenient_int_sql('substr(release_date, 1, 4)', 'INTEGER')} AS year,
         {lenient_bool_sql('adult')} AS adult,
         {lenient_int_sql('vote_count')} AS votes,
         title
  FROM movie_meta)"""

CSV_CATALOG = f"""{TYPED_META},
popular AS (
  SELECT movie_id AS movieId, count(*) AS n FROM movie_ratings GROUP BY movie_id HAVING count(*) > 10),
csv_catalog AS (
  SELECT movieId, year, title FROM typed_meta
  WHERE movieId IS NOT NULL AND year IS NOT NULL AND adult = false AND votes > 10
    AND movieId IN (SELECT movieId FROM popular))"""

CSV_RATINGS = f"""{CSV_CATALOG},
csv_ratings AS (
  SELECT r.user_id AS userId, r.movie_id AS movieId, r.rating
  FROM movie_ratings r JOIN csv_catalog c ON r.movie_id = c.movieId
  WHERE {valid_rating_sql('r.rating')})"""

PARSED_FORM = """parsed_form AS (
  SELECT seq, session_id AS sessionId, sent_at,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(substr(field, 3), '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                       THEN regexp_replace(substr(field, 3), '^\\s+|\\s+$', '', 'g') END AS BIGINT) AS movieId,
         TRY_CAST(CASE WHEN regexp_full_match(translate(regexp_replace(entered, '^\\s+|\\s+$', '', 'g'), '０１２３４５６７８９', '0123456789'),
                                              '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                       THEN translate(regexp_replace(entered, '^\\s+|\\s+$', '', 'g'), '０１２３４５６７８９', '0123456789') END AS DOUBLE) AS number
  FROM form_log
  WHERE starts_with(field, 'm_') AND entered IS NOT NULL),
parse_form AS (
  SELECT seq, sessionId, sent_at,
         CASE WHEN movieId IS NOT NULL AND isfinite(number) THEN movieId END AS movieId,
         CASE WHEN movieId IS NOT NULL AND isfinite(number) THEN number END AS rating,
         CASE WHEN movieId IS NOT NULL AND isfinite(number) THEN 'ok' ELSE 'rejected' END AS status
  FROM parsed_form)"""

LATEST_RATINGS = f"""{PARSED_FORM},
latest_ratings AS (
  SELECT sessionId, movieId, arg_max({{'r': rating}}, seq).r AS rating
  FROM parse_form
  WHERE status = 'ok' AND sessionId IN (SELECT session_id FROM web_sessions)
  GROUP BY sessionId, movieId)"""
