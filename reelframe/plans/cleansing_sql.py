"""Plain-SQL statements of the cleansing jobs' results, for tests (DuckDB dialect)."""

from __future__ import annotations

from reelframe.plans.sql_parts import CSV_CATALOG, CSV_RATINGS, TYPED_META, isnan_sql, lenient_int_sql, valid_rating_sql

DELIMITED_CATALOG_SQL = f"""
SELECT CAST({lenient_int_sql('movie_id', 'INTEGER')} AS BIGINT) AS movieId,
       CAST(nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) AS year,
       left(title, greatest(length(title) - 7, 0)) AS title
FROM film_list
WHERE {lenient_int_sql('movie_id', 'INTEGER')} IS NOT NULL
"""

DELIMITED_RATINGS_SQL = """
SELECT user_id AS userId, movie_id AS movieId, CAST(rating AS DOUBLE) AS rating FROM film_votes
"""

CSV_CATALOG_SQL = f"WITH {CSV_CATALOG} SELECT movieId, year, title FROM csv_catalog"

CSV_RATINGS_SQL = f"WITH {CSV_RATINGS} SELECT userId, movieId, rating FROM csv_ratings"

POPULAR_ITEMS_SQL = """
SELECT movie_id AS movieId, count(*) AS n FROM movie_ratings GROUP BY movie_id HAVING count(*) > 10
"""

CLEANSED_RATING_COUNTS_SQL = f"""
WITH {CSV_RATINGS} SELECT movieId, count(*) AS n FROM csv_ratings GROUP BY movieId
"""

TYPED_CATALOG_SQL = f"WITH {TYPED_META} SELECT raw_id, movieId, year, adult, votes, title FROM typed_meta"

CATALOG_DROP_REASONS_SQL = f"""
WITH {CSV_CATALOG}
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN movieId IS NULL THEN 'bad_id'
              WHEN year IS NULL THEN 'no_year'
              WHEN adult IS DISTINCT FROM false THEN 'adult'
              WHEN votes IS NULL OR votes <= 10 THEN 'few_votes'
              WHEN movieId NOT IN (SELECT movieId FROM popular) THEN 'unpopular'
              ELSE 'kept' END AS reason
  FROM typed_meta) GROUP BY reason
"""

RATING_DROP_REASONS_SQL = f"""
WITH {CSV_CATALOG}
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN movie_id NOT IN (SELECT movieId FROM csv_catalog) THEN 'not_catalogued'
              WHEN NOT {valid_rating_sql('rating')} THEN 'out_of_range'
              ELSE 'kept' END AS reason
  FROM movie_ratings) GROUP BY reason
"""

DEDUPED_RATINGS_SQL = f"""
WITH {CSV_CATALOG},
latest AS (
  SELECT user_id AS userId, movie_id AS movieId,
         arg_max({{'r': rating}}, (rated_at, rating IS NOT NULL, coalesce({isnan_sql('rating')}, false), rating)).r AS rating
  FROM movie_ratings GROUP BY user_id, movie_id)
SELECT userId, movieId, rating FROM latest
WHERE movieId IN (SELECT movieId FROM csv_catalog) AND {valid_rating_sql('rating')}
"""
