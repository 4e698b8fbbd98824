"""Jobs on the web service's visitors over time: learning from their ratings, and forgetting them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators import visitors as V
from reelframe.plans.recommending import cleansed, profiles
from reelframe.plans.sessions import current_ratings
from reelframe.runtime import materialize, new_work_dir
from reelframe.sources import published as out
from reelframe.sources.tables import read_table, table_path


def learn_from_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cleansed catalog and ratings with the visitors' ratings added, for the next model to learn from.

    Every session with usable ratings of catalogued movies becomes a user of its
    own. Its id is kept in the table ``session_users`` in ``out_dir``, so it is the same
    whenever the job runs again there. Returns the published ratings: userId, movieId, rating,
    and sessionId, which is null for ratings of the dump. Without
    ``out_dir`` everything goes to a fresh folder under the checkpoint folder.
    """
    target = out_dir or new_work_dir(spark, "published")
    catalog, ratings = cleansed(spark, data_dir)
    rated = materialize(profiles(spark, data_dir).join(catalog, "movieId", "left_semi"), "visitor-ratings")
    raters = read_table(spark, data_dir, "movie_ratings").select(F.col("user_id").alias("userId"))
    users = V.session_users(rated, raters, f"{target.rstrip('/')}/session_users.parquet")
    out.publish_dataset(spark, catalog, V.with_visitors(ratings, rated, users), target)
    return spark.read.parquet(out.published_path(target, out.RATINGS_NAME, "parquet"))


def expire_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, idle: str = "30 DAYS", now: datetime | None = None
) -> DataFrame:
    """Clear out sessions idle for longer than ``idle``, with all that is stored about them; one row per session.

    Writes the sessions, requests, shown movies and form fields that remain to
    ``out_dir``, a new data set folder that takes the old one's place: current ratings,
    shown history and all other session jobs read it as they read the old one.
    The old tables are left for the caller to delete. Rows of sessions that the
    service does not know stay. Without ``out_dir`` the tables go to a fresh
    folder under the checkpoint folder.
    """
    target = out_dir or new_work_dir(spark, "live-sessions")
    tables = {name: read_table(spark, data_dir, name) for name in V.ACTIVE_AT}
    ages = materialize(V.session_ages(tables, current_ratings(spark, data_dir), idle, now), "session-ages")
    for name, table in tables.items():
        V.without_expired(table, ages).write.parquet(table_path(target, name))
    return ages
