"""What becomes of the web service's visitors: they join the ratings as users, or expire with all that is stored about them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.ordering import positions_within
from reelframe.runtime import materialize
from reelframe.sources.tables import append_new, table_exists

LEAST_ID = -(2**31)
# When a session was active, by table.
ACTIVE_AT = {"web_sessions": "created_at", "web_requests": "sent_at", "shown_log": "shown_at", "form_log": "sent_at"}


def session_users(sessions: DataFrame, raters: DataFrame, path: str) -> DataFrame:
    """A user id for each session, kept in the table at ``path``: sessionId, userId.

    Sessions that the table lacks get the next free ids below zero, so real
    users, who are numbered upwards, seldom meet them; 0 is left to the visitor of
    a single request. ``sessions`` has sessionId, ``raters`` the userId of
    every real user. An id once given stays. Ids end at the 32 bits that training can take.
    """
    spark = sessions.sparkSession
    new, least = sessions.select("sessionId").distinct(), 0
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        new, least = new.join(stored, "sessionId", "left_anti"), stored.agg(F.min("userId")).first()[0] or 0
    numbered = materialize(positions_within(new, [], ["sessionId"]), "new-session-users")
    taken = raters.where((F.col("userId") < least) & (F.col("userId") >= LEAST_ID)).select("userId").distinct()
    needed = numbered.count() + taken.count()
    if least - needed < LEAST_ID:
        raise ValueError(f"no user ids left for {numbered.count()} new sessions")
    free = spark.range(1, needed + 1).select((F.lit(least) - F.col("id")).alias("userId")).join(taken, "userId", "left_anti")
    given = positions_within(free, [], [F.col("userId").desc()]).join(numbered, "pos").select("sessionId", "userId")
    return append_new(given, path, "sessionId")


def with_visitors(ratings: DataFrame, visitor_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings of users (sessionId null) and of sessions under their user ids: userId, movieId, rating, sessionId."""
    own = visitor_ratings.join(users, "sessionId").select("userId", "movieId", "rating", "sessionId")
    return ratings.withColumn("sessionId", F.lit(None).cast("string")).unionByName(own)


def session_ages(tables: dict[str, DataFrame], latest: DataFrame, idle: str, now: datetime | None) -> DataFrame:
    """When each session was last active and whether it has expired: sessionId, last_seen, expired, shown, ratings.

    ``tables`` holds the four tables that ``ACTIVE_AT`` names, ``latest`` the
    current ratings. A session expires once it has been idle for longer than
    ``idle``; ``now`` is by default the latest time in any of the tables.
    """
    times = None
    for name, at in ACTIVE_AT.items():
        own = tables[name].groupBy(F.col("session_id").alias("sessionId")).agg(
            F.max(at).alias("at"), F.count(F.lit(1) if name == "shown_log" else F.lit(None)).alias("shown")
        )
        times = own if times is None else times.unionByName(own)
    seen = materialize(times.groupBy("sessionId").agg(F.max("at").alias("last_seen"), F.sum("shown").alias("shown")), "last-seen")
    present: Column = seen.agg(F.max("last_seen")).scalar() if now is None else F.lit(now)
    rated = latest.groupBy("sessionId").agg(F.count(F.lit(1)).alias("ratings"))
    return (
        tables["web_sessions"]
        .select(F.col("session_id").alias("sessionId"))
        .join(seen, "sessionId")
        .join(rated, "sessionId", "left")
        .select(
            "sessionId",
            "last_seen",
            (F.col("last_seen") < present - F.expr(f"INTERVAL {idle}")).alias("expired"),
            "shown",
            F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        )
    )


def without_expired(table: DataFrame, ages: DataFrame) -> DataFrame:
    """Rows of a table with a session_id but for those of expired sessions; rows without a known session stay."""
    expired = ages.where("expired").select(F.col("sessionId").alias("session_id"))
    return table.join(expired, "session_id", "left_anti").select(*table.columns)
