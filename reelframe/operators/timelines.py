"""Questions about time that no single row answers: what came before, what follows, how much goes on at once.

One session can hold a third of all traffic, so nothing here sorts a whole
session in one task. Rows are put in order within each hour of a session, and
one value for each hour carries over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators import sessions as S

HOUR = 3_600_000_000  # microseconds
VISIT_GAP = "INTERVAL 30 MINUTES"


def nearest(events: DataFrame, facts: DataFrame, keys: list[str], at: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add the greatest ``value`` of all facts with the event's keys that are no later than it, else null.

    With ``later``, the smallest value of all facts no earlier than the event.
    Both tables have the key columns and the time column ``at``; rows of equal
    time count. Every event keeps its row, and no event is paired with a fact:
    the value last seen is carried along.
    """
    mine = events.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_row"))
    theirs = facts.select(*keys, F.col(at).alias("_at"), F.lit(0).alias("_kind"), value.alias("_value"))
    both = mine.unionByName(theirs, allowMissingColumns=True).withColumn("_hour", F.floor(F.unix_micros("_at") / HOUR))
    best = F.min if later else F.max
    onward = (lambda c: F.col(c).desc()) if later else (lambda c: F.col(c).asc())
    within = Window.partitionBy(*keys, "_hour").orderBy(onward("_at"), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(onward("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*keys, "_hour").agg(best("_value").alias("_value"))
    carried = hours.select(*keys, "_hour", best("_value").over(before).alias("_carried"))
    seen = both.withColumn("_value", best("_value").over(within)).where("_kind = 1").join(carried, [*keys, "_hour"])
    return seen.select("_row.*", F.coalesce("_value", "_carried").alias(name))


def attributed_ratings(parsed: DataFrame, web_sessions: DataFrame, web_requests: DataFrame) -> DataFrame:
    """Every accepted rating of a known session with the session's latest page request before it."""
    ratings = known_ratings(parsed, web_sessions)
    requests = web_requests.where(F.col("route") == S.ROUTE_LOAD).select(F.col("session_id").alias("sessionId"), "sent_at", "request_id")
    found = nearest(ratings, requests, ["sessionId"], "sent_at", F.struct("sent_at", "request_id"), "request")
    return found.select(
        "seq", "sessionId", "movieId", F.col("request.request_id").alias("requestId"), F.col("request.sent_at").alias("requested_at")
    )


def known_ratings(parsed: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Accepted ratings of sessions that the service opened: seq, sessionId, movieId, sent_at."""
    accepted = parsed.where(F.col("status") == "ok").select("seq", "sessionId", "movieId", "sent_at")
    return accepted.join(S.known_sessions(web_sessions), "sessionId", "left_semi")


def followed_offers(offers: DataFrame, ratings: DataFrame, within: str = "INTERVAL 60 MINUTES") -> DataFrame:
    """Offers whose session rated any movie soon after, and whether it rated the offered one: seq, day, rated.

    ``offers`` has (seq, sessionId, movieId, at), ``ratings`` (sessionId, movieId, at).
    """
    limit = F.col("at") + F.expr(within)
    any_ = nearest(offers, ratings, ["sessionId"], "at", F.col("at"), "next_any", later=True).where(F.col("next_any") <= limit)
    same = nearest(any_, ratings, ["sessionId", "movieId"], "at", F.col("at"), "next_same", later=True)
    return same.select("seq", F.coalesce(F.col("next_same") <= limit, F.lit(False)).alias("rated"))


def part_visits(web_requests: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Requests without a long silence between them, joined within each hour of a session.

    Returns sessionId, first_at, last_at, requests and last, the latest request as
    (sent_at, request_id, route). ``whole_visits`` joins parts to visits.
    """
    requests = web_requests.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("sessionId"), F.floor(F.unix_micros("sent_at") / HOUR).alias("_hour"),
        F.col("sent_at").alias("first_at"), F.col("sent_at").alias("last_at"), F.lit(1).cast("bigint").alias("requests"),
        F.struct("sent_at", "request_id", "route").alias("last"),
    )
    return _joined(requests, ["sessionId", "_hour"], gap).drop("_hour")


def whole_visits(parts: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Visits made of parts, which may overlap and come in any order: sessionId, first_at, last_at, requests, exit_route."""
    return _joined(parts, ["sessionId"], gap).select("sessionId", "first_at", "last_at", "requests", F.col("last.route").alias("exit_route"))


def _joined(parts: DataFrame, keys: list[str], gap: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    reached = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_at") <= reached + F.expr(gap), 0).otherwise(1)
    numbered = parts.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("requests").alias("requests"), F.max("last").alias("last")
    ).drop("_visit")


def peak_sessions(web_requests: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """The greatest number of sessions active at one instant of each UTC day, and the first such instant.

    A session is active from the first request of a visit until ``gap`` after its
    last one. Visits are turned into changes of the number of active
    sessions, which are added up in order of time: within each hour, and from hour
    to hour. A change of zero at every midnight carries the number into the new day.
    """
    visits = whole_visits(part_visits(web_requests, gap), gap)
    tick = F.expr("INTERVAL 1 MICROSECOND")
    changes = visits.select(F.col("first_at").alias("at"), F.lit(1).alias("change")).unionAll(
        visits.select(F.col("last_at") + F.expr(gap) + tick, F.lit(-1))
    )
    micros = F.unix_micros("at")
    changes = changes.groupBy(micros.alias("at")).agg(F.sum("change").alias("change"))
    day = 24 * HOUR
    ends = changes.agg(F.floor(F.min("at") / day).alias("low"), F.floor(F.max("at") / day).alias("high")).where("low IS NOT NULL")
    midnights = ends.select(F.explode(F.sequence(F.col("low") * day, F.col("high") * day, F.lit(day))).alias("at"), F.lit(0).cast("bigint").alias("change"))
    levels = changes.unionAll(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / HOUR))
    inside = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour of the log
    hours = levels.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = hours.select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    active = levels.withColumn("active", F.sum("change").over(inside)).join(carried, "hour").withColumn("active", F.col("active") + F.col("carried"))
    first = F.max(F.struct("active", (-F.col("at")).alias("at"))).alias("most")
    return (
        active.where("active > 0")
        .groupBy(F.date_from_unix_date(F.floor(F.col("at") / day).cast("int")).alias("day"))
        .agg(first)
        .select("day", F.col("most.active").alias("peak"), F.timestamp_micros(-F.col("most.at")).alias("peak_at"))
    )
