"""Session state of the web service, computed for all sessions at once from its logs.

The service remembers, per session cookie, which movies it has shown and the
latest rating submitted for each movie. Here that state is derived from the
append-only logs (requests, shown movies, submitted form fields), so every
session is handled by the same distributed plan.

Scale notes. One session can carry a large share of all traffic. State is
therefore reduced per (session, movie) with partial aggregation before any
join by session, so a hot session reaches a join as at most one row per movie
it touched. Checks "is this session known" are equi-joins with the sessions
table, which adaptive execution broadcasts when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.parsing import decimal_number, is_finite, whole_number

RATING_FIELD_PREFIX = "m_"
ROUTE_HOME = "/"
ROUTE_LOAD = "/loadMovies/"
ROUTE_SUBMIT = "/submitRatings/"
ROUTE_RECOMMEND = "/recommend/"


def known_sessions(web_sessions: DataFrame) -> DataFrame:
    """Distinct ids of the sessions the service opened, as ``sessionId``."""
    return web_sessions.select(F.col("session_id").alias("sessionId")).distinct()


def is_rating_field(field: F.Column | str = "field") -> F.Column:
    """Form fields named ``m_<id>``; case and leading blanks matter."""
    f = F.col(field) if isinstance(field, str) else field
    return f.startswith(RATING_FIELD_PREFIX)


def field_movie_id(field: F.Column | str = "field") -> F.Column:
    """The movie id after ``m_``, read as a whole number that fits 64 bits, else null."""
    f = F.col(field) if isinstance(field, str) else field
    return whole_number(f.substr(F.lit(len(RATING_FIELD_PREFIX) + 1), F.lit(1 << 30)))


def parse_form(form_log: DataFrame) -> DataFrame:
    """Rating fields of submitted forms as (seq, sessionId, movieId, rating, status).

    Only fields named ``m_...`` with a non-null value are considered. A field
    is 'ok' when its id is a whole 64-bit number and its value a finite
    decimal number (no range check); otherwise it is 'rejected' on its own,
    without affecting other fields of the same submission.
    """
    considered = form_log.where(is_rating_field("field") & F.col("entered").isNotNull())
    movie_id = field_movie_id("field")
    rating = decimal_number("entered")
    ok = movie_id.isNotNull() & is_finite(rating)
    return considered.select(
        "seq",
        F.col("session_id").alias("sessionId"),
        F.when(ok, movie_id).alias("movieId"),
        F.when(ok, rating).alias("rating"),
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        "sent_at",
    )


def latest_ratings(parsed: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Each known session's current rating per movie: the value of the highest seq wins.

    Submissions are reduced per (session, movie) first; only then is the
    result matched against the known sessions, so unknown sessions' fields
    never count and a hot session arrives at the join already reduced.
    """
    reduced = (
        parsed.where(F.col("status") == "ok")
        .groupBy("sessionId", "movieId")
        .agg(F.max_by("rating", "seq").alias("rating"))
    )
    return reduced.join(known_sessions(web_sessions), "sessionId").select(
        "sessionId", "movieId", "rating"
    )


def rating_changes(parsed: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """How often each known session changed its rating of a movie, with the first and the last value.

    Rows count in order of arrival; sending the same value again is no change.
    """
    order = Window.partitionBy("sessionId", "movieId").orderBy("seq")
    accepted = parsed.where(F.col("status") == "ok").withColumn("_before", F.lag("rating").over(order))
    reduced = accepted.groupBy("sessionId", "movieId").agg(
        F.count_if(F.col("_before").isNotNull() & (F.col("_before") != F.col("rating"))).alias("changes"),
        F.min_by("rating", "seq").alias("first_rating"),
        F.max_by("rating", "seq").alias("last_rating"),
    )
    return reduced.join(known_sessions(web_sessions), "sessionId").select(
        "sessionId", "movieId", "changes", "first_rating", "last_rating"
    )


def session_profiles(latest: DataFrame) -> DataFrame:
    """Ratings usable for recommending: finite values from 1 to 5."""
    r = F.col("rating")
    return latest.where(is_finite(r) & (r >= 1.0) & (r <= 5.0)).select(
        "sessionId", "movieId", "rating"
    )


def session_rating_maps(latest: DataFrame) -> DataFrame:
    """One row per session with a map from movie id to its latest rating."""
    return latest.groupBy("sessionId").agg(
        F.map_from_entries(F.collect_list(F.struct("movieId", "rating"))).alias("ratings"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def describe_ratings(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Session ratings with year and title of every catalog row of the movie.

    Ratings of uncatalogued movies are hidden; a movie listed twice appears twice.
    """
    return latest.join(catalog, "movieId").select("sessionId", "movieId", "year", "title", "rating")


def classify_entries(form_log: DataFrame) -> DataFrame:
    """Each entry as 'stop', 'skip', 'accept', 'out_of_range' or 'invalid', with its rating.

    Empty text stops; zero skips; a finite number from 1 to 5 is accepted;
    other finite numbers are out of range; anything else, null included, is
    invalid.
    """
    number = decimal_number("entered")
    finite = is_finite(number)
    status = (
        F.when(F.col("entered") == "", "stop")
        .when(number == 0, "skip")
        .when(finite & (number >= 1) & (number <= 5), "accept")
        .when(finite, "out_of_range")
        .otherwise("invalid")
    )
    return form_log.select(
        "seq",
        F.col("session_id").alias("sessionId"),
        status.alias("status"),
        F.when(status == "accept", number).alias("rating"),
        "field",
    )


def accepted_entries(form_log: DataFrame) -> DataFrame:
    """Accepted entries of each session that come before its first stop.

    The first stop per session is a small aggregate, joined back to the
    entries; no window has to hold a whole session in one task.
    """
    classified = classify_entries(form_log)
    first_stop = (
        classified.where(F.col("status") == "stop")
        .groupBy("sessionId")
        .agg(F.min("seq").alias("_first_stop"))
    )
    movie_id = F.when(is_rating_field("field"), field_movie_id("field"))
    return (
        classified.where(F.col("status") == "accept")
        .withColumn("movieId", movie_id)
        .where(F.col("movieId").isNotNull())
        .join(first_stop, "sessionId", "left")
        .where(F.col("_first_stop").isNull() | (F.col("seq") < F.col("_first_stop")))
        .select("sessionId", "seq", "movieId", "rating")
    )


def validate_requests(
    web_requests: DataFrame, web_sessions: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Each request's outcome: 'ok', 'new_session', 'unknown_session' or 'no_ratings'.

    A recommend request has ratings to work from when its session submitted an
    'ok' field no later than the request; that reduces to comparing with the
    session's earliest such field, a per-session aggregate.
    """
    known = known_sessions(web_sessions).withColumn("_known", F.lit(True))
    first_ok = (
        parsed.where(F.col("status") == "ok")
        .groupBy("sessionId")
        .agg(F.min("sent_at").alias("_first_ok"))
    )
    req = (
        web_requests.select(
            "request_id", F.col("session_id").alias("sessionId"), "route", "sent_at"
        )
        .join(known, "sessionId", "left")
        .join(first_ok, "sessionId", "left")
    )
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    has_ratings = F.coalesce(F.col("_first_ok") <= F.col("sent_at"), F.lit(False))
    route = F.col("route")
    status = (
        F.when(route == ROUTE_HOME, "ok")
        .when(route == ROUTE_LOAD, F.when(is_known, "ok").otherwise("new_session"))
        .when(route == ROUTE_SUBMIT, F.when(is_known, "ok").otherwise("unknown_session"))
        .when(
            route == ROUTE_RECOMMEND,
            F.when(~is_known, "unknown_session").when(~has_ratings, "no_ratings").otherwise("ok"),
        )
    )
    return req.select(
        F.col("request_id").alias("requestId"),
        "sessionId",
        "route",
        status.alias("status"),
        "sent_at",
    )


def resolve_sessions(web_requests: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Every request with a session: its own when known, else a new one named after the request.

    New ids are ``new-<request id>``: unique per request (request ids are
    unique), repeatable on a rerun, and not of the UUID form known ids take.
    """
    known = known_sessions(web_sessions).withColumn("_known", F.lit(True))
    req = web_requests.select("request_id", F.col("session_id").alias("sessionId")).join(
        known, "sessionId", "left"
    )
    is_new = F.col("_known").isNull()
    new_id = F.concat(F.lit("new-"), F.col("request_id").cast("string"))
    return req.select(
        F.col("request_id").alias("requestId"),
        F.when(is_new, new_id).otherwise(F.col("sessionId")).alias("sessionId"),
        is_new.alias("isNew"),
    )


def opened_sessions(web_requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """The new sessions among resolved requests as (session_id, created_at), opened when the request came."""
    times = web_requests.groupBy(F.col("request_id").alias("requestId")).agg(F.min("sent_at").alias("created_at"))
    new = resolved.where("isNew").select("requestId", F.col("sessionId").alias("session_id")).distinct()
    return new.join(times, "requestId").select("session_id", "created_at")


def shown_history(shown_log: DataFrame) -> DataFrame:
    """Each session's shown movie ids in arrival (seq) order, repeats kept.

    Lists are built with partial aggregation (per-task partial lists merged
    after the shuffle) and sorted by seq once per session.
    """
    ordered = F.array_sort(F.collect_list(F.struct("seq", "movie_id")))
    return (
        shown_log.groupBy(F.col("session_id").alias("sessionId"))
        .agg(ordered.alias("_pairs"))
        .select(
            "sessionId",
            F.transform("_pairs", lambda p: p["movie_id"]).alias("movieIds"),
        )
        .select(
            "sessionId",
            "movieIds",
            F.size("movieIds").alias("shown"),
            F.size(F.array_distinct("movieIds")).alias("distinctShown"),
        )
    )


def shown_pairs(shown_log: DataFrame) -> DataFrame:
    """Distinct (session, movie) pairs that were shown."""
    return shown_log.select(
        F.col("session_id").alias("sessionId"), F.col("movie_id").alias("movieId")
    ).distinct()


def unseen_counts(web_sessions: DataFrame, shown_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per known session, how many distinct catalog movies it has not been shown."""
    ids = catalog.select("movieId").distinct()
    total = ids.select(F.count(F.lit(1))).scalar()
    seen = (
        shown_pairs(shown_log)
        .join(ids, "movieId", "left_semi")
        .groupBy("sessionId")
        .agg(F.count(F.lit(1)).alias("_seen"))
    )
    return known_sessions(web_sessions).join(seen, "sessionId", "left").select(
        "sessionId", (total - F.coalesce(F.col("_seen"), F.lit(0))).cast("bigint").alias("unseen")
    )


def hidden_ratings(latest: DataFrame, catalog: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """Stored ratings whose movie is not in the catalog, flagged when the raw catalog has the id."""
    in_raw = raw_ids.select("movieId").distinct().withColumn("in_raw", F.lit(True))
    return (
        latest.join(catalog.select("movieId").distinct(), "movieId", "left_anti")
        .join(in_raw, "movieId", "left")
        .select("sessionId", "movieId", "rating", F.coalesce("in_raw", F.lit(False)).alias("in_raw"))
    )


def shown_conversion(shown_log: DataFrame, latest: DataFrame) -> DataFrame:
    """Per shown session: movies shown, how many of them it rated, and rated movies never shown."""
    shown = shown_pairs(shown_log).withColumn("_shown", F.lit(True))
    rated = latest.select("sessionId", "movieId").withColumn("_rated", F.lit(True))
    both = shown.join(rated, ["sessionId", "movieId"], "full")
    per = both.groupBy("sessionId").agg(
        F.count("_shown").alias("shown"),
        F.count(F.when(F.col("_shown") & F.col("_rated"), 1)).alias("rated"),
        F.count(F.when(F.col("_shown").isNull(), 1)).alias("rated_unshown"),
    )
    return per.where(F.col("shown") > 0).select(
        "sessionId", "shown", "rated", "rated_unshown",
        (F.col("rated") / F.col("shown")).alias("rate"),
    )


def session_funnel(
    web_sessions: DataFrame, shown_log: DataFrame, latest: DataFrame, validated: DataFrame
) -> DataFrame:
    """How many known sessions were created, shown movies, rated, and were served recommendations."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("sessionId").distinct().withColumn(name, F.lit(1))

    recommended = validated.where(
        (F.col("route") == ROUTE_RECOMMEND) & (F.col("status") == "ok")
    )
    per = (
        known_sessions(web_sessions)
        .join(flag(shown_log.select(F.col("session_id").alias("sessionId")), "_shown"), "sessionId", "left")
        .join(flag(latest, "_rated"), "sessionId", "left")
        .join(flag(recommended, "_recommended"), "sessionId", "left")
    )
    totals = per.agg(
        F.count(F.lit(1)).alias("created"),
        F.count("_shown").alias("shown"),
        F.count("_rated").alias("rated"),
        F.count("_recommended").alias("recommended"),
    )
    return totals.select(
        F.expr(
            "stack(4, 'created', created, 'shown', shown, 'rated', rated, "
            "'recommended', recommended) AS (stage, sessions)"
        )
    )
