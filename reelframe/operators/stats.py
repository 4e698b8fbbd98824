"""Reports over the raw tables and the cleansed catalog and ratings.

Scale notes. Every report that needs per-movie figures aggregates the big
ratings table per movie first (partial aggregation absorbs a hot movie) and
only then meets the catalog, which holds one row per catalog entry. Distinct
counts that may be approximate use mergeable HLL sketches, so no group's
member set is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.parsing import is_finite, lenient_int, strip_blanks
from reelframe.functions.titles import has_spaced_trailing_year, strip_year
from reelframe.operators.cleanse import valid_rating
from reelframe.operators.ordering import positions_within, running_max_before

# Precision of distinct-count sketches: 2^14 buckets, about 0.8% relative
# standard error, and exact counting while a group has few distinct values.
SKETCH_LG_K = 14
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str) -> F.Column:
    """The start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def valid_b_rating(rating: str = "rating") -> F.Column:
    """A raw layout B rating worth averaging: finite, from half a star to five."""
    return valid_rating(rating, 0.5, 5.0)


def _catalog_representatives(catalog: DataFrame) -> DataFrame:
    """One (movieId, title, year) per catalog id, from the row with the smallest title."""
    pick = F.min_by(F.struct("title", "year"), F.struct(F.col("title").isNull(), "title"))
    return catalog.groupBy("movieId").agg(pick.alias("_r")).select("movieId", "_r.title", "_r.year")


def movie_rating_summary(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Per catalog movie: cleansed rating rows (undoubled), distinct raters and mean rating."""
    per_movie = (
        movie_ratings.where(valid_rating("rating"))
        .groupBy(F.col("movie_id").alias("movieId"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("user_id").alias("raters"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return _catalog_representatives(catalog).join(per_movie, "movieId", "left").select(
        "movieId",
        "title",
        "year",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"),
        "mean_rating",
    )


def top_rated_movies(summary: DataFrame, k: int = 20, min_raters: int = 100) -> DataFrame:
    """The k best-rated movies with at least min_raters raters, ranked from 1.

    ``orderBy().limit()`` runs as a top-k per task plus one small merge; the
    rank window then sees at most k rows.
    """
    order = [F.col("mean_rating").desc(), F.col("n").desc(), F.col("movieId").asc()]
    top = summary.where(F.col("raters") >= min_raters).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "movieId", "title", "year", "mean_rating", "raters",
    )


def year_summary(catalog: DataFrame, movie_ratings: DataFrame) -> DataFrame:
    """Cleansed ratings per release year of the catalog row they were joined to."""
    per_movie = (
        movie_ratings.where(valid_rating("rating"))
        .groupBy(F.col("movie_id").alias("movieId"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    )
    joined = catalog.select("movieId", "year").join(per_movie, "movieId")
    return joined.groupBy("year").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.count_distinct("movieId").alias("movies"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
    )


def user_activity(movie_ratings: DataFrame) -> DataFrame:
    """Per raw user: rows, distinct movies, mean valid rating, first and last rating time."""
    return movie_ratings.groupBy(F.col("user_id").alias("userId")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg(F.when(valid_b_rating(), F.col("rating"))).alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def conflicting_ratings(movie_ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once, with their distinct and latest values."""
    not_nan = F.when(~F.isnan("rating"), F.col("rating"))
    return (
        movie_ratings.groupBy(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("rating").alias("distinct_values"),
            F.min(not_nan).alias("min_rating"),
            F.max(not_nan).alias("max_rating"),
            F.max(F.struct("rated_at", "rating")).alias("_latest"),
        )
        .where(F.col("n") > 1)
        .select(
            "userId", "movieId", "n", "distinct_values", "min_rating", "max_rating",
            F.col("_latest.rating").alias("latest_rating"),
        )
    )


def orphan_ratings(ratings: DataFrame, catalog_ids: DataFrame, layout: str) -> DataFrame:
    """Rating rows whose movie id matches no catalog id, counted per movie.

    ``ratings`` has (user_id, movie_id); ``catalog_ids`` has movieId, already
    read leniently. Ratings are reduced per movie before the anti-join.
    """
    per_movie = ratings.groupBy(F.col("movie_id").alias("movieId")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")
    )
    ids = catalog_ids.where(F.col("movieId").isNotNull()).distinct()
    return per_movie.join(ids, "movieId", "left_anti").select(
        F.lit(layout).alias("layout"), "movieId", "n", "users"
    )


def rating_histogram(ratings: DataFrame, layout: str, lowest: float) -> DataFrame:
    """Rows per rating value, null and NaN as values of their own, with a validity flag."""
    r = F.col("rating").cast("double")
    nan = F.coalesce(F.isnan(r), F.lit(False))
    counts = ratings.groupBy(F.when(~nan, r).alias("value"), nan.alias("is_nan")).agg(
        F.count(F.lit(1)).alias("n")
    )
    v = F.col("value")
    valid = F.coalesce(is_finite(v) & (v >= lowest) & (v <= 5.0), F.lit(False))
    return counts.select(F.lit(layout).alias("layout"), "value", "is_nan", "n", valid.alias("valid"))


def approx_distinct_raters(movie_ratings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per movie from an HLL sketch (exact for small counts)."""
    return movie_ratings.groupBy(F.col("movie_id").alias("movieId")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters")
    )


def approx_rating_quantiles(movie_ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of valid ratings per movie (rank error about 1/accuracy of n)."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        movie_ratings.where(valid_b_rating())
        .groupBy(F.col("movie_id").alias("movieId"))
        .agg(q.alias("_q"))
        .select("movieId", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def heavy_hitter_movies(movie_ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least min_share of all rating rows, with their share.

    Per-movie counts are exact and cheap (one partial aggregate per task); the
    total is a scalar subquery, so no row is cross-joined.
    """
    counts = movie_ratings.groupBy(F.col("movie_id").alias("movieId")).agg(F.count(F.lit(1)).alias("_n"))
    total = movie_ratings.select(F.count(F.lit(1))).scalar()
    share = F.col("_n") / total
    return counts.where(share >= min_share).select("movieId", share.alias("share"))


def approx_daily_users(movie_ratings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day of rated_at."""
    return movie_ratings.groupBy(utc_day("rated_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users")
    )


def monthly_movie_counts(movie_ratings: DataFrame) -> DataFrame:
    """Rows per movie and UTC month, with the movie's running total over months.

    The running total is a window over the already aggregated (movie, month)
    rows: at most one row per month of the fixed time span per movie.
    """
    month = F.trunc(utc_day("rated_at"), "month")
    monthly = movie_ratings.groupBy(F.col("movie_id").alias("movieId"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("movieId").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("n").over(running).cast("bigint"))


def daily_active_sessions(web_requests: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Requests per UTC day with distinct known and unknown sessions and anonymous requests."""
    per_session = web_requests.groupBy(utc_day("sent_at").alias("day"), "session_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = web_sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_session.join(known, "session_id", "left")
    sid = F.col("session_id")
    return flagged.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("requests"),
        F.count(F.when(F.col("_known"), 1)).alias("known"),
        F.count(F.when(sid.isNotNull() & F.col("_known").isNull(), 1)).alias("unknown"),
        F.coalesce(F.sum(F.when(sid.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("anonymous"),
    )


def shown_duplicates(shown_log: DataFrame) -> DataFrame:
    """(session, movie) pairs shown more than once, with how often and first and last seq."""
    return (
        shown_log.groupBy(F.col("session_id").alias("sessionId"), F.col("movie_id").alias("movieId"))
        .agg(F.count(F.lit(1)).alias("times"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("times") > 1)
    )


def catalog_year_gaps(film_list: DataFrame) -> DataFrame:
    """Layout A titles without a well-formed trailing ' (YYYY)', with the split title."""
    t = F.col("title")
    return film_list.where(t.isNotNull() & ~has_spaced_trailing_year(t)).select(
        F.col("movie_id").alias("raw_id"), t.alias("raw_title"), strip_year(t).alias("title")
    )


def session_timeline(web_requests: DataFrame, shown_log: DataFrame, form_log: DataFrame) -> DataFrame:
    """Each session's requests, shown movies and form fields as one numbered, time-ordered list."""
    requests = web_requests.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("sessionId"), F.col("sent_at").alias("at"),
        F.lit("request").alias("kind"), F.col("route").alias("detail"), F.col("request_id").alias("_id"),
    )
    shown = shown_log.select(
        F.col("session_id").alias("sessionId"), F.col("shown_at").alias("at"),
        F.lit("shown").alias("kind"), F.col("movie_id").cast("string").alias("detail"), F.col("seq").alias("_id"),
    )
    forms = form_log.select(
        F.col("session_id").alias("sessionId"), F.col("sent_at").alias("at"),
        F.lit("form").alias("kind"), F.col("field").alias("detail"), F.col("seq").alias("_id"),
    )
    events = requests.unionByName(shown).unionByName(forms)
    numbered = positions_within(events, ["sessionId"], ["at", "kind", "_id"])
    return numbered.select("sessionId", "pos", "at", "kind", "detail")


# A burst continues while the next request comes at most this long after the previous one.
BURST_GAP_SECONDS = 30 * 60


def request_sessions(web_requests: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Each session's requests split into bursts separated by more than 30 minutes.

    Bursts are built for each hour of a session first, where there can be at
    most two, and then merged across hours. So the busiest session is spread
    over its hours, and its last step sees two rows for each at most.
    """
    gap = gap_seconds * 1_000_000

    def numbered(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first, last)
        silence = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order))
        starts = rows.withColumn("_starts", F.when(silence <= gap, 0).otherwise(1))
        return starts.withColumn("_burst", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    requests = web_requests.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("sessionId"), "sent_at", "route",
        F.floor(F.unix_micros("sent_at") / 3_600_000_000).alias("_hour"),
    )
    hourly = numbered(requests, ["sessionId", "_hour"], "sent_at", "sent_at").groupBy("sessionId", "_hour", "_burst").agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count(F.lit(1)).alias("requests"),
        F.collect_set("route").alias("routes"),
    )
    return numbered(hourly.drop("_burst"), ["sessionId"], "first_at", "last_at").groupBy("sessionId", "_burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        F.size(F.array_distinct(F.flatten(F.collect_list("routes")))).cast("bigint").alias("routes"),
    ).drop("_burst")


def late_form_rows(form_log: DataFrame) -> DataFrame:
    """Form fields whose sent_at lies before the greatest sent_at of all earlier-arrived fields."""
    marked = running_max_before(form_log.select("seq", "session_id", "sent_at"), "seq", "sent_at", "high_water")
    lag = F.floor((F.unix_micros("high_water") - F.unix_micros("sent_at")) / 1_000_000).cast("bigint")
    return marked.where(F.col("sent_at") < F.col("high_water")).select(
        "seq", F.col("session_id").alias("sessionId"), "sent_at", "high_water", lag.alias("lag_seconds")
    )


def _value_counts(df: DataFrame, type_name: str) -> DataFrame:
    """How many rows have each value in each column of one type: column_name, value, n."""
    columns = [F.col(f"`{name}`") for name, kind in df.dtypes if kind == type_name]
    values = df.unpivot([], columns, "column_name", "value")
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def raw_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, blank texts and distinct values of every column of every table.

    Columns of one type are counted by value together, so what a task holds for a
    value is as narrow in a table of many columns as in one of few. All figures
    come from these counts. Columns of an empty table are listed with zeros.
    """
    profiles = []
    n, value = F.col("n"), F.col("value")
    for table_name, df in tables.items():
        for type_name in dict(map(reversed, df.dtypes)):
            counts = _value_counts(df, type_name)
            is_text = counts.schema["value"].dataType.typeName() == "string"
            blank = strip_blanks(value) == "" if is_text else F.lit(False)
            profiles.append(
                counts.groupBy(F.lit(table_name).alias("table_name"), "column_name").agg(
                    F.sum(n).alias("rows"),
                    F.sum(F.when(value.isNull(), n)).alias("nulls"),
                    F.sum(F.when(blank, n)).alias("empties"),
                    F.count(value).alias("distinct_values"),
                )
            )
    found = profiles[0]
    for p in profiles[1:]:
        found = found.unionByName(p)
    listed = found.sparkSession.createDataFrame(
        [(table_name, name) for table_name, df in tables.items() for name in df.columns], "table_name STRING, column_name STRING"
    )
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "empties", "distinct_values")]
    return listed.join(F.broadcast(found), ["table_name", "column_name"], "left").select("table_name", "column_name", *figures)


def lenient_catalog_ids(catalog: DataFrame, id_col: str) -> DataFrame:
    """Catalog ids read as lenient 64-bit integers; unparseable ids are dropped."""
    return catalog.select(lenient_int(id_col).alias("movieId")).where(F.col("movieId").isNotNull())
