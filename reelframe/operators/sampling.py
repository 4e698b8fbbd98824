"""Seeded random pages and samples of the catalog.

Randomness comes from a seeded 64-bit hash of each row's values rather than
from ``DataFrame.sample``: the same seed then picks the same rows however the
input is partitioned, and a retried task picks exactly what the first attempt
picked. Identical catalog rows are told apart by their copy number, so each
copy is drawn independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.ordering import positions_within

CATALOG_COLUMNS = ("movieId", "year", "title")
_UNIT = float(1 << 53)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and row values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def numbered_copies(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``_copy``, numbering identical rows 0, 1, 2, ...

    Identical rows are counted with a partial aggregation and expanded again,
    so the result is the same multiset of rows as the input.
    """
    counted = catalog.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(
        *CATALOG_COLUMNS, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias("_copy")
    )


def _draw(catalog: DataFrame, seed: int) -> DataFrame:
    return numbered_copies(catalog).withColumn("_u", uniform(seed, *CATALOG_COLUMNS, "_copy"))


def sample_fraction(catalog: DataFrame, fraction: float | Column = 0.1, seed: int = 42) -> DataFrame:
    """Keep each catalog row independently with probability ``fraction``."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return _draw(catalog, seed).where(F.col("_u") < frac).select(*CATALOG_COLUMNS)


def sample_expected(catalog: DataFrame, size: int = 30, seed: int = 42) -> DataFrame:
    """Bernoulli sample with fraction min(1, size / N): about ``size`` rows, all when N <= size."""
    total = catalog.select(F.count(F.lit(1))).scalar()
    fraction = F.least(F.lit(1.0), F.lit(float(size)) / total)
    return sample_fraction(catalog, fraction, seed)


def browse_page(catalog: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct catalog rows in seeded random order.

    ``orderBy().limit()`` becomes a per-task top-n merged once, not a full sort.
    """
    drawn = _draw(catalog, seed)
    return drawn.orderBy("_u", *CATALOG_COLUMNS, "_copy").limit(n).select(*CATALOG_COLUMNS)


def next_pages(
    catalog: DataFrame,
    web_sessions: DataFrame,
    shown_log: DataFrame,
    n: int = 20,
    seed: int = 42,
) -> DataFrame:
    """A page of up to ``n`` catalog movies per known session that it has not been shown."""
    sessions = web_sessions.select(F.col("session_id").alias("sessionId")).distinct().withColumn("wanted", F.lit(n))
    return unseen_movies(catalog, sessions, shown_log, seed).select("sessionId", "movieId", "year", "title")


def seen_movies(catalog_ids: DataFrame, shown_log: DataFrame) -> DataFrame:
    """Distinct (sessionId, movieId) of the catalog movies each session was shown."""
    return (
        shown_log.select(F.col("session_id").alias("sessionId"), F.col("movie_id").alias("movieId"))
        .distinct()
        .join(catalog_ids.select("movieId"), "movieId", "left_semi")
    )


def unseen_movies(catalog: DataFrame, sessions: DataFrame, shown_log: DataFrame, seed: int = 42) -> DataFrame:
    """Movies each session has not been shown, as many as it wants, in random order.

    ``sessions`` holds (sessionId, wanted). The distinct catalog ids are laid out once in seeded random order and
    numbered 0..N-1. A session starts at its own seeded position and takes
    the next min(N, wanted + already shown) positions, wrapping round; removing the
    movies it has seen leaves at least min(wanted, unseen) candidates, of which the
    first ones are taken. Work per session is bounded by what it wants plus its history.
    Seen movies are removed by their positions, of which a session has no more than
    the catalog has movies, so only the movies offered are ever written out as rows.
    Returns (sessionId, movieId, year, title, place), places counted from 1.
    """
    ids = catalog.groupBy("movieId").agg(
        F.min_by(F.struct("year", "title"), F.struct(F.col("title").isNull(), "title")).alias("_r")
    ).select("movieId", "_r.year", "_r.title", uniform(seed, "movieId").alias("_u"))
    laid_out = positions_within(ids, [], ["_u", "movieId"], name="_pos").withColumn(
        "_pos", F.col("_pos") - 1
    )
    total = F.broadcast(ids.agg(F.count(F.lit(1)).alias("_total")))

    shown = shown_log.select(F.col("session_id").alias("sessionId"), F.col("movie_id").alias("movieId"))
    seen = shown.join(laid_out.select("movieId", "_pos"), "movieId").groupBy("sessionId").agg(F.collect_set("_pos").alias("_seen"))
    need = F.least("_total", F.col("wanted") + F.size("_seen"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("sessionId")), F.col("_total"))
    ahead = F.transform(F.sequence(F.lit(0).cast("bigint"), (need - 1).cast("bigint")), lambda step: F.pmod(F.col("_start") + step, F.col("_total")))
    offered = (
        sessions.join(seen, "sessionId", "left")
        .withColumn("_seen", F.coalesce("_seen", F.array().cast("array<bigint>")))
        .crossJoin(total)
        .where(need > 0)
        .withColumn("_start", start)
        .select("sessionId", F.posexplode(F.slice(F.array_except(ahead, "_seen"), F.lit(1), F.col("wanted").cast("int"))).alias("_at", "_pos"))
    )
    return offered.join(laid_out, "_pos").select("sessionId", "movieId", "year", "title", (F.col("_at") + 1).alias("place"))


def request_pages(
    catalog: DataFrame, requests: DataFrame, shown_log: DataFrame, n: int = 20, seed: int = 42
) -> DataFrame:
    """Answer each request with up to ``n`` movies its session has not been shown, in request order.

    ``requests`` holds (requestId, sessionId, isNew). A session's unseen movies
    are put in one random order, and its first request gets the first n of
    them, its second the next n, and so on; so all requests are answered at
    once, and none repeats a movie. Returns (requestId, sessionId, isNew, unseen
    before the request, offered, movieIds).
    """
    ids = catalog.select("movieId").distinct()
    turns = positions_within(requests, ["sessionId"], ["requestId"], name="turn")
    wanted = turns.groupBy("sessionId").agg((F.max("turn") * n).alias("wanted"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "movieId")))
    pages = (
        unseen_movies(catalog, wanted, shown_log, seed)
        .groupBy("sessionId", F.ceil(F.col("place") / n).alias("turn"))
        .agg(F.transform(in_order, lambda m: m["movieId"]).alias("movieIds"))
    )
    seen = seen_movies(ids, shown_log).groupBy("sessionId").agg(F.count(F.lit(1)).alias("_seen"))
    total = ids.select(F.count(F.lit(1))).scalar()
    unseen = F.greatest(F.lit(0), total - F.coalesce("_seen", F.lit(0)) - (F.col("turn") - 1) * n).cast("bigint")
    return (
        turns.join(seen, "sessionId", "left")
        .join(pages, ["sessionId", "turn"], "left")
        .withColumn("movieIds", F.coalesce("movieIds", F.array().cast("array<bigint>")))
        .select("requestId", "sessionId", "isNew", unseen.alias("unseen"), F.size("movieIds").alias("offered"), "movieIds")
    )


def catalog_records(catalog: DataFrame) -> DataFrame:
    """Each catalog row as one JSON object text; nulls are written as JSON null."""
    return catalog.select(
        F.to_json(F.struct(*CATALOG_COLUMNS), {"ignoreNullFields": "false"}).alias("record")
    )
