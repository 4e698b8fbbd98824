"""Whether recommendations find what users go on to like, next to a plain list of the most-rated movies.

Neither kind of list needs every (user, movie) pair. The model's lists come
from blocked scoring. A popular list is never written down: a movie's place in
it is its place among all candidates, less the candidates before it that the
user had already rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators import factors as M
from reelframe.operators.ordering import positions_within
from reelframe.runtime import materialize

LIKED_FROM = 4.0
LENGTHS = (5, 10, 20)


def popular_places(candidates: DataFrame, seen: DataFrame, liked: DataFrame) -> DataFrame:
    """Where each liked candidate stands in its user's popular list: userId, movieId, place (from 1).

    ``candidates`` has movieId and its overall place; ``seen`` holds the
    (userId, movieId) pairs that lists leave out. A user's rows in the window are
    different candidates, so there are no more of them than candidates.
    """
    pairs = liked.select("userId", "movieId", F.lit(0).alias("_seen")).unionByName(
        seen.select("userId", "movieId", F.lit(1).alias("_seen"))
    )
    before = Window.partitionBy("userId").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    passed = pairs.join(candidates.select("movieId", "place"), "movieId").withColumn("_passed", F.sum("_seen").over(before))
    return passed.where("_seen = 0").select("userId", "movieId", (F.col("place") - F.col("_passed")).alias("place"))


def compare_with_popular(
    train: DataFrame,
    test: DataFrame,
    lengths: tuple[int, ...] = LENGTHS,
    above: int = M.CANDIDATE_MIN_RATINGS,
    blocks: int = M.BLOCKS,
) -> DataFrame:
    """Liked movies found by the model's lists and by lists of the most-rated movies, for several list lengths.

    ``train`` and ``test`` hold (userId, movieId, rating) rows, earlier and
    later ones. A user likes the movies that they rate 4 or more in ``test`` and
    did not rate in ``train``; only users with both count. Both lists hold movies with
    more than ``above`` training rows that the user has not rated in training,
    ties by movie id. Returns one row for each length k: k, users, liked,
    recommended (length of all popular lists together), model_hits,
    popular_hits. Without such users all totals are 0.
    """
    seen = materialize(train.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("n")), "seen-movies")
    likes = test.where(F.col("rating") >= LIKED_FROM).select("userId", "movieId").distinct()
    likes = likes.join(seen, ["userId", "movieId"], "left_anti").join(seen, "userId", "left_semi")
    liked = materialize(likes, "liked-movies")
    users = liked.select("userId").distinct()
    counted = users.count()
    found = {k: (0, 0, 0) for k in lengths}
    if counted:
        popular = seen.groupBy("movieId").agg(F.sum("n").alias("n")).where(F.col("n") > above)
        candidates = materialize(positions_within(popular, [], [F.col("n").desc(), "movieId"], "place"), "candidates")
        skipped = materialize(
            seen.join(candidates, "movieId", "left_semi").join(users, "userId", "left_semi").select("userId", "movieId"), "skipped-movies"
        )
        sizes = users.join(skipped.groupBy("userId").agg(F.count(F.lit(1)).alias("_skipped")), "userId", "left").fillna(0)
        popular_hits = popular_places(candidates, skipped, liked)

        model = M.fit_als(train, blocks=blocks)
        vectors = model.userFactors.select(F.col("id").cast("bigint").alias("userId"), "features").join(sizes, "userId")
        items = M.item_vectors(model).join(candidates, "movieId", "left_semi")
        longest = max(lengths)
        scored = M.blocked_top_k(vectors.withColumnRenamed("userId", "sessionId"), items, F.col("_skipped") + longest)
        offered = scored.withColumnRenamed("sessionId", "userId").join(skipped, ["userId", "movieId"], "left_anti")
        ranked = M.rank_per_session(offered.withColumnRenamed("userId", "sessionId"), longest)
        model_hits = ranked.withColumnRenamed("sessionId", "userId").join(liked, ["userId", "movieId"], "left_semi")

        available = F.lit(candidates.count()) - F.col("_skipped")
        recommended = sizes.agg(*[F.sum(F.least(F.lit(k), available)) for k in lengths]).first()
        by_model = model_hits.agg(*[F.count_if(F.col("rank") <= k) for k in lengths]).first()
        by_count = popular_hits.agg(*[F.count_if(F.col("place") <= k) for k in lengths]).first()
        found = dict(zip(lengths, zip(recommended, by_model, by_count)))
    total = liked.count()
    return train.sparkSession.createDataFrame(
        [(k, counted, total, *found[k]) for k in lengths],
        "k INT, users BIGINT, liked BIGINT, recommended BIGINT, model_hits BIGINT, popular_hits BIGINT",
    )
