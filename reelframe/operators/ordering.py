"""Order-dependent numbering that never funnels a whole group through one task.

A window partitioned by a hot key (one session with a third of all events)
puts that key's rows in a single task, and a window with no partition at all
puts every row there. The helpers below keep the work spread out:

* ``positions_within`` numbers rows within groups by range-partitioning on
  (group, order): a hot group is split across several tasks, each task numbers
  its slice locally, and small per-slice counts give each slice its offset.
  The numbered slices are checkpointed once, so they are computed eagerly.
* ``running_max_before`` computes, for a unique increasing key, the greatest
  value among all rows with a smaller key, using fixed-width key buckets whose
  maxima are combined in a second, much smaller pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.runtime import checkpoint_root, default_parallelism


def positions_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row within its group, in the given total order.

    ``order_cols`` must order the rows of a group totally (end with a unique
    key), so positions are repeatable. Range partitioning samples the keys, so
    even a single group is cut into roughly equal slices.
    """
    n = partitions or default_parallelism(df.sparkSession)
    keys = [F.col(c) for c in group_cols]
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sliced = df.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id())
    # Slice ids must be the same wherever they are read below. Two reads of
    # one range shuffle can be coalesced differently at run time, so the
    # numbered slices are written once to the checkpoint folder (which also
    # cuts lineage, so a lost executor does not re-slice half the data).
    checkpoint_root(df.sparkSession)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order))
    ).checkpoint()
    counts = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        "_offset",
    )
    # Null-safe matching keeps rows whose group key is null.
    same = [local["_slice"] == offsets["_o_slice"]] + [
        local[c].eqNullSafe(offsets[f"_o_{i}"]) for i, c in enumerate(group_cols)
    ]
    return (
        local.join(offsets, same)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset", "_o_slice", *[f"_o_{i}" for i in range(len(group_cols))])
    )


def running_max_before(
    df: DataFrame, key: str, value: str, name: str, bucket_width: int = 1 << 20
) -> DataFrame:
    """Add the greatest ``value`` over all rows whose ``key`` is smaller (null for the first).

    ``key`` must be a unique whole number, so a bucket of ``bucket_width``
    consecutive keys holds at most that many rows. Each bucket is scanned in
    key order on its own; the prefix of bucket maxima is a table with one row
    per bucket.
    """
    bucket = F.floor(F.col(key) / F.lit(bucket_width)).cast("bigint")
    with_bucket = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumn("_local_max", F.max(value).over(within))
    bucket_max = with_bucket.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select("_bucket", F.max("_bucket_max").over(earlier).alias("_prior_max"))
    return (
        local.join(prior, "_bucket", "left")
        .withColumn(name, F.greatest("_local_max", "_prior_max"))
        .drop("_bucket", "_local_max", "_prior_max")
    )
