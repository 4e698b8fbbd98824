"""Tree of conversation starts: which conversations begin alike, and what sharing those starts saves.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Totals over subtrees come from a centroid decomposition of
the forest of parent links. A component is split at its centroid, the deepest
node with at least half of the component's turns below it. What lies at or
below the centroid is added up once and goes to every node on the path from
the centroid to the component's top; the parts left are split in turn. So a
node takes part in a logarithmic number of sums, however deep the tree is.

How it runs. A node's key is the exclusive or of one hash for each of its
turns, so keys of all starts of a conversation are running values, and a
parent's key follows from its child's. A node with more than ``limit`` turns
below it is cut out first. These are the centroids of all larger components at
once; the components left are small and are decomposed in groups of many. Their
totals are then added along the paths to the top, which are the starts of the
conversations that own them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.operators.ordering import positions_within
from reelframe.runtime import materialize

LIMIT = 1 << 15  # turns in a component that one task decomposes
BLOCK = 1024  # turns of a conversation that one window holds
KEY = ["a", "b"]


def accumulated(rows: DataFrame, columns: list[str], total, both, backwards: bool = False) -> DataFrame:
    """Running totals of columns over each conversation by depth, and its number of rows as ``length``.

    A long conversation is cut into blocks of depths, so that no task holds it whole.
    """
    by = lambda c: F.col(c).desc() if backwards else F.col(c).asc()
    rows = rows.withColumn("block", F.floor(F.col("depth") / BLOCK))
    inside = Window.partitionBy("conv_id", "block").orderBy(by("depth")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(by("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("size"), *[total(c).alias(c) for c in columns])
    offsets = blocks.select(
        "conv_id",
        "block",
        F.sum("size").over(Window.partitionBy("conv_id")).alias("length"),
        *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns],
    )
    local = rows.withColumns({c: total(c).over(inside) for c in columns})
    joined = local.join(offsets, ["conv_id", "block"]).withColumns({c: both(F.col(c), F.col(f"{c}_before")) for c in columns})
    return joined.drop("block", *[f"{c}_before" for c in columns])


def starts(turns: DataFrame) -> DataFrame:
    """One row per turn: the key of the start that it completes, and the key of the start before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(text, role).alias("said"),
        F.xxhash64(F.lit(1), role, text).alias("again"), F.length(text).cast("long").alias("chars"),
    )
    order = [F.col("turn").asc_nulls_first(), "role", "said", "again"]
    placed = positions_within(said, ["conv_id"], order, name="depth").select(
        "conv_id", "depth", "chars", F.xxhash64("depth", "said").alias("a"), F.xxhash64("again", "depth").alias("b")
    )
    placed = placed.withColumns({"turn_a": F.col("a"), "turn_b": F.col("b")})
    keys = accumulated(placed, KEY, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return keys.select(
        "conv_id", "depth", "length", "chars", *KEY,
        F.col("a").bitwiseXOR(F.col("turn_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("turn_b")).alias("parent_b"),
    )


def places(parent: np.ndarray, weight: np.ndarray, below: np.ndarray) -> np.ndarray:
    """A place on a line for every node, so that its subtree fills the ``below`` places from there on."""
    n = len(parent)
    order = np.argsort(parent, kind="stable")
    ends = np.cumsum(below[order])
    first = np.flatnonzero(np.append(True, np.diff(parent[order]) != 0)[:n])
    run = np.repeat(ends[first] - below[order][first], np.diff(np.append(first, n)))
    place = np.empty(n, np.int64)
    place[order] = ends - below[order] - run  # after the subtrees of earlier siblings
    top = parent < 0
    place[~top] += weight[parent[~top]]
    place[top] = np.cumsum(below[top]) - below[top]
    jump = np.where(top, n, parent)
    jump, place = np.append(jump, n), np.append(place, 0)
    while (jump < n).any():
        place, jump = place + place[jump], jump[jump]
    return place[:n]


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of each column of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parent`` holds indexes, -1 for a top; ``weight`` is (own rows, rows in the subtree) with own rows of at least 1.
    """
    own, below = weight
    below = below.copy()
    low = places(parent, own, below)
    high = low + below
    totals = np.zeros_like(values)
    part = np.arange(len(parent))  # the component of a node, named by its top
    jump = parent.copy()
    while (jump >= 0).any():
        up = jump >= 0
        part[up] = part[jump[up]]
        jump[up] = jump[jump[up]]
    left = np.arange(len(parent))
    while len(left):
        heavy = left[2 * below[left] >= below[part[left]]]
        heavy = heavy[np.lexsort((below[heavy], part[heavy]))]
        centre = np.full(len(parent), -1)
        one = np.append(True, part[heavy][1:] != part[heavy][:-1])
        centre[part[heavy[one]]] = heavy[one]  # the deepest of them
        at = centre[part[left]]
        inside = (low[left] >= low[at]) & (low[left] < high[at])
        sums = np.stack([np.bincount(at[inside], v[left[inside]], len(parent)) for v in values])
        path = (low[left] <= low[at]) & (high[left] >= high[at])
        totals[:, left[path]] += sums[:, at[path]].astype(np.int64)
        lost = below[at]
        above = path & (left != at)
        tops = left[parent[left] == at]
        below[left[above]] -= lost[above]
        under = left[inside & (left != at)]
        if len(under):
            # A node below the centroid now belongs to the last child of it that begins at or before the node.
            tops = tops[np.lexsort((low[tops], part[tops]))]
            span = int(high.max()) + 1
            _, number = np.unique(np.concatenate([part[tops], part[under]]), return_inverse=True)
            found = np.searchsorted(number[: len(tops)] * span + low[tops], number[len(tops) :] * span + low[under], side="right") - 1
            part[under] = tops[found]
        left = left[left != at]
    return totals


def _decompose(nodes: pa.Table) -> pa.Table:
    """Totals of a group of whole components."""
    column = lambda name: nodes[name].to_numpy()
    key = np.rec.fromarrays([column("a"), column("b")])
    above = np.rec.fromarrays([column("parent_a"), column("parent_b")])
    order = np.argsort(key)
    found = np.minimum(np.searchsorted(key[order], above), len(key) - 1)
    parent = np.where(key[order][found] == above, order[found], -1)
    values = np.stack([column("n_leaves"), column("saved_chars")]).astype(np.int64)
    totals = subtree_totals(parent, np.stack([column("n_convs"), column("below")]), values)
    return pa.table({"a": nodes["a"], "b": nodes["b"], "n_leaves": totals[0], "saved_chars": totals[1]})


def rolled_up(nodes: DataFrame, rows: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """n_leaves and saved_chars of every node's whole subtree: a, b and the two totals."""
    cut = materialize(nodes.where(F.col("below") > limit), "cut-nodes")
    above = rows.join(cut.select(*KEY), KEY, "left_semi").select("conv_id", "depth", *KEY)
    reach = above.groupBy("conv_id").agg(F.max("depth").alias("cut"))
    tops = (
        rows.join(reach, "conv_id", "left")
        .where(F.col("depth") == F.coalesce("cut", F.lit(0)) + 1)
        .select("conv_id", F.pmod(F.xxhash64(*KEY), F.lit(n_rows // limit + 1)).alias("component"))
    )
    small = nodes.where(F.col("below") <= limit).join(tops, "conv_id")
    totals = "a long, b long, n_leaves long, saved_chars long"
    inside = materialize(small.groupBy("component").applyInArrow(_decompose, totals), "component-totals")
    # What a conversation owns at a depth goes to all of its starts up to there.
    ends = nodes.join(cut.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b")), ["parent_a", "parent_b"], "left_semi")
    ends = ends.where(F.col("below") <= limit).select("conv_id", "depth", *KEY).join(inside, KEY)
    gone = lambda df: df.select("conv_id", "depth", *[F.lit(None).cast("long").alias(c) for c in KEY], "n_leaves", "saved_chars")
    parts = above.withColumns({c: F.lit(0).cast("long") for c in ("n_leaves", "saved_chars")}).unionAll(gone(cut)).unionAll(gone(ends))
    owned = parts.groupBy("conv_id", "depth").agg(*[F.max(c).alias(c) for c in KEY], *[F.sum(c).alias(c) for c in ("n_leaves", "saved_chars")])
    summed = accumulated(owned, ["n_leaves", "saved_chars"], F.sum, lambda x, y: x + y, backwards=True)
    outside = summed.where("a IS NOT NULL").groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    return inside.unionByName(outside)


def conversation_starts(turns: DataFrame, conversations: DataFrame | None = None, limit: int = LIMIT) -> tuple[DataFrame, DataFrame]:
    """The tree of all distinct starts of conversations, and where each conversation ends in it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    count in order of ``turn``, nulls first; turns of one number come in a fixed
    order of their own, and repeated rows are turns of their own. A null role or
    text is an empty one. Rows without a conv_id belong to no conversation.
    ``conversations`` may name more conversations (conv_id), such as those
    without turns. Texts of any length count whole.

    Returns nodes and ends. Nodes: a and b (the key, both 0 for the root, which
    has no turn), conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes in the subtree, the node
    included) and saved_chars (over the subtree, the characters of each node's last
    turn times its members but one). Ends: a, b and conv_id, once for every
    conversation. Without any conversation both are empty.
    """
    rows = materialize(starts(turns), "conversation-starts")
    members = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionAll(
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
    )
    members = materialize(members.distinct(), "conversations")
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = (
        rows.groupBy(*KEY)
        .agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("below"), F.min("chars").alias("chars"),
            F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        )
        .withColumns({"n_leaves": (F.col("below") == F.col("n_convs")).cast("long"), "saved_chars": saved})
    )
    nodes = materialize(nodes.drop("chars"), "start-nodes")
    first = nodes.where("depth = 1").agg(F.count("*"), F.coalesce(F.sum("below"), F.lit(0))).first()
    totals = materialize(rolled_up(nodes, rows, first[1], limit), "start-totals")
    children = nodes.where("depth > 1").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    whole = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    smallest = whole.select("conv_id").scalar()
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    plain = nodes.drop("n_leaves", "saved_chars", "below")
    inner = plain.where("depth > 1").join(parents, ["parent_a", "parent_b"])
    outer = plain.where("depth = 1").withColumn("parent_conv_id", smallest)
    tree = (
        inner.unionByName(outer)
        .join(totals, KEY)
        .join(children, KEY, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .select(*columns)
    )
    top = totals.join(nodes.where("depth = 1").select(*KEY), KEY, "left_semi").agg(
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_chars"), F.lit(0)).alias("saved_chars")
    )
    zero = F.lit(0).cast("long")
    root = whole.crossJoin(top).select(  # one row each
        zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", F.lit(first[0]).cast("long").alias("n_children"), "n_leaves", "saved_chars",
    )
    ended = rows.where("depth = length").select(*KEY, "conv_id")
    silent = members.join(ended, "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    return tree.unionByName(root), ended.unionByName(silent)
