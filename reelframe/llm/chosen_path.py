"""Similarity join of documents by n-gram sets with chosen paths.

Each text becomes its set of five-word runs. In every run of the join the set
is dealt anew into a table of 64 slots, each holding the smallest hash that
falls into it. Similar sets share most slots. A run splits all sets again and
again: every node of its tree picks one slot, and a quarter of the time a second, and sets go to the
child of the value they hold there. After three splits unlike sets are apart
and small buckets are compared directly, by exact Jaccard similarity. Runs are
repeated until a pair at the threshold is found with the wanted recall.

Which slots a node picks depends on the path to it alone, so every set finds
its leaves by itself and one shuffle brings the buckets together. Equal sets
are joined once, as one content. A bucket that recurs in several runs is
compared once. One that is large because many different texts are alike is
compared block by block in separate tasks; links are counted there, and never
leave as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.lines import keyed, row_key
from reelframe.llm.url_filter import sifted
from reelframe.llm.words import LETTERS, Words, combine, lists, mix, signed, slices, split_words
from reelframe.runtime import materialize

SLOTS = 64
SPLITS = 3
SECOND = 0.25  # chance that a node picks a second slot
BLOCK = 1024  # members of a bucket that are compared in one task

SETS = "row_key long, doc_id long, content long, leaves array<long>"


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of the given similarity has met in a leaf with the wanted probability."""
    met = 1.0
    for _ in range(SPLITS):
        met = 1 - (1 - similarity * met) * (1 - SECOND * similarity * met)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each text in order of text and hash; a shorter text is one run."""
    hashes, first = words.windows(size)
    rows = words.rows[first]
    counts = words.per_text()
    for short in range(1, size):
        h, at = words.windows(short)
        whole = counts[words.rows[at]] == short
        hashes, rows = np.append(hashes, h[whole]), np.append(rows, words.rows[at[whole]])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


def contents(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A hash of each text's whole set; 0 for an empty one."""
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, rows, mix(hashes))
    return np.where(np.bincount(rows, minlength=count) > 0, mix(sums), np.uint64(0))


def slot_table(hashes: np.ndarray, rows: np.ndarray, count: int, run: int) -> np.ndarray:
    """Smallest hash per text and slot in one run; an empty slot takes over the next filled one's."""
    spread = combine(hashes, np.uint64(run))
    empty = np.iinfo(np.uint64).max
    table = np.full(count * SLOTS, empty, np.uint64)
    np.minimum.at(table, rows * SLOTS + (spread % np.uint64(SLOTS)).astype(np.int64), spread >> np.uint64(6))
    table = table.reshape(count, SLOTS)
    twice = np.hstack([table, table])
    place = np.where(twice != empty, np.arange(2 * SLOTS), 2 * SLOTS - 1)
    following = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :SLOTS]
    away = (following - np.arange(SLOTS)).astype(np.uint64)
    return np.take_along_axis(twice, following, axis=1) + away * np.uint64(0x9E3779B97F4A7C15)


def leaves(hashes: np.ndarray, sets: np.ndarray, count: int, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves that each of ``count`` sets reaches in all runs, and the set of each leaf."""
    found, owner = [], []
    for run in range(runs):
        table = slot_table(hashes, sets, count, run)
        rows = np.arange(count)
        node = np.full(len(table), mix(np.array([run], np.uint64))[0], np.uint64)
        for _ in range(SPLITS):
            draw = mix(node)
            first = (draw % np.uint64(SLOTS)).astype(np.int64)
            again = np.flatnonzero((draw >> np.uint64(40)) < np.uint64(SECOND * (1 << 24)))
            second = (first[again] + 1 + ((draw[again] >> np.uint64(8)) % np.uint64(SLOTS - 1)).astype(np.int64)) % SLOTS
            slot, from_ = np.append(first, second), np.append(np.arange(len(node)), again)
            rows = rows[from_]
            node = combine(combine(node[from_], slot.astype(np.uint64)), table[rows, slot])
        found.append(node)
        owner.append(rows)
    return np.concatenate(found), np.concatenate(owner)


def _sets(size: int, runs: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count = batch.num_rows
            hashes, rows = grams(split_words(batch["text"], LETTERS), size)
            filled = np.flatnonzero(np.bincount(rows, minlength=count))
            where = np.zeros(count, np.int64)
            where[filled] = np.arange(len(filled))
            leaf, owner = leaves(hashes, where[rows], len(filled), runs)
            order = np.argsort(owner, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row_key"],
                    batch["doc_id"],
                    pa.array(signed(contents(hashes, rows, count))),
                    lists(signed(leaf[order]), filled[owner[order]], count, pa.int64()),
                ],
                ["row_key", "doc_id", "content", "leaves"],
            )

    return sets


def _grams_again(size: int):
    """The sets themselves, for the few texts that share a bucket with another."""

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, rows = grams(split_words(batch["text"], LETTERS), size)
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sets = [hashes[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(sets, pa.binary())], ["content", "grams"])

    return again


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of the left list have at least the given Jaccard similarity to which of the right one."""
    every = np.concatenate(left + right)
    distinct, number, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1  # only hashes that occur twice can be common to two sets
    sizes = np.array([len(x) for x in left + right])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    keep = times[number] > 1
    column, rows = shared[number[keep]], rows[keep]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sizes), width), np.float32)
        held[rows[i:j], column[i:j] - low] = 1
        common += held[: len(left)] @ held[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= similarity * union - 1e-3


def _compare(similarity: float):
    def compare(bucket: pa.Table) -> pa.Table:
        """Links inside one bucket, or between two blocks of it: their number for each content, and edges that connect the linked."""
        leaf = bucket["leaf"][0].as_py()
        first, second = bucket["first"][0].as_py(), bucket["second"][0].as_py()
        block = bucket["block"].to_numpy()
        left = np.flatnonzero(block == first)
        right = left if first == second else np.flatnonzero(block == second)
        found = {"content": [], "links": [], "joined": []}
        if len(left) and len(right):
            content, copies = bucket["content"].to_numpy(), bucket["copies"].to_numpy()
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in bucket["grams"]]
            linked = similar_pairs([sets[k] for k in left], [sets[k] for k in right], similarity)
            if first == second:
                np.fill_diagonal(linked, False)
            new = linked & ~_met_before(bucket["buckets"].to_pylist(), leaf, left, right)
            links = np.zeros(len(content), np.int64)
            np.add.at(links, left, new @ copies[right])
            if first != second:
                np.add.at(links, right, new.T @ copies[left])
            joined = _connected(linked, left, right, len(content))
            some = np.flatnonzero((links > 0) | (joined != np.arange(len(content))))
            found = {"content": content[some], "links": links[some], "joined": content[joined[some]]}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    return compare


def _met_before(buckets: list[list[int]], leaf: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs that also share a bucket with a smaller leaf, where their link is counted."""
    numbers: dict[int, int] = {}
    pairs = [(k, numbers.setdefault(x, len(numbers))) for k, own in enumerate(buckets) for x in own if x < leaf]
    if not pairs:
        return np.zeros((len(left), len(right)), bool)
    rows, column = np.array(pairs).T
    shared = np.zeros((len(left), len(right)), bool)
    for low in range(0, len(numbers), 2048):
        held = np.zeros((len(buckets), 2048), np.float32)
        inside = (column >= low) & (column < low + 2048)
        held[rows[inside], column[inside] - low] = 1
        shared |= held[left] @ held[right].T > 0
    return shared


def _connected(linked: np.ndarray, left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each member the smallest member that it is connected to through links."""
    label = np.arange(count)
    one, other = np.nonzero(linked)
    one, other = left[one], right[other]
    while True:
        before = label.copy()
        np.minimum.at(label, one, before[other])
        np.minimum.at(label, other, before[one])
        label = label[label]
        if (label == before).all():
            return label


def connected_classes(edges: DataFrame) -> DataFrame:
    """Smallest member of each connected component: member, class. ``edges`` has the columns a and b.

    Alternates between hanging each node's larger neighbours, then its smaller
    ones, on its smallest neighbour until nothing changes. Each round runs as
    grouped minima and joins, and is written to the checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(small, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(hung.unionAll(small.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("class"))
        state = now


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document in the join of the table with itself.

    Two documents are linked if the sets of their runs of ``size`` words have
    at least the Jaccard similarity given; case and punctuation do not count. A
    class is all that links connect, named by its smallest doc_id. A pair of
    that similarity is found with a probability of about ``recall`` (measured at 0.8
    and the default: 0.996 to 0.999, for short and long texts), more similar ones
    almost surely, and every link found is exact.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    row of ``docs``: row_key, doc_id, class_id, n_links, and first_key, the
    row_key of the class's first document, which tells classes apart even where
    ids repeat or are missing. A text without words is
    like no other and is a class of its own. Rows that repeat an id or have none
    take part like any others; where a whole class has no id, its class_id is
    null.
    """
    rows = docs.select(row_key("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    sets = materialize(rows.mapInArrow(_sets(size, runs_for(similarity, recall)), SETS), "gram-sets")
    own = (
        sets.where("content != 0")
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"),
            F.min("leaves").alias("leaves"),
        )
        .withColumn("row_key", F.col("first.row_key"))
    )
    own = materialize(own, "contents")
    reached = own.select("content", F.explode(F.array_distinct("leaves")).alias("leaf"))
    # Buckets with the same members in several runs are kept once.
    buckets = (
        reached.groupBy("leaf")
        .agg(F.count("*").alias("members"), F.sum(F.xxhash64("content").cast("decimal(20,0)")).alias("who"))
        .where("members > 1")
        .groupBy("members", "who")
        .agg(F.min("leaf").alias("leaf"))
    )
    members = materialize(reached.join(buckets.select("leaf", "members"), "leaf"), "buckets")
    alike = members.groupBy("content").agg(F.collect_list("leaf").alias("buckets"))
    wanted = materialize(own.join(alike, "content").select("content", "row_key", "copies", "buckets"), "compared")
    # Most texts are like no other: a filter of the wanted keys stops them before they are shuffled.
    texts = sifted(rows.select("row_key", "text"), wanted, "row_key").where("maybe").drop("maybe")
    texts = texts.join(wanted.select("row_key", "content"), "row_key")
    grams_of = texts.mapInArrow(_grams_again(size), "content long, grams binary").dropDuplicates(["content"])
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = (
        members.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leaf", "content", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    compared = (
        placed.join(wanted.drop("row_key"), "content")
        .join(grams_of, "content")
        .groupBy("leaf", "first", "second")
        .applyInArrow(_compare(similarity), "content long, links long, joined long")
    )
    compared = materialize(compared, "links")
    classes = connected_classes(compared.select(F.col("content").alias("a"), F.col("joined").alias("b")))
    links = compared.groupBy("content").agg(F.sum("links").alias("links"))
    named = own.join(classes.withColumnRenamed("member", "content"), "content", "left").withColumn("class", F.coalesce("class", "content"))
    least = named.groupBy("class").agg(F.min("first").alias("least"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    result = (
        named.join(least, "class")
        .join(links, "content", "left")
        .select("content", F.col("least.doc_id").alias("class_id"), n_links.alias("n_links"), F.col("least.row_key").alias("first_key"))
    )
    worded = sets.where("content != 0").select("row_key", "doc_id", "content").join(result, "content").drop("content")
    alone = sets.where("content = 0").select("row_key", "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"), "row_key")
    return worded.unionAll(alone)


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with all its columns.

    Where rows with different texts share this id, or none has an id, one of them
    stays. Rows that repeat both id and text are one document.
    """
    gone = near_duplicates(docs, **options).where("row_key != first_key").select("row_key").distinct()
    return keyed(docs, "doc_id", "text").join(gone, "row_key", "left_anti").dropDuplicates(["row_key"]).select("doc.*")
