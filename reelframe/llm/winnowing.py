"""Benchmark decontamination by winnowing.

A passage is found through fingerprints: of every nine neighbouring five-word
hashes the smallest is kept. Two texts that share 13 words in a row share all
nine hashes inside, so they keep the same one, and no shared span of that
length is missed. Places of the documents whose fingerprints meet those of the
test items are joined with the items' windows, which removes chance hits and
extends the rest to all words that the texts have in common.

The items' windows are a table of their own. Only a filter of bounded size goes
to the documents, which are read once however many test items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.lines import keyed, row_key, spread_join
from reelframe.llm.words import LETTERS, Words, combine, lists, signed, slices, split_words
from reelframe.runtime import materialize

WINDOW = 13
GRAM = 5
NEIGHBOURS = WINDOW - GRAM + 1

MOST_FILTER_BITS = 20  # 8 MB; more windows fill the filter more, and more places go to the exact join
MOST_BROADCAST = 16_000_000

ITEM_WINDOWS = "item string, size int, print long, window long"
PLACES = "row_key long, doc_id long, n_words long, places array<struct<at:int,size:int,print:long,window:long>>"


def fingerprints(words: Words) -> np.ndarray:
    """Smallest five-word hash of every window; windows that run over a text's end get one too."""
    n = len(words.hashes) - GRAM + 1
    grams = words.hashes[:n].copy()
    for k in range(1, GRAM):
        grams = combine(grams, words.hashes[k : k + n])
    least = grams  # of 2, 4 and 8 neighbours, then of all nine
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    return np.minimum(least[:-1], grams[NEIGHBOURS - 1 :])


def window_hashes(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each of the given places on."""
    hashes = words.hashes[at]
    for k in range(1, size):
        hashes = combine(hashes, words.hashes[at + k])
    return hashes


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], LETTERS)
        sizes = words.per_text()
        for size in np.unique(np.minimum(sizes[sizes > 0], WINDOW)):
            _, first = words.windows(int(size))
            first = first[(sizes[words.rows[first]] == size) | (size == WINDOW)]
            hashes = window_hashes(words, first, int(size))
            prints = fingerprints(words)[first] if size == WINDOW else hashes
            items = batch["item"].take(pa.array(words.rows[first]))
            yield pa.RecordBatch.from_arrays(
                [items, pa.array(np.full(len(first), size, np.int32)), pa.array(signed(prints)), pa.array(signed(hashes))],
                ["item", "size", "print", "window"],
            )


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of the test items with its fingerprint and the items that have it.

    A window is 13 words in a row; an item of fewer words is one window, and its own fingerprint.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    windows = texts.mapInArrow(_item_windows, ITEM_WINDOWS)
    return windows.groupBy("size", "print", "window").agg(F.collect_set("item").alias("items"))


class SeenHashes:
    """Bloom filter in words of 64 bits: a hash picks one word and sets four bits in it."""

    PICKS = (0, 6, 12, 18)

    def __init__(self, hashes: DataFrame, count: int):
        """From the column ``hash``, of which there are about ``count``."""
        self.bits = min(MOST_FILTER_BITS, max(6, int(count).bit_length() - 2))  # at least 16 bits a hash up to the bound
        set_ = F.lit(0).cast("long")
        for k in self.PICKS:
            bit = F.shiftrightunsigned("hash", k).bitwiseAND(63).cast("int")
            set_ = set_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        marked = hashes.select(F.shiftrightunsigned("hash", 64 - self.bits).alias("word"), set_.alias("set"))
        filled = marked.groupBy("word").agg(F.bit_or("set").alias("set")).toArrow()  # bounded by MOST_FILTER_BITS
        self.words = np.zeros(1 << self.bits, np.uint64)
        self.words[filled["word"].to_numpy()] = filled["set"].to_numpy().view(np.uint64)

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that are surely not in the filter."""
        word = self.words[hashes >> np.uint64(64 - self.bits)]
        held = np.ones(len(hashes), bool)
        for k in self.PICKS:
            held &= (word >> (hashes >> np.uint64(k) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def _places(words: Words, size: int, seen: SeenHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``size`` words begin that test items may have, with their fingerprints and hashes."""
    at = np.arange(max(0, len(words.hashes) - size + 1))
    if size == WINDOW and len(at):
        least = fingerprints(words)
        new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))  # neighbours mostly keep the same hash
        at = at[np.repeat(seen.maybe(least[new]), np.diff(np.append(new, len(least))))]
    at = at[words.rows[at] == words.rows[at + size - 1]]
    hashes = window_hashes(words, at, size)
    held = seen.maybe(hashes)
    at, hashes = at[held], hashes[held]
    return at, least[at] if size == WINDOW and len(at) else hashes, hashes


def _search(sizes: list[int], shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], LETTERS)
            none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            found = [none, *[_places(words, size, shared.value) for size in sizes]]
            at, prints, hashes = map(np.concatenate, zip(*found))
            long = np.repeat(np.array([0, *sizes], np.int32), [len(f[0]) for f in found])
            order = np.argsort(at, kind="stable")
            at, rows = at[order], words.rows[at[order]]
            first = np.searchsorted(words.rows, np.arange(batch.num_rows))
            fields = {
                "at": pa.array(at - first[rows], pa.int32()),
                "size": pa.array(long[order]),
                "print": pa.array(signed(prints[order])),
                "window": pa.array(signed(hashes[order])),
            }
            places = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row_key"],
                    batch["doc_id"],
                    pa.array(words.per_text(), pa.int64()),
                    pa.ListArray.from_arrays(lists(at, rows, batch.num_rows).offsets, places),
                ],
                ["row_key", "doc_id", "n_words", "places"],
            )

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Words of every document that lie in a passage of a test item.

    A passage is any 13 words of an item in a row, or a whole item of fewer
    words. Case and punctuation do not count. ``docs`` has doc_id and text,
    ``benchmark`` item_id and text; other columns are ignored. Returns one row
    per row of ``docs``: row_key, doc_id, n_words, spans (word ranges, end
    exclusive), items (ids of the items met, as sorted texts), n_hit. Null texts
    have no words, a null item id counts as an empty text, and items with equal
    ids count as one. Without items nothing is hit. Texts may be of any length;
    the places of one document meet in one task.

    The items' windows travel to every task if they take at most
    ``most_broadcast`` bytes; beyond that, both sides are shuffled, and places
    with the same window are spread over many tasks.
    """
    spark = docs.sparkSession
    windows = materialize(item_windows(benchmark), "item-windows")
    n, n_bytes, sizes = windows.agg(
        F.count("*"), F.sum(40 + F.aggregate("items", F.lit(0), lambda a, i: a + 20 + F.octet_length(i))), F.collect_set("size")
    ).first()
    seen = SeenHashes(windows.select(F.explode(F.array_distinct(F.array("print", "window"))).alias("hash")), 2 * n)
    rows = docs.select(row_key("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    found = rows.mapInArrow(_search(sorted(sizes), spark.sparkContext.broadcast(seen)), PLACES)
    found = materialize(found, "test-passages")

    places = found.where(F.size("places") > 0).dropDuplicates(["row_key"]).select("row_key", F.inline("places"))
    keys = ["size", "print", "window"]
    small = (n_bytes or 0) <= most_broadcast
    hits = places.join(F.broadcast(windows), keys) if small else spread_join(places, windows, keys)
    # A span goes on as long as the next window begins inside it or at its end.
    by_place = Window.partitionBy("row_key").orderBy("at")
    reach = F.max(F.col("at") + F.col("size")).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opened = hits.withColumn("opens", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int"))
    spans = (
        opened.withColumn("span", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_key", "span")
        .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("end"), F.collect_set("items").alias("items"))
    )
    met = spans.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )
    or_none = lambda name: F.coalesce(name, F.array().cast(dict(met.dtypes)[name])).alias(name)
    return found.join(met, "row_key", "left").select(
        "row_key", "doc_id", "n_words", or_none("spans"), or_none("items"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit")
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """At least a twentieth of the words come from test items."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, of which less than a twentieth is test passages."""
    bad = materialize(contamination(docs, benchmark).where(is_contaminated()).select("row_key").distinct(), "contaminated")
    if bad.count() * 8 <= MOST_BROADCAST:  # then no text is shuffled
        bad = F.broadcast(bad)
    return keyed(docs, "doc_id", "text").join(bad, "row_key", "left_anti").select("doc.*")
