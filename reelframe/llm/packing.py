"""Best-fit packing of tokenised documents into training sequences.

Best-fit decreasing takes pieces from the longest to the shortest and puts each
into the open sequence with the least room that still holds it. Only a piece's
length matters for that, and lengths are bounded by the sequence length. So the
plan is made for whole groups of equal pieces and equally filled sequences,
from one histogram whose size does not depend on the corpus; a segment tree over
remaining capacities finds the tightest group. Spark then numbers the pieces of
each length and looks their places up.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.runtime import default_parallelism, materialize

SEQUENCE = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first long, pieces long, sequence long, per_sequence long, filled long"


class WordIds(dict):
    """Token ids, as little-endian bytes, of the words of a tokenizer that never joins words over a blank.

    Words are looked up once and then remembered; of the rare ones only the
    latest are, so that a worker stays small. The common shape, Latin letters
    and then punctuation, is put together from both parts. These go straight to
    the tokenizer's model, which is faster than its full pipeline and gives the same ids.
    """

    COMMON = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")
    KEPT = 250_000

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.earlier: dict[str, bytes] = {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in byte-level BPE
        other = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.KEPT:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.look_up(word)
        self[word] = ids
        return ids

    def look_up(self, word: str) -> bytes:
        common = self.COMMON.fullmatch(word)
        if not common:
            return self.encode(word)
        letters, marks = common[1].lower(), common[2]
        if word != letters and word != marks:
            return self[letters] + self[marks]
        byte_letters = word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.model.tokenize(byte_letters)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str) -> bytes:
        if re.search("[\x1c-\x1f]", text):  # Python splits at these, the tokenizer does not
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _pieces(path: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.text(text.as_py() or "") + b"\0\0\0\0"
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return cut


class TightestFit:
    """Segment tree over capacities 0..size that finds the smallest marked one of at least a given room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.marked = [False] * (2 * self.leaves)

    def mark(self, room: int, present: bool) -> None:
        k = room + self.leaves
        self.marked[k] = present
        while k > 1:
            k //= 2
            self.marked[k] = self.marked[2 * k] or self.marked[2 * k + 1]

    def find(self, room: int) -> int | None:
        k = room + self.leaves
        if self.marked[k]:
            return room
        while k > 1:
            if k % 2 == 0 and self.marked[k + 1]:
                k += 1
                while k < self.leaves:
                    k = 2 * k if self.marked[2 * k] else 2 * k + 1
                return k - self.leaves
            k //= 2
        return None


def best_fit_plan(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length by best-fit decreasing.

    Each entry (length, first, pieces, sequence, per_sequence, filled) places
    the pieces numbered from ``first`` on into sequences from ``sequence`` on,
    ``per_sequence`` side by side in each, after ``filled`` tokens.
    """
    plan, opened, tree = [], 0, TightestFit(size)
    groups: dict[int, list[tuple[int, int]]] = {}  # room left: groups of (first sequence, sequences)

    def add(room: int, first: int, count: int) -> None:
        if room and count:
            groups.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(histogram, reverse=True):
        first, left = 0, histogram[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, sequence, count = size, opened, -(-left // (size // length))
                opened += count
            else:
                sequence, count = groups[room].pop()
                if not groups[room]:
                    tree.mark(room, False)
            each = room // length
            taken = min(left, count * each)
            plan.append((length, first, taken, sequence, each, size - room))
            full, rest = divmod(taken, each)
            add(room - each * length, sequence, full)
            if rest:
                add(room - rest * length, sequence + full, 1)
            add(room, sequence + full + (rest > 0), count - full - (rest > 0))
            first, left = first + taken, left - taken
    return plan


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Every document's pieces with the sequence and offset where best-fit decreasing puts them.

    A document is the ids of its words and a closing 0; only one longer than
    ``size`` is cut, into pieces of that length and a last one that may be
    shorter. ``tokenizer`` is the path of a tokenizer file, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names; executors open it
    at the same path.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id, offset. A null text is an
    empty one, with the closing id alone. Ids may be null or repeat: each row is
    packed as a document of its own.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = materialize(rows.mapInArrow(_pieces(path, size), PIECES), "pieces")
    # A length that a third of all pieces have is numbered in many parts.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(default_parallelism(spark))))
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = F.broadcast(spark.createDataFrame(best_fit_plan(histogram, size), PLAN))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("within", F.row_number().over(within) - 1).join(before, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("within")).alias("n")
    step = F.col("number") - F.col("first")
    place = (F.col("n.length") == F.col("p.length")) & (step >= 0) & (step < F.col("pieces"))
    return numbered.join(plan.alias("p"), place).select(
        "doc_id",
        "piece",
        "start",
        "n.length",
        "ids_crc32",
        (F.col("sequence") + F.floor(step / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("filled") + step % F.col("per_sequence") * F.col("n.length")).cast("long").alias("offset"),
    )
