"""Quality rules from cross-document line frequency.

Boilerplate shows itself by recurring: a line that many different documents of
one host carry is removed, and a document that loses most of its words this way
is rejected. Copies of one document also share their lines, but say nothing
about boilerplate, so each class of near duplicates counts as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.chosen_path import near_duplicates
from reelframe.llm.lines import PLAIN, keyed, row_key, spread_join, without_lines
from reelframe.llm.words import CASED, combine, slices, split_words
from reelframe.runtime import materialize

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NUMBER = re.compile(b"0+")
BLANK = " \t\n\v\f\r"

MEASURES = (
    "row_key long, text_key long, doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, line_hash array<long>, line_words array<int>"
)


def _repeated_words(words, size: int = 5) -> np.ndarray:
    """Per text, the words that lie in a run of ``size`` words which the text holds at least twice."""
    hashes, first = words.windows(size)
    _, where, times = np.unique(combine(hashes, words.rows[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = first[times[where] > 1]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + size, -1)
    return words.per_text(np.cumsum(edges[:-1]) > 0).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], CASED)
        inside = np.zeros(len(words.raw) + 1, np.int64)  # code points up to each byte, then symbols likewise
        np.cumsum((words.raw & 0xC0) != 0x80, out=inside[1:])
        chars = words.per_text(inside[words.ends] - inside[words.starts])
        np.cumsum(SYMBOLS[words.raw], out=inside[1:])
        symbols = np.diff(inside[words.offsets])
        repeats, hashes, sizes = [], [], []
        for text in batch["text"].to_pylist():
            lines = (text or "").split("\n")
            worded = [line for line in lines if line.strip(BLANK)]
            repeats.append(len(worded) - len(set(worded)))
            plain = [line.split() for line in NUMBER.sub(b"0", (text or "").encode().translate(PLAIN)).split(b"\n")]
            hashes.append([xxhash.xxh3_64_intdigest(b" ".join(x)) - (1 << 63) for x in plain])
            sizes.append([len(x) for x in plain])
        yield pa.RecordBatch.from_arrays(
            [
                batch["row_key"],
                batch["text_key"],
                batch["doc_id"],
                batch["host"],
                pa.array(words.per_text(), pa.int64()),
                pa.array(chars.astype(np.int64)),
                pa.array(symbols),
                pa.array(repeats, pa.int64()),
                pa.array(_repeated_words(words)),
                pa.array(hashes, pa.list_(pa.int64())),
                pa.array(sizes, pa.list_(pa.int32())),
            ],
            [field.split()[0] for field in MEASURES.split(", ")],
        )


def line_verdicts(
    docs: DataFrame, host: str = "source", max_documents: int = 10, max_removed: float = 0.5
) -> DataFrame:
    """Text measures, recurring lines and verdict of every document.

    A line is compared without case, spacing and the values of numbers. It is removed from a
    host's documents if more than ``max_documents`` different ones carry it,
    however often each does. A class of near duplicates is one document, however
    many copies it has. A document is depleted if more than the share
    ``max_removed`` of its words goes. It is also rejected (base_failed) with
    under 10 words, or with over a fifth of its words in repeated five-word runs.

    ``docs`` has doc_id, text and the host column; others are ignored. Returns
    one row per row of ``docs``: row_key, doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, removed_words, removed_lines (line
    numbers from 0), base_failed, kept. A null text has no words and fails;
    a null host is a host of its own; ids may be null or repeat.
    """
    rows = docs.select(
        row_key("doc_id", host, "text").alias("row_key"),
        row_key("doc_id", "text").alias("text_key"),
        F.col("doc_id").cast("long"),
        F.col(host).cast("string").alias("host"),
        "text",
    )
    measured = materialize(rows.mapInArrow(_measure, MEASURES), "line-measures")
    lines = (
        measured.select("row_key", "text_key", F.coalesce("host", F.lit("")).alias("host"), F.posexplode(F.arrays_zip("line_hash", "line_words")))
        .where(F.col("col.line_words") > 0)
        .select("row_key", "text_key", "host", F.col("pos").alias("line"), "col.*")
    )

    def frequent(rows: DataFrame, document: str) -> DataFrame:
        carriers = rows.groupBy("host", "line_hash", document).agg(F.count("*")).groupBy("host", "line_hash").agg(F.count("*").alias("documents"))
        return carriers.where(F.col("documents") > max_documents).select("host", "line_hash")

    # A line in too few texts is in too few classes: only the others need their documents' classes.
    often = materialize(frequent(lines, "text_key"), "frequent-lines")  # its size is known then: few enough are broadcast
    common = materialize(spread_join(lines, often, ["host", "line_hash"]), "common-lines")
    classes = near_duplicates(docs).select(F.col("row_key").alias("text_key"), "first_key").distinct()
    classed = common.select("host", "line_hash", "text_key").distinct().join(classes, "text_key")
    removed = (
        spread_join(common, frequent(classed, "first_key"), ["host", "line_hash"])
        .groupBy("row_key", "line")
        .agg(F.first("line_words").alias("words"))
        .groupBy("row_key")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("line")).alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.drop("text_key", "host", "line_hash", "line_words")
        .join(removed, "row_key", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= max_removed * F.col("n_words")))
    )


def keep_good_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that ``line_verdicts`` keeps, with all their columns, without their host's recurring lines."""
    kept = line_verdicts(docs, host, **limits).where("kept").select("row_key", F.col("removed_lines").alias("lines")).distinct()
    rows = keyed(docs, "doc_id", host, "text").join(kept.select("row_key"), "row_key", "left_semi")
    return without_lines(rows, kept.where("lines IS NOT NULL")).select("doc.*")
