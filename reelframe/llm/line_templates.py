"""Line deduplication by a tree of line templates.

Lines are parsed like log messages. A tree of fixed depth leads from the number
of tokens over the leading tokens to a leaf; in a leaf, lines that agree in
most places form one template, whose other places are variable fields. A
template that recurs across documents is dropped from all but the first.

The tree is not built in one place: its path is the shuffle key, so leaves are
parsed side by side, and equal lines reach a leaf once however often they occur.
A leaf may still hold very many different lines, so it is parsed in shares, whose
templates are then parsed like lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.chosen_path import near_duplicates
from reelframe.llm.lines import keyed, row_key, spread_join, without_lines
from reelframe.llm.words import SPACED, combine, mix, signed, slices, split_words
from reelframe.runtime import default_parallelism, materialize

FIELD = np.uint64(0x5F1E1D)
LEADING = 3
SHARES = 16
DIGIT = np.isin(np.arange(256), list(b"0123456789"))

LINES = "row_key long, line int, n_words int, leaf long, line_hash long, tokens binary"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with words: its leaf, its hash and two bytes for each token."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], SPACED)
        if not len(words.hashes):
            continue
        digits = np.append(0, np.cumsum(DIGIT[words.raw]))
        tokens = np.where(digits[words.ends] > digits[words.starts], FIELD, words.hashes)
        breaks = np.append(0, np.cumsum(words.raw == 10))
        number = breaks[words.starts] - breaks[words.offsets[words.rows]]
        first = np.flatnonzero(np.append(True, (np.diff(number) != 0) | (np.diff(words.rows) != 0)))
        sizes = np.diff(np.append(first, len(tokens)))
        place = np.arange(len(tokens)) - np.repeat(first, sizes)
        line_hash = np.add.reduceat(mix(tokens + mix(place.astype(np.uint64))), first)
        leaf = mix(sizes.astype(np.uint64))
        for k in range(LEADING):
            leaf = np.where(sizes > k, combine(leaf, tokens[np.minimum(first + k, len(tokens) - 1)]), leaf)
        short = (tokens >> np.uint64(48)).astype("<u2")
        rows = words.rows[first]
        binary = pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(np.append(first, len(tokens)).astype(np.int32) * 2), pa.py_buffer(short)]
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch["row_key"].take(pa.array(rows)),
                pa.array(number[first], pa.int32()),
                pa.array(sizes, pa.int32()),
                pa.array(signed(leaf)),
                pa.array(signed(line_hash)),
                binary,
            ],
            [field.split()[0] for field in LINES.split(", ")],
        )


def leaf_templates(lines: np.ndarray, likeness: float) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row of tokens to the template it agrees with best, in at least the share ``likeness`` of its fixed places.

    A place where a template's lines differ becomes a variable field. At least
    half of the places stay fixed, so a template never drifts far from its
    first line. A token 0 is a variable field already. Returns the number of
    each row's template, and the templates with 0 in their variable fields.
    """
    known = lines != 0
    found = np.empty(len(lines), np.int64)
    fixed = np.zeros((0, lines.shape[1]), bool)
    heads: list[int] = []
    for k, line in enumerate(lines):
        both = fixed & known[k]
        agree = (lines[heads] == line) & both
        share = np.where(agree.mean(axis=1) >= 0.5, agree.sum(axis=1) / np.maximum(both.sum(axis=1), 1), 0)
        if len(share) and share.max() >= likeness:
            found[k] = best = int(share.argmax())
            fixed[best] = agree[best]
        else:
            found[k] = len(heads)
            heads.append(k)
            fixed = np.vstack([fixed, known[k : k + 1]])
    return found, np.where(fixed, lines[heads], 0).astype(lines.dtype)


def _leaves(likeness: float):
    def templates(group: pa.Table) -> pa.Table:
        """Template of every line; it is named by its first line's hash, and that line's row holds its tokens."""
        place, hashes = group["place"].to_numpy(), group["line_hash"].to_numpy()
        tokens = group["tokens"].to_pylist()
        order = np.lexsort((hashes, place))
        named, general = np.empty_like(hashes), [None] * len(hashes)
        for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            found, heads = leaf_templates(np.stack([np.frombuffer(tokens[k], "<u2") for k in rows]), likeness)
            _, first = np.unique(found, return_index=True)
            named[rows] = hashes[rows][first][found]
            for k, head in zip(rows[first], heads):
                general[k] = head.tobytes()
        return pa.table(
            {"leaf": group["leaf"], "line_hash": group["line_hash"], "template": pa.array(named), "tokens": pa.array(general, pa.binary())}
        )

    return templates


def line_templates(lines: DataFrame, likeness: float) -> DataFrame:
    """Template of each different line (leaf, line_hash, tokens) of the tree: line_hash, template."""
    parts = 4 * default_parallelism(lines.sparkSession)

    def parsed(rows: DataFrame, place: Column) -> DataFrame:
        rows = rows.select("leaf", "line_hash", "tokens", place.alias("place"))
        part = F.pmod(F.xxhash64("place"), F.lit(parts)).alias("part")
        return rows.groupBy(part).applyInArrow(_leaves(likeness), "leaf long, line_hash long, template long, tokens binary")

    shares = materialize(parsed(lines, F.xxhash64("leaf", F.pmod("line_hash", F.lit(SHARES)))), "leaf-shares")
    whole = parsed(shares.where("tokens IS NOT NULL"), F.col("leaf"))
    whole = whole.select(F.col("line_hash").alias("template"), F.col("template").alias("whole"))
    return spread_join(shares.select("line_hash", "template"), whole, ["template"], by="line_hash").select(
        "line_hash", F.col("whole").alias("template")
    )


def recurring_lines(docs: DataFrame, likeness: float = 0.8, long_line: int = 20, long_documents: int = 2, short_documents: int = 10) -> DataFrame:
    """Lines to drop because their template recurs across documents: row_key, line, template.

    Tokens with a digit are variable from the start; case and spacing do not
    count. A template of at least ``long_line`` tokens recurs from
    ``long_documents`` different documents on, a shorter one, which may turn up
    by chance, from ``short_documents`` on. A class of near duplicates counts as
    one document and keeps its lines together, so that it can be recognised and
    reduced as a whole. ``row_key`` is that of (doc_id, text);
    documents that are null or without words have no lines.
    """
    rows = docs.select(row_key("doc_id", "text").alias("row_key"), "text")
    lines = materialize(rows.mapInArrow(_parse, LINES), "parsed-lines")
    mixed = (
        lines.groupBy("leaf")
        .agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most"))
        .where("least < most")
        .select("leaf")
    )
    several = lines.groupBy("leaf", "line_hash").agg(F.first("tokens").alias("tokens")).join(mixed, "leaf")
    named = line_templates(several, likeness)
    found = lines.select("row_key", "line", "n_words", "line_hash").join(named, "line_hash", "left")
    found = materialize(found.withColumn("template", F.coalesce("template", "line_hash")).drop("line_hash"), "line-templates")
    enough = F.when(F.col("n_words") >= long_line, long_documents).otherwise(short_documents)

    def recurring(rows: DataFrame, document: str) -> DataFrame:
        return (
            rows.groupBy("template", "n_words", document)
            .agg(F.count("*"))
            .groupBy("template", "n_words")
            .agg(F.count("*").alias("documents"), F.min(document).alias("first"))
            .where(F.col("documents") >= enough)
            .select("template", "first")
        )

    # A template in too few rows is in too few classes: only the lines of the others need their document's class.
    several_rows = spread_join(found, recurring(found, "row_key").select("template"), ["template"])
    classes = near_duplicates(docs).select("row_key", "first_key").distinct()
    classed = materialize(several_rows.join(classes, "row_key"), "recurring-lines")
    lost = spread_join(classed, recurring(classed, "first_key"), ["template"]).where("first_key != first")
    return lost.select("row_key", "line", "template").distinct()


def drop_recurring_lines(docs: DataFrame, **limits) -> DataFrame:
    """Documents, with all their columns, without the lines that ``recurring_lines`` finds.

    A document of which nothing is left stays as an empty text, so every row
    of ``docs`` comes back; a null text stays null.
    """
    dropped = recurring_lines(docs, **limits).groupBy("row_key").agg(F.collect_list("line").alias("lines"))
    return without_lines(keyed(docs, "doc_id", "text"), dropped).select("doc.*")


def line_losses(docs: DataFrame, **limits) -> DataFrame:
    """One row per row of ``docs``: row_key, doc_id, n_lines, n_dropped, dropped_lines (numbers from 0)."""
    dropped = recurring_lines(docs, **limits).groupBy("row_key").agg(F.sort_array(F.collect_list("line")).alias("dropped_lines"))
    none = F.array().cast("array<int>")
    return (
        docs.select(
            row_key("doc_id", "text").alias("row_key"),
            F.col("doc_id").cast("long"),
            F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        )
        .join(dropped, "row_key", "left")
        .withColumn("dropped_lines", F.coalesce("dropped_lines", none))
        .withColumn("n_dropped", F.size("dropped_lines").cast("long"))
    )
