"""Helpers for operators that judge the lines of documents: line removal, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A-Z to a-z, digits to 0 and every ASCII blank but the line break to a space.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 32 if b in (9, 11, 12, 13) else b for b in range(256)
)


def row_key(*columns: str) -> Column:
    """A key of a row's content: rows that repeat in full share it, and so get the same result once."""
    return F.xxhash64(*columns)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as the struct ``doc`` beside their row_key, so that no column of theirs clashes with a join's."""
    return docs.select(row_key(*columns).alias("row_key"), F.struct("*").alias("doc"))


def spread_join(rows: DataFrame, few: DataFrame, keys: list[str], by: str = "row_key", parts: int = 32) -> DataFrame:
    """Inner join of rows with a small table of distinct keys, where one key may hold a large share of all rows.

    Rows of one key, told apart by the hash column ``by``, go to up to ``parts`` tasks, and each row of ``few`` to all of these.
    """
    copied = few.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return rows.withColumn("part", F.pmod(by, F.lit(parts))).join(copied, [*keys, "part"]).drop("part")


def without_lines(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Keyed rows without the lines numbered in ``dropped`` (row_key, lines array from 0), which has one row a key.

    n_chars, where a row has it, follows the new text.
    """
    kept = F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains("lines", at))
    text = F.array_join(kept, "\n")
    cut = F.col("doc").withField("text", text)
    if "n_chars" in rows.select("doc.*").columns:
        cut = cut.withField("n_chars", F.length(text).cast("long"))
    changed = F.when(F.col("lines").isNull(), F.col("doc")).otherwise(cut)
    return rows.join(dropped, "row_key", "left").select("row_key", changed.alias("doc"))
