"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. Its result is written as Parquet and read back, so a stage runs
once and a lost executor repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.llm.chosen_path import keep_one_of_each
from reelframe.llm.line_frequency import keep_good_documents
from reelframe.llm.line_templates import drop_recurring_lines
from reelframe.llm.packing import packed_sequences
from reelframe.llm.winnowing import drop_contaminated
from reelframe.runtime import materialize
from reelframe.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that recur across a host, and documents that fail the text rules or lose most words."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves lines whose template recurs across documents in the first of them only."""
    return drop_recurring_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents of which a twentieth or more comes from benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of all documents left into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data set."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
