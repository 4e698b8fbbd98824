"""Jobs over the ``documents``, ``pages`` and ``benchmark`` tables of a data set.

Each takes ``(spark, data_dir)``, runs one operator over a whole table and
returns one row per document, page or piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    chosen_path,
    credentials,
    interpolation,
    line_frequency,
    line_templates,
    packing,
    page_difference,
    piece_counts,
    prefix_tree,
    ranked_search,
    suffix_array,
    url_filter,
    winnowing,
)
from reelframe.sources.tables import read_table

#: Sections that are taken or left as a whole; the longest fitting rule decides.
SECTION_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def _hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = interpolation.interpolated_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether it is kept once its host's recurring lines are gone."""
    return line_frequency.line_verdicts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return chosen_path.near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = winnowing.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _hex_sha256(F.array_join("items", ",")).alias("items_sha256"),
        winnowing.is_contaminated().alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. Its source is the owner, and the source's texts in one language a repository."""
    found = credentials.secrets(
        read_table(spark, data_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source")
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in credentials.SURE],
        _hex_sha256(credentials.written("base")).alias("base_sha256"),
        credentials.written("spans").alias("spans"),
        "n_live",
        "n_example",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return piece_counts.token_counts(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = page_difference.main_texts(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def recurring_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines it loses because their template recurs in other documents."""
    docs = read_table(spark, data_dir, "documents")
    return line_templates.line_losses(docs).select("doc_id", "n_lines", "n_dropped", "dropped_lines")


def page_verdicts(pages: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Verdict on every page by section rules and a list of blocked URLs."""
    return url_filter.url_verdicts(pages, blocked_urls, SECTION_RULES)


def listed_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas.

    Ids are joined in small blocks first; these are then hashed one after another, so no list is ever held whole.
    """
    blocks = ends.groupBy("a", "b", F.shiftright("conv_id", 12).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            done = {"a": [], "b": [], "ends_sha256": []}
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    for name, value in zip(done, (*node, digest.hexdigest())):
                        done[name].append(value)
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict(done, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
        if node:
            yield row()

    ordered = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return ordered.mapInArrow(digests, "a long, b long, ends_sha256 string")


def start_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct start of a conversation: who shares it, its place in the tree, and what sharing it saves."""
    nodes, ends = prefix_tree.conversation_starts(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(listed_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the terms of each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 or more bytes that an earlier one has."""
    left = suffix_array.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
