"""Ranked search of documents for the terms of query texts, short posting lists first.

Terms are weighted by rarity, and a document's score adds up what each query
term gives for its occurrences there, damped by the document's length. All of
it is whole-number arithmetic, so scores do not depend on how work is split.

How it runs. One pass over the texts makes posting lists for slices of the
documents; only terms that some query asks for are stored. Slices are gathered
into shards of about equal size, and each task answers a block of queries on one
shard. For a query, the postings of its short lists are summed into
accumulators, which then act as one more list with a known greatest score.
Documents are then taken in order, a range at a time: lists that cannot lift
a document into the best k by themselves are not walked through, only looked
up for the documents that other lists bring in, until these cannot get there
either. The best of all shards are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.words import LETTERS, Words, lists, signed, slices, split_words
from reelframe.runtime import default_parallelism, materialize

SHARD = 1 << 21  # postings that one task searches
SLICE = 4 << 20  # bytes of text in a slice
QUERIES = 1024  # query texts in a block
RANGE = 4096  # documents taken at a time
SHORT = 32  # a list is short if it holds less than this fraction of a shard's documents
DOCUMENTS = 0  # in place of a term: the documents of a slice, with their lengths

POSTINGS = "slice long, term long, docs array<int>, counts array<int>, ids array<long>, n_docs long, n_terms long"


def term_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, ordered by term and text: term, text, occurrences."""
    order = np.argsort(words.hashes, kind="stable")
    terms, rows = words.hashes[order], words.rows[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[: len(terms)])
    return signed(terms[first]), rows[first], np.diff(np.append(first, len(terms)))


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, "text", SLICE)):
        words = split_words(batch["text"], LETTERS)
        terms, rows, counts = term_counts(words)
        sizes = words.per_text()
        new = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
        held = np.cumsum(new)  # the documents themselves come first, as list 0
        n = int(held[-1]) + 1 if len(held) else 1
        own = np.zeros(batch.num_rows, np.int64)
        docs = np.append(np.arange(batch.num_rows), rows).astype(np.int32)
        totals = lambda x: pa.array([int(x)] + [0] * (n - 1), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, place + number)),
                pa.array(np.append(DOCUMENTS, terms[new])),
                lists(docs, np.append(own, held), n, pa.int32()),
                lists(np.append(sizes, counts).astype(np.int32), np.append(own, held), n, pa.int32()),
                pa.array([batch["doc_id"].to_pylist()] + [None] * (n - 1), pa.list_(pa.int64())),
                totals((sizes > 0).sum()),
                totals(sizes.sum()),
            ],
            ["slice", "term", "docs", "counts", "ids", "n_docs", "n_terms"],
        )


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        terms, rows, counts = term_counts(split_words(batch["text"], LETTERS))
        yield pa.RecordBatch.from_arrays(
            [batch["query"].take(pa.array(rows)), pa.array(terms), pa.array(counts)], ["query", "term", "times"]
        )


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by ascending id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def search(found: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k documents and their scores, from one (documents ascending, scores) pair for each term."""
    size = len(ids)
    short = [x for x in found if len(x[0]) * SHORT < size]
    walked = [x for x in found if len(x[0]) * SHORT >= size]
    if short:
        docs, where = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, where, np.concatenate([s for _, s in short]))
        walked.append((docs, sums))
    bounds = np.array([s.max(initial=0) for _, s in walked], np.int64)
    order = np.argsort(bounds, kind="stable")
    walked, reach = [walked[i] for i in order], np.cumsum(bounds[order])
    top, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for low in range(0, size, RANGE):
        bar = top_scores.min() if len(top) == k else 1
        needed = int(np.searchsorted(reach, bar))  # lists before this one cannot reach the bar together
        if needed == len(walked):
            break
        sums = np.zeros(min(RANGE, size - low), np.int64)
        for docs, scores in walked[needed:]:
            i, j = np.searchsorted(docs, [low, low + RANGE])
            sums[docs[i:j] - low] += scores[i:j]
        open_ = np.flatnonzero(sums)
        for at in range(needed - 1, -1, -1):
            open_ = open_[sums[open_] + reach[at] >= bar]
            if not len(open_):
                break
            docs, scores = walked[at]
            place = np.minimum(np.searchsorted(docs, open_ + low), len(docs) - 1)
            sums[open_] += np.where(docs[place] == open_ + low, scores[place], 0)
        open_ = open_[sums[open_] >= bar]
        top, top_scores = np.append(top, open_ + low), np.append(top_scores, sums[open_])
        kept = best(top_scores, ids[top], k)
        top, top_scores = top[kept], top_scores[kept]
    return top, top_scores


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _answer(n_docs: int, n_terms: int, k: int):
    kinds = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def answer(key: tuple, postings: pa.Table, asked: pa.Table) -> pa.Table:
        """The best k documents of one shard for every query of one block."""
        if not postings.num_rows or not asked.num_rows:
            return kinds.empty_table()
        postings = postings.sort_by([("term", "ascending"), ("slice", "ascending")])
        term = postings["term"].to_numpy()
        own = postings.filter(pa.array(term == DOCUMENTS))
        sizes = own["docs"].combine_chunks().value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        doc_ids = own["ids"].combine_chunks().flatten()
        ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()  # rows without an id come last
        damping = 75 + 25 * flat(own["counts"]).astype(np.int64) * n_docs // n_terms
        postings, term = postings.filter(pa.array(term != DOCUMENTS)), term[term != DOCUMENTS]
        lengths = postings["docs"].combine_chunks().value_lengths().to_numpy()
        shift = starts[np.searchsorted(own["slice"].to_numpy(), postings["slice"].to_numpy())]
        docs = flat(postings["docs"]).astype(np.int64) + np.repeat(shift, lengths)
        times = flat(postings["counts"]).astype(np.int64)
        shares = 1_000_000_000 * times // (1000 * times + 12 * damping[docs])
        ends = np.append(0, np.cumsum(lengths))
        found = {"query": [], "doc_id": [], "score": []}
        queries = asked.sort_by("query")
        query, weight = queries["query"].to_numpy(), queries["weight"].to_numpy()
        low, high = (ends[np.searchsorted(term, queries["term"].to_numpy(), side=s)] for s in ("left", "right"))
        cuts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
        for i, j in zip(cuts, np.append(cuts[1:], len(query))):
            spans = [(docs[low[t] : high[t]], shares[low[t] : high[t]] * weight[t]) for t in range(i, j) if high[t] > low[t]]
            if spans:
                top, scores = search(spans, ids, k)
                found["query"].append(np.full(len(top), query[i]))
                found["doc_id"].append(top)
                found["score"].append(scores)
        if not found["query"]:
            return kinds.empty_table()
        joined = {c: np.concatenate(v) for c, v in found.items()}
        return pa.table({"query": joined["query"], "doc_id": doc_ids.take(pa.array(joined["doc_id"])), "score": joined["score"]}, kinds)

    return answer


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest scores above 0 for each query: item_id, rank from 1, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored. Terms are runs of letters, digits and all characters outside
    ASCII, without regard to the case of A-Z; terms of any length and texts of
    any length count whole. A null or empty text has no terms: as a document it
    is never found, as a query it finds nothing, and it does not count among the
    documents. Equal scores are ranked by ascending doc_id. Rows that repeat a
    doc_id are documents of their own, and those without one come last among equals.
    Rows of ``queries`` that repeat in full are one query; different texts under one
    item_id are each ranked by themselves. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    named = materialize(queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text").dropDuplicates(["query"]), "queries")
    blocks = named.count() // QUERIES + 1
    asked = named.select("query", "text").mapInArrow(_asked, "query long, term long, times long")
    asked = materialize(asked.withColumn("block", F.pmod("query", F.lit(blocks)).cast("int")), "query-terms")
    every = spark.range(blocks).select(F.lit(DOCUMENTS).cast("long").alias("term"), F.col("id").cast("int").alias("block"))
    wanted = asked.select("term", "block").distinct().unionAll(every)
    made = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_postings, POSTINGS)
    postings = materialize(made.join(wanted, "term"), "postings")
    whole = postings.where((F.col("term") == DOCUMENTS) & (F.col("block") == 0)).agg(F.sum("n_docs"), F.sum("n_terms"))
    n_docs, n_terms = (int(x or 0) for x in whole.first())
    listed = postings.where(F.col("term") != DOCUMENTS).groupBy("term", "block").agg(F.sum(F.size("docs")).alias("df"))
    rarity = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    stored = postings.agg(F.sum(F.size("docs"))).first()[0] or 0
    shards = max(default_parallelism(spark), stored // SHARD + 1)
    weighted = asked.join(listed, ["term", "block"]).select(
        "block", "query", "term", (rarity * F.col("times")).cast("long").alias("weight"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    dealt = postings.withColumn("shard", F.pmod(F.xxhash64("slice"), F.lit(shards)).cast("int"))
    answers = (
        dealt.select("shard", "block", "slice", "term", "docs", "counts", "ids")
        .groupBy("shard", "block")
        .cogroup(weighted.groupBy("shard", "block"))
        .applyInArrow(_answer(n_docs, max(n_terms, 1), k), "query long, doc_id long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(named.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
