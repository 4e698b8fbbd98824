"""Deleted interpolation: a bigram language model whose estimates are mixed by context frequency.

The probability of a word w after a word v is

    a[b] * c(v w) / c(v)  +  d[b] * c(w) / N  +  e[b] / (V + 1)

with counts over the training texts and one triple of weights for each bucket
b of context frequencies c(v). The weights are learned by expectation
maximisation on a held-out eighth of the training texts, scored with counts
from which their own tokens are deleted. Every text ends with one end token,
which is also the context of the first word; words never seen in training
share the last term.

How it runs. Texts are dealt into chunks by a hash of their id. A chunk sends
each of its distinct words and word pairs once, with its count, packed by
hash range; each range adds up the counts of all chunks and answers in the
order asked. So a frequent word costs no more than a rare one, and no task
sees more than one chunk or one hash range. Their number follows from the bytes
of text, so their size does not grow with the corpus. Inside a task, texts are
split into words a slice at a time, and a range is added up in parts, so that a
worker holds little besides the keys and counts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.words import combine, mix, slices, split_words
from reelframe.runtime import materialize

END = mix(np.array([0xE0D], np.uint64))[0]
ODD = np.uint64(1)
STEP = 0.25  # width of a class of log ratios in the held-out statistics
ROUNDS = 60
CHUNK = 8 << 20  # bytes of text in a chunk
RANGE = 16 << 20  # bytes of text whose keys fall into one hash range, on average
RANGE_PARTS = 16  # parts in which the counts of a hash range are added up

REQUEST = "bucket int, chunk int, held boolean, keys binary, counts binary"
REPLY = "chunk int, bucket int, held boolean, totals binary, deleted binary, tokens long, held_tokens long, types long"
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """64-bit values with equal bytes next to each other, which the shuffle's compression shrinks well."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end token after each text, those of their contexts, and their texts."""
    words = split_words(texts)
    count = len(words.offsets) - 1
    sizes = words.per_text() + 1
    token = np.full(len(words.hashes) + count, END, np.uint64)
    token[np.arange(len(words.hashes)) + words.rows] = words.hashes
    context = np.empty_like(token)
    context[:1] = END
    context[1:] = token[:-1]  # the end token of one text stands before the next
    return token, context, np.repeat(np.arange(count), sizes)


def keys_of(token: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lookup keys of single tokens (odd) and of pairs (even)."""
    return token | ODD, combine(context, token) & ~ODD


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts; sorts ``keys`` in place to save memory."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def sliced_keys(chunk: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A chunk's texts slice by slice, with the texts that the tokens belong to and their single and pair keys."""
    for texts in slices(chunk.to_batches(), "text"):
        token, context, rows = tokens(texts["text"])
        yield texts, rows, *keys_of(token, context)


def asked_keys(learned: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a chunk in order, and how often each occurs in its training texts."""
    keys, counts = distinct(learned)
    more, _ = distinct(others)
    at = np.searchsorted(keys, more)
    new = at == len(keys)
    new[~new] = keys[at[~new]] != more[~new]
    return np.insert(keys, at[new], more[new]), np.insert(counts, at[new], 0)


def _request(buckets: int):
    def request(chunk: pa.Table) -> pa.Table:
        learned, others = [], []
        for texts, rows, *both in sliced_keys(chunk):
            chosen = texts["learned"].to_numpy(zero_copy_only=False)[rows]
            learned += [keys[chosen] for keys in both]
            others += [keys[~chosen] for keys in both]
        learned, others = np.concatenate(learned), np.concatenate(others)
        keys, counts = asked_keys(learned, others)
        cuts = np.searchsorted(keys, bounds(buckets))
        spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if j > i]
        return pa.table(
            {
                "bucket": pa.array([b for b, _, _ in spans], pa.int32()),
                "chunk": pa.array([chunk["chunk"][0].as_py()] * len(spans), pa.int32()),
                "held": pa.array([chunk["held"][0].as_py()] * len(spans), pa.bool_()),
                "keys": pa.array([pack(np.diff(keys[i:j], prepend=np.uint64(0))) for _, i, j in spans], pa.binary()),
                "counts": pa.array([pack(counts[i:j]) for _, i, j in spans], pa.binary()),
            }
        )

    return request


def bounds(buckets: int) -> np.ndarray:
    """First key of each hash range."""
    return np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)


def reply(requests: pa.Table) -> pa.Table:
    """Totals of one hash range for every chunk that asked, in the order of its keys."""
    keys = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in requests["keys"]]
    totals = [unpack(x.as_py()) for x in requests["counts"]]  # each chunk's own counts, until its part is added up
    held = requests["held"].to_numpy()
    deleted = [np.empty_like(k) if h else None for k, h in zip(keys, held)]
    longest = max(keys, key=len)
    cuts = [np.searchsorted(k, longest[:: len(longest) // RANGE_PARTS + 1][1:]) for k in keys]
    edges = np.array([[0, *c, len(k)] for c, k in zip(cuts, keys)])
    sums = np.zeros(3, np.int64)
    for low, high in zip(edges.T[:-1], edges.T[1:]):
        sizes = high - low
        found, where = np.unique(np.concatenate([k[i:j] for k, i, j in zip(keys, low, high)]), return_inverse=True)
        counts = np.concatenate([t[i:j] for t, i, j in zip(totals, low, high)]).astype(np.float64)
        total = np.bincount(where, weights=counts, minlength=len(found)).astype(np.uint64)
        own = np.bincount(where, weights=counts * np.repeat(held, sizes), minlength=len(found)).astype(np.uint64)
        single = (found & ODD).astype(bool)
        sums += [int(total[single].sum()), int(own[single].sum()), np.count_nonzero(total[single])]
        for k, (i, j, end) in enumerate(zip(low, high, np.cumsum(sizes))):
            asked = where[end - (j - i) : end]
            totals[k][i:j] = total[asked]
            if held[k]:
                deleted[k][i:j] = (total - own)[asked]
    del keys
    first = [1] + [0] * (len(totals) - 1)
    return pa.table(
        {
            "chunk": requests["chunk"],
            "bucket": requests["bucket"],
            "held": requests["held"],
            "totals": pa.array([pack(t) for t in totals], pa.binary()),
            "deleted": pa.array([None if d is None else pack(d) for d in deleted], pa.binary()),
            **{name: pa.array([int(n) * f for f in first], pa.int64()) for name, n in zip(("tokens", "held_tokens", "types"), sums)},
        }
    )


def _looked_up(chunk: pa.Table, replies: pa.Table, column: str):
    """For each slice of a chunk's texts their number, the texts of the tokens, and the counts of each token, its context and both together."""
    keys, _ = distinct(np.concatenate([keys for _, _, *both in sliced_keys(chunk) for keys in both]))
    order = np.argsort(replies["bucket"].to_numpy())
    counts = np.concatenate([unpack(replies[column][int(k)].as_py()) for k in order])
    assert len(counts) == len(keys), "a chunk changed between two reads of its texts"
    count = lambda asked: counts[np.searchsorted(keys, asked)].astype(np.float64)
    for texts, rows, single, pair in sliced_keys(chunk):
        of_token = count(single)
        of_context = np.append(count(END | ODD), of_token[:-1])
        yield texts.num_rows, rows, of_token, of_context, count(pair)


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole part of its count's binary logarithm."""
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0)


def _statistics(n_tokens: int, n_types: int):
    """Held-out tokens counted by context bucket and rounded log ratios of the three estimates."""

    def statistics(key: tuple, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        classes = [np.zeros((3, 0), np.int64)]
        for _, _, single, context, pair in _looked_up(chunk, replies, "deleted") if chunk.num_rows and replies.num_rows else ():
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = lambda p: np.where(p > 0, np.round(np.log(p * (n_types + 1)) / STEP), -9999)
                found = [frequency_bucket(context), ratio(np.where(context > 0, pair / context, 0)), ratio(single / max(n_tokens, 1))]
            classes.append(np.stack(found).astype(np.int64))
        rows, times = np.unique(np.concatenate(classes, axis=1), axis=1, return_counts=True)
        return pa.table({k: pa.array(v, pa.int64()) for k, v in zip(("context", "pair", "single", "n"), (*rows, times))})

    return statistics


def learn_weights(classes: np.ndarray, buckets: int = 64) -> np.ndarray:
    """Weights of pair, single and even estimates for each context bucket, by expectation maximisation.

    ``classes`` has rows of (context bucket, pair class, single class, tokens).
    Every bucket starts from one imagined token for each estimate, so that no
    weight is zero and a bucket without tokens weighs them alike.
    """
    classes = np.asarray(classes, np.float64).reshape(-1, 4)
    where = classes[:, 0].astype(np.int64)
    value = lambda c: np.where(c > -9999, np.exp(np.minimum(c * STEP, 700)), 0)
    estimates = np.stack([value(classes[:, 1]), value(classes[:, 2]), np.ones(len(classes))], axis=1)
    weights = np.full((buckets, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[where] * estimates
        shares *= (classes[:, 3] / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(where, weights=shares[:, k], minlength=buckets) for k in range(3)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 1:] /= weights[0, 1:].sum()  # an unseen context has no pairs
    weights[0, 0] = 0
    return weights


def _score(n_tokens: int, n_types: int, weights: np.ndarray):
    def score(key: tuple, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        count = chunk.num_rows
        parts = [np.zeros((4, 0))]
        for texts, rows, single, context, pair in _looked_up(chunk, replies, "totals") if count else ():
            share = weights[frequency_bucket(context)]
            seen = np.where(context > 0, pair / np.maximum(context, 1), 0)
            mixed = share[:, 0] * seen + share[:, 1] * single / max(n_tokens, 1) + share[:, 2] / (n_types + 1)
            base = np.log10((single + 1) / (n_tokens + n_types + 1))
            parts.append(np.stack([np.bincount(rows, weights=x, minlength=texts) for x in (None, single > 0, base, np.log10(mixed))]))
        sums = np.concatenate(parts, axis=1)
        return pa.table(
            {
                "doc_id": chunk["doc_id"] if count else pa.array([], pa.int64()),
                "learned": chunk["learned"] if count else pa.array([], pa.bool_()),
                "n_tokens": pa.array(sums[0].astype(np.int64)),
                "n_known": pa.array(sums[1].astype(np.int64)),
                "base_score": pa.array(sums[2]),
                "score": pa.array(sums[3]),
            }
        )

    return score


def interpolated_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """Base-10 log probability of every text under a model learned from the rows where ``learned`` is true.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row
    for each row of ``docs``, in no order: doc_id, learned, n_tokens (with the
    end token), n_known (tokens seen in training), base_score (the sum of
    log10((c + 1) / (N + V + 1))), score, and the model's sizes train_tokens
    and train_types. A null text is an empty one: its single token is the end.
    A null id counts as an id of its own; repeated rows are scored alike and
    counted as often as they occur. An empty table gives an empty result.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // RANGE + 1
    place = F.xxhash64("doc_id", F.length("text"))
    held = F.col("learned") & (F.pmod(F.xxhash64(place, F.lit("held")), F.lit(8)) == 0)
    many, few = total // CHUNK + 1, total // CHUNK // 8 + 1
    dealt = F.when(F.col("held"), many + F.pmod(place, F.lit(few))).otherwise(F.pmod(place, F.lit(many)))
    chunks = (
        docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
        .withColumn("held", held)
        .withColumn("chunk", dealt.cast("int"))
    )
    requests = chunks.groupBy("chunk").applyInArrow(_request(parts), REQUEST)
    replies = materialize(requests.groupBy("bucket").applyInArrow(reply, REPLY), "token-counts")
    sizes = replies.agg(F.sum("tokens"), F.sum("held_tokens"), F.sum("types")).first()
    n_tokens, n_held, n_types = (int(x or 0) for x in sizes)
    classes = (
        chunks.where("held")
        .groupBy("chunk")
        .cogroup(replies.where("held").select("chunk", "bucket", "deleted").groupBy("chunk"))
        .applyInArrow(_statistics(n_tokens - n_held, n_types), "context long, pair long, single long, n long")
        .groupBy("context", "pair", "single")
        .agg(F.sum("n"))
        .toPandas()  # rounded ratios: a few thousand rows at any size of the corpus
    )
    weights = learn_weights(classes.to_numpy())
    return (
        chunks.groupBy("chunk")
        .cogroup(replies.select("chunk", "bucket", "totals").groupBy("chunk"))
        .applyInArrow(_score(n_tokens, n_types, weights), SCORES)
        .withColumns({"train_tokens": F.lit(n_tokens).cast("long"), "train_types": F.lit(n_types).cast("long")})
    )
