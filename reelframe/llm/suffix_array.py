"""Removal of passages that repeat from earlier documents, byte by byte, with sorted suffixes.

A passage repeats if a string of ``length`` bytes in it also starts in a
document with a smaller id. All such strings that could be equal have to meet in
one task. A string's key is therefore the smallest hash of the short runs of
bytes in it; neighbouring strings mostly share it and travel together, as one
stretch of text.

How it runs. First only the keys travel, and come back if several documents
have them. Then the stretches with these keys travel. A task that receives
them puts their suffixes in order in two stages: suffixes smaller than their
successor are sorted directly, and one scan over the buckets of first bytes
puts all others in place. Neighbours in this order with a common prefix of
``length`` bytes are equal strings, and the smallest id among them keeps its own.
Documents are dealt into chunks by a hash, so that no task holds more than one
chunk or one range of keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.interpolation import pack, unpack
from reelframe.llm.lines import row_key
from reelframe.llm.words import lists, mix, slices, text_bytes

GRAM = 20  # bytes of the runs whose smallest hash is a string's key
CHUNK = 4 << 20  # bytes of text in a chunk
RANGE = 16 << 20  # bytes of text whose keys fall into one range, on average
PORTION = 1 << 20  # bytes of text whose keys are computed at a time
SORTED = 1 << 20  # bytes of stretches whose suffixes are sorted at a time; those of one key stay together
NO_ID = np.iinfo(np.int64).max

KEYS = "bucket int, keys binary, places binary"
SHARED = "chunk int, keys binary"
STRETCHES = "bucket int, keys binary, sizes binary, texts binary, ids binary, rows binary, starts binary, done boolean"
SPANS = "chunk int, rows binary, starts binary, ends binary"
RESULT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"


def words_at(raw: np.ndarray, at: int, count: int) -> np.ndarray:
    """The 8 bytes from each of ``count`` neighbouring places on, as numbers."""
    return np.ndarray(count, "<u8", raw, at, (1,))


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, begin and end of each longest stretch whose strings of ``length`` bytes have one key, within one text."""
    found, at = [], 0
    while at < len(offsets) - 1:  # a portion of whole texts at a time, to save memory
        to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + PORTION))), len(offsets) - 1)
        begin = offsets[at]
        key, starts, ends = _stretches_of(raw[begin : offsets[to]], offsets[at : to + 1] - begin, length)
        found.append((key, starts + begin, ends + begin))
        at = to
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _stretches_of(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(raw)
    sizes = np.diff(offsets)
    whole = sizes >= length
    if not whole.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.append(raw, np.zeros(64, np.uint8))
    hashes = words_at(padded, 0, n) * np.uint64(0x9E3779B97F4A7C15)
    for at in (*range(8, GRAM - 8, 8), GRAM - 8):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words_at(padded, at, n)
    least, covered, width = mix(hashes), 1, length - GRAM + 1
    while covered < width:
        step = min(covered, width - covered)
        least[:-step] = np.minimum(least[:-step], least[step:])
        covered += step
    first, last = offsets[:-1][whole], offsets[1:][whole] - length
    inside = np.zeros(n + 1, np.int8)
    inside[first] += 1
    inside[last + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= least[1:] != least[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(last, starts)  # each stretch ends before the next one or with its text
    ends = np.minimum(np.append(starts[1:], n), last[text] + 1) - 1 + length
    return mix(least[starts]), starts, ends  # mixed again, since the smallest hashes are all small and keys are dealt by range


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of a text in order of the ``depth`` or more bytes that follow, by two-stage sorting."""
    n = len(text)
    runs = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # last place of each run of equal bytes
    rises = np.append(text[runs[:-1]] < text[runs[:-1] + 1], False)
    small = np.repeat(rises, np.diff(np.append(-1, runs)))  # suffixes smaller than their successor
    direct = np.flatnonzero(small)
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    order = np.lexsort([words_at(padded, at, n)[direct].byteswap() for at in range(0, depth, 8)][::-1])
    direct = direct[order]
    counts = np.bincount(text, minlength=256)
    bounds = np.append(0, np.cumsum(counts))
    result = np.full(n, -1)
    of = text[direct]
    direct_counts = np.bincount(of, minlength=256)
    rank = np.arange(len(direct)) - np.repeat(np.cumsum(direct_counts) - direct_counts, direct_counts)
    result[(bounds[1:] - direct_counts)[of] + rank] = direct
    free = bounds[:-1].copy()

    def place(before: np.ndarray) -> None:
        """Put suffixes that are larger than their successor next in the buckets of their first bytes."""
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        some = np.flatnonzero(sizes)
        at = np.repeat(free[some] - (np.cumsum(sizes[some]) - sizes[some]), sizes[some]) + np.arange(len(before))
        result[at] = before
        free[some] += sizes[some]

    place(np.array([n - 1]))  # the last suffix has no successor in the order
    for byte in np.flatnonzero(counts):
        at = bounds[byte]
        while at < free[byte]:  # grows while runs of this byte are put in place
            to = free[byte]
            before = result[at:to] - 1
            before = before[before >= 0]
            place(before[~small[before]])
            at = to
        before = result[bounds[byte + 1] - direct_counts[byte] : bounds[byte + 1]] - 1
        before = before[before >= 0]
        place(before[~small[before]])
    return result


def earliest_owners(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each text, the smallest owner of a text that has it too."""
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(owners, sizes)
    strings = np.arange(len(text)) <= np.repeat(begins + sizes - length, sizes)
    order = sorted_suffixes(text, length)
    order = order[strings[order]]
    padded = np.append(text, np.zeros(8, np.uint8))
    same = np.ones(len(order) - 1, bool)
    for at in (*range(0, length - 8, 8), length - 8):
        word = words_at(padded, at, len(text) - at)
        same &= word[order[1:]] == word[order[:-1]]
    first = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(owner[order], first)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return [found[b : b + s - length + 1] for b, s in zip(begins, sizes)]


def repeated_spans(texts: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the texts made of strings that a text of a smaller owner has too: text, begin and end."""
    found = earliest_owners(texts, owners, length)
    sizes = [len(f) for f in found]
    text = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hit = np.concatenate(found) < owners[text]
    opens = np.flatnonzero(hit & ((at == 0) | ~np.append(False, hit[:-1])))
    shuts = np.flatnonzero(hit & (np.append(at[1:] == 0, True) | ~np.append(hit[1:], False)))
    return text[opens], at[opens], at[shuts] + length


def unlike_texts(keys: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
    """Places of the texts that have a key in common with a different text, in portions that hold all texts of a key."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    sizes = pc.binary_length(texts).to_numpy()[order].astype(np.int64)
    several = ~(new & np.append(new[1:], True))
    order, new, sizes = order[several], new[several], sizes[several]
    begins = np.flatnonzero(new)
    before = (np.cumsum(sizes) - sizes)[begins]
    cuts = begins[np.flatnonzero(np.append(True, before[1:] // SORTED != before[:-1] // SORTED)[: len(begins)])]
    yield from (order[i:j] for i, j in zip(cuts, np.append(cuts[1:], len(order))))


def _ranges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bounds of each range of keys among sorted keys."""
    return np.append(np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)), len(keys))


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _keys(length: int, chunks: int, buckets: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK):
            raw, offsets = text_bytes(batch["text"])
            key, starts, _ = stretches(raw, offsets, length)
            row = np.searchsorted(offsets, starts, side="right") - 1
            ids, chunk = _ids(batch["doc_id"])[row], batch["row_key"].to_numpy()[row] % chunks
            order = np.lexsort((chunk, key))
            key, ids, chunk = key[order], ids[order], chunk[order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            first = np.flatnonzero(new)
            several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first) if len(first) else first
            place = 2 * chunk + np.repeat(several, np.diff(np.append(first, len(key))))
            once = new | np.append(True, chunk[1:] != chunk[:-1])[: len(key)]
            key, place = key[once], place[once]
            cuts = _ranges(key, buckets)
            spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _, _ in spans], pa.int32()),
                    pa.array([pack(np.diff(key[i:j], prepend=np.uint64(0))) for _, i, j in spans], pa.binary()),
                    pa.array([pack(place[i:j]) for _, i, j in spans], pa.binary()),
                ],
                ["bucket", "keys", "places"],
            )

    return keys


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpack(x.as_py()) for x in table[column]] or [np.zeros(0, np.uint64)])


def _shared(found: pa.Table) -> pa.Table:
    """The keys of one range that several documents have, for each chunk that has them."""
    keys = [np.cumsum(unpack(x.as_py()), dtype=np.uint64) for x in found["keys"]]
    sender = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    key, place = np.concatenate(keys), _joined(found, "places").astype(np.int64)
    order = np.argsort(key, kind="stable")
    key, place, sender = key[order], place[order], sender[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    several = (sender[first] != np.maximum.reduceat(sender, first)) | np.maximum.reduceat(place & 1, first).astype(bool)
    kept = np.repeat(several, np.diff(np.append(first, len(key))))
    key, chunk = key[kept], place[kept] >> 1
    order = np.argsort(chunk, kind="stable")
    key, chunk = key[order], chunk[order]
    named, first = np.unique(chunk, return_index=True)
    parts = zip(first, np.append(first[1:], len(key)))
    return pa.table({"chunk": pa.array(named, pa.int32()), "keys": pa.array([pack(key[i:j]) for i, j in parts], pa.binary())})


def _stretches(length: int, buckets: int):
    kinds = pa.schema(
        [("bucket", pa.int32()), *[(c, pa.binary()) for c in ("keys", "sizes", "texts", "ids", "rows", "starts")], ("done", pa.bool_())]
    )

    def message(bucket: int, done: bool, key, sizes, texts, ids, rows, starts) -> dict:
        packed = {"keys": key, "sizes": sizes, "ids": ids, "rows": rows, "starts": starts}
        text = pa.Codec("zstd").compress(texts, asbytes=True) if texts else b""
        return {"bucket": bucket, "done": done, "texts": text, **{c: pack(v) for c, v in packed.items()}}

    def send(name: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        """The stretches of one chunk whose keys other documents have too. Of equal ones only those of the smallest id are sent as text."""
        if not docs.num_rows or not shared.num_rows:
            return kinds.empty_table()
        raw, offsets = text_bytes(docs["text"])
        key, starts, ends = stretches(raw, offsets, length)
        wanted = np.sort(_joined(shared, "keys"))
        at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
        kept = np.flatnonzero(wanted[at] == key)
        kept = kept[np.argsort(key[kept], kind="stable")]
        key, starts, ends = key[kept], starts[kept], ends[kept]
        row = np.searchsorted(offsets, starts, side="right") - 1
        ids, rows = _ids(docs["doc_id"].combine_chunks())[row], docs["row_key"].to_numpy()[row]
        whole = raw.tobytes()
        texts = [whole[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
        if not texts:
            return kinds.empty_table()
        same = pa.array(texts, pa.binary()).dictionary_encode().indices.to_numpy()
        least = np.full(same.max() + 1, NO_ID)
        np.minimum.at(least, same, ids)
        first = ids == least[same]
        values = (key, ends - starts, ids, rows, starts - offsets[row])
        cut = lambda which: [v[which] for v in values]
        sent = []
        if not first.all():
            k, sizes, i, r, s = cut(~first)
            sent.append(message(name[0].as_py() % buckets, True, k[:0], sizes, b"", i[:0], r, s))
        chosen = np.flatnonzero(first)
        for b, (i, j) in enumerate(zip(*(lambda c: (c[:-1], c[1:]))(_ranges(key[chosen], buckets)))):
            if j > i:
                k, sizes, own, r, s = cut(chosen[i:j])
                sent.append(message(b, False, k, sizes, b"".join([texts[t] for t in chosen[i:j]]), own, r, s))
        return pa.Table.from_pylist(sent, kinds)

    return send


def _repeated(length: int, chunks: int):
    def repeated(found: pa.Table) -> pa.Table:
        """The spans of all documents that repeat from earlier ones, as far as their keys fall into one range."""
        done = found["done"].to_numpy(zero_copy_only=False)
        passed, open_ = found.filter(pa.array(done)), found.filter(pa.array(~done))
        numbers = lambda table, c: _joined(table, c).view(np.int64)
        rows, starts, ends = [numbers(passed, "rows")], [numbers(passed, "starts")], [numbers(passed, "starts") + numbers(passed, "sizes")]
        if open_.num_rows:
            key, sizes, ids, row, start = (numbers(open_, c) for c in ("keys", "sizes", "ids", "rows", "starts"))
            whole = b"".join(
                pa.Codec("zstd").decompress(t.as_py(), int(unpack(s.as_py()).sum()), asbytes=True) for t, s in zip(open_["texts"], open_["sizes"])
            )
            cuts = np.append(0, np.cumsum(sizes)).tolist()
            encoded = pa.array([whole[i:j] for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()).dictionary_encode()
            same, texts = encoded.indices.to_numpy(), encoded.dictionary
            least, key_of = np.full(len(texts), NO_ID), np.zeros(len(texts), np.int64)
            np.minimum.at(least, same, ids)
            key_of[same] = key
            later = ids > least[same]
            rows.append(row[later])
            starts.append(start[later])
            ends.append(start[later] + sizes[later])
            holders = np.flatnonzero(~later)  # every document that holds its text first
            holders = holders[np.argsort(same[holders], kind="stable")]
            for some in unlike_texts(key_of, texts):
                text, low_at, high_at = repeated_spans(texts.take(pa.array(some)).to_pylist(), least[some], length)
                low, high = (np.searchsorted(same[holders], some[text], side=s) for s in ("left", "right"))
                times = high - low
                span = np.repeat(np.arange(len(text)), times)
                who = holders[np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())]
                rows.append(row[who])
                starts.append(start[who] + low_at[span])
                ends.append(start[who] + high_at[span])
        row, start, end = np.concatenate(rows), np.concatenate(starts), np.concatenate(ends)
        chunk = row % chunks
        order = np.lexsort((start, row, chunk))
        row, start, end, chunk = row[order], start[order], end[order], chunk[order]
        named, first = np.unique(chunk, return_index=True)
        parts = list(zip(first, np.append(first[1:], len(row))))
        packed = lambda v: pa.array([pack(v[i:j]) for i, j in parts], pa.binary())
        return pa.table({"chunk": pa.array(named, pa.int32()), "rows": packed(row), "starts": packed(start), "ends": packed(end)})

    return repeated


def _remove(name: tuple, docs: pa.Table, spans: pa.Table) -> pa.Table:
    """The documents of one chunk without the spans found for them."""
    count = docs.num_rows
    raw, offsets = text_bytes(docs["text"] if count else pa.array([], pa.string()))
    key = docs["row_key"].to_numpy()
    order = np.argsort(key, kind="stable")
    row, start, end = (_joined(spans, c).view(np.int64) for c in ("rows", "starts", "ends"))
    low, high = (np.searchsorted(key[order], row, side=s) for s in ("left", "right"))
    times = high - low  # a repeated row has the spans of its twin
    which = np.repeat(np.arange(len(row)), times)
    doc = order[np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    depth = np.zeros(len(raw) + 1, np.int32)
    np.add.at(depth, offsets[doc] + start[which], 1)
    np.add.at(depth, offsets[doc] + end[which], -1)
    gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
    opens, shuts = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    shuts[:-1] &= ~gone[1:]
    filled = offsets[:-1] < offsets[1:]
    opens[offsets[:-1][filled]] = gone[offsets[:-1][filled]]
    shuts[offsets[1:][filled] - 1] = gone[offsets[1:][filled] - 1]
    begin, stop = np.flatnonzero(opens), np.flatnonzero(shuts) + 1
    owner = np.searchsorted(offsets, begin, side="right") - 1
    kept = np.append(0, np.cumsum(~gone))[offsets]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(kept), pa.py_buffer(raw[~gone])])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "starts": lists(begin - offsets[owner], owner, count, pa.int64()),
            "ends": lists(stop - offsets[owner], owner, count, pa.int64()),
            "kept": texts.cast(pa.binary()),
        }
    )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the bytes that repeat from documents with smaller ids.

    A byte goes if a string of ``length`` bytes (28 or more) around it also
    starts in the text of a smaller doc_id. Texts are taken as UTF-8 bytes and
    judged as they came in, not as others leave them; matches never cross the
    end of a text. ``docs`` has doc_id and text; other columns are ignored.
    Returns doc_id, n_bytes, starts and ends (the spans removed, end exclusive)
    and kept (the bytes left, which may begin or end inside a character).

    A null text is an empty one, and texts shorter than ``length`` stay whole.
    Rows without a doc_id count as later than all others. Rows that share an id
    take nothing from each other. Texts of any length are judged whole. An empty
    table gives an empty result.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = total // CHUNK + 1, total // RANGE + 1
    key = row_key("doc_id", "text").bitwiseAND(F.lit(NO_ID))  # no negative keys
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("row_key"), "text")
    dealt = rows.withColumn("chunk", (F.col("row_key") % chunks).cast("int"))
    shared = rows.mapInArrow(_keys(length, chunks, buckets), KEYS).groupBy("bucket").applyInArrow(_shared, SHARED)
    sent = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_stretches(length, buckets), STRETCHES)
    spans = sent.groupBy("bucket").applyInArrow(_repeated(length, chunks), SPANS)
    return dealt.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(_remove, RESULT)
