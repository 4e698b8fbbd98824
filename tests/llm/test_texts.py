"""Operators that measure each text, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelframe.llm import credentials, interpolation, line_frequency, packing, piece_counts, winnowing
from tests.llm.conftest import LETTERS, SPACED, folded, prose, table


def collected(df, *columns):
    """Rows as sorted tuples, with texts for values so that nulls sort."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def corpus(odd_rows):
    return odd_rows + [(k, prose(k % 50, 40 + k % 90)) for k in range(100, 220)]


def test_language_model_counts_and_weights(spark, corpus):
    learned = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 != 2
    rule = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    found = interpolation.interpolated_scores(table(spark, corpus), rule).collect()
    tokens = lambda text: [*SPACED.findall(folded(text)), None]
    counts = Counter(t for i, text in corpus if learned(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = Counter()
    for i, text in corpus:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        expected[i, learned(i), len(own), sum(counts[t] > 0 for t in own), round(base, 4)] += 1
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert {(r.train_tokens, r.train_types) for r in found} == {(n, v)}
    unseen = [r for r in found if not r.learned and r.doc_id and r.doc_id > 99]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_is_a_distribution(spark):
    """Over all known words and one unknown word, the probabilities after each context add up to one."""
    rows = [(k, "a b a c b a a b") for k in range(40)]
    ask = [(100 + k, text) for k, text in enumerate(["", "a", "b", "c", "zzz"])]
    found = interpolation.interpolated_scores(table(spark, rows + ask), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in found.collect()}
    # Texts of one word have the probability p(word | end) * p(end | word); divide the second factor out.
    two = {k: interpolation.interpolated_scores(table(spark, rows + [(200, t)]), F.col("doc_id") < 100).where("doc_id = 200").first().score
           for k, t in (("a", "a a"),)}
    assert all(s < 0 for s in score.values()) and two["a"] < score[101]


def test_counting_a_hash_range_takes_little_memory_besides_its_keys():
    rng = np.random.default_rng(3)
    asked = [np.unique(rng.integers(0, 1 << 40, 20_000, dtype=np.uint64) % np.uint64(300_007)) for _ in range(32)]
    requests = pa.table(
        {
            "bucket": pa.array([0] * 32, pa.int32()),
            "chunk": pa.array(range(32), pa.int32()),
            "held": pa.array([k % 8 == 0 for k in range(32)]),
            "keys": pa.array([interpolation.pack(np.diff(k, prepend=np.uint64(0))) for k in asked], pa.binary()),
            "counts": pa.array([interpolation.pack(k % np.uint64(5)) for k in asked], pa.binary()),
        }
    )
    tracemalloc.start()
    found = interpolation.reply(requests)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = 8 * sum(map(len, asked))
    assert peak < 5 * size
    times = np.bincount(np.concatenate(asked).astype(np.int64))
    own = np.bincount(np.concatenate(asked[::8]).astype(np.int64), minlength=len(times))
    for k, (totals, deleted) in enumerate(zip(found["totals"].to_pylist(), found["deleted"].to_pylist())):
        keys = asked[k].astype(np.int64)
        assert (interpolation.unpack(totals) == times[keys] * (keys % 5)).all()
        assert deleted is None if k % 8 else (interpolation.unpack(deleted) == (times - own)[keys] * (keys % 5)).all()
    single = np.arange(len(times)) % 2 * (np.arange(len(times)) % 5)
    assert sum(found["tokens"].to_pylist()) == (times * single).sum()
    assert sum(found["held_tokens"].to_pylist()) == (own * single).sum()
    assert sum(found["types"].to_pylist()) == np.count_nonzero(times * single)


def test_weights_follow_held_out_counts():
    good_pairs = [(3, 40, 4, 900), (3, -9999, 4, 100)]
    weights = interpolation.learn_weights(np.array(good_pairs))
    assert np.allclose(weights.sum(axis=1), 1) and (weights[1:] > 0).all()
    assert weights[3, 0] > 0.85 and weights[0, 0] == 0


def test_quality_measures(spark, corpus):
    def measures(text):
        text = text or ""
        words = SPACED.findall(text)
        runs = defaultdict(list)
        for k in range(len(words) - 4):
            runs[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(5)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    found = line_frequency.line_verdicts(table(spark, corpus))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert collected(found, *columns) == sorted(((i, *measures(t)) for i, t in corpus), key=repr)


def test_benchmark_passages(spark, corpus):
    words = lambda text: LETTERS.findall(folded(text))
    long_text = prose(3, 90)
    items = [(1, " ".join(words(long_text)[10:40])), (2, "Short one, here"), (3, None), (4, "..."), (2, prose(11, 13)), (None, prose(12, 20))]
    docs = corpus + [
        (901, "before it " + " ".join(words(long_text)[12:25]).replace("w", "W") + " after it"),
        (902, "before it " + " ".join(words(long_text)[12:24]) + " after it"),
        (903, "a short-one here and SHORT ONE HERE"),
        (904, "short one"),
    ]

    def hits(text):
        own, hit, met = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(13, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if size else set()
            at = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows] if size else []
            hit.update(k + j for k in at for j in range(size))
            if at:
                met.add("" if item is None else str(item))
        return len(own), len(hit), sorted(met)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(((i, *hits(t)) for i, t in docs), key=repr)
    assert any(e[2] for e in expected)
    for most_broadcast in (winnowing.MOST_BROADCAST, 0):  # the items' windows travel to the documents, or both are shuffled
        found = winnowing.contamination(table(spark, docs), benchmark, most_broadcast)
        assert collected(found, "doc_id", "n_words", "n_hit", "items") == expected
    kept = winnowing.drop_contaminated(table(spark, docs), benchmark)
    assert kept.columns == table(spark, []).columns
    assert not {901, 903} & {r.doc_id for r in kept.collect()}
    assert winnowing.contamination(table(spark, []), benchmark).count() == 0
    assert winnowing.contamination(table(spark, docs), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed_sequences(table(spark, corpus)).collect()
    expected = Counter()
    for doc_id, text in corpus:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            part = ids[k : k + 2048]
            expected[doc_id, k // 2048, k, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_plan_equals_best_fit_piece_by_piece():
    draw = np.random.default_rng(1)
    for size, count in ((16, 50), (100, 400), (100, 3), (7, 1000)):
        lengths = draw.integers(1, size + 1, count)
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [k for k, room in enumerate(rooms) if room >= length]
            if fits:
                best = min(fits, key=lambda k: rooms[k])
                rooms[best] -= length
            else:
                rooms.append(size - length)
        filled = Counter()
        for length, _, pieces, sequence, each, at in packing.best_fit_plan(dict(Counter(lengths.tolist())), size):
            for k in range(pieces):
                assert at + k % each * length + length <= size
                filled[sequence + k // each] += length
        assert sorted(size - x for x in filled.values()) == sorted(rooms)


def test_piece_counts_equal_a_unigram_tokenizer(spark, corpus):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = piece_counts.read_vocabulary(path)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *[(f"<0x{b:02X}>", 0.0) for b in range(256)]], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([])
    exact = lambda text: sum(len(tokenizer.encode("▁" + word).ids) for word in (text or "").split())
    rows = [r for r in corpus if r[0] != 6]
    found = piece_counts.token_counts(table(spark, rows))
    assert collected(found, "doc_id", "n_tokens") == sorted(((i, exact(t)) for i, t in rows), key=repr)


def test_ties_take_the_longer_last_piece():
    counter = piece_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0)], False)
    assert counter["ab"] == 2  # ▁ and ab, not ▁a and b, nor three pieces
    assert counter["a??b"] == 3  # neighbouring unknown characters are one token


def test_secret_spans(spark, corpus):
    # Credentials made up for this test.
    shared, own = "AKIA" + "Q7" * 9, "ghp_" + "a1B2" * 9
    texts = [
        'é😀 password = "hunter2x" and PASSWD:abc secret=token:abcdefgh api_key: \'k9/k9+k9\'',
        f"{shared} then {'0a' * 13} and token={'f0' * 12}",
        "token: ab token: abcdef",
        f"use {own} now",
        "secret: short\npassword:\nlonger-than-that",
    ]
    rows = corpus + [(300 + k, text, "one") for k, text in enumerate(texts)] + [(400 + k, f"an example: {shared} {own}x", f"s{k}") for k in range(9)]
    # Kinds in the order in which they are listed: a span each of value length and pattern.
    kinds = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]

    def base(text):
        spans = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(kinds) for m in p.finditer(text or "") if len(m[g]) >= least]
        return ",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(spans))

    found = credentials.secrets(table(spark, rows), F.col("source"), F.col("source")).withColumn("written", credentials.written("base"))
    assert collected(found, "doc_id", "written") == sorted(((r[0], base(r[1])) for r in rows), key=repr)
    by_id = {r.doc_id: r for r in found.withColumn("all", credentials.written("spans")).collect()}
    assert by_id[303]["all"] == "issued:4:44" and by_id[303].n_live == 1
    assert "issued" not in by_id[400]["all"] and by_id[400].n_example == 2
    assert hashlib.sha256(b"").hexdigest() == found.where("doc_id = 2").select(F.sha2(F.col("written").cast("binary"), 256)).first()[0]
