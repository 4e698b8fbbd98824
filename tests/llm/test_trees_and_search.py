"""Conversation starts, ranked search, repeated passages and page markup against plain restatements."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from reelframe.llm import prefix_tree, ranked_search, suffix_array
from reelframe.llm.page_difference import common_lines, page_lines
from tests.llm.conftest import LETTERS, folded, prose, table

TURN = "conv_id long, turn int, role string, text string, depth int"


def test_subtree_totals_of_random_forests():
    draw = np.random.default_rng(0)
    for _ in range(100):
        n = int(draw.integers(1, 60))
        parent = np.array([-1] + [int(draw.integers(-1, k)) for k in range(1, n)])
        own, values = draw.integers(1, 4, n), draw.integers(0, 9, (2, n))
        below, totals = own.copy(), values.copy()
        for k in range(n - 1, 0, -1):
            if parent[k] >= 0:
                below[parent[k]] += below[k]
                totals[:, parent[k]] += totals[:, k]
        assert (prefix_tree.subtree_totals(parent, np.stack([own, below]), values) == totals).all()


@pytest.mark.parametrize("limit", [3, 1 << 15])
def test_tree_of_conversation_starts(spark, limit):
    # made-up turns: shared starts, a null turn, role and text, a repeated row, one long conversation, one without an id
    said = {1: "abc", 2: "abd", 3: "ab", 4: "x", 5: "abc", 6: "a" * 3000}
    rows = [(c, k, "user", t, 0) for c, texts in said.items() for k, t in enumerate(texts)]
    rows += [(7, None, None, None, 0), (7, 1, "user", "a", 0), (7, 1, "user", "a", 0), (None, 0, "user", "a", 0)]
    nodes, ends = prefix_tree.conversation_starts(spark.createDataFrame(rows, TURN), spark.createDataFrame([(8,), (1,)], "conv_id long"), limit)
    turns = {c: [("user", t) for t in texts] for c, texts in said.items()} | {7: [("", ""), ("user", "a"), ("user", "a")], 8: []}
    members: dict[tuple, list[int]] = {}
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault((len(own[:d]), hash(tuple(own[:d]))), []).append(c)
    got = nodes.collect()
    assert Counter((r.depth, r.conv_id, r.n_convs) for r in got) == Counter((d, min(m), len(m)) for (d, _), m in members.items())
    by = {(r.conv_id, r.depth): r for r in got}
    root, shared = by[1, 0], by[1, 2]
    assert (root.n_convs, root.n_children, root.n_leaves, root.parent_conv_id) == (8, 3, 5, None)
    assert (shared.n_convs, shared.n_children, shared.n_leaves, shared.saved_chars) == (4, 2, 2, 3 + 1)
    assert root.saved_chars == 4 + (5 - 1)
    assert sorted(r.conv_id for r in ends.collect()) == list(range(1, 9))


def test_tree_of_no_conversations(spark):
    nodes, ends = prefix_tree.conversation_starts(spark.createDataFrame([], TURN))
    assert nodes.count() == ends.count() == 0


def test_search_equals_scoring_every_document(spark, odd_rows):
    rows = odd_rows + [(100 + k, prose(k, 60, vocabulary=80)) for k in range(300)]
    queries = [("a", prose(1, 12, vocabulary=80)), ("b", "ANOTHER text"), ("c", None), ("d", "absent"), ("a", "one one"), ("b", "ANOTHER text")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id string, text string, rank int")
    found = ranked_search.best_documents(table(spark, rows), asked, k=7)
    docs = [(i, c, sum(c.values())) for i, t in rows if (c := Counter(LETTERS.findall(folded(t))))]
    n, length, df = len(docs), sum(d[2] for d in docs), Counter(t for d in docs for t in d[1])
    want = []
    for item, text in set(queries):
        terms, scores = LETTERS.findall(folded(text)), []
        for doc_id, counts, size in docs:
            damping = 75 + 25 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * damping)) for t in terms if counts[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        want += [(item, rank, None if none else d, -s) for rank, (s, none, d) in enumerate(sorted(scores)[:7], 1)]
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)
    assert ranked_search.best_documents(table(spark, []), asked).count() == ranked_search.best_documents(table(spark, rows), asked.limit(0)).count() == 0


def test_suffixes_are_in_order():
    draw = np.random.default_rng(1)
    for k in range(100):
        text = draw.integers(97, 97 + int(draw.integers(1, 4)), int(draw.integers(1, 150))).astype(np.uint8)
        order = suffix_array.sorted_suffixes(text, 16)
        starts = [text.tobytes()[at : at + 16] for at in order]
        assert sorted(order) == list(range(len(text))) and starts == sorted(starts)


@pytest.mark.parametrize("chunk", [4 << 20, 1 << 12])
def test_repeated_passages_go_from_later_documents(spark, odd_rows, monkeypatch, chunk):
    for name in ("CHUNK", "RANGE", "SORTED"):
        monkeypatch.setattr(suffix_array, name, chunk)
    shared = prose(1, 80)
    rows = odd_rows + [(20 + k, f"{prose(k, 15)} {shared[k : 300 + k]} {prose(k + 50, 15)}") for k in range(12)]
    rows += [(40, shared), (41, shared), (19, shared[:49]), (42, "x" * 300), (43, "ab" * 200), (44, "ba" * 90), (45, shared * 3)]
    first: dict[bytes, float] = {}
    texts = [(math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    for doc_id, text in texts:
        for at in range(len(text) - 49):
            string = text[at : at + 50]
            first[string] = min(first.get(string, math.inf), doc_id)
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < doc_id:
                gone[at : at + 50] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[None if doc_id == math.inf else doc_id, len(text), tuple(edges[::2]), tuple(edges[1::2]), kept] += 1
    got = suffix_array.without_repeats(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(r.starts), tuple(r.ends), bytes(r.kept)) for r in got) == want
    assert suffix_array.without_repeats(table(spark, [])).count() == 0


def test_articles_survive_careless_markup():
    article = lambda html: page_lines(html)[0]
    assert article('<div class="layout has-sidebar"><nav>menu</nav><article><p>One.</p></article></div>') == ["One."]
    assert article('<article><p class="notice">Note<p>One.<p>Two</article>') == ["One.", "Two"]
    assert article('<article><ul><li class="share">Share<li>Item</ul><p>End</article>') == ["Item", "End"]
    assert article("<nav><ul><li>menu</ul><article><h1>Title</h1><p>One.</article><footer>f</footer>") == ["Title", "One."]
    assert article('<article><p>A</p></article><section class="comments"><article><p>c</article></section>') == ["A"]
    assert article('<main>A <b>bold</b> word <span class="share">share</span> on.</main>') == ["A bold word on."]


def test_common_lines_are_longest():
    draw = np.random.default_rng(2)
    for _ in range(50):
        one, other = draw.integers(0, 8, int(draw.integers(0, 30))), draw.integers(0, 8, int(draw.integers(0, 30)))
        best = np.zeros((len(one) + 1, len(other) + 1), int)
        for i in range(len(one)):
            for j in range(len(other)):
                best[i + 1, j + 1] = best[i, j] + 1 if one[i] == other[j] else max(best[i, j + 1], best[i + 1, j])
        left, right = common_lines(one, other)
        assert len(left) == best[-1, -1] and (one[left] == other[right]).all() and left == sorted(set(left)) and right == sorted(set(right))
