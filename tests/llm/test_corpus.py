"""Operators that compare documents or pages with each other, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelframe.llm import chosen_path, line_frequency, line_templates, page_difference, url_filter
from tests.llm.conftest import LETTERS, folded, prose, table


def edited(text: str, seed: int, edits: int) -> str:
    words = text.split(" ")
    for k in random.Random(seed).sample(range(len(words)), edits):
        words[k] = f"new{prose(seed, 1, 10**6)}{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(odd_rows):
    rows = list(odd_rows)
    for k in range(60):  # an original, an exact copy, and copies with ever more edits
        text = prose(1000 + k, 120 + 5 * k, 100_000)
        rows += [(1000 + 10 * k, text), (1001 + 10 * k, text.upper())]
        rows += [(1001 + 10 * k + e, edited(text, 10 * k + e, e)) for e in (1, 2, 4)]
    hot = prose(5, 200, 100_000)
    return rows + [(5000 + k, edited(hot, k, 1 + k % 2)) for k in range(150)]


def grams(text):
    words = LETTERS.findall(folded(text))
    size = min(5, len(words))
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if words else frozenset()


@pytest.mark.parametrize("block", [1024, 40])
def test_duplicates_equal_brute_force(spark, copies, monkeypatch, block):
    monkeypatch.setattr(chosen_path, "BLOCK", block)
    sets = [grams(text) for _, text in copies]
    links = [{j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    while True:
        new = [min([label[i], *(label[j] for j in near)]) for i, near in enumerate(links)]
        if new == label:
            break
        label = new
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(copies):
        if doc_id is not None:
            least[label[i]].append(doc_id)
    expected = Counter((d, min(least[label[i]], default=None), len(links[i])) for i, (d, _) in enumerate(copies))
    found = chosen_path.near_duplicates(table(spark, copies)).collect()
    assert len(found) == len(copies)
    exact = sum((Counter((r.doc_id, r.class_id, r.n_links) for r in found) & expected).values())
    assert exact >= 0.99 * len(copies)
    kept = chosen_path.keep_one_of_each(table(spark, copies))
    assert kept.columns == table(spark, []).columns
    assert abs(kept.count() - len({(label[i], d) for i, (d, _) in enumerate(copies) if d == min(least[label[i]], default=None)})) <= 3


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    one, other, third = (prose(700 + k, 200, 100_000) for k in range(3))
    rows = [(1, one), (1, edited(one, 1, 1)), (None, other), (None, edited(other, 2, 1)), (3, third), (4, None)]
    kept = chosen_path.keep_one_of_each(table(spark, rows + rows)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "4", "None"]


def test_duplicates_of_an_empty_table(spark):
    assert chosen_path.near_duplicates(table(spark, [])).collect() == []


def test_pairs_of_sets():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 40, 30).astype(np.uint64)) for _ in range(50)]
    found = chosen_path.similar_pairs(sets, sets, 0.5)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert found[i, j] == (2 * len(np.intersect1d(a, b)) >= len(np.union1d(a, b)))


@pytest.mark.parametrize("union", [5, 10, 20, 100])
def test_pairs_at_the_threshold_meet(union):
    """Made-up sets, four fifths of each pair's union in common: short and long ones share a leaf alike."""
    count, runs = 4000, chosen_path.runs_for(0.8, 0.999)
    every = np.random.default_rng(3).integers(0, 1 << 63, (count, union)).astype(np.uint64)
    reached = []
    for sets in (every[:, : union * 9 // 10], np.delete(every, np.s_[union * 8 // 10 : union * 9 // 10], axis=1)):
        leaf, owner = chosen_path.leaves(sets.ravel(), np.repeat(np.arange(count), sets.shape[1]), count, runs)
        reached.append(set(zip(leaf.tolist(), owner.tolist())))
    assert len({owner for _, owner in reached[0] & reached[1]}) >= 0.99 * count


def test_recurring_lines_of_a_host(spark, odd_rows):
    notice = "Subscribe to our letter of 12 May"
    rows = odd_rows + [(100 + k, prose(k, 60) + "\n" + notice.replace("12", str(k)), "a") for k in range(30)]
    rows += [(200 + k, notice + "\nonly four words more", "a") for k in range(12)]  # nothing but the notice
    rows += [(300 + k, notice + "\n" + prose(300 + k, 60), "b") for k in range(5)]  # too few on this host
    copied = prose(77, 80)
    rows += [(400 + k, copied, "a") for k in range(40)]  # copies are not boilerplate
    found = {r.doc_id: r for r in line_frequency.line_verdicts(table(spark, rows)).collect()}
    assert all(found[100 + k].removed_words == 7 and found[100 + k].kept for k in range(30))
    assert not any(found[200 + k].kept for k in range(12))
    assert all(found[k].removed_words == 0 and found[k].kept for k in [*range(300, 305), *range(400, 440)])
    cleaned = line_frequency.keep_good_documents(table(spark, rows))
    assert cleaned.columns == table(spark, []).columns
    texts = {r.doc_id: r for r in cleaned.collect()}
    assert texts[105].text == prose(5, 60) and texts[105].n_chars == len(prose(5, 60))
    assert texts[301].text == rows[[r[0] for r in rows].index(301)][1] and 1 not in texts


def test_repeats_and_copies_do_not_spare_recurring_lines(spark):
    button, notice = "Add to cart", "All prices include taxes"
    rows = [(k, "\n".join(f"{line}\n{button}" for line in prose(k, 96).split("\n")), "shop") for k in range(12)]
    rows += [(100 + k, prose(100 + k, 60) + "\n" + notice, "news") for k in range(12)]
    rows += [(200 + k, prose(99, 60) + "\n" + notice, "news") for k in range(60)]  # copies of one more
    found = {r.doc_id: r.removed_words for r in line_frequency.line_verdicts(table(spark, rows)).collect()}
    assert found == {doc_id: 8 * 3 if doc_id < 100 else 4 for doc_id, *_ in rows}


def test_recurring_templates(spark, odd_rows):
    passage = prose(9, 55, 10_000, line=55)
    rows = odd_rows + [(100 + k, prose(500 + k, 70, 50_000) + "\n" + edited(passage, k, 3) + "\nThanks.") for k in range(8)]
    rows += [(200 + k, prose(77, 80, 50_000)) for k in range(5)]
    before = {r[0]: r[1] for r in rows}
    cut = line_templates.drop_recurring_lines(table(spark, rows))
    assert cut.columns == table(spark, []).columns
    found = cut.collect()
    assert len(found) == len(rows)
    after = {r.doc_id: r.text for r in found}
    changed = [k for k in range(100, 108) if after[k] != before[k]]
    assert len(changed) == 7  # one document keeps the passage
    assert all(after[k] == "\n".join(x for x in before[k].split("\n") if len(x.split()) < 50) for k in changed)
    same = lambda k: after[k] == before[k]
    assert all(same(k) for k in [1, 2, 3, 5, 6, 7, *range(200, 205)])


def test_shared_passage_stays_in_one_of_unlike_documents(spark):
    """Half of each text is a passage that one other document has too; near copies keep it together."""
    passages = [prose(3000 + k, 300, 50_000, line=60) for k in range(20)]
    rows = [(10 * k + e, prose(4000 + 10 * k + e, 120, 50_000) + "\n" + text) for k, text in enumerate(passages) for e in (0, 1)]
    rows += [(10 * k + 2 + e, edited(rows[2 * k + e][1], k, 2)) for k in range(3) for e in (0, 1)]
    after = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, rows)).collect()}
    whole = {doc_id for doc_id, text in rows if after[doc_id] == text}
    for k in range(20):
        assert len(whole & {10 * k, 10 * k + 1}) == 1
    for k in range(3):
        assert all((10 * k + e in whole) == (10 * k + 2 + e in whole) for e in (0, 1))


def test_templates_keep_variable_fields():
    lines = np.array([[1, 2, 3, 4, 5], [1, 2, 3, 4, 6], [1, 2, 3, 4, 7], [1, 9, 3, 8, 5]])
    found, templates = line_templates.leaf_templates(lines, 0.8)
    assert found.tolist() == [0, 0, 0, 1]
    again, same = line_templates.leaf_templates(templates, 0.8)  # templates are parsed like lines
    assert again.tolist() == [0, 1] and (same == templates).all()


URLS = [
    None, "", "no url", "http://", "https://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2",
    "http://notexample.org/es/1", "http://shop.COM/fr/", "http://shop.com/de/a://b", "http://shop.com", "http://x.net/a", "http://x.net/b",
]


def test_url_rules_and_list(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(URLS * 2)], "page_id int, url string, block string, rule int")
    many = [(f"http://y.net/{k}",) for k in range(5000)]
    listed = spark.createDataFrame([("https://www.X.net/a/?utm_source=f#top",), (None,), ("http://example.org/en/2",), *many], "url string")
    found = sorted(url_filter.url_verdicts(pages, listed, rules).collect())
    assert len(found) == 2 * len(URLS)
    said = [(r.host, r.path, r.rule, r.verdict) for r in found[: len(URLS)]]
    assert said == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"),
        ("notexample.org", "/es/1", "org/", "allow"),
        ("shop.com", "/fr/", "com/fr/", "allow"),
        ("shop.com", "/de/a://b", "com/de/", "block"),
        ("shop.com", "", None, "allow"),
        ("x.net", "/a", None, "block"),
        ("x.net", "/b", None, "allow"),
    ]
    other = spark.createDataFrame([(k, f"http://z.net/{k}") for k in range(20_000)], "page_id int, url string")
    assert url_filter.url_verdicts(other, listed).where("verdict = 'block'").count() == 0
    assert url_filter.url_verdicts(pages, listed.limit(0)).where("verdict = 'block'").count() == 0


def test_sifting_keeps_every_listed_key_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS key")
    maybe = {r.key for r in url_filter.sifted(rows, rows.where("key % 50 = 0"), "key").where("maybe").collect()}
    assert maybe >= set(range(0, 20_000, 50)) and None not in maybe
    assert len(maybe) < 1000


def test_page_texts(spark):
    frame = "<nav><a href=/>Home</a></nav><div class='ad top'>Buy</div><div>Shared notice</div>"
    html = {
        1: f"<html><head><title>T</title><script>var x='</p>'</script></head><body>{frame}<article><header><h1>Head &amp; more</h1></header>"
        "<p><b>One\n two<br>three&nbsp;x</p><p>Four<div class=comments><p>Nice!</div></article><footer>F</footer>",
        2: f"<body>{frame}<p>Own text</p><p>Same end</p>",
        3: f"<body>{frame}<p>Another text</p><p>Same end</p><!-- Hidden -->",
        4: f"<body>{frame}<p>Alone",
        5: None,
        6: "",
        7: "plain &lt;text&gt; &am",
    }
    hosts = {1: "http://a.org/1", 2: "http://a.org/2", 3: "http://a.org/3", 4: "http://b.org/1", 5: None, 6: "http://a.org/4", 7: None}
    rows = [(k, hosts[k], text, "x") for k, text in html.items()]
    found = page_difference.main_texts(spark.createDataFrame(rows + rows[1:2], "page_id int, url string, html string, lines string")).collect()
    assert len(found) == 8
    assert {r.page_id: r.text for r in found} == {
        1: "Head & more\nOne two three x\nFour",
        2: "Own text",
        3: "Another text",
        4: "Shared notice\nAlone",
        5: "",
        6: "",
        7: "plain <text> &am",
    }


def test_copies_of_a_page_keep_their_text(spark):
    text = {k: prose(600 + k, 60) for k in range(4)}
    near = edited(text[0], 1, 1)
    pages = [("a.org/a?x=1", text[0]), ("a.org/a?x=2", text[0]), ("a.org/a?x=3", near), ("a.org/b", text[1]), ("a.org/c", text[2])]
    pages += [("b.org/1", text[3]), ("b.org/2", text[3])]  # a host of copies only
    html = lambda lines: "".join(f"<p>{line}</p>" for line in ["Shared notice", *lines.split("\n")])
    rows = [(k, f"http://{url}", html(lines)) for k, (url, lines) in enumerate(pages)]
    found = page_difference.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    notice = lambda url: "Shared notice\n" * url.startswith("b.org")
    assert {r.page_id: r.text for r in found} == {k: notice(url) + lines for k, (url, lines) in enumerate(pages)}


def test_marked_pages_are_compared_with_their_neighbours(spark):
    """Teasers that a host repeats on its pages are frame, though they are marked as articles."""
    text = {k: prose(700 + k, 60) for k in range(4)}
    own = {k: "".join(f"<p>{line}</p>" for line in lines.split("\n")) for k, lines in text.items()}
    latest = "<article><h2>Latest news</h2><p>Rain is on its way</p></article>"
    moved = "<article><p>This page has moved</p></article>"  # all that the page has, though another page says so too
    html = [f"<main><article>{own[0]}</article>{latest}</main>", f"<article>{own[1]}</article>{latest}"]
    html += [f"<article><p>See also</p>{own[2]}</article>", f"<article><p>See also</p>{own[3]}<p>This page has moved</p></article>", moved]
    rows = [(k, f"http://a.org/{k}", page) for k, page in enumerate(html)]
    found = page_difference.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        0: text[0], 1: text[1], 2: f"See also\n{text[2]}", 3: f"See also\n{text[3]}\nThis page has moved", 4: "This page has moved"
    }


def test_common_lines_are_a_longest_subsequence():
    draw = random.Random(2)
    for _ in range(200):
        one, other = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in range(2))
        best = defaultdict(int)
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + (a == b))
        left, right = page_difference.common_lines(np.array(one), np.array(other))
        assert [one[k] for k in left] == [other[k] for k in right]
        assert left == sorted(set(left)) and right == sorted(set(right))
        assert len(left) == (best[len(one) - 1, len(other) - 1] if one and other else 0)
