"""Hard negatives, source divergence and main texts against brute-force versions on small rows."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import hard_negatives, main_text, source_divergence
from tests.llm.conftest import prose

VECTORS = "vec_id long, label int, components array<long>, is_anchor boolean, anchor_id string, score string"


def _hard_negatives(rows):
    """(anchor, positive, rank, negative, positive score, negative score) by sorting all rows for each anchor."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in itertools.zip_longest(vector, v, fillvalue=0)), i, other)
                        for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            found |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(near)}
    return found


@pytest.mark.parametrize("size", [12, 50_000])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    rng = random.Random(size)
    rows = [(k, rng.randrange(3), [rng.randint(-3, size) for _ in range(rng.choice([0, 5, 6, 6]))]) for k in range(150)]
    rows += [(k + 150, label, vector) for k, label, vector in rows[:20]]
    odd = [(1000, None, [1], True, "", ""), (1002, 1, None, True, "", ""), (None, 1, [1], True, "", "")]
    table = spark.createDataFrame([(*r, r[0] % 3 == 0, "x", "y") for r in [*rows, *rows[:9]]] + odd, VECTORS).repartition(4)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table).collect()]
    assert set(got) == _hard_negatives(rows) and len(got) == len(set(got)) > 100
    assert hard_negatives.mine_hard_negatives(table.where("false")).count() == 0


def test_packed_products_are_exact_at_their_limits():
    rng = np.random.default_rng(1)
    for width, top in ((4, 2**13), (8, 2**24)):
        vectors = rng.integers(-top, top + 1, (50, 20))
        vectors[:2] = [[top], [-top]]
        fields = [int.from_bytes(f, "little") for f in hard_negatives.pack_fields(vectors, width)]
        for anchor in vectors[:5]:
            assert hard_negatives.packed_scores(anchor.tolist(), fields, 50, width).tolist() == (vectors @ anchor).tolist()


def test_whole_components(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([1e30],), ([],)],
                                 "v array<float>")
    assert [r[0] for r in rows.select(hard_negatives.whole_components("v", 256)).collect()] == [
        [128, -1], None, None, None, None, None, []]


def _divergence(rows):
    """(lang, source, part, item, value, rank) by pricing every term for every pair of sources."""
    rows = [[value or "" for value in row] for row in rows]
    terms = {k: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
             for k, (text, _, _) in enumerate(rows)}
    found = set()
    for lang in {row[1] for row in rows}:
        here = [k for k, row in enumerate(rows) if row[1] == lang]
        held = collections.Counter(t for k in here for t in set(terms[k]))
        kept = [t for t, n in held.items() if n >= 3]

        def shares(ks):
            n = collections.Counter(t for k in ks for t in terms[k])
            return n, {t: 1 + 10**9 * (n[t] + 1) // (sum(n[u] for u in kept) + len(kept)) for t in kept}

        q = shares(here)[1]
        groups = {s: shares([k for k in here if rows[k][2] == s]) for s in {rows[k][2] for k in here}}
        for s, (n, p) in groups.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode()) for o, (_, r) in groups.items() if o != s]
            own = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if n[t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(own)[:200])):
                found |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(sorted(items))}
    return found


def test_source_divergence_equals_pricing_every_term(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 200)
    rng = random.Random(5)
    rows = [(" ".join(rng.choice("ab Ab é éB x1y w-z ß 𐌰 q".split()) * rng.randint(1, 4) for _ in range(rng.randrange(40))),
             rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None])) for _ in range(80)]
    rows += [(None, "xx", "empty"), ("", "xx", "blank"), ("once", "yy", "alone"), (prose(1, 30_000), "en", "s1")] + rows[:5]
    rows += [(" ".join(f"t{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(j, 600, j)), "en", f"s{j}") for j in (1, 2, 3, 4)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in source_divergence.audit_sources(table.repartition(3)).select(
        "lang", "source", "part", "item", "value", "rank").collect()]
    assert set(got) == _divergence(rows) and len(got) == len(set(got))
    assert source_divergence.audit_sources(table.where("false")).count() == 0


def test_minimum_cut_equals_trying_all_labellings():
    rng = random.Random(2)
    for _ in range(500):
        costs = [rng.randint(-6, 6) for _ in range(rng.randint(1, 7))]
        edges = [(a, b, rng.randint(0, 5)) for a, b in itertools.combinations(range(len(costs)), 2) if rng.random() < 0.5]

        def price(labels):
            return (sum(abs(c) for c, kept in zip(costs, labels) if (c > 0) != kept)
                    + sum(w for a, b, w in edges if labels[a] != labels[b]), sum(labels))

        assert price(main_text.minimum_cut(costs, edges)) == min(map(price, itertools.product([False, True], repeat=len(costs))))


# Made-up pages: the markup around the text differs, the main text is the same.
STORY = ["A quiet & early morning", "The boats had left before anyone in the village was awake to see them go.", "Yes.",
         "By noon the wind had turned, and the harbour was as full as it had been the night before."]
HEAD = "<!DOCTYPE html><html><head><title>Site</title><script>var a = '<p>no</p>';</script><style>p > b</style></head>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News and weather</a></ul>"
LAYOUTS = [
    HEAD + "<body class='has-sidebar'><nav>" + MENU + "</nav><div class=ad>Buy now, it is cheap and will not last!</div><article><h1>{}</h1>"
    "<p><b>{}<br><p>{}<p>{}</article><footer>&copy; me</footer>",
    "<div id='page'><div class='site-header'>The daily page</div>" + MENU + "<h2>{}</h2><div>{}</div><div>{}</div><div>{}</div>"
    "<div id='comments'><p>I was there that morning, and it was nothing like what you say here.</p></div><div>&copy; 2020 me</div></div>",
    "<form id='all'><main><header><h1>{}</h1></header><p>{}</p><aside>Most read this week</aside><p>{}</p><div class='newsletter'>"
    "<input><button>Go</button></div><p>{}</p></main><section class='related-posts'><article>Another story</article></section></form>",
    "<table><tr><td class='sidebar'>" + MENU + "</td><td><h1>{}</h1><p>{}</p>{}<p>{}</p><p style='display: none'>hidden</p></td></tr></table>"
    "<div class='cookie-notice'>We use cookies, as everybody does, to make this page work as you would expect.</div>",
]


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_main_text_of_one_story_in_several_layouts(layout):
    html = LAYOUTS[layout].replace("{}", "%s") % tuple(s.replace("&", "&amp;").replace(" ", " \n ", 1) for s in STORY)
    assert main_text.main_text(html) == "\n".join(STORY)


def test_main_text_of_odd_pages(spark, monkeypatch):
    story = "<article><p>" + prose(4, 100_000) + "</p></article>"
    pages = [(1, None), (2, ""), (3, "<!-- open"), (4, "1 < 2 &lt;p&gt; &amp;amp;"), (5, "<div>" * 20_000 + "deep"), (6, story),
             (6, story), (None, "<p>a<b>b</b>&nbsp; c"), (7, "<script>never closed"), (8, "</p></div><a \"")]
    table = spark.createDataFrame([(i, "u", h, "x", 1) for i, h in pages], "page_id long, url string, html string, text string, n_chars int")
    got = collections.Counter((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(table).collect())
    want = [(1, ""), (2, ""), (3, ""), (4, "1 < 2 <p> &amp;"), (5, "deep"), (6, prose(4, 100_000)), (6, prose(4, 100_000)),
            (None, "ab c"), (7, ""), (8, "")]
    assert got == collections.Counter((i, t, len(t)) for i, t in want)
    assert main_text.extract_main_text(table.where(F.lit(False))).count() == 0
