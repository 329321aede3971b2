"""Near copies, repeated lines and copied passages."""

from __future__ import annotations

from citypulse.llm import line_chunks, parity_join, passages, similarity
from citypulse.llm.components import connected_components
from citypulse.llm.hashing import jaccard_at_least, parity_sketch
from tests.llm.conftest import prose


def test_components_of_chains_and_repeats(spark):
    links = [(k + 1, k) for k in range(20, 40)] + [(1, 2), (2, 1), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {1: 1, 2: 1} | {k: 20 for k in range(20, 41)}


def test_similar_sets_share_a_key():
    import numpy as np
    rng = np.random.default_rng(5)
    similar = 0
    for _ in range(1500):
        size = int(2 ** rng.uniform(0, 9))
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) > 0.12 * rng.random()],
                                      rng.integers(0, 2**63, rng.integers(0, size // 6 + 2), dtype=np.uint64)]))
        if len(b) and jaccard_at_least(a, b, 80):
            similar += 1
            assert np.intersect1d(parity_join.band_keys(a), parity_join.band_keys(b)).size
    assert similar > 500


def test_a_common_phrase_does_not_pair_all_its_texts(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    sets = []
    for size in rng.integers(2, 45, 300):
        base = np.append(draw(size - 1), np.uint64(77))
        sets += [base, np.append(base[rng.random(size) > 0.05], draw(rng.integers(0, 2)))]
    sets = [np.unique(s) for s in sets if len(s)]
    rows = [(1, k, k, 0, len(sets), -1, len(s), *parity_sketch(s).tolist()) for k, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "key long, item long, component long, parts long, items long, main long, size long, "
                                  + ", ".join(f"{c} long" for c in similarity.SKETCH))
    info = table.select("item", "size", *similarity.SKETCH)
    found = {tuple(sorted(r)) for r in similarity.across(table.select("key", "item", "component", "parts", "items", "main"), info, 80).collect()}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if jaccard_at_least(sets[a], sets[b], 80)}
    assert len(similar) > 100 and similar <= found
    met = similarity.cells(table, 80).where("size <= 35").groupBy("cell").count().selectExpr("sum(count * count)").first()[0]
    assert met < len(sets) ** 2 / 5


def test_near_copies_match_all_pairs(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, r in enumerate(rows):
        ids = [rows[k].doc_id for k in range(len(rows)) if group[k] == group[i] and rows[k].doc_id is not None]
        want.append((r.doc_id, len(sets[i]), min(ids)))
    found = parity_join.near_copies(odd_documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_row_without_doc_id_links_others(spark):
    words = prose(8, 200).split()
    texts = [" ".join(f"new{k}" if k in changed else w for k, w in enumerate(words))
             for changed in ((20, 40, 60), (), (100, 120, 140))]
    rows = [(1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2])]
    found = parity_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1, 1, 1, 1]


def test_empty_tables(no_documents):
    assert parity_join.one_per_group(no_documents).count() == 0
    assert line_chunks.remove_repeated_lines(no_documents).count() == 0
    assert passages.repeated_passages(no_documents).count() == 0


def test_repeated_lines_go_and_first_ones_stay(spark, odd_documents):
    block = "\n".join(f"line {k} of a shared block" for k in range(40))
    rows = [(1, f"own a\n{block}\nown b"), (2, f"own c\n{block}\nown d"), (3, None), (4, ""), (5, "alone\nand clean")]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].text for k in (1, 3, 4, 5)] == [rows[0][1], None, "", "alone\nand clean"]
    assert found[2].n_removed_lines == 40
    kept = found[2].text.split("\n")
    assert kept[0] == "own c" and kept[-1] == "own d" and len(kept) == 42 - found[2].n_removed_lines
    odd = line_chunks.remove_repeated_lines(odd_documents)
    assert odd.count() == odd_documents.count() and odd.columns[:7] == odd_documents.columns


def test_short_blocks_go_whole(spark):
    rows, want = [], {}
    for size in range(2, 11):
        for k in range(8):
            block = [f"line {i} of block {k} with {size} lines" for i in range(size)]
            block.insert(1, "")
            one, two = 1000 * size + k, 1000 * size + 500 + k
            rows += [(one, "\n".join([f"before {one}", *block, f"after {one}"])),
                     (two, "\n".join([f"before {two}", *block, f"after {two}"]))]
            want |= {one: (rows[-2][1], 0), two: (f"before {two}\nafter {two}", size + 1)}
    single = [(1, "one\n\n\nshared line\n\n\ntwo"), (2, "three\n\n\nshared line\n\n\nfour"), (3, "same\nsame\nsame")]
    rows += [*single, (4, "again\n" * 5 + "end")]
    want |= {k: (text, 0) for k, text in single} | {4: ("again\nagain\nend", 3)}
    found = line_chunks.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in found} == want


def test_passages_inside_other_text(spark):
    shared = [prose(100 + k, 55) for k in range(5)]
    rows = [(k, f"{prose(k, 80)} {shared[k % 5]} {prose(1000 + k, 60)}") for k in range(30)]
    rows += [(k, prose(k, 200)) for k in range(50, 70)] + [(90, None), (91, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(documents).collect()
    assert {r.doc_id for r in found} == set(range(5, 30))
    assert all(r.first_doc_id == r.doc_id % 5 for r in found)
    assert {(r.start_word, r.end_word) for r in found} == {(80, 135)}
    assert passages.without_words("a b  c d", [{"start_word": 1, "end_word": 3}]) == "a d"
