"""Near duplicates and repeated text against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from giftwright.llm import repeated_text, simhash, suffix_merge
from giftwright.operators.components import connected_components

DOCS = "doc_id long, text string"


def _roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = [*chain, *star, (200, 200), (300, 301), (301, 300), (300, 301), (None, 5), (5, None)]
    found = connected_components(spark.createDataFrame(links, "node long, other long"))
    got = {r.node: r.component for r in found.collect()}
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert got == _roots({n for link in real for n in link}, real)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    texts = {}
    for i in range(60):
        texts[i] = " ".join(rng.choices(words, k=rng.randint(1, 200)))
    for i in range(60, 110):  # near copies: one word of a long text differs
        parts = texts[i % 5].split() * 3
        parts[rng.randrange(len(parts))] = "changed"
        texts[i] = " ".join(parts)
    return texts | {200: None, 201: "", 202: " \t\n", 203: texts[0].upper(), 204: texts[0], 205: "one"}


@pytest.mark.parametrize("dense", [1, 1000])
def test_links_are_those_of_all_pairs(spark, dense):
    texts = {k: (t or "").encode() for k, t in _texts().items()}
    bits = {k: simhash.fingerprint(t, 4) for k, t in texts.items()}
    smallest = {}
    for k in sorted(bits):
        smallest.setdefault(bits[k], k)
    rows = [(k, b) for b, k in smallest.items()]
    nodes = np.array([b for _, b in rows]).view(np.uint64)
    close = np.argwhere(np.bitwise_count(nodes[:, None] ^ nodes[None, :]) <= 4)
    links = [(rows[a][0], rows[b][0]) for a, b in close if a < b]
    found = simhash.close_links(spark.createDataFrame(rows, "node long, bits long"), dense=dense)
    got = {r.node: r.component for r in connected_components(found).collect()}
    assert {k: got.get(k, k) for k, _ in rows} == _roots([k for k, _ in rows], links)


def test_near_duplicates_of_odd_rows(spark):
    rows = [*_texts().items(), (None, "a text without id"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], f"{DOCS}, bits string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert {by_id[i].component_id for i in (200, 201, 202)} == {200}
    assert by_id[200].fingerprint == "0" * 16
    assert by_id[203].component_id == by_id[204].component_id == 0
    left = simhash.one_per_group(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in got if r.doc_id is not None} | {None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _without_repeats(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        covered = set()
        for at in range(len(text) - length + 1):
            stretch = text[at : at + length]
            if stretch in seen:
                covered.update(range(at, at + length))
            seen.add(stretch)
        kept[doc_id] = bytes(b for i, b in enumerate(text) if i not in covered)
    return kept


def test_repeated_text_against_brute_force(spark):
    rng = random.Random(5)
    base = " ".join("".join(rng.choices("abcé", k=rng.randint(1, 8))) for _ in range(250))
    texts = {
        1: base, 2: "ab" * 200, 3: "a" * 500, 4: base[50:400] + "zz" + base[300:700], 5: "", 6: None, 7: "q" * 99,
        8: "ab" * 150 + "x" + "a" * 120, 9: base[:100], 10: "\0" * 101 + "r", 11: base, 12: "x" + base[200:330] + "y",
        13: base[200:330],
    }
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], f"{DOCS}, spans int")
    want = _without_repeats({k: (t or "").encode() for k, t in texts.items()}, 100)
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    assert all(sum(s.stop - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in got.values())


def test_documents_keep_their_columns_when_repeats_go(spark):
    line = "A line that several texts share, long enough to count as a passage of its own, and then some more of it. "
    rows = [(1, line, "en", 0), (2, "Own words. " + line, "en", 0), (3, line, None, 0), (4, None, "de", None), (None, line, "en", 0)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string, n_chars long").selectExpr("*", "1 as spans", "2 as spans_of")
    got = {r.doc_id: r for r in repeated_text.keep_first_text(docs).collect()}
    assert set(got) == {1, 2, 4, None}
    assert got[2].text == "Own words. " and got[2].n_chars == 11
    assert got[4].text is None and got[None].text == line
    assert repeated_text.keep_first_text(docs.limit(0)).columns == docs.columns


def test_merged_order_is_that_of_a_full_sort():
    rng = random.Random(9)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(40)]
    repeats = suffix_merge.repeated_starts(texts, [max(0, len(t) - 7) for t in texts], 8, 100)
    joined = b"".join(t + b"\xff" for t in texts)
    seen, want = set(), []
    at = 0
    for t in texts:
        for s in range(max(0, len(t) - 7)):
            stretch = joined[at + s : at + s + 8]
            if stretch in seen:
                want.append(at + s)
            seen.add(stretch)
        at += len(t) + 1
    assert repeats.tolist() == want
