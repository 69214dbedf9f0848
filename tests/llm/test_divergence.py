"""Source divergence against plain counting over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import md5

from giftwright.llm.source_divergence import frequent_terms, source_divergence

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "text string, lang string, source string"


def _by_counting(docs: list[tuple], least: int, top: int) -> set[tuple]:
    docs = [tuple(v or "" for v in row) for row in docs]
    found = set()
    for lang in {row[1] for row in docs}:
        in_docs, counts = Counter(), {}
        for text, _, source in (row for row in docs if row[1] == lang):
            words = WORD.findall(text.translate(LOWER))
            in_docs.update(set(words))
            counts.setdefault(source, Counter()).update(words)
        kept = [w for w, n in in_docs.items() if n >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 1_000_000_000 * (counts[w] + 2) // total for w in kept}

        def distance(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        each = {source: shares(c) for source, c in counts.items()}
        whole = shares(sum(counts.values(), Counter()))
        for source, own in each.items():
            pairs = [(o, sum(distance(own[w], q[w]) for w in kept)) for o, q in each.items() if o != source]
            words = [(w, distance(own[w], whole[w])) for w in kept if counts[source][w] and own[w] > whole[w]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", words, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                found |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return found


def _docs() -> list[tuple]:
    rng = random.Random(2)
    stem = "internationalisierungsmaßnahmenkatalogverzeichnis"
    words = [stem[: rng.randint(1, len(stem))] + rng.choice(["", "x", "É", "ye"]) for _ in range(80)]
    docs = []
    for i in range(200):
        favourites = words[i % 4 * 15 :]
        text = "".join(w.title() + rng.choice([" ", "-", "3", "\n"]) for w in rng.choices(favourites, k=rng.randint(0, 60)))
        docs.append((text, ("de", "en")[i % 2], f"s{i % 4}"))
    odd = [(None, None, None), ("", "en", "empty"), ("z" * 400_000, "en", "long"), ("alone", "fr", "only")]
    return [*docs, *odd, *[("only one source", "it", None)] * 12]


def test_equals_plain_counting(spark):
    docs = _docs()
    got = source_divergence(spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as term", "2 as n"), least=5, top=4)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _by_counting(docs, 5, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_long_words_have_short_keys_of_their_own(spark):
    stem = "x" * 5000
    docs = [("en", f"{stem}a short {stem}b"), ("en", f"{stem}a short {stem}c"), ("de", f"{stem}a")]
    texts = spark.createDataFrame(docs, "lang string, text string").selectExpr("lang", "cast(text as binary) as text")
    keys = [(r.lang, bytes(r.key)) for r in frequent_terms(texts, least=2).collect()]
    assert sorted(keys) == sorted([("en", b"short"), ("en", md5(f"{stem}a".encode()).digest())])
