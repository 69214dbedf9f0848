"""Quality rules, benchmark leaks, packing and scoring against plain Python over small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from giftwright.llm import decontamination, language_model, packing, quality_rules

DOCS = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def test_quality_measures_and_learned_limits(spark):
    rng = random.Random(1)
    texts = {i: _plain(rng, 80 + i) for i in range(120)}
    junk = {200: re.sub(" ", "### ", _plain(rng, 90)), 201: _plain(rng, 90).upper().replace(" ", "!! ")}
    odd = {300: None, 301: "", 302: "one line\n" * 60, 303: "\n \n a b c a b c", 304: _plain(rng, 6000)}
    everything = texts | junk | odd
    docs = spark.createDataFrame([(k, t, "en" if k % 7 else None, None) for k, t in everything.items()], DOCS)
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for k, text in everything.items():
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert {k for k, r in got.items() if r.kept} == set(texts) | {304}
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark):
    question = "In spring the farmer Alice sold 12 baskets of 3 kg each to Bob and then Alice went home with 40 dollars in hand."
    other = question.replace("Alice", "Carol").replace("Bob", "Dave").replace("12", "95").replace("3 kg", "7 lb")
    # Alice, named twice in the question, is two people here.
    mixed = "In spring the farmer Carol sold 12 baskets of 3 kg each to Carol and then Dave went home with 40 dollars in hand."
    rng = random.Random(2)
    fill = _plain(rng, 60)
    rows = [(1, f"{fill} {question} {fill}"), (2, f"{fill} {other}"), (3, fill), (4, None), (5, ""), (6, "1 2 3 4 5 6 7 8"), (1, question), (None, fill)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, run string, item_id int")
    bench = spark.createDataFrame([(1, question), (2, None), (3, "7 8 9 10 11 12"), (1, question), (None, fill)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.leaks(docs, bench).collect()}
    assert set(found) == {(1, 1), (2, 1)} and found[1, 1] == 1
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {3, 4, 5, 6, None}
    assert decontamination.leaks(docs, bench.limit(0)).count() == 0
    twice = f"{question} {fill} {other}"  # two versions of the question do not contradict each other
    others = spark.createDataFrame([(9, mixed), (10, twice)], "doc_id long, text string")
    assert {(r.doc_id, r.share) for r in decontamination.leaks(others, bench).collect()} == {(10, 1.0)}


def test_leaks_are_found_when_sentences_open_with_names(spark):
    question = "Alice has 12 apples. Bob has 3 apples.\nCarol has 5 apples. How many apples do they have together?"
    other = "Erik has 7 apples. Maria has 31 apples.\nPaul has 9 apples. How many apples do they have together?"
    docs = spark.createDataFrame([(1, other), (2, f"He asked: {other}"), (3, "Paul has a dog. Maria has none.")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {(r.doc_id, r.share) for r in decontamination.leaks(docs, bench).collect()} == {(1, 1.0), (2, 1.0)}


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("limits", [{}, {"most_segments": 2}, {"most_loss": 40}])
def test_packing_places_every_token_once(spark, limits):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    rows = [(i, _plain(rng, rng.randint(1, 300)), "Say: " * (i % 3)) for i in range(80)]
    rows += [(100, None, None), (101, "", None), (102, "a <|endoftext|> b", None), (103, "w" * 5000, None), (104, f"a{' ' * 1_200_000}b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string")
    pieces = packing.pack(docs, length=128, **limits).collect()
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, prompt in rows:
        want = [i for t in (prompt, text) for i in tokenizer.encode(t or "", add_special_tokens=False).ids] + [0]
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [i for p in parts for i in np.frombuffer(p.ids, "<u4").tolist()] == want
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(want)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert sum(p.length for p in parts) <= 128
        assert len(parts) <= limits.get("most_segments", 64)
        assert sum(p.loss_tokens for p in parts) <= limits.get("most_loss", 128)
    if not limits:
        assert sum(p.length for p in pieces) > 0.9 * 128 * (len(by_sequence) - 8)
    assert packing.pack(docs.limit(0)).count() == 0


def _katz(texts):
    """The same model with dictionaries; also checks that each context's probabilities add up to one."""
    tokens = {k: (t or "").encode().lower().split() + [b""] for k, t in texts.items()}
    held = {k: crc32(str(k).encode()) % 10 == 0 for k in texts}
    trained = [v for k, v in tokens.items() if not held[k]]
    single = Counter(w for v in trained for w in v)
    pairs = Counter(p for v in trained for p in zip([None, *v], v))
    contexts = Counter(c for v in trained for c in [None, *v[:-1]])
    total = sum(single.values())

    def discount(counts):
        amounts = language_model.Discounts.of([0, *(list(counts).count(r) for r in range(1, 7))]).amounts
        return lambda c: amounts[min(c, 5)]

    of_single, of_pair = discount(single.values()), discount(pairs.values())
    unknown = sum(map(of_single, single.values())) / total

    def alone(w):
        return (single[w] - of_single(single[w])) / total if single[w] else unknown

    after = defaultdict(list)
    for (h, w), c in pairs.items():
        after[h].append((w, c))
    weight = {h: sum(of_pair(c) for _, c in f) / contexts[h] / (1 - sum(alone(w) for w, _ in f)) for h, f in after.items()}

    def probability(h, w):
        c = pairs[h, w]
        return (c - of_pair(c)) / contexts[h] if c else weight.get(h, 1) * alone(w)

    for h in list(after)[:10]:
        assert math.isclose(sum(probability(h, w) for w in single) + weight[h] * unknown, 1)
    base = {w: math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for v in tokens.values() for w in v}
    return {
        k: (held[k], len(v), sum(single[w] > 0 for w in v), total, sum(base[w] for w in v),
            sum(math.log10(probability(h, w)) for h, w in zip([None, *v], v)))
        for k, v in tokens.items()
    }


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("ABCdefgh", k=rng.randint(1, 4))) for _ in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    texts = {i: " ".join(rng.choices(words, weights, k=rng.randint(0, 120))) for i in range(150)} | {500: None, 501: "new words only"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, chunk int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in language_model.score_texts(docs, chunk_bytes=5000, bucket_keys=200).collect()}
    want = _katz(texts)
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k][:4] == row[:4] and np.allclose(got[k][4:], row[4:])
    held = [r for r in got.values() if r[0] and r[1] > 10]
    assert sum(r[5] for r in held) > 1.2 * sum(r[4] for r in held)
    assert language_model.score_texts(docs.limit(0)).count() == 0
