"""Urls, page texts, archives and chats over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from giftwright.llm import chat_format, html_text, url_filter, web_archive


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/fr/1?x=/en/": ("example.net", "/fr/1", "net/", "block"),
        "http://x.example.com/de/a#b": ("x.example.com", "/de/a", "example.com/de/", "block"),
        "http://notexample.com/de/a": ("notexample.com", "/de/a", None, "allow"),
        "http://some.org/fr/": ("some.org", "/fr/", "org/fr/", "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net?/en/": ("net", "", None, "allow"),
        "http://a.org/x/://b.net/": ("a.org", "/x/://b.net/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(cases)], "page_id long, url string, template string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_labelled_paths(spark):
    rows = [("h.com", ["shop", f"item{i}"], "block" if i % 2 else None) for i in range(200)]
    rows += [("h.com", ["news", f"story{i}"], "allow" if i % 2 else None) for i in range(200)]
    learned = url_filter.path_templates(spark.createDataFrame(rows, "host string, segments array<string>, label string"))
    purity = {r.template: r.purity for r in learned.select("template", "purity").distinct().collect()}
    assert purity["/shop/*"] > 0.9 and purity["/news/*"] < 0.1


PAGES = {
    "<p>Hello <b>w</b>orld<br>a&amp;b &#233;</p><p> two\n lines </p>": "Hello world a&b é\ntwo lines",
    "<nav>menu</nav><article><h1>Title</h1><p><b>one<br><p>two</article><footer>f</footer>": "Title\none\ntwo",
    "<article><p>text<script>var t='</p>';</script><style>p{}</style> goes on</p><div class='comments'><p>me too</div></article>": "text goes on",
    "<div id=sidebar>x</div><main><!-- <p>no --><p>yes</p><form>name <input></form><div class='ad'>buy</div></main>": "yes",
    "1 < 2 and 3 > 2": "1 < 2 and 3 > 2",
    "<p title='a > b'>quoted</p><p cla": "quoted",
    "": "",
    None: "",
}


def test_main_text_of_pages(spark):
    rows = [(i, f"http://h{i}.org/", page, "x") for i, page in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert [got[i].text for i in range(len(PAGES))] == list(PAGES.values())
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_parts_that_repeat_across_a_site_go(spark):
    page = "<div class='top'><p>Welcome to our site</p></div><div class='body'><p>Story number {} of the day</p></div>"
    rows = [(i, "http://site.org/a", page.format(i)) for i in range(20)]
    rows += [(100 + i, "http://same.org/a", page.format(1)) for i in range(20)]  # a host of equal pages keeps its text
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story number 3 of the day"
    assert got[103] == "Welcome to our site\nStory number 1 of the day"


def test_parts_that_repeat_within_articles_go(spark):
    page = (
        "<article><h1>Day {0}</h1><div class='lead'><p>Lead {0}</p></div><p>Story number {0} of the day, told at length</p>"
        "<div class='box'><p>Call our office</p></div><p class='hint'>Tell your friends</p><p>End {0}</p></article>"
    )
    rows = [(i, "http://site.org/a", page.format(i)) for i in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Day 3\nLead 3\nStory number 3 of the day, told at length\nEnd 3"


def test_presentation_counts_beside_content(spark):
    # Two parts with eight texts each; one of them has a layout of its own for each text.
    page = "<article><p>{0} is the story of this page</p><div class='x'><p>same {1}</p></div><div class='y'>{2}<p>other {1}</p></div></article>"
    rows = [(i, "http://site.org/a", page.format(i, i % 8, "<p></p>" * (i % 8))) for i in range(70)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[12] == "12 is the story of this page\nother 4"


def test_archives_are_read_back_whole_and_in_order(spark, tmp_path):
    long = "é" * 60
    # Made up: a page that imitates the archive's own records.
    imitation = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + "y" * 100
    rows = [(5, "http://b.org/1", long), (3, "http://a.org/z?q=1", long), (9, "http://a.org/a", imitation), (2, None, None)]
    rows += [(10, "http://b.org/1", ""), (11, "http://b.org/\r\nX: 1", "short"), (12, "http://b.org/1", "short"), (4, "http://b.org/1", long)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    captures = web_archive.archive_pages(pages, str(tmp_path / "warc")).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in captures}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page_id != 3
        want = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None)
        assert got[page_id] == want
    keys = [(r.url_key, r.captured_at, r.page_id) for r in captures]
    assert keys == sorted(keys) and len(keys) == len(rows)


def test_loser_tree_merges_runs():
    rng = random.Random(8)
    for n_runs in range(12):
        runs = [sorted((rng.randint(0, 30), i) for _ in range(rng.randint(0, 9))) for i in range(n_runs)]
        merged = [key for key in web_archive.LoserTree([[(key, key) for key in run] for run in runs])]
        assert merged == sorted(key for run in runs for key in run)


@pytest.mark.parametrize(
    ("record", "turns"),
    [
        ('{"role":"user","text":"a"}', [("user", "a")]),
        ('{"response":null,"prompt":"p"}', [("user", "p"), ("assistant", None)]),
        ('{"instruction":"i","input":"x","output":"o"}', [("user", "i\n\nx"), ("assistant", "o")]),
        ('{"messages":[{"role":"user","content":"c"}]}', [("user", "c")]),
        ('{"conversations":[{"from":"gpt","value":"v"}]}', [("assistant", "v")]),
        ('{"unknown":1}', None),
        ("not json", None),
        (None, None),
    ],
)
def test_layouts(spark, record, turns):
    row = chat_format.canonical_turns(spark.createDataFrame([(record,)], "record string")).first()
    assert (row.turns and [tuple(t) for t in row.turns]) == turns


def test_very_long_turns_stay(spark):
    turns = spark.range(1, 3).selectExpr("id as conv_id", "0 as turn", "'user' as role", "repeat('ab ', 7000000 * int(id - 1) + 1) as text")
    got = {r.conv_id: (r.n_turns, r.formatted_chars) for r in chat_format.chat_digests(turns).collect()}
    assert got == {1: (1, 3 + 28), 2: (1, 21_000_003 + 28)}


def test_records_without_a_mapping_are_an_error(spark):
    with pytest.raises(ValueError, match="OBJECT<speaker, words>"):
        chat_format.canonical_turns(spark.sql("select struct('a' as speaker, 'b' as words) as record"))


def test_chats_survive_formatting(spark):
    # Made up: turns that imitate the format's own marks, and other odd ones.
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> <\\\\|x <||"),
        (1, 2, "assistant", "line\n\n"), (2, 0, None, None), (2, 0, None, None), (2, None, "a%0A\nb", "é"), (3, 5, "assistant", ""),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, said int")
    got = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    for conv_id in (1, 2, 3):
        said = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in rows if c == conv_id)
        loss = "".join(x for _, r, x in said if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for _, r, x in said)
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(said), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.chat_digests(turns.limit(0)).count() == 0
