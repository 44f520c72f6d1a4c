"""Main texts of small made-up pages."""

import random
import time

from breachboard.llm.main_text import RUN_WORDS, extract_main_text, text_blocks

SCHEMA = "page_id long, url string, html string"


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div>
    <article><header><h1>Title &amp;&nbsp;more</h1></header><p>One<b> two
      three.<br>four<p>Next<aside>Side</aside><ul><li>A<li>B</ul><form>Mail</form>
    <div class="comments"><p>First!</div></article><p>Outside</p><footer>&copy;</footer>"""
    assert text_blocks(page) == ["Title & more", "One two three. four", "Next", "A", "B"]


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>a</b>", "<article></article>", "<main>m<article>x</article></main>",
             "<!-- <article> --><p>y", "<nav><article>n</article></nav>", "<div hidden>h</div>v<script>z"]
    rows = [(k, None, h) for k, h in enumerate(pages)] * 2
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    want = ["", "", "plain text", "a", "", "m\nx", "y", "", "v"]
    assert sorted((r.page_id, r.main_text) for r in got) == sorted(list(enumerate(want)) * 2)
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_body_beside_teasers_stays(spark):
    notice = "this site is made by people who like long sentences very much indeed"
    own = [" ".join(f"word{k}x{n}" for n in range(30)) for k in range(4)]
    card = "<article>Read this next</article>"
    forms = [f"<main><p>{{}}</p><p>{notice}</p></main>{card}", f"<div>{{}}</div>{card}<p>{notice}</p>"]
    for form in forms:
        rows = [(k, "http://a.org/x", form.format(text)) for k, text in enumerate(own)]
        got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == dict(enumerate(own))


def test_repeated_runs_of_a_host_go(spark):
    notice = "this site is made by people who like long sentences very much indeed"
    own = [" ".join(f"word{k}x{n}" for n in range(30)) for k in range(4)]
    rows = [(k, "http://a.org/x", f"<div><p>{notice} {k}</p><p>{text}</p></div>") for k, text in enumerate(own)]
    rows += [(9, "http://b.org/", f"<p>{notice}</p>")] + [(20 + k, "http://c.org/", f"<p>{notice}</p><i>") for k in range(3)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[k] for k in range(4)] == [f"{k}\n{text}" for k, text in enumerate(own)]
    assert {got[k] for k in (9, 20, 21, 22)} == {notice}


def test_sections_about_surroundings_stay():
    inside = (
        '<h2 id="related-work">One</h2><h2 id="social-contract" class="search">Two</h2>'
        '<section id="advertising-law" class="advertising-law"><p>Three</p></section><p id="comments">Four</p>'
    )
    left_out = '<div class="related-posts">x</div><ul class="social"><li>x</ul><div class="comment-list">x</div>'
    page = f"<div id='sidebar-left'>x</div><article>{inside}{left_out}</article>"
    assert text_blocks(page) == ["One", "Two", "Three", "Four"]


def test_unmatched_tags_cost_little():
    started = time.process_time()
    for page in ("<span>" * 40_000 + "</b>" * 40_000, "<p><div>" + "<i>" * 40_000 + "<p></p>" * 40_000):
        assert text_blocks(f"{page}end") == ["end"]
    assert time.process_time() - started < 10


def test_repeated_runs_equal_a_plain_search(spark):
    """Random pages of few made-up words, some passages shared between them."""
    rng = random.Random(4)
    shared = [rng.choices("abcdefgh", k=rng.randint(8, 14)) for _ in range(6)]
    pages = []
    for k in range(40):
        words = []
        for _ in range(4):
            words += rng.choices("ijklmnopqrstuvwxyz", k=rng.randint(0, 9)) + rng.choice(shared)
        pages.append((k, f"http://{'ab'[k % 4 == 0]}.org/{k}", words))

    def plain(page):
        _, url, words = page
        covered = set()
        for at in range(len(words) - RUN_WORDS + 1):
            run = words[at : at + RUN_WORDS]
            having = [
                w for _, u, w in pages if u[:12] == url[:12] and any(w[i : i + RUN_WORDS] == run for i in range(len(w)))
            ]
            if len(having) >= 3:
                covered.update(range(at, at + RUN_WORDS))
        return " ".join(w for i, w in enumerate(words) if i not in covered) or " ".join(words)

    table = spark.createDataFrame([(k, url, f"<p>{' '.join(words)}") for k, url, words in pages], SCHEMA)
    got = {r.page_id: r.main_text for r in extract_main_text(table).collect()}
    assert got == {page[0]: plain(page) for page in pages}
