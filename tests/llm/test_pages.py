"""Main text and reputation of web pages."""

import random

from pyspark.sql import functions as F

from hirelake.llm import extraction, reputation
from hirelake.llm.markup import blocks

# Made up for the test: a page of a kind that the labelled ones don't have.
PAGE = """<!DOCTYPE html><html><body class="post sidebar-left"><!-- <p>no</p> --><script>var a = "<p>no</p>";</script>
<div class="top-banner"><p>Buy two and pay for one until the end of this month in all our shops</p></div>
<nav><a href="/a" title="1 > 0">Home</a></nav><article><header><h1>Tea &amp; rain</h1></header><p>It&nbsp;rained   all
day<br>long.</p><p>We drank <a href="/tea">tea</a><b>!</b><p>Yes.<div class="advert"><p>Cheap tea</p></div><p>3 &lt; 4</article>
<section id="comments"><article><p>I was there too and remember that it had stopped raining by noon at the latest</p></article></section>
<footer>&copy; me</footer></body>"""


def test_main_text():
    tree = extraction.trained()
    assert extraction.main_text(PAGE, tree) == "Tea & rain\n\nIt rained all day long.\n\nWe drank tea!\n\nYes.\n\n3 < 4"
    assert blocks("") == [] and extraction.main_text("<p", tree) == ""


def test_wrappers_named_after_other_parts():
    """Made up: elements around the whole page whose names mention a sidebar, a header or comments."""
    tree = extraction.trained()
    long = "The mill had stood still for thirty years when two sisters bought it and began to clear the race of stones and mud."
    body = f"<h1>The mill</h1><p>{long}</p><p>It turns.</p><p>{long}</p>"
    want = f"The mill\n\n{long}\n\nIt turns.\n\n{long}"
    side = '<div class="sidebar"><p>Flour at half price until the end of the week</p></div>'
    for page in (f'<div class="site has-sidebar"><article>{body}</article>{side}</div>', f'<div class="site has-sidebar">{body}{side}</div>',
                 f'<main><div class="social-layout"><article class="post no-sidebar">{body}</article></div></main>{side}',
                 f'<div class="site header-top"><main>{body}</main><section class="comments"><article><p>{long}</p></article></section></div>'):
        assert extraction.main_text(page, tree) == want


def test_hidden_elements_end_where_they_should():
    """Made up: elements that close themselves or only begin with a hidden one's name, and a formula."""
    page = """<article><p>One <svg class="i" viewBox="0 0 1 1"/>two.</p><p>Three.</p><svg-icon></svg-icon><p>Four<svg/>.</p><svg hidden/><p>Five.</p>
    <svg><text>no</text></svg><script src=/a/>no()</script><style-guide><p>Six.</p></style-guide><p>So <math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup>
    <mo>=</mo> <mn>4</mn></mrow><annotation encoding="application/x-tex">x^2=4</annotation></semantics></math> holds.</p></article>"""
    assert [b.text for b in blocks(page)] == ["One two.", "Three.", "Four .", "Five.", "Six.", "So x2 = 4 holds."]


def test_held_out_pages():
    """Each labelled page in turn, classified by a tree trained on the others."""
    right = total = 0
    for i, page in enumerate(extraction.PAGES):
        tree = extraction.trained([p for p in extraction.PAGES if p is not page])
        found = blocks(page)
        right += sum(extraction.in_article(tree, row) == b.text.startswith("+") for b, row in zip(found, extraction.features(found)))
        total += len(found)
    assert right / total >= 0.9


# Made up for the test, and labelled like the training pages: no element names its part.
PLAIN = (
    """<div><a href=/>-Coast Herald</a></div><div>-This page sets cookies to learn which stories you like. Read on if that is fine with you.</div><div><a href=/a>-Latest</a></div>
    <div>+Whale seen off the pier</div><div>+A young whale swam up to the pier on Friday morning and stayed for an hour, while the anglers pulled in their lines and watched it without a word.</div>
    <div>+Then it left.</div><div>+Whales have not been seen so close to the town since the war, said the harbour master, who wrote the visit down in his book.</div>
    <div><a href=/1>-Storm takes roof off the boat house</a></div><div><a href=/2>-Three prizes for the smokehouse</a></div><div>-(c) 2021 Coast Herald, all rights reserved</div>""",
    """<div><a href=/>-Index</a></div><div><a href=/q>-Questions</a></div><div>+Why clocks go clockwise</div><div>+The shadow of a sundial in the north moves from west over north to east, and the
    first clockmakers let the hands follow the way that everybody knew.</div><div>+It could have been otherwise.</div><div>+A clock on the town hall of a southern city has run backwards for ten years
    now, and people there say they have got used to it.</div><div><a href=/3>-Why a mile is longer at sea</a></div><div><a href=/4>-Who invented the week</a></div><div>-Copyright by the curious club</div>""",
)


def test_neighbours_tell_the_article_on_plain_pages():
    tree = extraction.trained()
    assert {f for f, *_ in tree} & {2, 3, 4, 5}  # words and links of the blocks before and after
    found = [(extraction.in_article(tree, row), b.text) for page in PLAIN for b, row in zip(blocks(page), extraction.features(blocks(page)))]
    assert sum(inside == text.startswith("+") for inside, text in found) >= 0.9 * len(found), found


def test_paragraphs_after_links_stay():
    """Made up: a line within the article that is one long link."""
    link = '<p><a href="/x">All songs of the evening in the order in which they were sung</a></p>'
    texts = ["The choir sang for two hours in the cold barn.", "Nobody left before the end, although the wind blew through the boards.", "They sing again on Sunday."]
    page = f"<article><h1>Songs in a barn</h1><p>{texts[0]}</p>{link}<p>{texts[1]}</p><p>{texts[2]}</p></article><footer>Imprint</footer>"
    found = extraction.main_text(page, extraction.trained())
    assert all(t in found for t in texts)


def test_article_at_the_end_of_a_page():
    """Made up: nothing follows the last paragraph, long or short."""
    tree = extraction.trained()
    long = "The lamp in the tower was lit for the last time on the first of May, and since then ships have found their way without it."
    for last in (long, "It is dark now.", "Good night."):
        for page in ("<article><p>{0}</p><p>{1}</p></article>", "<div><a href=/>Home</a></div><main><h2>The lamp</h2><p>{0}</p><p>{1}</p></main>", "<p>{0}</p><p>{1}</p>"):
            assert extraction.main_text(page.format(long, last), tree).endswith(f"{long}\n\n{last}")


def test_extract_odd_rows(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "", ""), (3, "v", "<article><p>cut off <a href='")]
    got = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.page_id or 0, r.n_chars) for r in got.collect()) == [(0, 0), (1, 63), (1, 63), (2, 0), (3, 7)]
    assert extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


RULES = (reputation.Rule("allow", "com", "/"), reputation.Rule("block", "example.com", "/en/"), reputation.Rule("allow", "www.example.com", "/en/"))


def test_addresses_and_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/#x": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://example.com?x=://y/": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, bad boolean")
    got = reputation.judge(pages, none, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_reputation_is_shrunk(spark):
    """Made up: one host of many bad pages, one with a single bad page, a domain of bad hosts."""
    outcome = lambda host, bad, good: [(host, True)] * bad + [(host, False)] * good
    rows = outcome("spam.net", 95, 5) + outcome("a.fine.org", 1, 0)
    for i in range(20):
        rows += outcome(f"h{i}.fine.org", i % 2, 20) + outcome(f"h{i}.dark.org", 19, 1)
    hosts = ["spam.net", "a.fine.org", "new.dark.org", "new.fine.org", "new.xyz", "h3.dark.org"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)] * 2, "page_id long, url string")
    got = {r.host: r for r in reputation.judge(pages, spark.createDataFrame(rows, "host string, bad boolean"), ()).collect()}
    assert [got[h].verdict for h in hosts] == ["block", "allow", "block", "allow", "allow", "block"]
    assert got["new.fine.org"].bad_rate < got["a.fine.org"].bad_rate < 0.5


def posteriors_plainly(outcomes):
    """Posterior (alpha, beta) by host, domain and suffix, for hosts of two-label domains."""
    levels = [lambda h: "", lambda h: h.rsplit(".", 1)[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    found = {"": (sum(b for _, b in outcomes) + 0.5, sum(not b for _, b in outcomes) + 0.5)}
    out = {}
    for above, level in zip(levels, levels[1:]):
        rows = {level(h): [above(h), 0, 0] for h, _ in outcomes}
        for h, bad in outcomes:
            rows[level(h)][1] += 1
            rows[level(h)][2] += bad
        drawn = {k: (n, b, (found[up][0] - b) / (sum(found[up]) - n)) for k, (up, n, b) in rows.items()}
        pages = sum(n for n, _, _ in drawn.values())
        usual = sum(n * r * (1 - r) for n, _, r in drawn.values()) / pages
        extra = sum(n * (b / n - r) ** 2 - r * (1 - r) for n, b, r in drawn.values()) / pages
        weight = min(max(usual / extra - 1, 1), 1000) if extra > 0 else 1000
        found = {k: (r * weight + b, (1 - r) * weight + n - b) for k, (n, b, r) in drawn.items()}
        out |= {(level(h), levels.index(level)): found[level(h)] for h, _ in outcomes}
    return out


def test_posteriors_equal_plain_computation(spark):
    """Made up: domains with few and many hosts and pages."""
    draw = random.Random(3)
    outcomes = [(f"h{draw.randrange(9)}.d{d}.{'org' if d % 3 else 'net'}", draw.random() < (0.8 if d % 5 == 0 else 0.1)) for d in range(30) for _ in range(draw.randrange(1, 60))]
    known, _ = reputation.reputations(spark.createDataFrame(outcomes, "host string, bad boolean"))
    got = {(r.host or r.domain or r.suffix, 3 if r.host else 2 if r.domain else 1): (r.alpha, r.beta) for r in known.collect()}
    want = posteriors_plainly(outcomes)
    assert got.keys() == want.keys() and all(abs(a - b) < 1e-9 * max(a, 1) for k in want for a, b in zip(got[k], want[k]))


def test_few_pages_of_a_lone_host_block_nothing(spark):
    """Made up: hosts alone in their domains, with one to three pages, among many that are mostly good."""
    few = {"one.lone1.org": [True], "two.lone2.org": [True, True], "three.lone3.org": [True, False, False]}
    outcomes = [(f"h{i}.many{i % 40}.org", i % 10 == 0) for i in range(4000)] + [(h, b) for h, bads in few.items() for b in bads]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(few)], "page_id long, url string")
    got = reputation.judge(pages, spark.createDataFrame(outcomes, "host string, bad boolean"), ()).collect()
    assert {r.verdict for r in got} == {"allow"} and all(0 < r.bad_rate < 0.5 for r in got)


def test_domains(spark):
    domain, suffix = reputation.domains(F.col("h"))
    rows = spark.createDataFrame([("a.b.co.uk:80",), ("x.example.net",), ("localhost",), ("",)], "h string").select(domain, suffix).collect()
    assert [tuple(r) for r in rows] == [("b.co.uk", "co.uk"), ("example.net", "net"), ("localhost", "localhost"), ("", "")]
