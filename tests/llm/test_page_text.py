"""Main text of pages: markup made up for the test, and planted articles."""

from __future__ import annotations

import html
import random
import re
from itertools import combinations

from windowstats.llm.page_text import ARTICLE, FRAMED, OPEN, extract_text, page_articles, page_lines, shared_lines

SCHEMA = "page_id long, url string, html string, text string, host int"


def test_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(300):
        own, other = ([rng.choice("abcd") for _ in range(rng.randint(0, 7))] for _ in range(2))
        within = lambda part: (lambda rest: all(x in rest for x in part))(iter(other))
        longest = max(n for n in range(len(own) + 1) if any(within(c) for c in combinations(own, n)))
        found = sorted(shared_lines(own, other))
        assert len(found) == longest and within([own[i] for i in found])


def test_keeps_the_article_alone(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h2>Head &amp; line</h2></header><p>One<b>two</b>\n three&nbsp;four<br>five<p>Six &lt;7&gt; &#8364;</p>
      <div class="share">Tweet</div><form><label>Mail</label></form><ul><li>a<li>b</ul><section id="comments"><p>First!</p></section></article>
      <aside>More</aside><script>var x = "<p>no</p>";</script><footer>&copy; me</footer>"""
    plain = "<body><p>Site name</p><p>{}</p><p>Contact us</p></body>"
    rows = [(1, "http://a.example/x/1", page, "", 1), (2, "http://a.example/x/2", page, "", 1),
            (3, "http://b.example/x/1", plain.format("Story one"), None, None), (4, "http://b.example/x/2", plain.format("Story two"), "", 1),
            (5, "http://c.example/", plain.format("Alone"), "", 1), (6, None, None, "", 1), (7, "http://[bad", "", "", 1), (None, "", "<p>x", "", 1)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    text = "Head & line\n\nOnetwo three four five\n\nSix <7> €\n\na\n\nb"
    assert found == {1: text, 2: text, 3: "Story one", 4: "Story two", 5: "Site name\n\nAlone\n\nContact us", 6: "", 7: "", None: "x"}
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_articles_inside_marked_wrappers():
    """What lies around an article or gives it a heading id does not take it away."""
    story = '<article class="post"><h2 id="menu">Menu</h2><section id="related-work"><p>Story</p></section><section id="notice"><p>End</p></section></article>'
    for before, after in (('<div class="layout has-sidebar">', "</div>"), ("<form><div>", "</div></form>"), ("<div><form>", "</form></div>"), ('<div class="widget">', "</div>"),
                          ('<div class="sidebar"><main>', "</main></div>")):
        assert page_lines(f"<body>{before}{story}{after}</body>") == [("Menu", ARTICLE), ("Story", ARTICLE), ("End", ARTICLE)]
    for other in ('<section id="comments"><article>{}</article></section>', '<article class="comment-body">{}</article>',
                  "<aside><article>{}</article></aside>", '<div class="related-posts"><article>{}</article></div>'):
        assert page_lines(other.format("Other")) == [("Other", FRAMED)]
    assert page_lines('<body><form id="page"><p>Plain story</p></form></body>') == [("Plain story", OPEN)]


def test_versions_of_a_story_keep_it(spark):
    """Copies, print versions and updates lie next to each other; the menu goes all the same."""
    long = "A long paragraph of this story, which goes on for well over eighty letters before it ends at last, number {}."
    notice = "<p>All rights reserved by the owners of this site, who ask every reader to keep to the rules of the house.</p>"
    page = lambda *story: "<body><p>Site name</p>" + "".join(f"<p>{part}</p>" for part in story) + notice
    rows = [(i, f"http://a.example/{i}", page(f"Story {i}", long.format(i)), "", 1) for i in range(10, 18)]
    story = ["Head", long.format(1), long.format(2)]
    rows += [(1, "http://a.example/13x", page(*story), "", 1), (2, "http://a.example/13x?again=1", page(*story), "", 1),
             (3, "http://a.example/13x?print=1", "".join(f"<p>{part}</p>" for part in story), "", 1),
             (4, "http://a.example/13x-update", page(*story, "More"), "", 1)]
    found = {r["page_id"]: r["text"].split("\n\n") for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: [f"Story {i}", long.format(i)] for i in range(10, 18)} | {1: story, 2: story, 3: story, 4: [*story, "More"]}


def test_pages_of_the_table(spark, sf01):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    found = page_articles(spark, sf01).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[row["page_id"]]["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1|div)>", article)]
        assert row["text"] == "\n\n".join(b for b in blocks if b) and row["n_chars"] == len(row["text"])
    assert page_lines("") == []
