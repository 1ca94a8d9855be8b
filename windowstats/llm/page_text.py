"""Main text of web pages: the article without what surrounds it.

A page becomes a list of lines, one for each block of its markup.  Pages of a
host are put in order of their URL paths, and each is compared with the nearest
page that has another text: what both show outside their articles, aligned by
their longest common subsequence, comes from the site's frame and is deleted.
Long lines are deleted only if most of the pages around have them, so versions
of a story keep what they have in common.  The markup settles the rest.  Lines of menus, headers, footers, sidebars, notices,
adverts, forms and comments go even if no other page has them, and lines inside
an article stay even if its neighbour has the same article.

Defined results: a null page is an empty page and has an empty text.  Pages
without a URL are compared with each other.  Repeated rows give repeated
results.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, groupby, islice, zip_longest
from urllib.parse import urlsplit

import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows
from windowstats.plans.tables import table
from windowstats.settings import checkpointed

#: Elements that start and end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text a reader of the page does not see.
HIDDEN = set("head iframe noscript object script style svg template title".split())
#: Elements that frame an article or ask for input.
FRAME = set("aside button dialog footer form menu nav select textarea".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that mark such elements.
FRAME_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav"
    " navbar navigation newsletter notice popup promo promoted promotion promotions promos share sharing social sponsor sponsored sponsors"
    " subscribe widget".split()
)
COMMENT_WORDS = set("comment comments disqus replies reply respond".split())
TEASER_WORDS = COMMENT_WORDS | set("related teaser teasers".split())
#: The articles in what these words mark are not the page's own.
LIST_WORDS = TEASER_WORDS | {"sidebar"}
#: Words that a name may have besides; with any other, as in has-sidebar or related-work, it marks nothing.
PLAIN_WORDS = set(
    "area article articles bar block body bottom box buttons col column container desktop form global group header icons inner item items"
    " left links list main media message mobile outer page panel post posts primary right secondary section site slot sticky thread top"
    " widgets wp wrap wrapper".split()
)
#: A header inside an article names the article, so this word counts only outside.
HEADER_WORD = "header"
OPEN, ARTICLE, FRAMED = 0, 1, 2
#: Letters from which a line is long, pages looked at on either side, and how many of them must have a long line of the frame.
LONG_LINE = 80
AROUND = 4
LEAST_PAGES = 3


def marked(names: str, words: set[str]) -> bool:
    """Whether one of the names says, as a whole, that an element is what ``words`` mean."""
    for name in names.lower().split():
        parts = {part for part in re.split(r"[\W_]+", name) if part.isalpha()}
        if parts & words and parts <= words | FRAME_WORDS | LIST_WORDS | PLAIN_WORDS:
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, kind) of every block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        # Tag, hidden, framed, in an article, in a list of comments or teasers.
        self.open: list[tuple[str, bool, bool, bool, bool]] = [("", False, False, False, False)]

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, framed, article, _ = self.open[-1]
            self.lines.append((text, FRAMED if framed else ARTICLE if article else OPEN))
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
        values = dict(attrs)
        parent, hidden, framed, article, listed = self.open[-1]
        # Ids inside an article mostly come from its headings.
        own_id = values.get("id") or ""
        if article and (tag in HEADINGS or not marked(own_id, COMMENT_WORDS)):
            own_id = ""
        marks = " ".join([values.get("class") or "", own_id, values.get("role") or ""])
        body = tag in ("article", "main") or values.get("role") == "main" or values.get("itemprop") == "articleBody"
        if tag not in ("html", "body"):
            if tag == "main" or values.get("role") == "main":
                framed = listed = False
            elif body:
                framed = listed = listed or marked(marks, TEASER_WORDS)
            elif tag != "form" or parent not in ("", "html", "body"):  # a form right in the body holds the page
                listed |= marked(marks, LIST_WORDS) or tag in FRAME and tag != "form"
                framed |= listed or tag in FRAME or marked(marks, FRAME_WORDS)
                framed |= not article and (tag == "header" or marked(marks, {HEADER_WORD}))
        self.open.append((tag, hidden or tag in HIDDEN or "hidden" in values, framed, article or body, listed))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if self.open[depth][0] in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, int]]:
    """The text lines of a page, each with its kind."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    where: dict[str, list[int]] = {}
    for place, line in enumerate(other):
        where.setdefault(line, []).append(place)
    # Ends of the best subsequences of each length, and how they came about.
    ends: list[int] = []
    links: list[tuple] = []
    for place, line in enumerate(own):
        for match in reversed(where.get(line, ())):
            length = bisect_left(ends, match)
            link = (place, links[length - 1] if length else None)
            if length == len(ends):
                ends.append(match)
                links.append(link)
            else:
                ends[length], links[length] = match, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def frame(lines: list[tuple[str, int]]) -> list[int]:
    """Hashes of a page's unmarked lines outside its article, odd ones for long lines."""
    return [(xxhash.xxh3_64_intdigest(text) - (1 << 63)) & ~1 | (len(text) >= LONG_LINE) for text, kind in lines if kind == OPEN]


def article_text(lines: list[tuple[str, int]], neighbour: list[int]) -> str:
    """What is left of a page, given the frame of its neighbour."""
    if any(kind == ARTICLE for _, kind in lines):
        return "\n\n".join(text for text, kind in lines if kind == ARTICLE)
    shared = shared_lines(frame(lines), neighbour)
    return "\n\n".join(text for i, text in enumerate(text for text, kind in lines if kind == OPEN) if i not in shared)


FRAME_ROW = "page_id long, content long, host string, path string, frame array<long>"


def _frames(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        places = []
        for url in batch["url"]:
            try:
                found = urlsplit(url or "")
                places.append((found.netloc.lower(), found.path))
            except ValueError:
                places.append(("", url))
        yield {
            "page_id": batch["page_id"], "content": batch["content"],
            "host": [host for host, _ in places], "path": [path for _, path in places],
            "frame": [frame(page_lines(html)) for html in batch["html"]],
        }


def _pages(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        for values in zip(*batch.values()):
            yield dict(zip(batch, values))


def _versions(pages: Iterator[dict]) -> Iterator[tuple[dict, list[tuple]]]:
    """Each page that differs from the one before it, with the keys of the equal pages that follow."""
    for _, equal in groupby(pages, key=lambda page: (page["host"], page["frame"])):
        first = next(equal)
        yield first, [(page["page_id"], page["content"]) for page in chain([first], equal)]


def _edges(batches: Iterator[dict]) -> Iterator[dict]:
    """The first and last different pages of a partition."""
    first, last = [], deque(maxlen=AROUND)
    for page, _ in _versions(_pages(batches)):
        if len(first) < AROUND:
            first.append(page)
        last.append(page)
    for is_last, pages in ((False, first), (True, last)):
        for place, page in enumerate(pages):
            yield {name: [value] for name, value in page.items()} | {
                "part": [TaskContext.get().partitionId()], "place": [place], "is_last": [is_last]
            }


def site_frame(page: dict, around: list[dict]) -> list[int]:
    """The lines that ``page`` may share with its site, in the order of the nearest page with another text.

    ``around`` has the pages before and after it, the nearest first.
    """
    own = set(page["frame"])
    others = [(other, set(other["frame"])) for other in around if other["host"] == page["host"]]
    others = [(other, lines) for other, lines in others if own - lines and lines - own]
    if not others:
        return []
    have = Counter(chain.from_iterable(own & lines for _, lines in others))
    story = {line for line in own if line & 1 and have[line] < max(LEAST_PAGES, len(others) // 2 + 1)}
    alike = lambda other: len(os.path.commonprefix([other["path"], page["path"]]))
    nearest, _ = max(others, key=lambda found: (not story & found[1], alike(found[0])))
    return [line for line in nearest["frame"] if line not in story]


def neighbour_frames(read: DataFrame) -> DataFrame:
    """For each page, by ``page_id`` and ``content``, the frame of its neighbour.

    Pages are sorted by range, so that a host with very many pages spreads over
    many tasks; only hashes are sorted.
    """
    order = ["host", "path", "frame", "page_id", "content"]
    frames = checkpointed(map_rows(read, _frames, FRAME_ROW))
    ordered = checkpointed(frames.repartitionByRange(*order).sortWithinPartitions(*order))
    edges = [row.asDict() for row in map_rows(ordered, _edges, f"{FRAME_ROW}, part int, place int, is_last boolean").collect()]
    edges.sort(key=lambda row: (row["part"], row["place"]))
    before, after = ([row for row in edges if row["is_last"] == is_last] for is_last in (True, False))

    def pair(batches: Iterator[dict]) -> Iterator[dict]:
        part = TaskContext.get().partitionId()
        previous = deque([row for row in before if row["part"] < part][-AROUND:], AROUND)
        following = [(row, []) for row in after if row["part"] > part][:AROUND]
        coming = chain(_versions(_pages(batches)), following)
        ahead = deque(islice(coming, AROUND + 1))
        while ahead:
            page, keys = ahead.popleft()
            if not keys:
                break
            near = chain.from_iterable(zip_longest(reversed(previous), (other for other, _ in islice(ahead, AROUND))))
            found = site_frame(page, [other for other in near if other])
            yield {"page_id": [i for i, _ in keys], "content": [c for _, c in keys], "neighbour": [found] * len(keys)}
            previous.append(page)
            ahead.extend(islice(coming, 1))

    return map_rows(ordered, pair, "page_id long, content long, neighbour array<long>").dropDuplicates(["page_id", "content"])


def _compare(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        found = [article_text(page_lines(html), neighbour or []) for html, neighbour in zip(batch["html"], batch["neighbour"])]
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": found}


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    read = pages.select(
        F.col(id_col).alias("page_id"), F.xxhash64(F.col(url_col), html).alias("content"), F.col(url_col).alias("url"), html.alias("html")
    )
    found = neighbour_frames(read).withColumnsRenamed({"page_id": "own_id", "content": "own_content"})
    same = F.col("page_id").eqNullSafe(F.col("own_id")) & (F.col("content") == F.col("own_content"))
    return map_rows(read.join(found, same, "left").select("page_id", "url", "html", "neighbour"), _compare, "page_id long, url string, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
