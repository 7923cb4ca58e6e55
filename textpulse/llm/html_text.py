"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element becomes one line, and what is
never article text (scripts, menus, adverts, forms, ...) becomes a gap of
empty lines, unless it is a wrapper around the article.  Text lengths are summed over a sliding window of lines.  The sum
surges where the article starts and dives to nothing where a gap starts; the
lines between a surge and its dive are the text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines per block, and empty lines in a gap
SURGE = 80  # weight of a window that marks an article: characters outside links, and as much again for article markup
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>",
                    re.I | re.S)
# A quote opens a value only right after "=".
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
FURNITURE = frozenset("nav footer aside form menu button select dialog".split())
# Words in a class, id or role of what stands amid an article without ending it.
INSERTS = frozenset("""ad ads advert adverts advertisement advertising banner newsletter notice notices popup promo promoted promotion
    share sharing social sponsor sponsored subscribe signup widget""".split())
# Words that say nothing about what an element holds; any other word beside one of INSERTS means content, as in "share-price".
LAYOUT = frozenset("""area bar block bottom box button buttons center column container content desktop form frame group holder icon icons
    inline inner item label left link links list main mid middle mobile module outer panel placeholder right row section side slot space
    text title top unit wrap wrapper zone""".split())
# Words in a class, id or role that mark the page around the article.
SURROUNDINGS = frozenset("""breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer gdpr
    header masthead menu modal nav navbar navigation related replies reply search sidebar toolbar""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q ruby rp rt s
    samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _gap_after(name: str, attributes: str, in_article: bool) -> int | None:
    """Empty lines that an element without article text leaves behind; None for elements that may hold article text."""
    if name in FURNITURE or name == "header" and not in_article:
        return WINDOW
    if name in ("html", "body", "main", "article") and "comment" not in attributes:
        return None
    names = [set(re.findall("[a-z]+", name)) for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    if any(words & SURROUNDINGS for words in names):
        return WINDOW
    return 0 if any(words & INSERTS and words <= INSERTS | LAYOUT for words in names) else None


def _end_of(tags: list[re.Match], at: int, name: str) -> int | None:
    """Position in ``tags`` of the end tag that belongs to the start tag at ``at``."""
    depth = 0
    for i in range(at, len(tags)):
        if tags[i][2].lower() == name:
            depth += -1 if tags[i][1] else 1
            if not depth:
                return i
    return None


def _unlinked_before(page: str, tags: list[re.Match]) -> list[int]:
    """Characters outside links before each tag, and in the whole page."""
    sums, start, links = [0], 0, 0
    for tag in tags:
        sums.append(sums[-1] + (0 if links else len(page[start:tag.start()].strip())))
        start, name = tag.end(), tag[2].lower()
        links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links if name in INLINE else 0
    return [*sums[1:], sums[-1] + len(page[start:].strip())]


def _wraps_article(tags: list[re.Match], at: int, end: int, unlinked: list[int], last: int, in_article: bool, read: bool) -> bool:
    """Whether the element from tag ``at`` to ``end`` is a wrapper around the article, whatever its name says.

    It is if it has blocks of its own that hold most of the page's unlinked
    text, or the page's last article markup (tag ``last``).  After article markup with
    text (``read``), what follows outside it is no wrapper.
    """
    if read and not in_article:
        return False
    if not any(not t[1] and t[2].lower() not in INLINE | VOID for t in tags[at + 1:end]):
        return False
    if 2 * (unlinked[end] - unlinked[at]) > unlinked[-1]:
        return True
    return not read and at < last < end


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page as (text, characters outside links, inside article markup); gaps are empty lines."""
    page = HIDDEN.sub("", page)
    tags = list(TAG.finditer(page))
    before: list[int] = []
    last = max((i for i, t in enumerate(tags) if not t[1] and t[2].lower() in ("article", "main")
                and _gap_after(t[2].lower(), t[3], False) is None), default=-1)
    read = False
    lines: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    unlinked = start = i = links = articles = 0

    def end_line() -> None:
        nonlocal unlinked, read
        if text := " ".join(html.unescape("".join(pieces)).split()):
            read = read or articles > 0
            lines.append((text, unlinked, articles > 0))
        pieces.clear()
        unlinked = 0

    def add(text: str) -> None:
        nonlocal unlinked
        pieces.append(text)
        unlinked += 0 if links else len(text.strip())

    while i < len(tags):
        tag = tags[i]
        closing, name = bool(tag[1]), tag[2].lower()
        add(page[start:tag.start()])
        start = tag.end()
        if not closing and name not in VOID and (gap := _gap_after(name, tag[3], articles > 0)) is not None:
            end = _end_of(tags, i, name)
            wrapper = False
            if name == "form" or name not in FURNITURE and name != "header":
                before = before or _unlinked_before(page, tags)
                wrapper = _wraps_article(tags, i, len(tags) if end is None else end, before, last, articles > 0, read)
            # One that never ends runs on to the end of the page.
            if not wrapper and (end is not None or name in FURNITURE):
                end_line()
                lines += [("", 0, articles > 0)] * gap
                i = len(tags) if end is None else end + 1
                start = len(page) if end is None else tags[end].end()
                continue
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        if name not in INLINE:
            end_line()
            links = 0
        if name in ("article", "main"):
            outside, articles = not articles, max(0, articles + (-1 if closing else 1))
            if outside != (not articles):  # text beside an article has to surge on its own
                lines += [("", 0, False)] * WINDOW
        i += 1
    add(page[start:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """Article text of a page: its lines in order, joined by one space; empty for NULL and pages without text.

    A surge needs a weight of SURGE in a window, or the most that any window
    of the page has if that is less.  Lines weigh their characters outside
    links.  Article markup adds SURGE to lines that have any and 1 to others,
    so links alone start a surge there only if nothing else on the page does.
    """
    lines = lines_of(page or "")
    weights = [n + (SURGE if n else 1) if text and inside else n for text, n, inside in lines]
    filled = np.array([bool(text) for text, _, _ in lines] + [False] * WINDOW)
    blocks = np.convolve(weights or [0], np.ones(WINDOW, int))[:len(lines)]
    needed = min(SURGE, max(blocks, default=0))
    kept, at = [], 0
    while needed and at < len(lines):
        if not filled[at]:
            at += 1
            continue
        dive = at
        while filled[dive:dive + WINDOW].any():
            dive += 1
        if blocks[at:dive].max() >= needed:
            kept += [text for text, _, _ in lines[at:dive] if text]
        at = dive
    return " ".join(kept)


def extract_text(page: Column) -> Column:
    """Column of the article text of each page's HTML; each page is read whole and on its own."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype=object), "string")(page)


def extract_pages(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text`` (article text, empty for NULL or empty HTML) and ``n_chars`` (its code points).

    Columns of these names are replaced, all others and repeated rows stay.
    """
    return pages.withColumn("text", extract_text(F.col(source))).withColumn("n_chars", F.char_length("text").cast("bigint"))
