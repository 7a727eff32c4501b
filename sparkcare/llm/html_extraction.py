"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of the page becomes a line, and every
part that is no article text (menus, notices, forms, ...) becomes blank lines.
Text lengths are summed over a sliding window of lines. The main text begins
where the sums surge and ends where they dive for the last time; everything
between is kept, however short its lines. Half the page's mean line length is
the bound for both, so slogans, notices and footers that stand apart from
longer text fall outside.

Bounds between parts of a page are blank lines too. The text of links has no
length, so unmarked menus cause no surge, but linked lines that follow each
other up to the text without a blank line belong to it, as does the heading
before it.

Pages with an ``article`` or ``main`` element hold their text there, and all
of it is kept; one without text, or inside a part that is removed, does not
count. Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines per window, and the blank lines that a removed part leaves; as many, so that sums reach zero.
WINDOW = 3

_COMMENT_OR_CODE = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b"
                              r".*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<[/a-zA-Z!?][^>]*\Z")
_ATTRIBUTES = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_LINK = re.compile(r"(?:^|\s)href\b", re.I)
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

#: Elements that never hold article text.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
#: Classes, ids and roles of such parts.
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "commentlist consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo related respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget comment-list cookie-banner cookie-notice related-posts "
    "share-buttons site-footer site-header social-links".split())
#: Beginnings of such names that say enough: ``ad-slot``, ``comments-area``.
ASIDE_BEGINNINGS = frozenset("ad ads advert comment comments cookie newsletter sponsored".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements inside a line of text; all others begin a new line.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Windows with so many characters are text on any page.
SURELY_TEXT = 100
#: Elements that group lines, and those of them that can be paragraphs too.
PART_TAGS = frozenset("blockquote center div dl ol section table ul".split())
BOXES = frozenset("center div section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


#: Elements in which the search for an open element stops.
_CELLS = frozenset("button caption object table td th".split())
_LISTS = _CELLS | frozenset("dl menu ol ul".split())
_TABLE = frozenset(("table",))
#: Per start tag the open elements that it ends, and where their search stops.
IMPLIED_ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), (frozenset(("p",)), _CELLS)
) | dict.fromkeys(("li",), (frozenset(("li", "p")), _LISTS)) | dict.fromkeys(
    ("dd", "dt"), (frozenset(("dd", "dt", "p")), _LISTS)) | dict.fromkeys(
    ("td", "th"), (frozenset(("td", "th")), _TABLE)) | dict.fromkeys(("tr",), (frozenset(("tr", "td", "th", "caption")), _TABLE)) | dict.fromkeys(
    ("tbody", "tfoot", "thead"), (frozenset("tbody tfoot thead tr td th caption".split()), _TABLE))


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ARTICLE_TAGS or tag in ("html", "body"):
        return False
    for name, *values in _ATTRIBUTES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and _NO_DISPLAY.search(value):
            return True
        if name in ("class", "id", "role"):
            names = value.lower().split()
            if not ASIDE_NAMES.isdisjoint(names) or not ASIDE_BEGINNINGS.isdisjoint(n.split("-")[0] for n in names):
                return True
    return False


def page_lines(html: str, article_tags: frozenset[str] = ARTICLE_TAGS) -> tuple[list[str], list[int], set[int], bool]:
    """The page's blocks as lines, with blank lines between its parts and for removed ones.

    Also the lines' text lengths without links, the places of headings, and
    whether the lines come from article elements.
    """
    html = _COMMENT_OR_CODE.sub(" ", html)
    lines: list[str] = []
    lengths: list[int] = []
    headings: set[int] = set()
    line: list[str] = []
    linked = 0  # characters of the line that are link text
    in_link = False
    opened: list[str] = []  # open elements; inline ones only if they are removed or inside such
    places: defaultdict[str, list[int]] = defaultdict(list)  # where each name stands in ``opened``
    removed = article = -1  # places in ``opened`` of the element being removed and of the outermost article
    boxed = False  # whether a box has just begun: if a block follows, it is no paragraph
    articles = False  # whether the page has any
    at = 0

    def end_line(blanks: int = 0) -> None:
        nonlocal linked
        raw = "".join(line)
        text = " ".join(unescape(raw).split())
        if text:
            lines.append(text)
            lengths.append(len(raw.strip()) - linked)
        lines.extend([""] * blanks)
        lengths.extend([0] * blanks)
        line.clear()
        linked = 0

    def close(place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        nonlocal removed, article
        for name in opened[place:]:
            if name:
                places[name].pop()
        del opened[place:]
        if removed >= place:
            removed = -1
        if article >= place:
            end_line(WINDOW)
            article = -1

    for match in _TAG.finditer(html):
        if removed < 0 and (article >= 0 or not articles):
            line.append(html[at:match.start()])
            linked += len(line[-1].strip()) if in_link else 0
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        inline = tag in INLINE_TAGS
        if match[1]:
            if places[tag]:
                place = places[tag][-1]
                if not inline or place == len(opened) - 1:
                    close(place)
                else:  # blocks that began inside it stay open
                    places[tag].pop()
                    opened[place] = ""
                    removed = -1 if place == removed else removed
        else:
            ended, bounds = IMPLIED_ENDS.get(tag, ((), ()))
            if any(places[name] for name in ended):
                bound = max((places[name][-1] for name in bounds if name not in ended and places[name]), default=-1)
                inside = [found[bisect(found, bound)] for found in map(places.get, ended) if found and found[-1] > bound]
                if inside:
                    close(min(inside))
            if removed >= 0 and tag in article_tags and opened[removed] == "form":  # some sites wrap all of a page in one
                removed = -1
            if tag in article_tags and article < 0 and removed < 0:
                end_line()
                if not articles:  # what precedes the article is no part of it
                    lines.clear()
                    lengths.clear()
                articles, article = True, len(opened)
            elif removed < 0 and tag not in VOID_TAGS and _is_aside(tag, match[3], article >= 0):
                end_line(WINDOW)
                removed = len(opened)
            if tag not in VOID_TAGS and (removed >= 0 or not inline):
                places[tag].append(len(opened))
                opened.append(tag)
        if removed >= 0:
            continue
        if match[1] and not inline:
            in_link = False  # a link left open ends with its block
        if tag == "a":
            in_link = not match[1] and _LINK.search(match[3]) is not None
        elif tag in ("br", "td", "th"):
            line.append(" ")
        elif not inline:
            count = len(lines)
            end_line()
            if len(lines) > count:
                headings.update([count] if match[1] and tag in HEADINGS else [])
            elif tag in PART_TAGS or boxed and not match[1]:
                end_line(1)
            boxed = tag in BOXES and not match[1]
    if removed < 0 and (article >= 0 or not articles):
        line.append(html[at:])
    end_line()
    return lines, lengths, headings, articles


def main_text(html: str | None) -> str:
    """Lines between surge and dive, joined by newlines."""
    lines, lengths, headings, articles = page_lines(html or "")
    if articles and not any(lines):
        lines, lengths, headings, articles = page_lines(html, frozenset())
    own = np.array(lengths, np.int64)
    if not articles:
        if not own.any():
            return ""
        sums = np.convolve(own, np.ones(WINDOW, np.int64))
        after, before = sums[WINDOW - 1:], sums[:len(own)]  # each line with those after it, and with those before
        bound = min(own[own > 0].mean() / 2, SURELY_TEXT)
        dense = np.flatnonzero((own > 0) & (np.maximum(after, before) >= bound))
        first, last = int(dense[0]), int(dense[-1])
        while first and lines[first - 1]:
            first -= 1
        while last + 1 < len(lines) and lines[last + 1]:
            last += 1
        title = next((i for i in range(first - 1, -1, -1) if lines[i]), first)
        lines = lines[title if title in headings else first:last + 1]
    return "\n".join(filter(None, lines))


def extract_text(html: Column | str) -> Column:
    """The main text of a column of HTML pages; empty where there is none."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return texts(html)
