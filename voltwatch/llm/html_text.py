"""The main text of web pages, by rules on their blocks in two passes.

The first pass looks at each block alone: its length, the share of it that is
links, and how many of its words are stop words, which running text has and
menus and lists lack.  The second pass gives each block that is too short or too
odd to tell the label of its nearest decided neighbours.  Elements that say
what they are (``nav``, ``footer``, ``class="comments"``) settle it beforehand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from voltwatch.session import ship_with_tasks

#: Share of a block's characters in links above which it is a menu or list of links.
MOST_LINKS = 0.5
#: Characters below which a block is too short to tell.
SHORT = 70
#: Share of stop words from which a longer block is running text, and below which it is not.
RUNNING, BARE = 0.25, 0.10
#: Share of the page's running text that its articles must hold for everything else to be left out.
ARTICLE_SHARE = 0.3

#: Common words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be because been but by can do for from had has have he her his if in into
is it its like more my no not of on one or our out over she so some than that the their them then there these they this
to was we were what when which who will with would you your
au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par pas plus
pour que qui sa se ses son sont sur un une vous
aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im
in ist mit nach nicht noch nur oder sich sie sind so um und von vor war wie wir wird zu zum zur über
al como con de del el ella en entre era es esta este fue ha hay la las lo los más mi muy no nos o para pero por que se
ser si sin sobre son su sus también un una y ya
""".split())

#: Elements whose content is never text of the page.
SILENT = frozenset("script style title noscript template textarea iframe svg math object select button audio video canvas".split())
#: Elements that begin and end a block.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead
tr ul caption
""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and roles of any element, that hold no main text.
ASIDE = frozenset("nav aside footer form menu dialog search".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in a class or id that mark an element as no part of the main text.
ASIDE_WORDS = frozenset("""
ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer
gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
#: Whole names that do so outside of articles.
HEADER_NAMES = frozenset("header site-header page-header top-header".split())
#: The same for what readers write; it holds for articles inside as well.
READER_WORDS = frozenset("comment comments commentlist disqus replies respond".split())

_MARKUP = re.compile(r"<(?=[A-Za-z/!?])")
_TAG = re.compile(r"""</?([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Place:
    """What holds for text at one point of a page."""

    article: int = 0        # number of the enclosing article (or main element), or 0
    aside: bool = False     # in an element that holds no main text
    marked: bool = False    # so only by its class or id; an article inside is free of it
    silent: bool = False


@dataclass
class Block:
    place: Place
    item: bool = False      # of a list
    text: str = ""
    links: int = 0
    pieces: list[str] = field(default_factory=list)


def _placed(tag: str, attributes: str, outer: Place, articles: int) -> Place:
    """The place inside an element."""
    place = Place(outer.article, outer.aside, outer.marked, outer.silent or tag in SILENT)
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    roles = set(found.get("role", "").lower().split())
    names = [n for n in f"{found.get('class', '')} {found.get('id', '')}".split() if not n.startswith(("has-", "with-", "no-"))]
    words = {w.lower() for n in names for w in _NAME_PARTS.findall(n)}
    main = tag in ("article", "main") or "main" in roles or "article" in roles
    if tag in ASIDE or roles & ASIDE_ROLES or words & READER_WORDS or "hidden" in found \
            or re.search(r"display\s*:\s*none", found.get("style", "")) or tag == "header" and not outer.article:
        place.aside = tag not in ("html", "body")
    elif main and not place.aside:
        place.article, place.marked = outer.article or articles + 1, False
    elif tag not in ("html", "body") and (words & ASIDE_WORDS or not outer.article and HEADER_NAMES & {n.lower() for n in names}):
        place.marked = True
    return place


def blocks_of(html: str) -> tuple[list[Block], int]:
    """The page's blocks with text, in order, and how many articles it has."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, Place]] = []
    how_many: dict[str, int] = {}
    place, articles, link = Place(), 0, False
    block = Block(place)
    at, last = 0, html.rfind(">")

    def text(start: int, end: int) -> None:
        if start < end and not place.silent:
            piece = unescape(html[start:end])
            block.pieces.append(piece)
            if link:
                block.links += len("".join(piece.split()))

    def end_block(item: bool = False) -> None:
        nonlocal block, link
        block.text = " ".join("".join(block.pieces).split())
        if block.text:
            blocks.append(block)
        block, link = Block(place, item), False

    while (opening := _MARKUP.search(html, at)) is not None:
        start = opening.start()
        text(at, start)
        if html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            continue
        if start > last:  # cut off inside a tag
            at = len(html)
            break
        tag = _TAG.match(html, start)
        if tag is None:  # a declaration, or quotes that don't pair
            name = re.match(r"</?([A-Za-z][^\s/>]*)", html[start:start + 64])
            at = html.find(">", start) + 1
            if name is None:
                continue
            name, attributes = name[1].lower(), ""
        else:
            name, attributes, at = tag[1].lower(), tag[2], tag.end()
        closing = html[start + 1] == "/"
        if name == "br":
            block.pieces.append(" ")
        elif name == "a":
            link = not closing
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        if closing:
            if how_many.get(name):
                while True:
                    popped, place = open_tags.pop()
                    how_many[popped] -= 1
                    if popped == name:
                        break
            if name in BLOCKS:
                end_block()
            continue
        if name in ("script", "style", "title", "textarea", "iframe"):  # they hold no markup
            end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if name == "body":
            how_many.clear()
            open_tags.clear()
            place = Place()
        if name in BLOCKS and name != "p" or name in SILENT:
            inner = _placed(name, attributes, place, articles)
            open_tags.append((name, place))
            how_many[name] = how_many.get(name, 0) + 1
            articles, place = max(articles, inner.article), inner
        if name in BLOCKS:
            end_block(name == "li")
    text(at, len(html))
    end_block()
    return blocks, articles


def _first_label(block: Block) -> bool | None:
    """Whether a block is main text, judged alone; None if that can't be told."""
    length = len(block.text)
    inside = block.place.article > 0
    if block.links > MOST_LINKS * length and (block.item or not inside):
        return False
    if length < SHORT:
        return None
    words = _WORDS.findall(block.text.lower())
    stop = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
    if stop >= RUNNING:
        return True
    return False if stop < BARE and not inside else None


def _inherited(labels: list[bool | None], inside: list[bool]) -> list[bool]:
    """Labels for all blocks: undecided ones take that of the nearest decided neighbour.

    In an article, only blocks between two rejected ones are rejected, and where
    nothing is decided, everything counts as main text.
    """
    before, after = [], []
    for way, out in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        label, distance = None, 0
        for i in way:
            distance += 1
            if labels[i] is not None:
                label, distance = labels[i], 0
            out.append((label, distance))
    after.reverse()
    chosen = []
    for own, (left, to_left), (right, to_right), kept in zip(labels, before, after, inside, strict=True):
        if own is not None:
            chosen.append(own)
        elif left is None or right is None or left == right:
            near = right if left is None else left
            chosen.append(near is None or near or kept and (left is None or right is None))
        else:
            chosen.append(kept or (left if to_left < to_right else right if to_right < to_left else True))
    return chosen


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, joined by empty lines; empty if there is none.

    Character references are decoded and white space in a block becomes one
    space.  Null and empty pages have no text.  Pages may be cut off anywhere,
    lack end tags or have too many; time grows in proportion to their length.
    """
    blocks, n_articles = blocks_of(html or "")
    found = [b for b in blocks if not b.place.aside]
    free = [b for b in found if not b.place.marked]
    if not n_articles and not any(map(_first_label, free)) and any(map(_first_label, found)):
        free = found  # a name such as "sidebar-layout" on what holds the whole page
    labels = [_first_label(b) for b in free]
    size = lambda chosen: sum(len(b.text) for b in chosen)
    articles = [b for b in free if b.place.article]
    if articles and size(articles) >= ARTICLE_SHARE * size(b for b, label in zip(free, labels, strict=True) if label or b.place.article):
        labels = [label for b, label in zip(free, labels, strict=True) if b.place.article]
        free = articles
    kept = _inherited(labels, [b.place.article > 0 for b in free])
    return "\n\n".join(b.text for b, keep in zip(free, kept, strict=True) if keep)


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages, for use in any ``select``."""
    ship_with_tasks()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(html)
