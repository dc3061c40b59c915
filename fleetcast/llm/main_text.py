"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas. Its parent gets
them in full, and containers further up get a share that falls with distance.
A container's points shrink with the share of its text that lies in links.
The best container is kept, and so are its siblings that score well or read
like prose. When the best container lies in an ``article`` or ``main``
element, that element is taken whole.

Parts that are never article text are removed first: scripts, styles, menus,
page headers, footers, sidebars, forms, adverts, notices and reader comments,
told by element, role, and whole words of class and id. Captions stay, and so does everything
in a code listing, where a class such as ``comment`` only gives a colour.

A null or empty page, and one without text, gives an empty string. Unclosed
elements, stray end tags and pages of any length are read to the end.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import shield, unshield

# A quotation mark opens a value only right after an equals sign; elsewhere it is a character like any other.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math select".split())
REMOVED = frozenset("nav footer aside form button dialog menu object canvas head".split())
REMOVED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Words of a class or id that mark a part as something other than the article.
REMOVED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination "
    "paywall popup promo promotion recommended related replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p pre td li blockquote dd h1 h2 h3 h4 h5 h6 div section article main body html".split())
#: Elements that the start of another one of the same kind closes, and what stops the search.
CLOSED_BY = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]), "option": frozenset(["option"])}
CLOSING = frozenset().union(*CLOSED_BY.values())
SCOPES = frozenset("ul ol dl table div section article main body html blockquote".split())
SIBLING_SHARE = 0.2


class Element:
    """One element: its tag, parent, and what it scores."""

    __slots__ = ("tag", "parent", "removed", "in_article", "in_code", "points", "text", "linked")

    def __init__(self, tag: str, parent: "Element | None", removed: bool):
        self.tag, self.parent, self.removed = tag, parent, removed
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.in_code = tag in ("pre", "code") or parent is not None and parent.in_code
        self.points = 0.0
        self.text = self.linked = 0  # characters below, and those in links

    def ancestors(self) -> Iterator["Element"]:
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


def _unwanted(tag: str, attributes: str, parent: Element) -> bool:
    if tag in REMOVED:
        return True
    if tag == "header" and not parent.in_article:
        return True
    if "=" not in attributes and "hidden" not in attributes:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        name = name.lower()
        if name == "role":
            if value in REMOVED_ROLES:
                return True
        elif name == "hidden" or name == "aria-hidden":
            if name == "hidden" or value == "true":
                return True
        elif name in ("class", "id") and tag not in ("body", "html", "article", "main") and not parent.in_code and not REMOVED_WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def read_blocks(page: str) -> list[tuple[Element, str]]:
    """The page's text blocks in order, each with the block element that holds it."""
    root = Element("html", None, False)
    node, blocks = root, []
    pieces: list[str] = []
    link_depth = linked = at = 0
    open_tags: Counter[str] = Counter()  # so that stray end tags don't search a deep tree

    def leave(element: Element) -> None:
        nonlocal node
        while node is not element.parent:
            open_tags[node.tag] -= 1
            node = node.parent

    def holder(element: Element) -> Element:
        while element.tag not in BLOCKS and element.parent is not None:
            element = element.parent
        return element

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            owner = holder(node)
            blocks.append((owner, text))
            owner.text += len(text)
            owner.linked += min(linked, len(text))
        linked = 0

    while at < len(page):
        found = TAG.search(page, at)
        upto = found.start() if found else len(page)
        if upto > at and not node.removed:
            pieces.append(page[at:upto])
            linked += (upto - at) * (link_depth > 0)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            link_depth = 0 if closing else 1
        if tag == "br":
            pieces.append(" ")
        if tag in VOID and tag != "hr":
            continue
        if tag in BLOCKS or tag in REMOVED:
            end_block()
        if closing:
            if open_tags[tag]:
                leave(next(e for e in chain((node,), node.ancestors()) if e.tag == tag))
            continue
        if tag == "hr" or tag in ("html", "body") and node is root:
            continue
        for open_element in chain((node,), node.ancestors()) if tag in CLOSING else ():
            if tag in CLOSED_BY.get(open_element.tag, ()) and open_element.parent is not None:
                leave(open_element)
                break
            if open_element.tag in SCOPES:
                break
        node = Element(tag, node, node.removed or _unwanted(tag, attributes or "", node))
        open_tags[tag] += 1
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The page's article text, one block a line."""
    blocks = read_blocks(page) if page else []
    if not blocks:
        return ""
    containers: dict[int, Element] = {}
    for owner, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        linked = owner.linked / max(owner.text, 1)
        # A block directly in a container counts for that container.
        above = [owner, *owner.ancestors()] if owner.tag in ("div", "section", "article", "main", "html") else list(owner.ancestors())
        for level, element in enumerate(above):
            element.points += points * (1 - linked) / (1 if level == 0 else 2 if level == 1 else 3 * level)
            containers[id(element)] = element
            if element is not owner:
                element.text += len(text)
                element.linked += int(linked * len(text))
    score = lambda e: e.points * (1 - e.linked / max(e.text, 1))
    best = max(containers.values(), key=score)
    best = next((e for e in (best, *best.ancestors()) if e.tag in ("article", "main")), best)
    kept = {id(best)}
    for element in containers.values():
        if element.parent is best.parent and element.tag not in ("article", "main") and score(element) >= max(SIBLING_SHARE * score(best), 5):
            kept.add(id(element))
    lines = []
    for owner, text in blocks:
        prose = owner.parent is best.parent and best.parent is not None and best.tag not in ("article", "main") and len(text) > 80 and owner.linked < 0.25 * owner.text
        if prose or not kept.isdisjoint(id(e) for e in (owner, *owner.ancestors())):
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "main_text") -> DataFrame:
    """All columns of ``pages`` and the article text of each page."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    rows, names = shield(pages)
    return rows.select(*unshield(names), extract(F.col(names[html_column])).alias(into))
