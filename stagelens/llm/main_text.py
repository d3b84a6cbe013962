"""The main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements of the HTML standard, by what they do to the text around them.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "dd", "li"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# What is never part of an article.
LEFT_OUT = {
    "head", "title", "style", "script", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio",
    "video", "nav", "menu", "aside", "footer", "button", "select", "textarea", "option", "label", "dialog",
}
# Words that mark menus, notices, adverts and readers' comments in a class, id or role.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertisements adsense banner sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar side footer foot masthead comment comments disqus replies respond "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations widget toolbar pager pagination contentinfo complementary "
    "search disclaimer".split()
)
# Words that may stand beside a mark without changing what it says.
BESIDE_MARKS = frozenset(
    "area bar block body bottom box button buttons column container content entry fixed form group header holder icons inner "
    "item items left links list main message outer panel policy post posts primary right secondary section site slot sticky "
    "stories thread top unit view wrap wrapper".split()
)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
# A start tag that ends an open element of these kinds, as the end tag may be left out.
CLOSES = {
    **dict.fromkeys(BLOCKS, {"p", "head"}),
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "td", "th", "tr"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "option": {"option"},
}
# An element that keeps start tags inside it from closing what is open around it.
SCOPES = frozenset(
    {"ul", "ol", "dl", "table", "div", "article", "section", "main", "blockquote", "body", "aside", "form", "html"}
)
# Blocks whose end tag ends all that is open inside; that of the others does not reach out of the scope it stands in.
OUTER = (SCOPES | BLOCKS | LEFT_OUT | {"form"}) - {"p", "li", "dt", "dd", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
WHITE_SPACE = re.compile(r"\s+")
# Elements that only the main part of a page has, and those that are never left out for their names.
TITLES = {"h1", "main"}
NEVER_MARKED = {"html", "body", "article", "main", *HEADINGS}
# Elements that say that they hold the main text, and how much more their points count.
ARTICLES = {"article", "main"}
ARTICLE_GAIN = 2
# An article is kept beside another container, or a container beside an article, if it has this share of the points.
SIBLING_SHARE = 0.2
MOST_LINKS = 0.5


@dataclass(eq=False)
class Element:
    """An element of a page, with its children and texts in order, and the characters inside it and inside its links."""

    tag: str
    parent: Element | None = None
    doubtful: bool = False
    content: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    characters: int = 0
    linked: int = 0
    titled: bool = False

    def measure(self) -> None:
        """Sum up the element's texts and its children, which have been measured before."""
        self.characters = self.linked = 0
        self.titled = self.tag in TITLES
        for part in self.content:
            if isinstance(part, str):
                self.characters += len(WHITE_SPACE.sub(" ", part).strip())
            else:
                self.characters += part.characters
                self.linked += part.linked
                self.titled |= part.titled
        if self.tag == "a":
            self.linked = self.characters

    def link_density(self) -> float:
        """The share of the text that is in links."""
        return self.linked / self.characters if self.characters else 0.0


@lru_cache(maxsize=10_000)
def marked(names: str) -> bool:
    """Whether a whole name in a class, id or role says that an element is not part of an article.

    ``sidebar`` and ``comment-list`` do; ``with-sidebar`` and ``related-work`` don't.
    """
    for name in names.split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if parts & MARKS and parts <= MARKS | BESIDE_MARKS:
            return True
    return False


class _Tree(HTMLParser):
    """Builds the tree of a page without the parts that are never article text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html")
        self.open_tags: Counter[str] = Counter()

    def _open(self, tags: set[str], within: frozenset[str] = frozenset()) -> Element | None:
        """The innermost open element with one of ``tags``, not looking beyond ``within``."""
        if not any(self.open_tags[tag] for tag in tags):
            return None
        element: Element | None = self.here
        while element is not None and element.tag not in tags:
            if element.tag in within:
                return None
            element = element.parent
        return element

    def _end(self, element: Element) -> None:
        while self.here is not element:
            self.open_tags[self.here.tag] -= 1
            self.here = self.here.parent
        self.open_tags[element.tag] -= 1
        self.here = element.parent or self.root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in CLOSES and (ended := self._open(CLOSES[tag], SCOPES)):
            self._end(ended)
        named = dict(attrs)
        hidden = "hidden" in named or (named.get("aria-hidden") or "").lower() == "true"
        outer_header = tag == "header" and not (self.open_tags["article"] or self.open_tags["main"])
        names = " ".join(named.get(name) or "" for name in ("class", "id", "role"))
        doubtful = tag == "form" or (tag not in NEVER_MARKED and marked(names))
        element = Element(tag, self.here, doubtful)
        # What is left out is opened and ended like the rest, but its parent does not hold it.
        if tag in VOID or not (hidden or outer_header or tag in LEFT_OUT):
            self.here.content.append(element)
        if tag not in VOID:
            self.here = element
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if ended := self._open({tag}, frozenset() if tag in OUTER else SCOPES):
            self._end(ended)

    def handle_data(self, data: str) -> None:
        self.here.content.append(data)


def _without_doubtful(root: Element) -> None:
    """Leave out forms and elements with marked names, but not one that holds the page's title and most of its text."""
    elements = _elements(root)
    for element in reversed(elements):
        element.measure()
    most = root.characters / 2
    for element in reversed(elements):
        parts = element.content
        element.content = [
            p for p in parts if isinstance(p, str) or not p.doubtful or (p.titled and p.characters >= most)
        ]
        element.measure()


def _elements(root: Element) -> list[Element]:
    found, open_ = [], [root]
    while open_:
        element = open_.pop()
        found.append(element)
        open_.extend(part for part in reversed(element.content) if isinstance(part, Element))
    return found


def blocks(root: Element) -> list[str]:
    """The texts of the blocks inside ``root``, in page order, with white space made single."""
    found: list[str] = []
    run: list[str] = []

    def end_block() -> None:
        if text := WHITE_SPACE.sub(" ", "".join(run)).strip():
            found.append(text)
        run.clear()

    open_: list[Element | str | None] = [root]
    while open_:
        part = open_.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        else:
            if part.tag in BLOCKS:
                end_block()
                open_.append(None)
            open_.extend(reversed(part.content))
    end_block()
    return found


def _own_text(element: Element) -> str:
    """Text of ``element`` that no block inside it holds."""
    found: list[str] = []
    open_: list[Element | str] = list(reversed(element.content))
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            found.append(part)
        elif part.tag not in BLOCKS:
            open_.extend(reversed(part.content))
    return WHITE_SPACE.sub(" ", "".join(found)).strip()


def article_parts(root: Element) -> list[Element]:
    """The container with the most points and those of its siblings that belong to it.

    A paragraph earns points for its length and its commas.  It passes them
    all to its parent, half to its parent's parent, and less to those above.
    A container's points are then cut by the share of its text in links, and
    count more if it is marked as an article.  If the best container lies in
    an article, that article is the text.
    """
    elements = _elements(root)
    for element in elements:
        text = _own_text(element) if element.tag in PARAGRAPHS or element.tag in {"div", "section", "article"} else ""
        if not text:
            continue
        points = min(len(text) / 100, 3) + text.count(",") + (len(text) >= 25)
        above = element.parent if element.tag in PARAGRAPHS else element
        share = 1.0
        while above is not None and share > 0.1:
            above.points += points * share
            above, share = above.parent, share / 2
    scored = [e for e in elements if e.tag in BLOCKS and e.tag not in PARAGRAPHS | HEADINGS and e.points]
    points = {id(e): e.points * (1 - e.link_density()) * (ARTICLE_GAIN if e.tag in ARTICLES else 1) for e in scored}
    if not points:
        return [e for e in elements if e.tag in ARTICLES and e.characters][:1] or [root]
    best = max(scored, key=lambda e: points[id(e)])
    least = max(1.0, SIBLING_SHARE * points[id(best)] / (ARTICLE_GAIN if best.tag in ARTICLES else 1))
    best = _whole(best)
    if best.parent is None:
        return [best]
    siblings = [part for part in best.parent.content if isinstance(part, Element)]
    return [e for e in siblings if e is best or _belongs(e, least if ARTICLES & {e.tag, best.tag} else 0.0)]


def _whole(best: Element) -> Element:
    """The article around ``best``; without one, the outermost section around it, or ``best`` itself."""
    above: Element | None = best
    while above is not None:
        if above.tag in ARTICLES:
            return above
        if above.tag == "section":
            best = above
        above = above.parent
    return best


def _belongs(element: Element, least: float) -> bool:
    if element.tag in HEADINGS:
        return True
    density = element.link_density()
    if element.tag in PARAGRAPHS:
        return density < MOST_LINKS / 2 and bool(_own_text(element))
    return element.points * (1 - density) >= least and density < MOST_LINKS


def extract(html: str | None) -> str:
    """The main text of a page, its blocks joined by blank lines; empty for null or a page without text.

    Forms and elements with names such as ``sidebar`` are left out, unless
    the page has no other text.  The time grows with the length of the page,
    however deep its elements are nested.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    whole = [(element, element.content) for element in _elements(tree.root)]
    _without_doubtful(tree.root)
    if not tree.root.characters:
        for element, content in whole:
            element.content = content
        for element, _ in reversed(whole):
            element.measure()
    return "\n\n".join(text for part in article_parts(tree.root) for text in blocks(part))


def main_text(html: Column) -> Column:
    """The main text of each page in ``html``, read whole; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())

    return extracted(html)
