"""Text blocks of web pages, with what tells an article from the page around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements whose content is never text of the page.
HIDDEN = ("script", "style", "title", "noscript", "template", "iframe", "object", "svg", "canvas", "select",
          "textarea", "button", "annotation", "annotation-xml")
# Elements that don't interrupt a line of text.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
    # formulas
    "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded",
    "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable",
    "mtd", "mtext", "mtr", "munder", "munderover", "semantics"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements that end where the next of their kind begins.
UNCLOSED = frozenset(("p", "li", "dt", "dd", "tr", "td", "th"))
# Elements around the article, and names (of class, id or role) that pages give to such parts.
AROUND = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"))
AROUND_NAMES = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted", "related",
    "recommended", "replies", "responses", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget", "contentinfo", "complementary", "alert"))
# Names of comment sections, whose articles are comments.
COMMENT_NAMES = frozenset(("comment", "comments", "discussion", "disqus", "replies", "responses"))
MAIN = frozenset(("article", "main"))
MAIN_NAMES = frozenset(("article", "main", "content", "post", "entry", "story"))

_ATTRIBUTE = r"""(?:"[^"]*"|'[^']*'|[^'">])*"""
# What follows the name of an element that closes itself; a slash at the end of a bare value belongs to the value.
_CLOSED = r"""(?:=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>]++)|"[^"]*"|'[^']*'|[^'">=])*/>"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>" + "|".join(HIDDEN) + r")(?=[\s/>])(?:" + _CLOSED + "|" + _ATTRIBUTE + r">.*?</(?P=hidden)\s*>)"
    r"|<(?:script|style)(?=[\s/>]).*\Z|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>" + _ATTRIBUTE + r")(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A stretch of text without a break; ``linked`` of its ``words`` lie in links.

    ``share`` is 0 for text in navigation, comments and the like. Of all other words of the page, it is
    the part held by the innermost element whose name alone puts it around the article: little for an
    advert, most for a wrapper named after a sidebar in it. Without such an element it is 1.
    """

    text: str
    words: int
    linked: int
    main: bool
    share: float


def _names(attributes: str) -> set[str]:
    found = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower()
    return set(re.split(r"[^a-z0-9]+", found)) if found else set()


class _Open(NamedTuple):
    """An open element: whether its kind puts it around the article, the number of the element whose name does (0: none), and whether it is main."""

    tag: str = ""
    apart: bool = False
    named: int = 0
    main: bool = False


def _part(tag: str, attributes: str, parent: _Open, number: int) -> _Open:
    """The element that opens in ``parent``; ``number`` is its own, should its name put it around the article."""
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    names = _names(attributes) if "=" in attributes else set()
    around = names & AROUND_NAMES
    # An article within an element that is only named like a part around it starts afresh.
    named = 0 if tag in MAIN and not parent.main else parent.named
    main = parent.main or tag in MAIN or not (parent.apart or named or around) and bool(names & MAIN_NAMES)
    apart = tag in AROUND
    if main:  # an article's own header holds its title
        apart, around = apart and tag != "header", around - {"header"}
    return _Open(tag, parent.apart or apart or bool(around & COMMENT_NAMES), number if around else named, main)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order: character references decoded, white space made single."""
    made: list[tuple[Block, int]] = []
    stack = [_Open()]
    held = [0]  # words in each element named like a part around the article; less those before it while it is open
    total = 0
    text: list[str] = []
    linked = in_link = 0

    def finish() -> None:
        nonlocal linked, total
        words = html.unescape("".join(text)).split()
        if words:
            _, apart, named, main = stack[-1]
            made.append((Block(" ".join(words), len(words), min(linked, len(words)), main, float(not apart)), 0 if apart else named))
            total += 0 if apart else len(words)
        text.clear()
        linked = 0

    def leave() -> str:
        element = stack.pop()
        if element.named and element.named != stack[-1].named:
            held[element.named] += total
        return element.tag

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            piece = page[at:m.start()]
            text.append(piece)
            if in_link:
                linked += len(piece.split())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            if m["hidden"]:
                text.append(" ")
            continue
        if tag == "a":
            in_link = not m["close"]
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            continue
        finish()
        if m["close"]:
            if any(tag == x.tag for x in stack):
                while leave() != tag:
                    pass
            in_link = 0
        elif tag not in VOID:
            if tag in UNCLOSED and stack[-1].tag == tag:
                leave()
            stack.append(_part(tag, m["rest"], stack[-1], len(held)))
            if stack[-1].named == len(held):
                held.append(-total)
    text.append(page[at:])
    finish()
    while len(stack) > 1:
        leave()
    return [b._replace(share=held[named] / total) if named else b for b, named in made]
