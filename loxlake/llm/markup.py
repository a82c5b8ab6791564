"""Read web pages as sequences of text blocks, each with the elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose content is never page text.
_HIDDEN = "script|style|noscript|template|textarea|select|button|iframe|svg|annotation-xml|annotation|object|canvas|title|audio|video"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg\b(?:"[^"]*"|'[^']*'|[^'">])*/>|<(?P<hidden>{_HIDDEN})\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</(?P=hidden)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role|aria-label|hidden|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that don't start a new block of text.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter
nobr output picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle
msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening element of the same group ends when their own end is left out.
_ENDS = {"p": {"p"}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"},
         "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "body": {"head"}}
_PARAGRAPH_END = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header
hr main nav ol pre section table ul""".split())
#: Elements around a page's article rather than in it.
_FRAME = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark such elements: menus, sidebars, notices, adverts, sharing, comments.
_FRAME_WORDS = frozenset("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment
comments commentlist complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr masthead
menu menubar modal nav navbar navigation newsletter notice notices notification outbrain pagination pager popup promo
promotion promoted recommended related replies reply respond search share sharing sidebar signup skip social sponsor
sponsored subscribe subscription taboola toolbar topbar widget""".split())
_HEADER_WORDS = frozenset(("header", "head", "top"))
#: Words that only say where or in what shape such an element stands. A name with any other word is about something
#: else: "has-sidebar" and "menu-closed" describe a whole page, "category-social-media" an article's subject.
_PLACE_WORDS = frozenset("""area article bar block bottom box button buttons container desktop entry fixed footer global group
icons inner item items left link links list main mobile outer page panel post posts primary right secondary section site sticky
text top wrap wrapper""".split())


class Block(NamedTuple):
    """A run of text between block elements.

    ``path`` names the elements around it; ``framed`` tells that one of them is a menu, advert or
    the like, and ``article`` that one is an article or the page's main part. ``linked`` tells that
    most of the text is in links.
    """

    path: str
    text: str
    framed: bool
    article: bool
    linked: bool


class _Element(NamedTuple):
    name: str
    path: str
    framed: bool
    article: bool


def _named(names: list[list[str]], words: frozenset[str]) -> bool:
    """Whether one of the names consists of the given words, and of words for places at most."""
    return any(not words.isdisjoint(x) and (words | _PLACE_WORDS).issuperset(x) for x in names)


def _opened(name: str, attributes: str, outer: _Element) -> _Element:
    names: list[list[str]] = []
    label, hidden = "", False
    for key, *values in _NAMES.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        value, key = "".join(values).lower(), key.lower()
        if key == "style":
            hidden |= "display:none" in value.replace(" ", "")
        elif key in ("class", "id", "role"):
            names += [re.findall("[a-z]+", x) for x in value.split()]
            if key == "class":
                label = "." + re.sub(r"\d+", "0", ".".join(value.split()))
    whole_page = name in ("html", "body")
    main = not whole_page and (name == "main" or ["main"] in names)
    article = outer.article or name == "article" or main
    framed = hidden or not whole_page and (name in _FRAME or _named(names, _FRAME_WORDS))
    if not outer.article and not whole_page:
        framed |= name == "header" or _named(names, _HEADER_WORDS)
    framed |= outer.framed and name != "main"  # what holds the page's main part is no menu, whatever its name
    return _Element(name, f"{outer.path}/{name}{label}", framed, article and not framed)


class Page(NamedTuple):
    """Text blocks in order, and the path of each element opened outside menus and the like."""

    blocks: list[Block]
    elements: list[str]


def read_page(page: str | None) -> Page:
    """Split a page into blocks; white space inside a block is one space, character references are decoded."""
    elements: list[str] = []
    stack = [_Element("", "", False, False)]
    found: list[Block] = []
    waiting: list[str] = []
    links: list[str] = []
    in_link = False

    def finish() -> None:
        if waiting:
            text = " ".join(html.unescape("".join(waiting)).split())
            if text:
                linked = bool(links) and 2 * len("".join(links)) > len("".join(waiting))
                found.append(Block(stack[-1].path, text, stack[-1].framed, stack[-1].article, linked))
            waiting.clear()
            links.clear()

    def close(place: int) -> None:
        finish()
        del stack[place:]

    for token in _TOKEN.finditer(page or ""):
        if (text := token["text"]) is not None:
            waiting.append(text)
            if in_link:
                links.append(text)
            continue
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name in _INLINE:
            if name == "br":
                waiting.append(" ")
            elif name == "a":
                in_link = not token["close"] and "href" in token["attributes"].lower()
            continue
        finish()
        if token["close"]:
            for place in range(len(stack) - 1, 0, -1):
                if stack[place].name == name:
                    close(place)
                    break
            continue
        ends = _ENDS.get(name, {"p"} if name in _PARAGRAPH_END else ())
        while stack[-1].name in ends:
            close(len(stack) - 1)
        if name not in _VOID:
            stack.append(_opened(name, token["attributes"], stack[-1]))
            if not stack[-1].framed:
                elements.append(stack[-1].path)
    finish()
    return Page(found, elements)
