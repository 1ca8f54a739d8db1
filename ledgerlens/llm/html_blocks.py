"""Leaf text blocks of an HTML page with the elements around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: What may stand in a tag after its name.  Quotes hold a value together only right after an equals sign.
ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+"""
#: Comments, declarations and tags.  An unfinished comment reaches to the end.
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[a-z]+")

#: Elements whose content is not shown as text, up to their end tag.
UNSEEN = frozenset("script style title template noscript textarea iframe".split())
#: Of these, the ones that hold markup.  Without an end tag they reach to the next block.
HOLDING = frozenset("template noscript".split())
#: Elements, not shown as text either, that may hold others of their kind.  Without an end tag they too reach to the next block.
NESTING = {tag: re.compile(rf"<(/?){tag}(?=[\s/>]){ATTRIBUTES}>", re.I)
           for tag in ("svg", "object", "annotation", "annotation-xml", "mphantom")}
BLOCK_TAG = re.compile(r"""</?(?:address|article|aside|blockquote|body|center|dd|details|dialog|div|dl|dt|fieldset
                       |figcaption|figure|footer|form|h[1-6]|header|hr|li|main|menu|nav|ol|p|pre|section|table|tbody
                       |td|tfoot|th|thead|tr|ul)(?=[\s/>])""", re.I | re.X)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt the text around them.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter
                   nobr output q ruby s samp small span strike strong sub sup time tt u var wbr
                   math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo
                   mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd
                   mtext mtr munder munderover""".split())
#: A start tag of the key closes the innermost open element of the value, unless a list or table begins in between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table select".split())
#: Elements nested deeper are read as part of the one around them, as browsers do.
DEEPEST = 512


class Element(NamedTuple):
    tag: str
    names: tuple[str, ...]  # words of its id, class and role


class Block(NamedTuple):
    around: tuple[Element, ...]  # from the outermost element inwards
    text: str
    linked: int  # characters inside links


def _names(attributes: str) -> tuple[str, ...]:
    found = (a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ()
    return tuple(word for value in found for word in TOKEN.findall(value.lower()))


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where the closed elements of a tag end, by where they start."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    for markup in NESTING[tag].finditer(page):
        if not markup[1]:
            if not markup[0].endswith("/>"):
                starts.append(markup.start())
        elif starts:
            ends[starts.pop()] = markup.end()
    return ends


def blocks(page: str) -> list[Block]:
    """Blocks of visible text in page order.

    Character references are decoded, white space is turned into single
    spaces, and blocks without text are left out.  Tags may be missing,
    unclosed or out of order.
    """
    found: list[Block] = []
    open_elements: list[Element] = []
    texts: list[str] = []
    linked = 0
    too_deep: Counter[str] = Counter()  # elements that are open but not kept
    ends: dict[str, dict[int, int]] = {}  # of tags met so far

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            texts.append(text)
            if any(element.tag == "a" for element in reversed(open_elements)):
                linked += len(text)

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            found.append(Block(tuple(e for e in open_elements if e.tag not in INLINE), text, min(linked, len(text))))
        texts.clear()
        linked = 0

    def next_block(at: int) -> int:
        block = BLOCK_TAG.search(page, at)
        return block.start() if block else len(page)

    at = 0
    while markup := MARKUP.search(page, at):
        take(page[at:markup.start()])
        at = markup.end()
        closing, tag, attributes = markup[1], (markup[2] or "").lower(), markup[3]
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            texts.append(" ")
        if closing:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif any(element.tag == tag for element in open_elements):
                too_deep.clear()
                while open_elements.pop().tag != tag:
                    pass
        elif tag in NESTING and not attributes.endswith("/"):
            if tag not in ends:
                ends[tag] = _ends(page, tag)
            if markup.start() in ends[tag]:
                at = ends[tag][markup.start()]
            else:
                at = next_block(at)
        elif tag in UNSEEN and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            at = end.end() if end else next_block(at) if tag in HOLDING else len(page)
        elif tag not in VOID:
            closes = CLOSES.get(tag, set()) if tag in INLINE or tag in CLOSES else {"p"}
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i].tag in closes:
                    del open_elements[i:]
                    break
                if open_elements[i].tag in HOLDERS or closes == {"p"} and open_elements[i].tag not in INLINE:
                    break
            if len(open_elements) < DEEPEST:
                open_elements.append(Element(tag, _names(attributes)))
            else:
                too_deep[tag] += 1
    take(page[at:])
    end_block()
    return found
