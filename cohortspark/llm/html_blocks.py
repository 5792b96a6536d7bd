"""Blocks of a web page: the text between block-level tags, with the path of tags around it."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike strong "
             "sub sup time tt u var label br wbr img".split())
UNSEEN = set("script style noscript template title svg iframe object head".split())
#: An opening tag ends these open ones, when no other block lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Only so many of the innermost words of a path are kept, so that deeply nested pages need no more than their size.
PATH_WORDS = 256


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_share: float


def tag_ends(page: str) -> Callable[[int], int]:
    """For any place inside a tag, the place of the next ``>`` outside quotes, or -1; one reading of the page serves all."""
    marks = [m.start() for m in re.finditer("""["'>]""", page)]
    ends = [-1] * (len(marks) + 1)
    partner: dict[str, int] = {}
    for i in range(len(marks) - 1, -1, -1):
        sign = page[marks[i]]
        if sign == ">":
            ends[i] = marks[i]
        else:
            if sign in partner:
                ends[i] = ends[partner[sign] + 1]
            partner[sign] = i
    return lambda at: ends[bisect_left(marks, at)]


def blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order.

    Character references are decoded and white space, line breaks too, becomes one space.  Tags may be left open:
    a block-level tag ends an open paragraph, and an end tag without its start is ignored.  Of the unseen elements, only
    an svg can end in its own tag; a script that seems to do so is open in browsers too.  A tag without its ``>`` is text.
    The time grows in proportion to the page, whatever is left open.
    """
    out: list[Block] = []
    stack: list[tuple[str, int]] = []  # open tags, each with the number of path words before its own
    words: list[str] = []
    opened: Counter[str] = Counter()
    outer: list[int] = []  # places of the block-level tags in the stack
    tag_end, last = tag_ends(page), page.rfind(">")
    texts: list[str] = []
    linked = [0, 0]
    path: tuple[str, ...] = ()

    def flush() -> None:
        nonlocal texts
        if text := " ".join(html.unescape("".join(texts)).split()):
            out.append(Block(text, path, linked[1] / max(1, linked[0])))
        texts, linked[:] = [], [0, 0]

    def add(text: str) -> None:
        nonlocal path
        if text:
            if not texts:
                path = tuple(words[-PATH_WORDS:])
            texts.append(text)
            linked[0] += len(text)
            linked[1] += len(text) * any(tag == "a" for tag, _ in stack[-4:])

    def close(size: int) -> None:
        """Close the innermost tags until ``size`` are open."""
        while len(stack) > size:
            tag, before = stack.pop()
            opened[tag] -= 1
            del words[before:]
        while outer and outer[-1] >= size:
            outer.pop()

    at = 0
    for m in iter(lambda: MARKUP.search(page, at), None):
        add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            end = page.find("-->", at) + 2 if m[0] == "<!--" else page.find(">", at) if at <= last else -1
            if m[0] == "<!--" and end < at:
                end = len(page)
        else:
            end = tag_end(at)
        if end < 0:
            add(m[0])
            continue
        attributes, at = page[at:end], end + 1
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if m[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
        elif tag in UNSEEN and tag != "head" and not (tag == "svg" and attributes.endswith("/")):
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:
                ends = {"p", *ENDS.get(tag, ())}
                while outer and stack[outer[-1]][0] in ends:
                    close(outer[-1])
                outer.append(len(stack))
            stack.append((tag, len(words)))
            opened[tag] += 1
            names = " ".join(x for found in NAMED.findall(attributes) for x in found if x).lower() if attributes else ""
            words += tag, *("." + w for w in re.findall(r"[a-z]+", names))
    add(page[at:])
    flush()
    return out
