"""Web pages as sequences of text blocks, each with the path of tags that leads to it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements of raw text, which is never running text; without an end tag it runs to the end of the page.
RAW = frozenset(("script", "style", "iframe", "title", "textarea"))
#: Elements of markup that is never running text; without an end tag only the start tag is skipped.
SKIPPED = frozenset(("template", "noscript", "svg", "select", "button"))
#: Elements that run within a block; all others end one.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of their kind, up to the nearest container named.
REPEATED = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(sorted(RAW))})(?=[\s/>])[^>]*>"
    r"|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?>"[^"]*"|'[^']*'|[^"'>])*+)>""",
    re.DOTALL | re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}
#: Within a drawing, raw text ends with the drawing at the latest.
_DRAWN_END = {tag: re.compile(rf"</{tag}\s*>|(?=</svg\s*>)", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE).findall
_LETTERS = re.compile(r"[a-z]+").findall


class Block(NamedTuple):
    path: tuple[str, ...]  # tag names, and words of classes, ids and roles, outermost first
    text: str              # decoded, white space runs as one space, trimmed
    linked: float          # share of the text inside links


def _path_words(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    names = " ".join(a or b or c for a, b, c in _NAMES(attributes))
    return (tag, *("." + w for w in _LETTERS(names.lower())))


def _markup(page: str) -> list[tuple[int, int, re.Match | None]]:
    """(start, end, tag) of all markup in order; tag is None for comments and for elements skipped with their content."""
    found: list[tuple[int, int, re.Match | None]] = []
    opened: list[tuple[str, int]] = []  # skipped elements without an end tag so far, and their places in found
    at = 0
    while token := _TOKEN.search(page, at):
        start, at = token.span()
        if token["raw"]:
            drawn = any(tag == "svg" for tag, _ in opened)
            if not (drawn and page[at - 2] == "/"):
                end = (_DRAWN_END if drawn else _RAW_END)[token["raw"].lower()].search(page, at)
                at = end.end() if end else len(page)
            token = None
        elif token["tag"] is None:
            token = None
        elif (tag := token["tag"].lower()) in SKIPPED:
            if token["close"]:
                for depth in range(len(opened) - 1, -1, -1):
                    if opened[depth][0] == tag:
                        first = opened[depth][1]
                        start = found[first][0]
                        del found[first:], opened[depth:]
                        break
            elif not (tag == "svg" and token["attributes"].endswith("/")):
                opened.append((tag, len(found)))
            token = None
        found.append((start, at, token))
    return found


def page_blocks(page: str) -> list[Block]:
    """All text blocks of a page in order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                blocks.append(Block(path, text, min(1.0, linked / len(raw))))
            parts.clear()
            linked = 0

    def pop_to(depth: int) -> None:
        nonlocal path
        del stack[depth:]
        path = tuple(w for _, words in stack for w in words)

    at = 0
    for start, end, found in _markup(page):
        if start > at:
            parts.append(page[at:start])
            if in_link:
                linked += start - at
        at = end
        if found is None:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if found["close"] else 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if found["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    pop_to(depth)
                    break
            continue
        if stack and stack[-1][0] == "p":
            pop_to(len(stack) - 1)
        for depth in range(len(stack) - 1, -1, -1) if tag in REPEATED else ():
            if stack[depth][0] in REPEATED[tag]:
                break
            if stack[depth][0] == tag:
                pop_to(depth)
                break
        words = _path_words(tag, found["attributes"])
        stack.append((tag, words))
        path += words
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return blocks
