"""Parse an HTML page into text blocks, each with its position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from riskloom.llm.page_names import is_advert

# HTML tag categories: block (ends a text block), void (no end tag), non-text, formatting-only, inline,
# and raw text (content is not parsed as markup).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FORMAT_TAGS = frozenset("b big em font i s small span strong u".split())
_INLINE_TAGS = _FORMAT_TAGS | {"a", "ins"}
_RAW_TAGS = "script|style|title|textarea|noscript|iframe"
# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Unclosed markup extends to the end of the page, as in a browser, which also keeps the scan linear.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric character references far outside the Unicode range, which can exceed Python's integer parsing limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id (prefixed with '#'), role and itemprop values."""

    tag: str
    names: str = ""
    parent: Element | None = None
    # The element itself if it is block-level, otherwise its nearest block-level ancestor.
    box: Element | None = None
    depth: int = 0
    is_link: bool = False
    is_silent: bool = False


@dataclass
class Block:
    """The text between two block boundaries, with the innermost element known to contain all of it."""

    text: str
    element: Element
    link_share: float


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    prefixes = {"class": "", "id": "#", "role": "", "itemprop": ""}
    names = " ".join(
        prefix + values[name] for name, prefix in prefixes.items() if name in values
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    # Inline adverts do not form a block that could be classified later, so drop them here.
    hidden = hidden or (tag in _INLINE_TAGS and is_advert(tag, names))
    element = Element(
        tag,
        names,
        parent,
        parent.box,
        parent.depth + 1,
        parent.is_link or (tag == "a" and "href" in values),
        parent.is_silent
        or tag in _NON_TEXT_TAGS
        or (bool(hidden) and tag not in ("html", "body")),
    )
    if tag in _BLOCK_TAGS:
        element.box = element
    return element


def parse_page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and its elements, both in document order. Tolerates malformed HTML.

    Character references are decoded, and consecutive whitespace within a block is collapsed to one space.
    """
    root = Element("")
    root.box = root
    elements = [root]
    stack = [root]
    open_tags = Counter()
    blocks: list[Block] = []
    fragments: list[tuple[str, Element]] = []

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            containers = {
                element for fragment, element in fragments if not fragment.isspace()
            }
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.is_link
            )
            container = (
                containers.pop() if len(containers) == 1 else fragments[0][1].box
            )
            blocks.append(Block(text, container, min(link_chars / len(text), 1.0)))
        fragments.clear()

    def add_text(text: str) -> None:
        if text and not stack[-1].is_silent:
            fragments.append(
                (
                    unescape(
                        _LONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                    ),
                    stack[-1],
                )
            )

    def close_element(tag: str) -> None:
        while True:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.box is element:
                flush_block()
            if element.tag == tag:
                return

    position = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
    for markup in _MARKUP.finditer(html):
        add_text(html[position : markup.start()])
        position = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if tag in _BLOCK_TAGS or tag == "br":
            flush_block()
        if markup["end"]:
            # A misnested formatting end tag must not close the block elements opened inside it.
            if open_tags[tag] and (
                tag not in _FORMAT_TAGS or stack[-1].box is not stack[-1]
            ):
                close_element(tag)
            continue
        while tag in _BLOCK_TAGS and (
            stack[-1].box.tag == "p" or stack[-1].box.tag in _CLOSED_BY.get(tag, ())
        ):
            close_element(stack[-1].box.tag)
        if (
            tag not in _VOID_TAGS
            and not markup["attributes"].endswith((" /", '"/'))
            and markup["attributes"] != "/"
        ):
            stack.append(_create_child_element(stack[-1], tag, markup["attributes"]))
            elements.append(stack[-1])
            open_tags[tag] += 1
    add_text(html[position:])
    flush_block()
    return blocks, elements
