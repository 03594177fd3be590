"""Lenient parsing of HTML into structural elements and text blocks."""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# HTML tag categories.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary ul".split()
    + "table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set("""
    ad adbox ads adsense adslot advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog discussion disqus footer gdpr header login masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond responses
    search share sharing sidebar sidenav signup social sponsor sponsored subnav subscribe toolbar topbar
    topnav trending widget
    """.split())
_NON_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S+|(?:article|entry|post|story)[-_]+header"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"\b[0-9]{3,}\b")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)

# As in browsers, elements nested deeper than this are flattened. Their text is preserved.
_MAX_DEPTH = 512


@dataclass(eq=False)
class Element:
    """An HTML element. ``name`` is its tag and classes, and ``role`` hashes the path of names from the root."""

    tag: str
    name: str
    role: int
    place: int
    parent: "Element | None" = None
    marked: bool = False
    child_names: dict[str, int] = field(default_factory=dict)


class TextBlock(NamedTuple):
    """A run of text between block boundaries. ``token`` is a hash of the text and its element's ``role``."""

    element: Element
    token: int
    place: int
    text: str
    link_chars: int


class Page:
    """A parsed page, with its ``elements`` (parents first) and text ``blocks`` in document order.

    An element is ``marked`` if its tag or attributes identify it as boilerplate or hidden content.
    """

    def __init__(self, source: str):
        root = Element("", "", role=0, place=0)
        self.elements, self.blocks = [root], []
        self._open = [("", root)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

        parts = iter(_MARKUP_PATTERN.split(source))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                self._end(tag) if closing else self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _next_place(self) -> int:
        return len(self.elements) + len(self.blocks)

    def _add_text(self, text: str) -> None:
        element = self._open[-1][1]
        if element.marked and element.tag not in _BLOCK_TAGS:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            position = self._next_place()
            block_hash = _hash(text, element.role + 1)
            self.blocks.append(
                TextBlock(
                    element,
                    block_hash,
                    position,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            return self._end_block()
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif (
            "href" not in attributes.lower() if tag == "a" else attributes.endswith("/")
        ):
            # Anchors without an href and self-closing elements have no effect on the text.
            return
        if len(self._open) > _MAX_DEPTH:
            return

        element = self._open[-1][1]
        classes, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or is_boilerplate:
            name = f"{tag} {classes}"
            sibling_counts = element.child_names
            sibling_counts[name] = sibling_counts.get(name, 0) + 1
            # Layout elements with no class or id differ only by their index among same-name siblings.
            path_hash = _hash(
                name + str(sibling_counts[name]) if name in ("div ", "td ") else name,
                element.role,
            )
            element = Element(
                tag,
                name,
                path_hash,
                self._next_place(),
                element,
                is_boilerplate or tag in _BOILERPLATE_TAGS,
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth][0] != tag:
            depth -= 1
        # Close a misnested inline element without closing the block elements opened inside it.
        misnested = tag not in _BLOCK_TAGS and any(
            name in _BLOCK_TAGS for name, _ in self._open[depth:]
        )
        to_close = slice(depth, depth + 1 if misnested else None)
        for name, _ in self._open[to_close]:
            self._open_tags[name] -= 1
        del self._open[to_close]


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(source: str) -> tuple[str, bool]:
    """Return an element's class and id without serial numbers, and whether it is hidden or boilerplate."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _NON_BOILERPLATE_NAME_PATTERN.sub("", names)
        )
    ]
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    classes = _SERIAL_NUMBER_PATTERN.sub("", attrs.get("class", "")) + attrs.get(
        "id", ""
    ).rstrip(string.digits)
    return _NON_BOILERPLATE_NAME_PATTERN.sub(
        "", classes
    ).strip(), hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
