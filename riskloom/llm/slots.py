"""Match a page against its host's template and extract the main content from the article's slot."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from riskloom.llm.markup import PROSE_TAGS, TextBlock, Element, Page

# Score multipliers for slots inside <article> or <main>, and for slots directly after a headline.
_LANDMARK_BONUS, _HEADLINE_BONUS = 5, 3
_MENU_LINK_SHARE = 0.75
# Below this share of variable prose, a host's pages are duplicates and no template can be inferred.
_MIN_VARIABLE_SHARE = 0.1


class TokenOccurrence(NamedTuple):
    """A token on one page. ``slot`` is an element's own role, or the role of a text block's enclosing slot."""

    token: int
    slot: int
    parent: int
    place: int
    count: int
    prose: int


class TemplateToken(NamedTuple):
    """A template token. For a slot, ``variable`` and ``constant`` are mean prose character counts."""

    token: int
    parent: int
    variable: float
    constant: float
    repeats: bool


# A template's equivalence classes, parents before children, each with its tokens in document order.
Template = Sequence[Sequence[TemplateToken]]


class PageLayout:
    """A page's text layout: each element's enclosing ``slot`` and the boilerplate elements (``furniture``)."""

    def __init__(self, page: Page):
        self.page = page
        self.chars = Counter()
        self.link_chars = Counter()
        self.landmarks = defaultdict(set)
        for block in page.blocks:
            self.chars[block.element] += len(block.text)
            self.link_chars[block.element] += block.link_chars
        self.own_blocks = Counter(block.element for block in page.blocks)
        for element in page.elements[:0:-1]:
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]
            if element.tag in ("article", "h1", "main"):
                self.landmarks[element].add(element.tag)
            if element in self.landmarks:
                self.landmarks[element.parent] |= self.landmarks[element]

        root = page.elements[0]
        self.slot = {root: root}
        self.landmark = {root: None}
        self.furniture = set()
        self.in_series = set()
        for element in page.elements[1:]:
            parent = element.parent
            self.landmark[element] = (
                element if element.tag in ("article", "main") else self.landmark[parent]
            )
            if parent.child_names[element.name] > 1:
                self.in_series.add(element)
            self.slot[element] = (
                self.slot[parent] if self._is_prose(element) else element
            )
            if (
                parent in self.furniture
                or element.marked
                and not self._frames_article(element)
            ):
                self.furniture.add(element)

    def _is_prose(self, element: Element) -> bool:
        """Return whether an element is part of the surrounding text rather than a layout container."""
        if element.tag == "td":
            return not element.child_names and self.own_blocks[element] <= 1
        wraps_paragraph = (
            element.child_names == {"p ": 1} and not self.own_blocks[element]
        )
        is_text_like = (
            element.tag == "section" or wraps_paragraph or not element.child_names
        )
        return element.tag in PROSE_TAGS or is_text_like and element in self.in_series

    def _frames_article(self, element: Element) -> bool:
        """Return whether a marked element is the article's header or a wrapper around it, such as a form."""
        inner_tags = self.landmarks.get(element, ())
        landmark = self.landmark[element.parent]
        if element.tag == "header":
            is_near_content = landmark is not None or "p " in element.parent.child_names
            return (
                "h1" in inner_tags
                and is_near_content
                or landmark is not None
                and landmark.tag == "article"
            )
        has_most_text = 2 * self.chars[element] > self.chars[self.page.elements[0]]
        return (
            "main" in inner_tags
            or "h1" in inner_tags
            and ("article" in inner_tags or has_most_text)
        )

    def prose(self, block: TextBlock) -> int:
        return (
            0 if block.element in self.furniture else len(block.text) - block.link_chars
        )

    def is_menu(self, block: TextBlock) -> bool:
        container = block.element.parent if block.element.tag == "li" else block.element
        may_be_menu = block.element.tag == "li" or block.element.tag not in PROSE_TAGS
        return (
            may_be_menu
            and self.link_chars[container] > _MENU_LINK_SHARE * self.chars[container]
        )

    def sightings(self) -> list[TokenOccurrence]:
        """Return one record per distinct token on the page, covering element roles and text blocks."""
        first_seen = {}
        counts = Counter()
        prose_chars = Counter()
        for element in self.page.elements:
            first_seen.setdefault(
                element.role,
                (element.role, (element.parent or element).role, element.place),
            )
            counts[element.role] += 1
        for block in self.page.blocks:
            slot = self.slot[block.element].role
            first_seen.setdefault(block.token, (slot, slot, block.place))
            counts[block.token] += 1
            prose_chars[block.token] += self.prose(block)
            prose_chars[slot] += self.prose(block)
        return [
            TokenOccurrence(token, *location, counts[token], prose_chars[token])
            for token, location in first_seen.items()
        ]


def match_template(template: Template, page: Page) -> dict[int, TemplateToken]:
    """Return the tokens of classes that match the page: complete, in order and under the root or a match."""
    positions = {block.token: block.place for block in reversed(page.blocks)}
    positions |= {element.role: element.place for element in reversed(page.elements)}
    matched, root = {}, page.elements[0].role
    for members in template:
        member_positions = [positions.get(member.token) for member in members]
        is_ordered = None not in member_positions and all(
            prev < curr for prev, curr in pairwise(member_positions)
        )
        if is_ordered and (members[0].parent == root or members[0].parent in matched):
            matched |= {member.token: member for member in members}
    return matched


def extract_main_text(page: Page, template: Template) -> str:
    """Extract text from the slot with the most variable prose, removing template boilerplate."""
    layout, matched = PageLayout(page), match_template(template, page)
    variable_chars = sum(member.variable for member in matched.values())
    if variable_chars < _MIN_VARIABLE_SHARE * (
        variable_chars + sum(member.constant for member in matched.values())
    ):
        matched = {}

    blocks = [
        b
        for b in page.blocks
        if b.element not in layout.furniture and not layout.is_menu(b)
    ]
    slot = _find_main_slot(layout, blocks, matched)
    content_elements = _with_descendants(
        page, _find_article_roots(layout, slot, blocks)
    )
    content_elements -= _with_descendants(
        page, _find_trailing_records(layout, slot, blocks, matched)
    )
    content_blocks = [block for block in blocks if block.element in content_elements]
    if content_blocks and not any(
        block.element.tag == "h1" for block in content_blocks
    ):
        headlines = [
            block
            for block in blocks
            if block.element.tag == "h1" and block.place < content_blocks[0].place
        ]
        content_blocks = headlines[-1:] + content_blocks

    # A mostly constant article means the host serves versions of the same text, so keep it intact.
    content_tokens = {
        matched[element.role] for element in content_elements if element.role in matched
    }
    if sum(member.variable - member.constant for member in content_tokens) > 0:
        content_blocks = [
            block for block in content_blocks if block.token not in matched
        ]
    return "\n".join(block.text for block in content_blocks)


def _find_main_slot(
    layout: PageLayout,
    blocks: Sequence[TextBlock],
    matched: Mapping[int, TemplateToken],
) -> Element:
    """Return the best slot, scored by variable prose on this page and, for template slots, across the host."""
    variable_chars = Counter()
    for block in blocks:
        if block.token not in matched:
            variable_chars[layout.slot[block.element]] += layout.prose(block)

    roles_after_headline = {
        layout.slot[next_block.element].role
        for block, next_block in pairwise(
            block for block in blocks if block.token not in matched
        )
        if block.element.tag == "h1"
    }

    def score_slot(slot: Element) -> float:
        score = variable_chars[slot]
        if slot.role in matched and (score or not layout.link_chars[slot]):
            score = (score + matched[slot.role].variable) / 2
        score *= _LANDMARK_BONUS if layout.landmark[slot] else 1
        return score * (_HEADLINE_BONUS if slot.role in roles_after_headline else 1)

    return max(
        (
            slot
            for slot in dict.fromkeys(layout.slot.values())
            if slot not in layout.furniture
        ),
        key=score_slot,
    )


def _find_article_roots(
    layout: PageLayout, slot: Element, blocks: Sequence[TextBlock]
) -> set[Element]:
    """Return the enclosing article, or else all same-role slots plus the parent if it adds only prose."""
    landmark = layout.landmark[slot]
    parent = slot.parent
    if landmark and landmark.tag == "article":
        return {landmark}
    slot_elements = _with_descendants(
        layout.page, {e for e in layout.page.elements if e.role == slot.role}
    )
    if parent is None or parent.parent is None:
        return slot_elements
    other_elements = _with_descendants(layout.page, {parent}) - slot_elements
    adds_only_prose = all(
        layout.slot[block.element] is parent
        for block in blocks
        if block.element in other_elements
    )
    return slot_elements | {parent} if adds_only_prose else slot_elements


def _find_trailing_records(
    layout: PageLayout,
    slot: Element,
    blocks: Sequence[TextBlock],
    matched: Mapping[int, TemplateToken],
) -> set[Element]:
    """Return containers of repeated records, such as comments or teasers, after the slot's last paragraph."""
    positions = [
        block.place for block in blocks if layout.slot[block.element].role == slot.role
    ]
    return {
        element.parent
        for element in dict.fromkeys(layout.slot.values())
        if positions and element.parent and element.parent.place > positions[-1]
        if element in layout.in_series
        or element.role in matched
        and matched[element.role].repeats
    }


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements
