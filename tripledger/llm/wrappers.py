"""Wrapper induction: infer a site's template from its pages and extract each page's main content.

Page trees are aligned with a growing wrapper tree by simple tree matching; see Yang, "Identifying
Syntactic Differences Between Two Programs" (1991), and Zhai and Liu, "Web Data Extraction Based on
Partial Tree Alignment" (2005). Nodes with constant text belong to the template. Slots with varying
text are content, unless they are mostly links, rotate through a fixed set of texts, or are repeated
records, such as comments, next to the main slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from tripledger.llm.page_outline import PROSE_TAGS, Element, Outline

# A text is constant if it appears on at least this fraction and number of the distinct pages with its slot.
CONSTANT_SHARE, MIN_CONSTANT_PAGES = 0.8, 3
# A slot seen on at least this many pages is rotating if less than this fraction of its text is unique.
MIN_ROTATION_PAGES, MIN_NOVELTY = 8, 0.6
MAX_LINK_DENSITY = 0.5
# A sibling container counts as content if it has at least this fraction of the main container's weight.
MIN_SIBLING_WEIGHT = 1 / 3
ARTICLE_WEIGHT, RECORD_WEIGHT = 20.0, 0.1

CELL_TAGS = frozenset(["table", "tr", "td"])
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))


@dataclass(eq=False)
class Slot:
    """A node of the wrapper tree, with text statistics from the pages aligned to it."""

    label: tuple[str, str]
    is_furniture: bool
    parent: Slot | None
    is_repeated: bool = False
    children: list[Slot] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    link_chars: int = 0

    @property
    def tag(self) -> str:
        return self.label[0]

    @cached_property
    def lineage(self) -> list[Slot]:
        """The slot and its ancestors, nearest first."""
        return [self, *self.parent.lineage] if self.parent else [self]

    @cached_property
    def container(self) -> Slot:
        return next(slot for slot in self.lineage if slot.tag not in PROSE_TAGS)

    @cached_property
    def chars(self) -> int:
        return sum(len(text) * page_count for text, page_count in self.texts.items())

    @cached_property
    def novelty(self) -> float:
        return (
            sum(len(text) for text, page_count in self.texts.items() if page_count == 1)
            / self.chars
        )

    @cached_property
    def constants(self) -> set[str]:
        min_pages = max(MIN_CONSTANT_PAGES, CONSTANT_SHARE * self.pages)
        return {
            text for text, page_count in self.texts.items() if page_count >= min_pages
        }

    @cached_property
    def is_constant(self) -> bool:
        return (
            2 * sum(len(text) * self.texts[text] for text in self.constants)
            > self.chars
        )

    @property
    def is_links(self) -> bool:
        return self.link_chars > MAX_LINK_DENSITY * self.chars

    @property
    def rotates(self) -> bool:
        return self.pages >= MIN_ROTATION_PAGES and self.novelty < MIN_NOVELTY

    @property
    def varies(self) -> bool:
        return not (self.is_constant or self.rotates or self.is_links)

    @cached_property
    def article(self) -> Slot | None:
        return next((slot for slot in self.lineage if slot.tag == "article"), None)

    @cached_property
    def is_record(self) -> bool:
        """Whether the slot is inside a repeated container or structured list item, such as a comment or teaser."""
        containers = (
            slot
            for slot in self.lineage
            if slot.tag not in PROSE_TAGS or slot.tag == "li" and slot.children
        )
        return any(slot.is_repeated and slot.tag != "section" for slot in containers)

    @cached_property
    def weight(self) -> float:
        """Content score from varying prose per page. Constant prose gets a small weight, for duplicate-only sites."""
        prose_score = (
            (self.chars - self.link_chars) * (self.novelty + 0.01) / self.pages
        )
        return prose_score * (
            RECORD_WEIGHT if self.is_record else ARTICLE_WEIGHT if self.article else 1
        )


def match_trees(
    slot: Slot, element: Element
) -> tuple[int, list[tuple[Slot, Element, list]]]:
    """Return the size and child pairs of a maximum matching that preserves ancestry and order.

    The two roots are assumed to match. Each pair includes the matched pairs of its own children.
    """

    def get_match_key(node: Slot | Element) -> tuple:
        return node.label, node.is_furniture

    shared_keys = set(map(get_match_key, slot.children)) & set(
        map(get_match_key, element.children)
    )
    elements = [
        child for child in element.children if get_match_key(child) in shared_keys
    ]
    curr_row: list[tuple[int, list]] = [(1, [])] * (len(elements) + 1)
    for left in (
        child for child in slot.children if get_match_key(child) in shared_keys
    ):
        prev_row, curr_row = curr_row, curr_row[:1]
        for column, right in enumerate(elements):
            cell = max(
                prev_row[column + 1],
                curr_row[column],
                key=lambda candidate: candidate[0],
            )
            if get_match_key(left) == get_match_key(right):
                size, child_pairs = match_trees(left, right)
                if prev_row[column][0] + size > cell[0]:
                    cell = prev_row[column][0] + size, [
                        *prev_row[column][1],
                        (left, right, child_pairs),
                    ]
            curr_row.append(cell)
    return curr_row[-1]


def extract_main_texts(pages: Sequence[Outline]) -> list[str]:
    """Induce a wrapper from the pages of a single site and return each page's main content."""
    root = Slot(("body", ""), False, None)
    aligned_pages, seen_signatures = [], set()
    for page in pages:
        slot_by_run = dict(
            _merge_element(root, page.root, match_trees(root, page.root)[1])
        )
        slots = [slot_by_run[idx] for idx in range(len(page.runs))]
        boilerplate_slots = _find_boilerplate_slots(slots, page)
        runs = [
            (slot, run)
            for slot, run in zip(slots, page.runs)
            if slot not in boilerplate_slots
        ]
        aligned_pages.append([(slot, run.text) for slot, run in runs])
        # Count duplicate pages once so that their article is not classified as constant text.
        signature = tuple((slot, run.text) for slot, run in runs if not run.link_chars)
        for slot in {
            slot
            for slot, _ in runs
            if signature not in seen_signatures or not slot.pages
        }:
            slot.pages += 1
        for slot, run in dict.fromkeys(runs):
            if signature not in seen_signatures or not slot.texts:
                slot.texts[run.text] += 1
                slot.link_chars += run.link_chars
        seen_signatures.add(signature)
    bodies = [_find_body_slot(runs) for runs in aligned_pages]
    # If other pages have articles, treat a template-only page as having no content.
    has_articles = any(body and body.varies for body in bodies)
    return [
        (
            " ".join(_extract_content(runs, body))
            if body and (body.varies or body.article or not has_articles)
            else ""
        )
        for runs, body in zip(aligned_pages, bodies)
    ]


def _merge_element(
    slot: Slot, element: Element, pairs: list
) -> Iterator[tuple[int, Slot]]:
    """Yield (run index, slot) for `element`. Unmatched elements get a new slot after their left sibling's."""
    slot.is_repeated |= element.is_repeated
    yield from ((run_idx, slot) for run_idx in element.runs)
    matches = {right: (left, child_pairs) for left, right, child_pairs in pairs}
    insert_idx = 0
    for child in element.children:
        if child not in matches:
            matches[child] = Slot(child.label, child.is_furniture, slot), []
            slot.children.insert(insert_idx, matches[child][0])
        child_slot, child_pairs = matches[child]
        insert_idx = slot.children.index(child_slot, insert_idx) + 1
        yield from _merge_element(child_slot, child, child_pairs)


def _find_boilerplate_slots(slots: list[Slot], page: Outline) -> set[Slot]:
    """Return the slots marked as boilerplate, ignoring markers on layout slots that wrap most of the page text."""
    markers_by_slot = {
        slot: [ancestor for ancestor in slot.lineage if ancestor.is_furniture]
        for slot in slots
    }
    char_counts = Counter()
    total_chars = sum(len(run.text) for run in page.runs)
    for slot, run in zip(slots, page.runs):
        for marker in markers_by_slot[slot]:
            char_counts[marker] += len(run.text)
    ignored_markers = {
        node
        for node in _find_layout_slots(markers_by_slot)
        if 2 * char_counts[node] > total_chars
    }
    return {
        slot
        for slot, markers in markers_by_slot.items()
        if not ignored_markers.issuperset(markers)
    }


def _find_layout_slots(markers_by_slot: dict[Slot, list[Slot]]) -> set[Slot]:
    """Return the slots enclosing the headline or `main` element, and any form wrapping the whole page and its menus."""
    headlines = [slot for slot in markers_by_slot if slot.tag == "h1"]
    main_slots = {
        ancestor
        for slot in markers_by_slot
        for ancestor in slot.lineage
        if ancestor.tag == "main"
    }
    layout_slots = {
        ancestor
        for landmark in [*headlines[-1:], *main_slots]
        for ancestor in landmark.lineage
    }
    if all(markers_by_slot.values()):
        layout_slots |= {
            chain[-1]
            for chain in markers_by_slot.values()
            if len(chain) > 1 and chain[-1].tag == "form"
        }
    return layout_slots


def _compute_container_weights(runs: list[tuple[Slot, str]]) -> Counter[Slot]:
    weights = Counter()
    for slot in dict(runs):
        weights[slot.container] += slot.weight
    return weights


def _find_body_slot(runs: list[tuple[Slot, str]]) -> Slot | None:
    """Return the highest-weighted slot in the page's highest-weighted container."""
    weights = _compute_container_weights(runs)
    return max(
        dict(runs),
        key=lambda slot: (weights[slot.container], slot.weight),
        default=None,
    )


def _find_content_regions(runs: list[tuple[Slot, str]], main: Slot) -> set[Slot]:
    """Return the main container's enclosing article, falling back to the container and its similar siblings."""
    if main.article:
        return {main.article}
    weights = _compute_container_weights(runs)
    min_weight = MIN_SIBLING_WEIGHT * weights[main]
    siblings = (slot for slot in weights if slot.parent is main.parent)
    # A childless container is a single paragraph on a site that marks up paragraphs as containers.
    return {
        slot
        for slot in siblings
        if weights[slot] >= min_weight or slot.label == main.label and not main.children
    }


def _extract_content(runs: list[tuple[Slot, str]], body: Slot) -> Iterator[str]:
    """Yield the non-template text from the headline to the end of the body's content regions."""
    main = body.container
    regions = _find_content_regions(runs, main)
    region_indices = [
        idx
        for idx, (slot, _) in enumerate(runs)
        if not regions.isdisjoint(slot.lineage)
    ]
    last_main_idx = max(idx for idx in region_indices if runs[idx][0].container is main)
    headline_indices = [
        idx
        for idx, (slot, _) in enumerate(runs[:last_main_idx])
        if slot.tag == "h1" and slot.novelty
    ]

    for idx in range(
        min([region_indices[0], *headline_indices[-1:]]), region_indices[-1] + 1
    ):
        slot, text = runs[idx]
        is_prose = slot is body or slot.tag in CELL_TAGS and main in slot.lineage
        is_prose |= (
            slot.tag == "h1"
            or slot.tag in HEADING_TAGS
            and (idx < last_main_idx or slot.container is main)
        )
        is_prose |= slot.container is main and not slot.label[1] and not slot.is_links
        is_aside = (
            slot.is_links or slot.rotates or slot.is_record and idx > last_main_idx
        )
        # If the body itself is constant, the pages are versions of the same article.
        is_template = (
            text in slot.constants
            and not body.is_constant
            and not (slot.article and slot.tag == "h1")
        )
        if not is_template and (is_prose or not is_aside):
            yield text
