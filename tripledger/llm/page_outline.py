"""Parse a web page into a tree of block elements and their text runs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# Block-level tags for prose and for page layout. All other tags are treated as inline.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary th ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section table td tr".split()
)
LIST_TAGS = PROSE_TAGS | {"article", "section"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Elements with optional end tags, mapped to (tags they implicitly close, ancestors that limit the scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by tag, or by a keyword in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Words after a qualifier describe an element's contents or topic, not its role, e.g. "has-sidebar", "tag-social".
QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())

# As in browsers, elements nested deeper than this are flattened into their ancestor.
MAX_DEPTH = 128
# Unnamed siblings with the same layout tag stay separate, unless there are more than this many.
MAX_DISTINCT_SIBLINGS = 8

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element. `label` is its tag and the words of its first class or id; `runs` indexes its own text runs."""

    label: tuple[str, str]
    is_furniture: bool = False
    is_repeated: bool = False
    children: list[Element] = field(default_factory=list)
    runs: list[int] = field(default_factory=list)


class TextRun(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int


class Outline(NamedTuple):
    root: Element
    runs: list[TextRun]

    @classmethod
    def of(cls, html: str) -> Outline:
        """Parse HTML, tolerating malformed markup. Repeated siblings are collapsed into one element."""
        parser = _Parser()
        parser.feed(html.removeprefix("\ufeff"))
        parser.close()
        parser.end_run()
        return cls(_collapse_repeated_siblings(parser.blocks[0]), parser.runs)


def _collapse_repeated_siblings(element: Element) -> Element:
    """Merge repeated siblings so the tree structure is independent of the number of paragraphs, items or records."""
    if not element.children:
        return element
    label_counts = Counter(child.label for child in element.children)
    first_by_key, children = {}, []
    for child in element.children:
        tag, name = child.label
        is_collapsible = (
            name
            or tag in LIST_TAGS
            or label_counts[child.label] > MAX_DISTINCT_SIBLINGS
        )
        first = (
            first_by_key.setdefault((child.label, child.is_furniture), child)
            if is_collapsible
            else child
        )
        if first is child:
            children.append(child)
        else:
            first.is_repeated = True
            first.children += child.children
            first.runs += child.runs
    element.children = [_collapse_repeated_siblings(child) for child in children]
    return element


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Element(("body", ""))]
        self.runs: list[TextRun] = []
        self._too_deep = 0
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The inline or non-content tag being skipped, its nesting depth, and counts of the tags open inside it.
        self._skipped = ""
        self._skip_depth = 0
        self._skipped_blocks = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skip_depth:
            self._skip_depth += tag == self._skipped
            self._skipped_blocks[tag] += 1
        elif tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in NON_CONTENT_TAGS or self._is_inline_furniture(tag, attrs):
            self._skipped, self._skip_depth, self._skipped_blocks = tag, 1, Counter()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skip_depth and tag == self._skipped:
            self._skip_depth -= 1
        elif self._skip_depth and self._skipped_blocks[tag]:
            self._skipped_blocks[tag] -= 1
        elif tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._skip_depth = 0
            self.end_run()
            if self._too_deep:
                self._too_deep -= 1
            else:
                self._close({tag}, LAYOUT_TAGS if tag == "p" else ())
            self._in_link = False
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skip_depth:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        if self._pieces:
            if (
                text := b" ".join("".join(self._pieces).encode().split())
                .decode()
                .strip()
            ):
                self.blocks[-1].runs.append(len(self.runs))
                self.runs.append(TextRun(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0

    def _open_block(self, tag: str, attrs: dict) -> None:
        self.end_run()
        if self.blocks[-1].label[0] == "p":
            self.blocks.pop()
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if len(self.blocks) >= MAX_DEPTH:
            self._too_deep += 1
            return
        is_boilerplate = tag in BOILERPLATE_TAGS
        if tag == "header" and any(
            block.label[0] in ("article", "main") for block in self.blocks
        ):
            is_boilerplate = False
        if tag in PROSE_TAGS and tag not in ("ol", "ul"):
            # Heading and paragraph IDs are anchors derived from their text, not part of the layout.
            attrs.pop("id", None)
        names = (attrs.get("class") or attrs.get("id") or "").split()
        name = "-".join(NAME_WORD_PATTERN.findall(names[0])) if names else ""
        element = Element((tag, name), is_boilerplate or _has_boilerplate_attrs(attrs))
        self.blocks[-1].children.append(element)
        self.blocks.append(element)

    def _close(self, tags, boundary_tags) -> None:
        for depth in range(len(self.blocks) - 1, 0, -1):
            tag = self.blocks[depth].label[0]
            if tag in tags:
                del self.blocks[depth:]
            if tag in tags or tag in boundary_tags:
                return

    def _is_inline_furniture(self, tag: str, attrs: list) -> bool:
        if (
            not attrs
            or tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or self.blocks[-1].label[0] == "pre"
        ):
            return False
        return _has_boilerplate_attrs(dict(attrs))


def _has_boilerplate_attrs(attrs: dict) -> bool:
    if not attrs.keys() - {"href"}:
        return False
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    ):
        return True
    names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    return any(map(_is_boilerplate_name, names.split()))


@lru_cache(maxsize=4096)
def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, NAME_WORD_PATTERN.findall(name))
    return not BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda word: word not in QUALIFIER_WORDS, words)
    )
