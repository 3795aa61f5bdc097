"""Parse a page of possibly malformed HTML into elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Block-level HTML elements: those that hold prose, and those that contain other elements.
PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main"
    " menu nav ol section summary table td th tr ul".split()
)

# Elements whose content is never rendered as page text.
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|noscript|template|textarea|iframe|svg|select|button"
)

# Elements with optional end tags: start tag -> (tags it closes, ancestors that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `names` holds the words in its class, id and role, without digits.

    Elements of a site that share a `path` map to the same style tree node.
    """

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    path: int
    children: list["Element"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked_chars: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page: its elements (parents before children) and its (element, text) blocks."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def parse_page(markup: str, site: int) -> Page:
    """Parse any string as HTML, decoding entities and collapsing whitespace in each text block."""
    builder, offset = _TreeBuilder(site), 0
    for match in _MARKUP_RE.finditer(markup):
        if match.start() > offset:
            builder.add_text(markup[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if tag:
            builder.add_tag(tag.lower(), attributes, bool(closing))
    builder.add_text(markup[offset:])
    builder.end_block()
    return builder.page


def _parse_element_names(attributes: str) -> tuple[str, ...]:
    names = set()
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            names.update(part.lower() for part in _NAME_PARTS_RE.findall(value))
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.add("[hidden]")
    return tuple(sorted(names))


class _TreeBuilder:
    def __init__(self, site: int) -> None:
        root = Element("body", (), None, site % 2**64)
        self.page = Page([root], [])
        self._current = root
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, str]] = Counter()
        self._parts: list[str] = []
        self._in_link = False

    def add_text(self, text: str) -> None:
        text = html.unescape(text) if len(text) < 4000 else _safe_unescape(text)
        self._parts.append(text)
        if self._in_link:
            self._current.linked_chars += len(text.strip())

    def add_tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
            self._close(tag) if closing else self._open(tag, attributes)
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._current.texts.append(text)
                self.page.blocks.append((self._current, text))
            self._parts.clear()

    def _open(self, tag: str, attributes: str) -> None:
        if (
            self._current.tag == "p"
            or self._current.tag in _HEADING_TAGS
            and tag in PROSE_TAGS
        ):
            self._close(self._current.tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            element = self._current
            while (
                element.parent
                and element.tag not in tags_to_close
                and element.tag not in scope_tags
            ):
                element = element.parent
            if element.tag in tags_to_close:
                self._close(element.tag)

        parent = self._current
        names = _parse_element_names(attributes) if attributes else ()
        style = " ".join((tag, *names))
        # Prose siblings with the same style share a node; containers are also keyed by position.
        if tag in CONTAINER_TAGS:
            self._siblings[parent, style] += 1
            style += f" {self._siblings[parent, style]}"
        self._current = Element(
            tag, names, parent, xxhash.xxh3_64_intdigest(style, parent.path)
        )
        parent.children.append(self._current)
        self.page.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link = False
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, replacing oversized numeric character references first.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return html.unescape(re.sub(r"&#[0-9]{1000,}+;?", "�", text))
