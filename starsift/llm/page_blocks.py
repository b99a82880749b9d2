"""Parse a web page into visible text blocks and an element tree in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_CONTROL_TAGS = frozenset("button input select".split())
_IMPLICIT_CLOSE_RULES = {
    "main": ("header", "nav"),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Every alternative also matches unterminated markup, which avoids rescanning the input.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <[!?][^>]*+>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)>
      (?P<inside>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_ADVERT_NAME = re.compile(
    r"(?<![a-z0-9])(ads?|advert[a-z]*|sponsor[a-z]*)(?![a-z0-9])", re.I
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `names` concatenates its class, id, role and itemprop attributes.

    It spans the block indices `[first, stop)`. `has_control` is true if it contains a form control.
    """

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    first: int = 0
    stop: int = 0
    has_control: bool = False

    @property
    def span(self) -> range:
        return range(self.first, self.stop)

    @property
    def family(self) -> tuple:
        """The grouping key for siblings with the same tag and names."""
        return self.parent, self.tag, self.names


@dataclass(slots=True)
class Block:
    """A run of text. `steps` is its distance from the previous block, in tree edges."""

    text: str
    element: Element
    link_share: float
    steps: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)

    @property
    def is_link(self) -> bool:
        return self.link_share > 0.5

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?…。"


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Parse a tag's attributes into `(names, is_hidden, has_href)`."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(filter(None, map(values.get, ("class", "id", "role", "itemprop"))))
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return (
        names,
        is_hidden or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
        "href" in values,
    )


class Page:
    """A parsed HTML page: its `title`, and its `blocks` and block-level `elements` in document order.

    Unclosed tags are closed with their parent. Unmatched end tags are ignored, except that `</p>`
    and `</br>` end a block as they do in a browser.
    """

    def __init__(self, html: str):
        self._element = Element("", "", None, 0)
        self.title, self.elements, self.blocks = "", [self._element], []
        self._open, self._open_counts = [], Counter()
        self._parts = []
        self._link_chars = 0
        self._anchor_links = False
        self._unread = self._shallowest = 0
        position = 0
        for match in _MARKUP.finditer(html):
            if position < match.start():
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
            elif not self.title and (match["raw"] or "").lower() == "title":
                self.title = " ".join(_decode_entities(match["inside"]).split())
        self._add_text(html[position:])
        while self._open:
            self._end(self._open[-1][0])
        self._end_block()
        self._element.stop = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if self._unread:
            return
        self._parts.append(text := _decode_entities(text))
        if self._open_counts["a"] and self._anchor_links:
            self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._unread or not self._parts:
            return
        if text := " ".join("".join(self._parts).removeprefix("\ufeff").split()):
            depth = self._element.depth
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            tree_distance = previous_depth + depth - 2 * self._shallowest
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(Block(text, self._element, link_density, tree_distance))
            self._shallowest = depth
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS and "hidden" not in attributes:
            self._element.has_control = True
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        names, is_hidden, has_href = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
            ):
                self._end(self._element.tag)
            self._end_block()
            parent = self._element
            self._element = Element(
                tag, names, parent, parent.depth + 1, len(self.blocks)
            )
            self.elements.append(self._element)
        elif tag == "a":
            self._end("a")
            self._anchor_links = has_href
        is_skipped = (
            is_hidden
            or tag in _SKIPPED_TAGS
            or not is_block
            and bool(_ADVERT_NAME.search(names))
        )
        self._open.append((tag, is_skipped))
        self._open_counts[tag] += 1
        self._unread += is_skipped

    def _end(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open_counts[tag]:
            self._end_block()
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, is_skipped = self._open.pop()
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._element.stop = len(self.blocks)
                self._element.parent.has_control |= self._element.has_control
                self._element = self._element.parent
                self._shallowest = min(self._shallowest, self._element.depth)
            self._open_counts[closed_tag] -= 1
            self._unread -= is_skipped
