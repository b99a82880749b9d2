"""Detect page regions from markup and structure, as input to the block classifier.

Every element is assigned a zone. `content` and `boilerplate` are identified by tags and names.
`furniture` has no such markup but is structured like a comment thread, a teaser list, a link box
or a sign-up box. Everything else is `plain`.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

from starsift.llm.page_blocks import Block, Element, Page

# Tags and keywords in class names, ids and ARIA roles, grouped by the page region they indicate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd li ol p pre ul".split())
_ENTRY_TAGS = frozenset("article div li section".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_COMMENT_WORDS = frozenset(
    """comment commentlist comments discussion disqus reactions replies reply respond
    responses""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay
    pager pagination popular popup promo rail recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget""".split()
)
_NOTICE = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies?|copyright|log in|newsletter|posted by"
    r"|privacy policy|read more|share this|sign (?:in|up)|sponsored|subscribe|terms of)\b",
    re.IGNORECASE,
)
# Full-line captions that introduce comments, adverts and recommendations.
_CAPTION = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments?|replies|responses)(?: \(\d+\))?"
    r"|leave a (?:comment|reply)|advertisements?|sponsored(?: content| links)?|share this(?: \w+)?"
    r"|(?:more|related) (?:articles|posts|stories)|you (?:may|might) also like):?",
    re.IGNORECASE,
)
# Names such as `has-sidebar` describe a layout or a topic, not the element itself.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"(?<![A-Za-z0-9])[A-Za-z][a-z]++|[A-Z][a-z]++|[A-Z]{2,}+")

_NON_CONTENT_ZONES = ("boilerplate", "furniture")
_LABEL_CHARS = 60
_OPENING_CHARS = 80
_NOTICE_CHARS = 250
_BOX_CHARS = 400
_MENU_LINKS = 3
_CUE_FACTOR = 4


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> str:
    """Classify an element by tag and names. A `suspect` may be boilerplate or a page wrapper."""
    words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
    if tag in ("html", "body"):
        return "plain"
    if tag in _BOILERPLATE_TAGS or words & _COMMENT_WORDS and tag != "main":
        return "boilerplate"
    if tag == "form" or words & _BOILERPLATE_WORDS and tag != "main":
        return "suspect"
    if tag == "header" or "header" in words:
        return "plain" if words & (_CONTENT_WORDS - {"main"}) else "header"
    return (
        "content" if tag in ("article", "main") or words & _CONTENT_WORDS else "plain"
    )


def is_boilerplate_notice(block: Block) -> bool:
    """Return whether a block is short and mentions cookies, copyright, subscribing or similar."""
    return len(block.text) < _NOTICE_CHARS and bool(_NOTICE.search(block.text))


def _is_label(block: Block) -> bool:
    return len(block.text) < _LABEL_CHARS and not block.ends_sentence


def _contains_any_block(element: Element, block_indices: list[int]) -> bool:
    """Return whether an element contains any of `block_indices`, which must be sorted ascending."""
    return bisect_left(block_indices, element.first) < bisect_left(
        block_indices, element.stop
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class Regions:
    """The `zones` of a page's elements, and the indices of its `main` blocks and its `headline`."""

    def __init__(self, page: Page):
        self._blocks, (self._root, *self._elements) = page.blocks, page.elements
        self._prose_before = [0, *accumulate(block.prose for block in page.blocks)]
        self._links_before = [0, *accumulate(block.is_link for block in page.blocks)]
        headings = {
            i: b for i, b in enumerate(page.blocks) if b.element.tag in _HEADING_TAGS
        }
        self._titles = [
            i
            for i, block in headings.items()
            if 2 * len(block.text) > len(page.title) and block.text in page.title
        ]
        self._headlines = sorted(
            {
                *self._titles,
                *(i for i, block in headings.items() if block.element.tag == "h1"),
            }
        )
        self._story = self._find_story()
        self.zones = self._announced_zones()
        self._mark_furniture()
        self.main, self.headline = self._find_main()

    def _prose(self, element: Element) -> float:
        return self._prose_before[element.stop] - self._prose_before[element.first]

    def _links(self, span: range) -> int:
        return self._links_before[span.stop] - self._links_before[span.start]

    def _inside(self, block_indices: range | list[int]) -> list[int]:
        """Filter out the indices of blocks in the `boilerplate` and `furniture` zones."""
        return [
            i
            for i in block_indices
            if self.zones[self._blocks[i].element] not in _NON_CONTENT_ZONES
        ]

    def _find_story(self) -> Element | None:
        """Return the longest article containing a headline, or the only article if it is empty."""
        excluded, articles = set(), []
        for element in self._elements:
            if element.tag in _BOILERPLATE_TAGS or element.parent in excluded:
                excluded.add(element)
            elif element.tag == "article":
                articles.append(element)
        if len(articles) == 1 and not articles[0].span:
            return articles[0]
        headlines = [
            i for i in self._titles or self._headlines if not self._blocks[i].is_link
        ]
        return max(
            (a for a in articles if _contains_any_block(a, headlines)),
            key=self._prose,
            default=None,
        )

    def _announced_zones(self) -> dict[Element, str]:
        """Assign each element a zone based on its own markup and that of its ancestors.

        The main article and its ancestors are never boilerplate, regardless of their names.
        """
        containers = [
            e for e in self._elements if e.tag in ("article", "main") and e.span
        ]
        containers = [
            e.first for e in containers if e.tag == "main" or len(containers) == 1
        ]
        landmarks = sorted(self._headlines + containers)
        article_path = set(_iter_self_and_ancestors(self._story))
        paragraph_parents = {
            element.parent for element in self._elements if element.tag == "p"
        }
        zones = {self._root: "plain"}
        for element in self._elements:
            kind = _classify_element(element.tag, element.names)
            parent_zone = zones[element.parent]
            if element in article_path:
                kind = (
                    "content"
                    if kind == "content" or element is self._story
                    else "plain"
                )
            elif kind == "header":
                titles = (
                    self._headlines
                    if element.parent in paragraph_parents
                    else self._titles
                )
                is_content_header = _contains_any_block(
                    element, titles
                ) and not self._links(element.span)
                kind = (
                    "plain"
                    if parent_zone == "content" or is_content_header
                    else "boilerplate"
                )
            elif kind == "suspect":
                is_container = (
                    _contains_any_block(element, landmarks)
                    or element.tag == "form"
                    and not landmarks
                )
                wraps_page = is_container and 2 * self._prose(element) > self._prose(
                    self._root
                )
                kind = "plain" if wraps_page else "boilerplate"
            zones[element] = (
                parent_zone if kind == "plain" or parent_zone == "boilerplate" else kind
            )
        return zones

    def _is_box(self, element: Element, code_indices: list[int]) -> bool:
        """Return whether an element is captioned boilerplate, a labelled link list or a small form."""
        first = self._blocks[element.first]
        is_small = self._prose(element) < _BOX_CHARS
        if len(first.text) < _LABEL_CHARS and _CAPTION.fullmatch(first.text):
            return is_small or first.element.tag in _HEADING_TAGS
        if _is_label(first) and not first.is_link:
            if self._links(element.span) == len(element.span) - 1 >= _MENU_LINKS:
                return True
        is_form = element.has_control and element.tag not in PROSE_TAGS
        return is_form and is_small and not _contains_any_block(element, code_indices)

    def _is_entry(self, element: Element) -> bool:
        """Return whether an element looks like a comment or teaser: text with a byline or a link."""
        if element.tag not in _ENTRY_TAGS or len(element.span) < 2:
            return False
        first = self._blocks[element.first]
        last = self._blocks[element.stop - 1]
        if first.element.tag in _HEADING_TAGS:
            return element.tag == "article" and (first.is_link or last.is_link)
        has_byline = _is_label(first) and first.element.tag not in PROSE_TAGS | {
            "td",
            "th",
            "dt",
        }
        has_link = first.is_link or last.is_link and _is_label(last)
        return has_link or has_byline and first.element is not last.element

    def _mark_furniture(self) -> None:
        """Mark boxes and repeated entries as `furniture`, unless they contain a headline or lead text."""
        text_indices = [
            i for i in self._inside(self._root.span) if not self._blocks[i].is_link
        ]
        text_indices = [
            i for i in text_indices if not is_boilerplate_notice(self._blocks[i])
        ]
        headlines = set(self._inside(self._headlines))
        prose_indices = sorted(
            {*headlines, *(i for i in text_indices if not _is_label(self._blocks[i]))}
        )
        lead_indices = [
            current
            for previous, current in pairwise(prose_indices)
            if previous in headlines
        ]
        protected = sorted(
            [*headlines, *(lead_indices or prose_indices[:1] or text_indices)]
        )
        code_indices = [
            i for i, block in enumerate(self._blocks) if block.element.tag == "pre"
        ]
        candidates = [
            e for e in self._elements if e.span and self.zones[e] != "boilerplate"
        ]
        last_paragraph = {e.parent: e.first for e in candidates if e.tag == "p"}
        sibling_groups = defaultdict(list)
        for element in filter(self._is_entry, candidates):
            sibling_groups[element.family].append(element)
        flagged = {
            e
            for e in candidates
            if not _contains_any_block(e, protected) and self._is_box(e, code_indices)
        }
        for group in sibling_groups.values():
            # Steps and profiles within an article have the same structure, but paragraphs follow them.
            is_trailing = last_paragraph.get(group[0].parent, -1) < group[0].first
            if (
                len(group) > 1
                and is_trailing
                and not any(_contains_any_block(entry, protected) for entry in group)
            ):
                flagged.update(group)
        for element in candidates:
            if element in flagged or self.zones[element.parent] == "furniture":
                self.zones[element] = "furniture"

    def _densest_holder(self, search_root: Element) -> Element:
        """Return the element directly containing the most prose, weighted by markup and headline cues.

        Text in a single-block wrapper counts towards the enclosing container.
        """
        containers = {self._root: self._root}
        for element in self._elements:
            is_standalone = (
                len(element.span) > 1
                or _classify_element(element.tag, element.names) == "content"
            )
            is_container = (
                is_standalone
                and element.tag not in PROSE_TAGS
                or element is search_root
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        prose_chars = Counter()
        cues = Counter()
        headline_container = None
        headlines = set(self._headlines)
        for block_index in self._inside(search_root.span):
            block = self._blocks[block_index]
            element = containers[block.element]
            prose_chars[element] += block.prose
            if block_index in headlines:
                headline_container = element
                cues[element] = max(cues[element], element.span != self._root.span)
            elif headline_container and not is_boilerplate_notice(block):
                # A short sentence below a headline and next to a menu is a site tagline.
                follows_headline = (
                    element is headline_container
                    and self._links(element.span) < _MENU_LINKS
                )
                if (
                    block.prose >= _OPENING_CHARS
                    or follows_headline
                    and block.ends_sentence
                ):
                    cues[element], headline_container = (
                        1 + (element is headline_container),
                        None,
                    )

        def score_element(element: Element) -> float:
            markup_cues = (self.zones[element] == "content") + (
                element.tag == "article"
            )
            return prose_chars[element] * _CUE_FACTOR ** (cues[element] + markup_cues)

        return max(prose_chars, key=score_element, default=search_root)

    def _is_section(self, element: Element, headlines: list[int]) -> bool:
        """Return whether the text continues in siblings with the same markup.

        If one of the siblings is a menu, they are treated as layout columns instead.
        """
        siblings = [
            other
            for other in self._elements
            if other.span and other.family == element.family
        ]
        if len(siblings) < 2 or any(
            2 * self._links(other.span) > len(other.span) for other in siblings
        ):
            return False
        if element.names or element.tag == "section":
            return True
        has_shared_headline = any(
            self._blocks[i].element.parent is element.parent for i in headlines
        )
        first_block_tags = {self._blocks[other.first].element.tag for other in siblings}
        parent_is_subregion = element.parent.span != self._root.span
        return (
            has_shared_headline
            and parent_is_subregion
            and first_block_tags <= {"p", "h2"}
        )

    def _find_main(self) -> tuple[range, int | None]:
        """Return the block range around the densest prose and the headline index in or before it.

        The range expands to an enclosing article or, failing that, to an enclosing `content`
        element that contains the headline.
        """
        main_elements = (
            e for e in self._elements if e.tag == "main" and self.zones[e] == "content"
        )
        search_root = self._story or next(
            filter(self._prose, main_elements), self._root
        )
        best, headlines = self._densest_holder(search_root), self._inside(
            self._headlines
        )
        if best is not search_root and self._is_section(best, headlines):
            best = best.parent
        inner_headlines = [i for i in headlines if i in best.span]
        headline = (
            min(inner_headlines)
            if inner_headlines
            else max((i for i in headlines if i < best.first), default=-1)
        )
        content_ancestors = [
            element
            for element in _iter_self_and_ancestors(best)
            if self.zones[element] == "content"
        ]
        candidates = [
            element for element in content_ancestors if element.tag == "article"
        ]
        candidates += [
            element for element in content_ancestors if headline in element.span
        ]
        main_span = (candidates[0] if candidates else best).span
        if headline < 0 or not main_span:
            return main_span, None
        # A headline followed by a menu and then text with its own heading is the site name.
        starts_with_heading = self._blocks[main_span.start].element.tag in _HEADING_TAGS
        is_site_name = (
            starts_with_heading
            and self._links(range(headline, main_span.start)) >= _MENU_LINKS
        )
        return main_span, None if is_site_name else headline
