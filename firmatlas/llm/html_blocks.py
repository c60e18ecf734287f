"""Segment a web page into a flat list of text blocks and compute numeric features for each.

The word counts and link densities of a block and its neighbours are the features from Kohlschütter,
Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010). They cannot distinguish a
long reader comment from an article paragraph, so three structural features encode the block's location.
"""

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# Tags grouped by their effect on text extraction: raw text, void, not rendered as text, or block-level.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags and class/id/role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion"
    " disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " paywall popup promo recommended related replies reply respond responses search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar trending widget widgets".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Maximum distance in blocks from a headline to its body text, allowing for a byline, summary, etc.
_MAX_HEADLINE_DISTANCE = 4

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class BlockFeatures(NamedTuple):
    """Classifier features for one block. Link density is the fraction of characters inside links.

    ``furniture`` is 1 inside a boilerplate element, such as a menu, footer, advert or comment.
    ``article`` is 2 inside an article element, 1 inside an element with an article-like name, -1 outside
    these, and 0 if the page has neither. ``core`` is 1 inside the main content (the run of paragraphs with
    the most non-link text), -1 outside it, and 0 inside it if no element separates it from the rest of the page.
    """

    furniture: int
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    article: int
    core: int
    headline: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = field(default=None, repr=False)
    classes: str = ""
    names: frozenset[str] = frozenset()
    unseen: bool = False
    linked: bool = False
    headline: bool = False
    # The nearest block-level element and the nearest container, among this element and its ancestors.
    block: "_Element | None" = field(default=None, repr=False)
    container: "_Element | None" = field(default=None, repr=False)
    # Populated after the whole page has been parsed.
    prose: float = 0.0
    holds_headline: bool = False
    holds_main: bool = False
    furniture: bool = False
    article_rank: int = 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)


_SENTINEL_BLOCK = _Block("", 0, 0.0, None)


def extract_text_blocks(page: str) -> list[tuple[str, BlockFeatures]]:
    """Return the visible text and features of every block in a page, in document order.

    Character references are decoded, and runs of whitespace and line breaks collapse to one space.
    Malformed markup is tolerated as in a browser, and parsing takes time linear in the page length.
    """
    parser = _PageParser()
    blocks = parser.read(page)
    _propagate_region_flags(parser.elements, blocks)
    best_rank = max(
        (block.element.article_rank for block in blocks if not block.element.furniture),
        default=0,
    )
    main_content_range, is_delimited = _find_main_content(blocks, best_rank)

    blocks_with_features = []
    padded = [_SENTINEL_BLOCK, *blocks, _SENTINEL_BLOCK]
    for index in range(len(blocks)):
        previous_block, block, next_block = padded[index : index + 3]
        element = block.element
        features = BlockFeatures(
            int(element.furniture),
            *(block.link_density, block.words),
            *(previous_block.link_density, previous_block.words),
            *(next_block.link_density, next_block.words),
            article=best_rank if element.article_rank >= best_rank else -1,
            core=int(is_delimited) if index in main_content_range else -1,
            headline=int(element.headline),
        )
        blocks_with_features.append((block.text, features))
    return blocks_with_features


class _PageParser:
    """Tracks the stack of open elements and collects the text between block boundaries."""

    def __init__(self):
        root = _Element("body")
        root.block = root.container = root
        self.elements = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._blocks: list[_Block] = []
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._longest_piece = (0, root)

    def read(self, page: str) -> list[_Block]:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(page):
            if markup.start() > position:
                self._text(page[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(page[position:])
        self._end_block()
        return self._blocks

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        if "&" in text:
            text = html.unescape(
                _NUMERIC_ENTITY_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
        self._pieces.append(text)
        if element.linked:
            self._linked_characters += len("".join(text.split()))
        if len(text.strip()) > self._longest_piece[0]:
            self._longest_piece = (len(text.strip()), element)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].block.tag == "p":
                self._end("p")
            if self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].block.tag)
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in _NON_TEXT_TAGS
            and attributes.endswith("/")
        ):
            return

        parent = self._open[-1]
        classes, name_tokens, is_hidden, has_href = _parse_attributes(attributes)
        element = _Element(tag, parent, classes, name_tokens)
        element.unseen = parent.unseen or is_hidden or tag in _NON_TEXT_TAGS
        element.linked = parent.linked or tag == "a" and has_href
        element.headline = parent.headline or tag == "h1"
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        if words:
            text = " ".join(words)
            length, element = self._longest_piece
            # Attribute the block to an inline element only if that element contains all of its text.
            element = element if length >= len(text) else element.block
            link_density = self._linked_characters / sum(map(len, words))
            self._blocks.append(_Block(text, len(words), link_density, element))
        self._pieces, self._linked_characters, self._longest_piece = [], 0, (0, None)


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's classes, its name tokens, whether it is hidden, and whether it has an ``href``."""
    if not attributes:
        return "", frozenset(), False, False
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    name_tokens = frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        )
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return values.get("class", ""), name_tokens, is_hidden, "href" in values


def _propagate_region_flags(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate the boilerplate flag and article rank to descendants. Parents must precede their children."""
    for block in blocks:
        block.element.prose += block.prose
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.holds_headline |= element.holds_headline or element.headline
        element.parent.holds_main |= element.holds_main or element.tag == "main"

    for element in elements[1:]:
        parent = element.parent
        name_tokens = element.names
        is_header = element.tag == "header" or "header" in name_tokens
        is_site_header = is_header and not (
            parent.article_rank or name_tokens & _ARTICLE_KEYWORDS
        )
        has_boilerplate_marker = (
            is_site_header
            or element.tag in _BOILERPLATE_TAGS
            or bool(name_tokens & _BOILERPLATE_KEYWORDS)
        )
        # A form or "sidebar-layout" element that wraps the whole page is not boilerplate.
        wraps_page = (
            element.holds_main
            or element.holds_headline
            and element.prose > elements[0].prose / 2
        )
        element.furniture = (
            parent.furniture or has_boilerplate_marker and not wraps_page
        )
        # A teaser for another page, or a "post-date" element, is too small to be the article.
        is_large = (
            element.prose > elements[0].prose / 5 and element.tag in _CONTAINER_TAGS
        )
        is_article = element.tag == "article" and (is_large or element.holds_headline)
        is_article_like = is_large and (
            element.tag == "main" or bool(name_tokens & _ARTICLE_KEYWORDS)
        )
        element.article_rank = max(
            parent.article_rank, 2 * is_article, int(is_article_like)
        )


def _find_main_content(
    blocks: list[_Block], min_article_rank: int
) -> tuple[range, bool]:
    """Return the block index range of the main content, and whether an element delimits it.

    Paragraphs are grouped if they share a container, or have sibling containers with the same tag and
    classes. The range spans the first to the last paragraph of the highest-scoring group, extended back to
    a closely preceding headline. Text in a container that has a headline is weighted by a factor of three.
    """
    block_counts = Counter(block.element.container for block in blocks)
    groups, scores = defaultdict(list), Counter()
    for index, block in enumerate(blocks):
        if block.element.furniture or block.element.article_rank < min_article_rank:
            continue
        container = block.element.container
        if container.tag in ("td", "th") and block_counts[container] == 1:
            # Treat a single-block cell as table data rather than a layout column.
            container = container.parent.container
        is_paragraph = block.element.block is container and block_counts[container] == 1
        group_with_siblings = container.parent and (
            is_paragraph or container.classes or container.tag == "section"
        )
        group_key = (
            (container.parent, container.tag, container.classes)
            if group_with_siblings
            else (container,)
        )
        groups[group_key].append(index)
        scores[group_key] += block.prose * (
            3 if container.holds_headline and container.parent else 1
        )
    if not scores:
        return range(0), False

    best_key = max(scores, key=scores.get)
    first = groups[best_key][0]
    last = groups[best_key][-1]
    lookback_range = range(max(first - _MAX_HEADLINE_DISTANCE, 0), first + 1)
    first = max(
        (
            i
            for i in lookback_range
            if blocks[i].element.headline and not blocks[i].element.furniture
        ),
        default=first,
    )
    return range(first, last + 1), bool(best_key[0].parent or any(best_key[2:]))
