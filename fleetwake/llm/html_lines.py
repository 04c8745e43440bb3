"""Extract text from HTML as one line per block, removing boilerplate identified from the markup."""

import math
import re
from bisect import bisect_left
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches a comment, declaration, raw-text element or tag, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keep at most eight digits: that already exceeds the Unicode range, and int() raises on thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure main ol section table tr ul".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"br", "hr", "summary"}
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords commonly found in class names, ids and roles.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_PAGE, _CONTENT_AREA, _ARTICLE = range(3)


class Line(NamedTuple):
    """A block's text and tag, and whether it is a paragraph inside the content marked up as the article."""

    text: str
    tag: str
    is_prose: bool


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``block`` is the depth of the nearest block element, and ``furniture`` is the id of the nearest boilerplate element.
    """

    name: str = ""
    block: int = 0
    furniture: int = 0
    scope: int = _PAGE
    in_link: bool = False
    in_article_header: bool = False
    unseen: bool = False


class _Block(NamedTuple):
    """A parsed text block.

    ``bond`` is the depth of the ancestor shared with the previous block, or infinity inside a marked content area.
    """

    text: str
    tag: str
    furniture: int
    scope: int
    mostly_links: bool
    bond: float


def extract_page_lines(html: str | None) -> list[Line]:
    """Return the visible content blocks in page order, with character references decoded and whitespace collapsed."""
    blocks = _BlockParser().read(_DECIMAL_REFERENCE.sub(r"&#\1", html or ""))
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.furniture] += len(block.text)
    # An element containing the title and most of the text is a page wrapper, even if it is marked as boilerplate.
    ids_with_title = {block.furniture for block in blocks if block.tag == "h1"}
    wrapper_ids = {0} | {
        elem_id
        for elem_id in ids_with_title
        if 2 * text_lengths[elem_id] > text_lengths.total()
    }
    scope = _find_article_scope(
        [block for block in blocks if block.furniture in wrapper_ids]
    )

    def is_boilerplate(block: _Block) -> bool:
        is_menu = block.mostly_links and scope != _ARTICLE and block.tag != "p"
        return block.furniture not in wrapper_ids or (
            (block.scope < scope or is_menu) and block.tag != "h1"
        )

    masked = [
        block._replace(text="", tag="") if is_boilerplate(block) else block
        for block in blocks
    ]
    # This step only distinguishes separate articles. Unmarked siblings are handled later by page differencing.
    content = (
        block
        for block in (_select_main_blocks(masked) if scope == _ARTICLE else masked)
        if block.text
    )
    return [
        Line(
            block.text,
            block.tag,
            block.scope >= scope > _PAGE and block.tag in _PARAGRAPH_TAGS,
        )
        for block in content
    ]


def _find_article_scope(blocks: list[_Block]) -> int:
    """Return the narrowest scope containing the title or at least half of the text, which rules out teasers."""
    total_length = sum(len(block.text) for block in blocks)
    for scope in (_ARTICLE, _CONTENT_AREA):
        in_scope = [block for block in blocks if block.scope >= scope]
        if (
            any(block.tag == "h1" for block in in_scope)
            or 2 * sum(len(block.text) for block in in_scope) >= total_length
        ):
            return scope
    return _PAGE


def _select_main_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks of the smallest element with a title and most of the body text, or all blocks if none."""
    cum_lengths = [
        0,
        *accumulate(len(block.text) * (block.tag != "h1") for block in blocks),
    ]
    cum_titles = [0, *accumulate(block.tag == "h1" for block in blocks)]
    if not (cum_lengths[-1] and cum_titles[-1]):
        return blocks
    ancestor_depths = [-1, *(block.bond for block in blocks[1:]), -1]
    end = bisect_left(cum_lengths, cum_lengths[-1] / 2)
    start = end - 1
    while (
        cum_titles[end] == cum_titles[start]
        or 2 * (cum_lengths[end] - cum_lengths[start]) <= cum_lengths[-1]
    ):
        depth = max(ancestor_depths[start], ancestor_depths[end])
        while ancestor_depths[start] >= depth:
            start -= 1
        while ancestor_depths[end] >= depth:
            end += 1
    return blocks[start:end]


class _BlockParser:
    """Single-pass HTML block parser that tolerates missing and unmatched end tags."""

    def __init__(self):
        self._open = [_Element()]
        self._open_names = Counter()
        self._furniture_seen = 0
        self._bond = 0
        self._runs: list[tuple[str, _Element]] = []
        self._blocks: list[_Block] = []

    def read(self, html: str) -> list[_Block]:
        parts = [None] * 4 + _MARKUP.split(html)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag:
                tag = tag.lower()
                if self._runs and tag in _BLOCK_TAGS:
                    self._end_block()
                if slash:
                    self._close(tag)
                elif tag not in _VOID_TAGS and not (
                    tag in _NON_TEXT_TAGS and attributes.endswith("/")
                ):
                    self._enter(tag, attributes)
            if text and not self._open[-1].unseen:
                self._runs.append((text, self._open[-1]))
        self._end_block()
        return self._blocks

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        block = self._open[self._open[-1].block]
        runs = [
            (text, element)
            for text, element in runs
            if element.furniture == block.furniture
        ] or runs
        if line := " ".join("".join([unescape(text) for text, _ in runs]).split()):
            link_chars = sum([len(text) for text, element in runs if element.in_link])
            boilerplate_id = runs[0][1].furniture
            self._blocks.append(
                _Block(
                    line,
                    block.name,
                    boilerplate_id,
                    block.scope,
                    2 * link_chars > len(line),
                    self._bond,
                )
            )
            self._bond = self._depth()

    def _depth(self) -> float:
        return math.inf if self._open[-1].scope > _PAGE else self._open[-1].block

    def _close(self, tag: str) -> None:
        open_count = self._open_names[tag]
        while open_count and self._open_names[tag] == open_count:
            self._open_names[self._open.pop().name] -= 1
        self._bond = min(self._bond, self._depth())

    def _enter(self, tag: str, attributes: str) -> None:
        enclosing_tag = self._open[self._open[-1].block].name
        if tag in _BLOCK_TAGS and (
            enclosing_tag == "p"
            or (enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
        ):
            self._close(enclosing_tag)
        _, block_depth, boilerplate_id, scope, in_link, in_header, skip_text = (
            self._open[-1]
        )
        keywords, hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else (set(), False)
        )
        boilerplate_markers = (keywords & _BOILERPLATE_NAMES) | (
            {tag} & _BOILERPLATE_TAGS
        )
        if tag == "main" or (in_header and tag in _HEADING_TAGS):
            boilerplate_id = 0
        elif boilerplate_markers:
            in_header = (
                boilerplate_markers == {"header"}
                and scope > _PAGE
                and not boilerplate_id
            )
            boilerplate_id = self._furniture_seen = self._furniture_seen + 1
        if tag == "article":
            scope = _ARTICLE
        elif tag == "main" or keywords & _CONTENT_NAMES:
            scope = max(scope, _CONTENT_AREA)
        block_depth = len(self._open) if tag in _BLOCK_TAGS else block_depth
        skip_text = skip_text or hidden or tag in _NON_TEXT_TAGS
        self._open.append(
            _Element(
                tag,
                block_depth,
                boilerplate_id,
                scope,
                in_link or tag == "a",
                in_header,
                skip_text,
            )
        )
        self._open_names[tag] += 1


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id, role and itemprop, and whether the element is hidden."""
    keywords, hidden = set(), False
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role", "itemprop"):
            labels = " ".join(
                label
                for label in value.split()
                if not label.startswith(_DESCRIPTIVE_PREFIXES)
            )
            keywords.update(part.lower() for part in _NAME_PART.findall(labels))
        hidden |= key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        )
    return keywords, hidden
