"""Parse a page's visible text into blocks, each with its ancestor tag path. Malformed HTML is tolerated."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

# Tags grouped by how they affect the text in and around them.
CONTAINER_TAGS = "body main article section div aside nav header footer form dialog menu fieldset center td".split()
PARAGRAPH_TAGS = (
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption tr th figure figcaption address details"
    " summary legend label button select option hr"
).split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg".split()
NESTABLE_NON_RENDERED_TAGS = {"svg", "template"}
SIBLING_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr", "option", "a"}

# Tags, and words in class, id and role attributes, that indicate boilerplate or main content.
BOILERPLATE_TAGS = set(
    "nav header footer aside form dialog menu button select label".split()
)
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "reply"}
CONTENT_TAGS = {"main", "article"}
CONTENT_WORDS = {"main", "article", "content", "entry", "post", "story"}

# A path is a bitmask of these flags, one bit per ancestor tag, and hashed words from the ancestors' attributes.
IN_FURNITURE, IN_CONTENT, CONTENT_IS_NEARER, IN_COMMENTS, IN_LINK, HIDDEN = (
    1 << bit for bit in range(6)
)
PATH_BITS, _FIRST_WORD_BIT = 128, 64
_TAG_BITS = {
    tag: 1 << bit for bit, tag in enumerate([*CONTAINER_TAGS, *PARAGRAPH_TAGS], start=6)
}

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_NON_RENDERED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])([^<>]*+)>?", re.I)
    for tag in NON_RENDERED_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*+([0-9]{0,8})(?<=[0-9])[0-9]*")


@dataclass(slots=True, eq=False)
class Box:
    """A container element and the index range of the blocks inside it."""

    outer: "Box | None"
    depth: int
    first: int
    end: int | None = None


class Block(NamedTuple):
    text: str
    path: int
    link_characters: int
    box: Box


def page_blocks(page: str) -> list[Block]:
    """Return the text blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_RE.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in _NON_RENDERED_TAG_PATTERNS:
            parser.open(tag, attributes)
        elif not _is_self_closing(attributes):
            position = _find_element_end(page, position, tag)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends with a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and all(
        match.end() < len(attributes) for match in _ATTRIBUTE_RE.finditer(attributes)
    )


def _find_element_end(page: str, position: int, tag: str) -> int:
    """Return the end offset of an open non-rendered element, or the page length if it is never closed."""
    depth = 1
    for match in _NON_RENDERED_TAG_PATTERNS[tag].finditer(page, position):
        is_end_tag, attributes = match.groups()
        if is_end_tag:
            depth -= 1
        elif tag in NESTABLE_NON_RENDERED_TAGS and not _is_self_closing(attributes):
            depth += 1
        if not depth:
            return match.end()
    return len(page)


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", 0, Box(None, 0, 0))]
        self._open_tags: Counter[str] = Counter()
        self._leaves: list[tuple[str, int]] = []

    def text(self, raw: str) -> None:
        path = self._open[-1][1]
        if not path & HIDDEN:
            self._leaves.append(
                (
                    (
                        html.unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#0\1", raw))
                        if "&" in raw
                        else raw
                    ),
                    path,
                )
            )

    def end_block(self) -> None:
        if self._leaves and (
            text := " ".join("".join([leaf for leaf, _ in self._leaves]).split())
        ):
            shared_path, link_characters = -1, 0
            for leaf, path in self._leaves:
                if leaf.strip():
                    shared_path &= path
                    link_characters += len(leaf) if path & IN_LINK else 0
            self.blocks.append(
                Block(
                    text,
                    shared_path,
                    min(link_characters, len(text)),
                    self._open[-1][2],
                )
            )
        self._leaves = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_BITS:
            self.close("p")
        if tag in SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self.close(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in VOID_TAGS:
            _, path, box = self._open[-1]
            box = (
                Box(box, box.depth + 1, len(self.blocks))
                if tag in CONTAINER_TAGS
                else box
            )
            self._open.append(
                (
                    tag,
                    _extend_tag_path(
                        path, tag, "" if tag in ("html", "body") else attributes
                    ),
                    box,
                )
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _TAG_BITS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, _, box = self._open[-1]
            if closed_tag in _TAG_BITS and tag not in _TAG_BITS:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if box is not self._open[-1][2]:
                box.end = len(self.blocks)


def _extend_tag_path(path: int, tag: str, attributes: str) -> int:
    words = set()
    if attributes:
        values = {
            name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            path |= HIDDEN
        for name in values.keys() & {"class", "id", "role"}:
            words.update(
                word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", values[name])
            )
        for word in words:
            path |= 1 << (
                _FIRST_WORD_BIT + crc32(word.encode()) % (PATH_BITS - _FIRST_WORD_BIT)
            )
    if (
        tag in BOILERPLATE_TAGS
        or tag not in CONTENT_TAGS
        and words & BOILERPLATE_WORDS
        or "comment" in words
    ):
        path = (
            path & ~CONTENT_IS_NEARER
            | IN_FURNITURE
            | (IN_COMMENTS if words & COMMENT_WORDS else 0)
        )
    elif tag in CONTENT_TAGS or words & CONTENT_WORDS:
        # User comments below an article are often marked up as articles themselves.
        is_comment = path & IN_COMMENTS and path & IN_CONTENT
        path |= IN_CONTENT | (0 if is_comment else CONTENT_IS_NEARER)
    return path | _TAG_BITS.get(tag, 0) | (IN_LINK if tag == "a" else 0)
