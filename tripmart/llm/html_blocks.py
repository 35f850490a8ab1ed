"""Split HTML into text blocks in a single linear pass that tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Groups of HTML element names.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements."""

    tag: str = ""  # the innermost block-level element
    depth: int = 0  # the number of open block-level elements
    furniture: tuple[str, int] | None = (
        None  # (tag, position) of the innermost boilerplate element
    )
    mark: int = UNMARKED
    mark_depth: int = 0
    linked: bool = False
    hidden: bool = False


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    place: ElementContext
    shared_depth: (
        int  # the number of block-level ancestors shared with the previous block
    )


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _ParserState()
    for text, is_closing, tag, attributes, position in _tokenize(html):
        if text:
            parser.add_text(text)
        if is_closing:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes, position)
    parser.end_block()
    return parser.blocks


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str, int]]:
    """Yield each markup token with its preceding text, skipping raw-text elements like scripts."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = markup.groups("")
        text = html[pos : markup.start()]
        pos = markup.end()
        tag = tag.lower()
        if (
            tag in _CLOSING_TAG_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            end_tag = _CLOSING_TAG_PATTERNS[tag].search(html, pos)
            pos = end_tag.end() if end_tag else len(html)
            tag = ""
        yield text, bool(closing), tag, attributes, pos
    yield html[pos:], False, "", "", pos


class _ParserState:
    """Tracks the stack of open elements and the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._tags = [""]
        self._places = [ElementContext()]
        self._open = Counter()
        self._parts, self._link_chars = [], 0
        self._shared_depth, self._after_break = 0, False

    def add_text(self, text: str) -> None:
        context = self._places[-1]
        if not context.hidden:
            self._parts.append(text := unescape(text))
            self._link_chars += len(" ".join(text.split())) if context.linked else 0
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_LEVEL_TAGS:
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._places[-1].tag == tag:
                self.close(tag)
        elif tag == "a":
            self.close(tag)
        if tag not in _UNTRACKED_TAGS and not (tag != "a" and attributes.endswith("/")):
            self._places.append(
                _child_context(self._places[-1], tag, attributes, position)
            )
            self._tags.append(tag)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._tags.pop()] -= 1
            self._places.pop()
            self._shared_depth = min(self._shared_depth, self._places[-1].depth)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            context = self._places[-1]
            self.blocks.append(
                Block(text, self._link_chars / len(text), context, self._shared_depth)
            )
            self._shared_depth = context.depth
        self._parts, self._link_chars = [], 0


def _child_context(
    parent: ElementContext, tag: str, attributes: str, position: int
) -> ElementContext:
    """Derive a new element's context from its parent's context, its tag and its attributes."""
    block_tag, depth, boilerplate, region, region_depth, linked, hidden = parent
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Classes and ids on headings and inside code blocks describe the topic, not the layout role.
    check_names = tag not in HEADINGS and block_tag != "pre"
    is_boilerplate = tag in _BOILERPLATE_TAGS or (
        check_names and _has_boilerplate_name(attrs)
    )
    linked |= tag == "a" and "href" in attrs
    hidden |= tag in _NON_PROSE_TAGS or "hidden" in attrs
    hidden |= "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    if tag in _BLOCK_LEVEL_TAGS:
        block_tag, depth = tag, depth + 1
        if is_boilerplate:
            boilerplate = (tag, position)
        elif region < IN_ARTICLE and (
            tag == "article" or attrs.get("itemprop") == "articleBody"
        ):
            region, region_depth = IN_ARTICLE, depth
        elif region < IN_MAIN and "main" in (tag, attrs.get("role")):
            boilerplate = None
            region = IN_MAIN
            region_depth = depth
    else:
        hidden |= is_boilerplate
    return ElementContext(
        block_tag, depth, boilerplate, region, region_depth, linked, hidden
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(
        [attributes[key] for key in ("class", "id", "role") if key in attributes]
    )
    parts = (
        _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names)) if names else ()
    )
    return not _BOILERPLATE_NAMES.isdisjoint(map(str.lower, parts))
