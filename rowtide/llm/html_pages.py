"""Parse HTML into text blocks, their enclosing elements, and the tokens used to infer a host's template.

An element's *role* is a hash of its DOM path of tags and class names. Its opening tag, closing tag and text blocks
are *tokens*. Tokens incorporate the role, so the same text hashes differently in a menu and in a headline.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto

from xxhash import xxh3_64_intdigest

# Block-level tags, which end a text block. Containers can hold an article; prose tags structure its body text.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
PROSE_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre
    summary table th tr ul""".split()
)
# Void elements have no closing tag. Ignored elements contain no body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply search
    share sharing sidebar social subscribe widget""".split()
)
# Maps an opening tag to the open elements it implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id|role|hidden|style|itemprop", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+|\d{3,}")
# Names such as "has-sidebar" or "tag-social" describe the page rather than the element itself.
_PAGE_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no)[-_]|^(?:tag|category)-")


class Hint(Enum):
    """Content category inferred from an element's own tag and attributes."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    SILENT = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning blocks ``[start, end)``. ``holder`` is its nearest container, possibly itself."""

    tag: str
    role: int
    hint: Hint
    parent: Element | None
    start: int
    end: int = 0
    holder: Element | None = None
    is_leaf: bool = True

    def contains(self, other: Element) -> bool:
        return self.start <= other.start and other.end <= self.end


@dataclass(slots=True, eq=False)
class Block:
    """A text block. ``prose`` is the number of characters in ``text`` that are outside links."""

    text: str
    prose: int
    element: Element
    token: int


@dataclass
class Page:
    """A parsed page. The first element is the root, and a closing tag's token is the bitwise inverse of its role."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse any string as HTML in linear time. Missing closing tags are inferred and unmatched ones are ignored."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(markup)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("body", 0, Hint.NONE, None, 0)
        self._current.holder = self._current
        self._page = Page([self._current], [], [0])
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # The tag whose content is being skipped, its nesting depth, and its enclosing element.
        self._silent_tag, self._silent_depth, self._silent_within = "", 0, self._current

    def add_text(self, text: str) -> None:
        if not self._silent_depth:
            self._pieces.append(text := html.unescape(text))
            if self._in_link:
                self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            while self._current.tag == "p" or self._current.tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._pop()
            self._push(tag, *_classify_element(tag, attributes))
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        elif self._silent_depth:
            self._silent_depth += tag == self._silent_tag
        elif (
            tag not in ("html", "body")
            and _classify_element(tag, attributes)[1] is Hint.SILENT
        ):
            self._silent_tag, self._silent_depth, self._silent_within = (
                tag,
                1,
                self._current,
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._pop().tag != tag:
                pass
        elif self._silent_depth:
            self._silent_depth -= tag == self._silent_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Page:
        self._end_block()
        while self._current:
            self._pop()
        return self._page

    def _push(self, tag: str, name: str, hint: Hint) -> None:
        parent = self._current
        self._current = element = Element(
            tag,
            _hash_token(f"<{tag}.{name}", parent),
            hint,
            parent,
            len(self._page.blocks),
        )
        element.holder, parent.is_leaf = (
            element if tag in CONTAINER_TAGS else parent.holder
        ), False
        self._open_tags[tag] += 1
        self._page.elements.append(element)
        self._page.tokens.append(element.role)

    def _pop(self) -> Element:
        element, self._current = self._current, self._current.parent
        element.end, self._in_link = len(self._page.blocks), False
        if element is self._silent_within:
            self._silent_depth = 0
        self._open_tags[element.tag] -= 1
        self._page.tokens.append(~element.role)
        return element

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                token = _hash_token(text, self._current)
                self._page.blocks.append(
                    Block(
                        text, max(0, len(text) - self._link_chars), self._current, token
                    )
                )
                self._page.tokens.append(token)
            self._pieces, self._link_chars = [], 0


def _hash_token(content: str, parent: Element) -> int:
    return xxh3_64_intdigest(content, parent.role) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, Hint]:
    """Return the name that distinguishes an element from others with the same tag, and its content hint."""
    attrs, names, words = {}, [], set()
    if attributes and _HINT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        element_names = " ".join(
            name for name in names if not _PAGE_MODIFIER_PATTERN.search(name)
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(element_names)}

    is_hidden = attrs and (
        "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if tag in IGNORED_TAGS or is_hidden:
        hint = Hint.SILENT
    elif tag not in PROSE_TAGS and tag not in CONTAINER_TAGS:
        hint = Hint.SILENT if words & ADVERT_WORDS else Hint.NONE
    elif tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        hint = Hint.FURNITURE
    elif tag == "header" or "header" in words:
        hint = Hint.HEADER
    elif (
        tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody"
    ):
        hint = Hint.ARTICLE
    else:
        hint = Hint.MAIN if tag == "main" or attrs.get("role") == "main" else Hint.NONE
    return _SERIAL_NUMBER_PATTERN.sub("", names[0]) if names else "", hint
