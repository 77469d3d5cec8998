"""Tokenize HTML into a sequence of tags and text nodes, tolerating malformed markup.

*Boilerplate* is anything the markup identifies as non-content: menus, headers, footers, sidebars, forms,
and elements that are hidden or named like adverts, notices or comments. Each boilerplate element collapses
to one `furniture` token with no text. Scripts, styles and HTML comments are dropped. The page's *landmark*
is the `article` or `main` element that marks its main content, if there is a plausible one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements grouped by behaviour. All others are treated as inline.
TEXT_BLOCKS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption".split()
)
LAYOUT_BLOCKS = frozenset(
    "html body main article section div center hr table thead tbody tfoot tr td th address details summary "
    "fieldset nav header footer aside form dialog menu".split()
)
_BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form dialog menu button select noscript template svg canvas video audio".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that identify user comments and other boilerplate.
_COMMENT_WORDS = frozenset("comment comments reply replies discussion".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent "
    "notice alert popup modal dialog newsletter subscribe signup login search nav navbar navigation menu "
    "topbar toolbar breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar "
    "aside complementary widget related recommended share sharing social".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" or "category-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
# Numbers this large are not valid code points and can exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag (`text` is None) or a text node.

    `kind` is the tag name or category for tags, and `word` or `link word` for text. `place` is the page
    region: `inside` the landmark, `beside` (outside) it, or `unmarked` if the page has no landmark.
    """

    kind: str
    place: str
    text: str | None
    words: int
    ends_block: bool


@dataclass(eq=False)
class _Element:
    name: str
    attributes: str = ""
    parent: _Element | None = None
    block: str = ""
    is_furniture: bool = False
    may_wrap_page: bool = False
    claims_content: bool = False
    in_furniture: bool = False
    in_link: bool = False
    has_title: bool = False
    words: int = 0
    place: str = "unmarked"


def _create_element(
    name: str, attributes: str, parent: _Element, in_article: bool
) -> _Element:
    element = _Element(
        name, attributes, parent, name if name in _BLOCKS else parent.block
    )
    element.has_title = name == "h1"
    element.in_link = name == "a" or parent.in_link
    element.claims_content = name in ("article", "main")
    element.is_furniture = name in _BOILERPLATE_TAGS and not (
        name == "header" and in_article
    )
    element.may_wrap_page = name != "aside"
    if attributes and name not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        names = _MODIFIER_CLASS.sub(
            "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(names)} - (
            {"header"} if in_article else set()
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        element.claims_content |= attrs.get("role") in ("article", "main")
        if is_hidden or keywords & _COMMENT_WORDS:
            element.is_furniture, element.may_wrap_page = (
                True,
                element.claims_content and not is_hidden,
            )
        elif keywords & _BOILERPLATE_WORDS and not element.claims_content:
            element.is_furniture = True
    return element


class _Parser:
    """Parses a page into `elements`, parents first, and `events`: (`<`, `>` or None, element, text)."""

    def __init__(self, page: str) -> None:
        self._current = _Element("")
        self._open = Counter()
        self.elements, self.events = [self._current], []
        offset = 0
        for match in _MARKUP.finditer(page):
            self._text(page[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._text(page[offset:])

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if text:
            self._current.words += len(text.split())
            self.events.append((None, self._current, text))

    def _start(self, name: str, attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._current.block, ()):
            self._end(self._current.block)
        element = _create_element(
            name, attributes, self._current, self._open["article"] > 0
        )
        self.elements.append(element)
        self.events.append(("<", element, None))
        if name not in _VOID_TAGS and not attributes.endswith("/"):
            self._current = element
            self._open[name] += 1

    def _end(self, name: str) -> None:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        if not self._open[name] and name in _BLOCKS:
            self._start("br", "")
        target_depth = max(self._open[name] - 1, 0)
        while self._open[name] > target_depth:
            self.events.append((">", self._current, None))
            self._open[self._current.name] -= 1
            self._current = self._current.parent


def _mark_boilerplate(elements: Sequence[_Element]) -> None:
    """Flag boilerplate subtrees and roll up non-boilerplate word counts into each element's `words`.

    An element with the title and most of the page's words is assumed to be a wrapper or an unclosed tag
    rather than boilerplate.
    """
    totals = {element: element.words for element in elements}
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
        element.parent.has_title |= element.has_title
    threshold = totals[elements[0]] / 2 + sum(
        totals[element] for element in elements if element.name == "h1"
    )
    for element in elements[1:]:
        if element.may_wrap_page and element.has_title and totals[element] > threshold:
            element.is_furniture = False
        element.in_furniture = element.is_furniture or element.parent.in_furniture
    for element in reversed(elements[1:]):
        element.parent.words += 0 if element.is_furniture else element.words


def _assign_landmark_regions(elements: Sequence[_Element]) -> None:
    """Select the landmark and set each element's `place` relative to it.

    Candidates with no title and under a fifth of the page's words are skipped as article previews.
    """
    candidates = [
        e for e in elements if e.claims_content and e.words and not e.in_furniture
    ]
    eligible = [
        e for e in candidates if e.has_title or 5 * e.words >= elements[0].words
    ]
    if eligible:
        landmark = max(
            eligible, key=lambda e: (e.has_title, e.name == "article", e.words)
        )
        elements[0].place = "beside"
        for element in elements[1:]:
            element.place = "inside" if element is landmark else element.parent.place


def _tag_kind(element: _Element) -> str:
    if element.is_furniture:
        return "furniture"
    return element.name if element.name in _BLOCKS or element.name == "a" else "inline"


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order.

    The tags between adjacent blocks with the same name and non-empty attributes get the kind `sibling`.
    """
    parser = _Parser(page.removeprefix("\N{BYTE ORDER MARK}"))
    _mark_boilerplate(parser.elements)
    _assign_landmark_regions(parser.elements)
    tokens = []
    closed_signature = None
    last_tag_index = 0
    for event, element, text in parser.events:
        if event is None:
            if not element.in_furniture:
                kind = "link word" if element.in_link else "word"
                tokens.append(
                    Token(kind, element.place, text, len(text.split()), False)
                )
                closed_signature = None if tokens[-1].words else closed_signature
        elif not element.parent.in_furniture and not (
            element.is_furniture and event == ">"
        ):
            kind = _tag_kind(element)
            signature = (element.name, element.attributes)
            if (
                event == "<"
                and signature == closed_signature
                and element.attributes
                and kind in _BLOCKS
            ):
                kind = "sibling"
                tokens[last_tag_index] = tokens[last_tag_index]._replace(kind=kind)
            closed_signature = signature if event == ">" else None
            last_tag_index = len(tokens)
            tokens.append(
                Token(kind, element.parent.place, None, 0, element.name in _BLOCKS)
            )
    return tokens


def text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token index range and whitespace-normalised text of each non-empty block."""
    text_indices = []
    for i, token in enumerate([*tokens, Token("br", "", None, 0, True)]):
        if token.text is not None:
            text_indices.append(i)
        elif token.ends_block and text_indices:
            if text := " ".join("".join(tokens[j].text for j in text_indices).split()):
                yield range(text_indices[0], text_indices[-1] + 1), text
            text_indices = []
