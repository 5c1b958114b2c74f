"""Tokenize HTML into tags and text runs, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

WORDS = "words"
LINK_WORDS = "link words"
FURNITURE = "furniture"
# Token zones: inside the main content element, outside it, or on a page that has no such element.
MAIN, REST, UNMARKED = "main", "rest", "unmarked"

# HTML tag names, grouped by how they affect the text.
_BLOCKS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_INLINE = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tag names and class, id and role keywords that indicate an element's purpose.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg template video".split()
)
_BOILERPLATE_HINTS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# These also match as substrings, as in "commentlist" or "mainmenu".
_BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ar)|footer|menu|navbar|newsletter|sidebar"
)
_CONTENT_HINTS = frozenset("article content entry main post story".split())
_CONTENT_ROLES = ("content", "main", "article")

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-social" describe layout or taxonomy, not the element's own purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMBER = re.compile(r"&#([0-9]{9,})")


class Token(NamedTuple):
    """A tag, or a run of ``count`` words. ``text`` is None for a tag that separates blocks."""

    kind: str
    text: str | None
    count: int = 1
    zone: str = UNMARKED

    @property
    def n_words(self) -> int:
        return self.count if self.text else 0


@dataclass
class _Element:
    name: str
    purpose: str | None
    start: int
    end: int = 0


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and comments and collapsing each boilerplate element to one token."""
    tokens, elements = _scan(page)
    _collapse_boilerplate(tokens, elements)
    word_counts = _prefix_counts(tokens, WORDS)
    h1_counts = _prefix_counts(tokens, "<h1>")

    def n_words(element: _Element) -> int:
        return word_counts[element.end] - word_counts[element.start]

    def has_title(element: _Element) -> bool:
        return h1_counts[element.end] > h1_counts[element.start]

    def rank_key(element: _Element) -> tuple:
        return (
            element.purpose != "content",
            has_title(element),
            _CONTENT_ROLES.index(element.purpose),
            n_words(element),
        )

    candidates = [
        element
        for element in elements
        if element.purpose in _CONTENT_ROLES and n_words(element)
    ]
    # Skip short untitled articles, which are teasers for other pages.
    main = max(
        (e for e in candidates if has_title(e) or 3 * n_words(e) >= word_counts[-1]),
        key=rank_key,
        default=None,
    )
    if not main:
        return [token for token in tokens if token]
    zones = (MAIN if main.start < i < main.end else REST for i in range(len(tokens)))
    return [Token(*token[:3], zone) for token, zone in zip(tokens, zones) if token]


def iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (first word token index, last word token index, text) for each non-blank block."""
    parts, word_indices = [], []
    for i, token in enumerate([*tokens, Token(FURNITURE, None)]):
        if token.text is not None:
            parts.append(token.text)
            if token.n_words:
                word_indices.append(i)
        elif parts:
            if word_indices:
                yield word_indices[0], word_indices[-1], " ".join(
                    "".join(parts).split()
                )
            parts, word_indices = [], []


def render(tokens: Sequence[Token]) -> str:
    return "\n".join(text for _, _, text in iter_blocks(tokens))


def _scan(page: str) -> tuple[list[Token | None], list[_Element]]:
    """Return all tokens and the classified elements. Missing end tags are inferred; unmatched ones close nothing."""
    tokens = []
    elements = []
    stack = []
    open_counts = Counter()
    position = 0

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _LONG_NUMBER.sub(lambda entity: f"&#0{entity[1].lstrip('0')[:8]}", text)
            )
        tokens.append(
            Token(LINK_WORDS if open_counts["a"] else WORDS, text, len(text.split()))
        )

    def close_element(name: str) -> None:
        while open_counts[name]:
            element = stack.pop()
            element.end = len(tokens)
            open_counts[element.name] -= 1
            if element.name == name:
                break

    for match in _MARKUP.finditer(page):
        if position < match.start():
            add_text(page[position : match.start()])
        position, (_, closing, name, attributes) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if name in _BLOCKS and name != "br":
            close_element("p")
        if closing or (name in _ENDED_BY_SIBLING and stack and stack[-1].name == name):
            close_element(name)
        if not (
            closing or name in _VOID or attributes.endswith(("/", "/ ")) and name != "a"
        ):
            stack.append(
                _Element(name, _classify_element(name, attributes), len(tokens))
            )
            open_counts[name] += 1
            if stack[-1].purpose:
                elements.append(stack[-1])
        tokens.append(
            _make_tag_token(
                closing, name if name in _BLOCKS or name in _INLINE else "other"
            )
        )
    if position < len(page):
        add_text(page[position:])
    for element in stack:
        element.end = len(tokens)
    return tokens, elements


@cache
def _make_tag_token(closing: str, name: str) -> Token:
    return Token(f"<{closing}{name}>", None if name in _BLOCKS else "")


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element by tag name and attributes as boilerplate, a header or a content role; None otherwise."""
    if name in ("html", "body"):
        return None
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
        if attrs
        else ""
    )
    hints = {hint.lower() for hint in _HINT.findall(_MODIFIER_CLASS.sub("", hint_text))}
    hints.update(
        _BOILERPLATE_STEMS.findall(" ".join(hints)),
        [attrs.get("aria-label", "").lower()],
    )
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or (hints & _BOILERPLATE_HINTS and name != "main")
    ):
        return FURNITURE
    if name in ("article", "main", "header"):
        return name
    if "header" in hints:
        return "header"
    return (
        "content"
        if hints & _CONTENT_HINTS and name in ("div", "section", "td")
        else None
    )


def _prefix_counts(tokens: list[Token | None], *kinds: str) -> list[int]:
    return [
        0,
        *accumulate(
            token.count if token and token.kind in kinds else 0 for token in tokens
        ),
    ]


def _collapse_boilerplate(tokens: list[Token | None], elements: list[_Element]) -> None:
    """Collapse each boilerplate element to a single token, in place.

    Article headers and wrappers around most of the page are preserved. A wrapper around a titled article only needs
    most of the words left after removing other boilerplate, since reader comments can be longer than the article.
    """

    def collapse(element: _Element) -> None:
        padding = [None] * (element.end - element.start - 1)
        tokens[element.start : element.end] = [
            Token(FURNITURE, tokens[element.start].text),
            *padding,
        ]

    def has_most_words(element: _Element, counts: list[int]) -> bool:
        return 2 * (counts[element.end] - counts[element.start]) > counts[-1]

    word_counts = _prefix_counts(tokens, WORDS)
    landmark_counts = _prefix_counts(tokens, "<h1>", "<main>")
    article_counts = _prefix_counts(tokens, "<article>")
    wrappers = []
    content_end = 0
    for element in elements:
        start, end = element.start, element.end
        if not tokens[start]:
            continue
        has_landmark = landmark_counts[end] > landmark_counts[start]
        is_page_wrapper = has_most_words(element, word_counts) and (
            has_landmark or element.name == "form"
        )
        is_article_header = (
            element.purpose == "header" and end <= content_end and has_landmark
        )
        if element.purpose in _CONTENT_ROLES:
            content_end = max(content_end, end)
        elif is_page_wrapper or is_article_header:
            continue
        elif has_landmark and article_counts[end] > article_counts[start]:
            wrappers.append(element)
        else:
            collapse(element)
    remaining_counts = _prefix_counts(tokens, WORDS) if wrappers else word_counts
    for element in wrappers:
        if tokens[element.start] and not has_most_words(element, remaining_counts):
            collapse(element)
