"""Tokenize an HTML page into a well-formed stream of block tags and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# A token is either one of these two markers or a start tag label such as ``div.post``.
TEXT, CLOSE = "#text", "/"

# An element with at least this many nesting levels both above and below it may be unwrapped.
_CHAIN_MARGIN = 50

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar undisplayed "
    "widget".split()
)

# Block-level HTML elements; all others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Matches, in order: comments, declarations, elements that never hold body text, and ordinary tags.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | [!?][^>]*+>?
    | (?P<skipped>script|style|title|textarea|noscript|template|iframe|svg|select|button)
      (?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=skipped)\s*>|\Z))
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass
class Page:
    """A page's ``tokens``, with the text and link character count of each ``TEXT`` token."""

    tokens: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    headlines: list[str] = field(default_factory=list)

    def add_block(self, fragments: list[str], link_chars: int) -> None:
        if text := " ".join("".join(fragments).split()):
            if self.tokens and self.tokens[-1].startswith("h1"):
                self.headlines.append(text)
            self.tokens.append(TEXT)
            self.texts.append(text)
            self.link_chars.append(min(link_chars, len(text)))


class _OpenElementStack:
    """Tracks open elements and emits their tag tokens. Lookups are O(1) at any nesting depth."""

    def __init__(self, tokens: list[str]):
        self.tokens = tokens
        self.tags: list[str] = []
        self.greatest_depth = 0
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])

    def open(self, tag: str, attributes: str) -> None:
        if self.tags and self.tags[-1] == "p":
            self.close({"p"})
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag != "hr":
            self._depths[tag].append(len(self.tags))
            self.tags.append(tag)
            self.greatest_depth = max(self.greatest_depth, len(self.tags))
            self.tokens.append(
                ".".join([tag, *_extract_name_tokens(attributes)])
                if attributes
                else tag
            )

    def close(
        self, target_tags: Collection[str], scope_tags: Collection[str] = ()
    ) -> None:
        """Close the innermost open element in ``target_tags`` and all its open descendants.

        Does nothing if an element in ``scope_tags`` is open inside it.
        """
        depth = max([self._depths[tag][-1] for tag in (*target_tags, *scope_tags)])
        if depth >= 0 and self.tags[depth] in target_tags:
            while len(self.tags) > depth:
                self._depths[self.tags.pop()].pop()
                self.tokens.append(CLOSE)


def tokenize(html: str) -> Page:
    """Tokenize HTML, dropping inline markup, decoding entities and adding missing end tags."""
    page = Page()
    stack = _OpenElementStack(page.tokens)
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            fragments.append(_decode_entities(html[position : markup.start()]))
            link_chars += in_link and len(fragments[-1])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            page.add_block(fragments, link_chars)
            fragments, link_chars = [], 0
            if markup["end"]:
                in_link = False
                stack.close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag})
            else:
                stack.open(tag, markup["attributes"])
        elif tag == "a":
            in_link = not markup["end"] and "href" in markup["attributes"].lower()
        elif tag == "br":
            fragments.append(" ")
    page.add_block([*fragments, _decode_entities(html[position:])], link_chars)
    page.tokens += [CLOSE] * len(stack.tags)
    if stack.greatest_depth > 2 * _CHAIN_MARGIN:
        page.tokens = _limit_nesting_depth(page.tokens)
    return page


def boilerplate_markers(label: str) -> set[str]:
    """Return the tag and name tokens in ``label`` that indicate boilerplate, such as menus or ads."""
    tag, *words = label.split(".")
    return ({tag} & _BOILERPLATE_TAGS) | (set(words) & _BOILERPLATE_WORDS)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate long numbers to stay under Python's int parsing limit; they are invalid code
        # points anyway.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _limit_nesting_depth(tokens: list[str]) -> list[str]:
    """Unwrap the middle of deeply nested chains so traversals stay within the recursion limit.

    All text is preserved, along with the roles of its enclosing elements: an element is unwrapped
    only if each of its roles also appears on both an ancestor and a descendant.
    """
    stack, dropped_positions = [_ChainNode(-1, set(), set())], set()
    for position, token in enumerate(tokens):
        if token == CLOSE:
            node, parent = stack.pop(), stack[-1]
            in_chain = min(len(stack) - 1, node.levels_within) >= _CHAIN_MARGIN
            if in_chain and node.roles <= node.roles_around & node.roles_within:
                dropped_positions |= {node.start, position}
            parent.levels_within = max(parent.levels_within, node.levels_within + 1)
            parent.roles_within |= node.roles_within | node.roles
        elif token != TEXT:
            roles = boilerplate_markers(token) | (
                {token.partition(".")[0]} & {"article", "h1", "main"}
            )
            stack.append(
                _ChainNode(position, roles, stack[-1].roles_around | stack[-1].roles)
            )
    return [
        token
        for position, token in enumerate(tokens)
        if position not in dropped_positions
    ]


@dataclass
class _ChainNode:
    start: int
    roles: set[str]
    roles_around: set[str]
    roles_within: set[str] = field(default_factory=set)
    levels_within: int = 0


def _extract_name_tokens(attributes: str) -> list[str]:
    """Return the sorted words in an element's naming attributes, normalising page-specific numbers."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            value = re.sub("[0-9]+" if name == "id" else "[0-9]{3,}", "0", value)
            words.update(word.lower() for word in _NAME_PART.findall(value))
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            words.add("undisplayed")
    return sorted(words)
