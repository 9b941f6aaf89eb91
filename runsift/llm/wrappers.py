"""Infer a union-free regular expression, a *wrapper*, that generates the pages of one site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001): the wrapper is aligned with each
token stream in turn and generalised at every mismatch. A recurring sequence of siblings becomes a
repeated group, terms present on only one side become optional, and text that differs becomes a
slot.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

from runsift.llm.html_tokens import CLOSE, TEXT

# The label of a group of several siblings that repeat together, such as ``(dt dd)+``.
GROUP = "()"

_MAX_GROUP_LENGTH = 4

# Content blocks are ordered by the page author; all other blocks are ordered by the template.
_LIST_TAGS = frozenset("dl ol table ul".split())
_CONTENT_TAGS = (
    _LIST_TAGS | {TEXT} | frozenset("blockquote figure h2 h3 h4 h5 h6 p pre".split())
)


@dataclass(eq=False)
class Term:
    """An element, group or text node. ``sources`` holds the ids of the texts a text node covers."""

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    sources: list[int] = field(default_factory=list)

    def key(self) -> str:
        """Return the alignment key. Terms can be aligned if their keys are equal."""
        if self.label == GROUP:
            return f"({' '.join(child.key() for child in self.children)})"
        return self.label

    def texts(self) -> Iterator[Term]:
        """Yield the text terms in this subtree, in document order."""
        if self.label == TEXT:
            yield self
        for child in self.children:
            yield from child.texts()

    def tokens(self) -> Iterator[str]:
        """Serialise this term's descendants as tokens, with ``?``, ``+`` or ``*`` quantifiers."""
        for child in self.children:
            yield child.label + ["", "?", "+", "*"][child.optional + 2 * child.repeated]
            if child.label != TEXT:
                yield from child.tokens()
                yield CLOSE


def parse(tokens: Iterable[str], first_source_id: int = 0) -> Term:
    """Parse page or wrapper tokens into a tree, numbering its texts and dropping empty elements."""
    stack, source_id = [Term("")], first_source_id
    for token in tokens:
        if token == CLOSE:
            if not stack.pop().children:
                stack[-1].children.pop()
            continue
        term = Term(
            token.rstrip("?+*"), optional=token[-1] in "?*", repeated=token[-1] in "+*"
        )
        stack[-1].children.append(term)
        if term.label == TEXT:
            term.sources.append(source_id)
            source_id += 1
        else:
            stack.append(term)
    return stack[0]


def fold_repeats(term: Term) -> Term:
    """Collapse consecutive matching sequences of siblings into repeated terms."""
    children = [fold_repeats(child) for child in term.children]
    for width in range(1, min(_MAX_GROUP_LENGTH, len(children) // 2) + 1):
        collapsed, position = [], 0
        while position < len(children):
            pattern = children[position : position + width]
            end = position + width
            while _signatures_match(pattern, children[end : end + width]):
                for target, duplicate in zip(pattern, children[end : end + width]):
                    generalise(target, duplicate)
                end += width
            if end > position + width:
                collapsed.append(_make_repeated_term(pattern))
                position = end
            else:
                collapsed.append(children[position])
                position += 1
        children = collapsed
    term.children = children
    return term


def generalise(wrapper: Term, sample: Term) -> None:
    """Generalise ``wrapper`` in place to also match ``sample``, which must not be reused."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.sources += sample.sources
    left = _apply_known_groups(sample.children, wrapper.children)
    right = _apply_known_groups(left, sample.children)
    merged, left_end, right_end = [], 0, 0
    for left_start, right_start, length in _align_terms(left, right):
        # Order unmatched terms consistently so that wrappers can later be aligned with each other.
        gaps = left[left_end:left_start], right[right_end:right_start]
        for unmatched in heapq.merge(*gaps, key=_stable_signature):
            unmatched.optional = True
            merged.append(unmatched)
        left_end = left_start + length
        right_end = right_start + length
        for left_term, right_term in zip(
            left[left_start:left_end], right[right_start:right_end]
        ):
            generalise(left_term, right_term)
            merged.append(left_term)
    wrapper.children = merged


def fold_free_order(term: Term) -> Term:
    """Collapse optional blocks that recur in no fixed order: ``p? h2? p?`` becomes ``(p? h2?)*``.

    Otherwise a wrapper would grow with every block ordering used on the site, and a container whose
    position in the text varies would be split across many slots.
    """
    children, term.children = [fold_free_order(child) for child in term.children], []
    counts = Counter(
        _stable_signature(block)
        for child in children
        for block in _flatten_groups(child)
    )

    def is_unordered(child: Term) -> bool:
        movable = (
            _is_content_block(block) or counts[_stable_signature(block)] > 1
            for block in _flatten_groups(child)
        )
        return child.optional and (_is_content_block(child) or all(movable))

    for unordered, run in groupby(children, is_unordered):
        run = list(run)
        if unordered and _is_running_text(run):
            # A leading or trailing list or unnamed container may be a menu, so it keeps its slots.
            body = [i for i, child in enumerate(run) if not _may_surround_text(child)]
            run[body[0] : body[-1] + 1] = [
                _make_unordered_group(run[body[0] : body[-1] + 1])
            ]
        term.children += run
    return term


def _is_running_text(terms: list[Term]) -> bool:
    blocks = (
        block
        for term in terms
        for block in _flatten_groups(term)
        if _is_content_block(block)
    )
    labels = [block.label for block in blocks if not _may_surround_text(block)]
    return len(set(labels)) < len(labels) or any(map(_is_unordered_group, terms))


def _may_surround_text(term: Term) -> bool:
    has_content = any(map(_is_content_block, _flatten_groups(term)))
    return term.label in _LIST_TAGS or not (has_content or "." in term.label)


def _make_unordered_group(terms: list[Term]) -> Term:
    by_signature = {}
    for block in [block for term in terms for block in _flatten_groups(term)]:
        block.optional, block.repeated = True, False
        if (
            existing := by_signature.setdefault(_stable_signature(block), block)
        ) is not block:
            generalise(existing, block)
    group = _make_repeated_term(list(by_signature.values()))
    group.optional = True
    return group


def _is_unordered_group(term: Term) -> bool:
    all_optional = term.label == GROUP and all(
        child.optional for child in term.children
    )
    return all_optional and any(map(_is_content_block, term.children))


def _flatten_groups(term: Term) -> list[Term]:
    if term.label != GROUP:
        return [term]
    return [block for child in term.children for block in _flatten_groups(child)]


def _is_content_block(term: Term) -> bool:
    if term.label == GROUP:
        return _is_unordered_group(term) or all(map(_is_content_block, term.children))
    return term.label.partition(".")[0] in _CONTENT_TAGS


def _make_repeated_term(pattern: list[Term]) -> Term:
    term = pattern[0] if len(pattern) == 1 else Term(GROUP, pattern)
    term.repeated = True
    return term


def _signature(term: Term) -> str:
    """Return a term's key, adding its first child's signature to disambiguate layout tags."""
    if term.label.partition(".")[0] in ("div", "td", "tr"):
        return f"{term.label}>{_signature(term.children[0])}"
    return term.key()


def _stable_signature(term: Term) -> str:
    """Return a signature that does not change when an element's first child joins a group."""
    if term.label.partition(".")[0] in ("div", "td", "tr"):
        return f"{term.label}>{_stable_signature(_flatten_groups(term.children[0])[0])}"
    return term.key()


def _signatures_match(left: Sequence[Term], right: Sequence[Term]) -> bool:
    return len(left) == len(right) and all(
        _signature(a) == _signature(b) for a, b in zip(left, right)
    )


def _align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[int, int, int]]:
    """Return matching runs as (left start, right start, length). The last one ends both sequences.

    Template elements are matched first, so that a coincidental match between paragraphs cannot
    misalign them.
    """
    left_keys = [_stable_signature(term) for term in left]
    right_keys = [_stable_signature(term) for term in right]
    if left_keys == right_keys:
        return [(0, 0, len(left))]

    def match(
        left_idx: Sequence[int], right_idx: Sequence[int]
    ) -> list[tuple[int, int, int]]:
        keys = [left_keys[i] for i in left_idx], [right_keys[i] for i in right_idx]
        spans = (
            SequenceMatcher(None, *keys).get_matching_blocks()
            if left_idx and right_idx
            else []
        )
        return [
            (left_idx[a + i], right_idx[b + i], 1)
            for a, b, size in spans
            for i in range(size)
        ]

    anchors = (
        [i for i, term in enumerate(side) if not _is_content_block(term)]
        for side in (left, right)
    )
    runs, left_end, right_end = [], 0, 0
    for left_start, right_start, length in [
        *match(*anchors),
        (len(left), len(right), 0),
    ]:
        runs += match(range(left_end, left_start), range(right_end, right_start))
        runs.append((left_start, right_start, length))
        left_end = left_start + length
        right_end = right_start + length
    return runs


def _apply_known_groups(known: Sequence[Term], terms: list[Term]) -> list[Term]:
    """Group each run of ``terms`` that matches one repetition of a group in ``known``."""
    patterns = {
        tuple(map(_signature, term.children)) for term in known if term.label == GROUP
    }
    if not patterns:
        return terms
    keys = tuple(map(_signature, terms))
    widths = sorted(set(map(len, patterns)), reverse=True)
    grouped, position = [], 0
    while position < len(terms):
        width = next(
            (n for n in widths if keys[position : position + n] in patterns), 1
        )
        run = terms[position : position + width]
        grouped.append(Term(GROUP, run) if width > 1 else run[0])
        position += width
    return grouped
