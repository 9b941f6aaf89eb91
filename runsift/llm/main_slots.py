"""Identify a layout's main content slots using text statistics from a site's pages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from runsift.llm.html_tokens import TEXT, boilerplate_markers
from runsift.llm.wrappers import GROUP, Term

# Elements that hold authored content. Without a class, they are never treated as template text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | {GROUP, TEXT}
    | frozenset(
        "blockquote caption dd dl dt figcaption figure li ol p pre section table tbody td tfoot th "
        "thead tr ul".split()
    )
)

_MAX_LINK_DENSITY = 0.7

# Weight of repeated records, such as comments and teasers, relative to article text.
_RECORD_DISCOUNT = 0.3

# Score multiplier for text that a tag or headline marks as the article.
_HINT_BONUS = 3


@dataclass(frozen=True)
class SlotStats:
    """Text statistics for one wrapper slot, aggregated over a site's pages."""

    mean_chars: float
    link_share: float
    constant: bool  # The text is identical across different articles.
    in_record: bool  # See :func:`record_slots`.

    def prose(self) -> float:
        """Return the weighted mean length of non-link text. Constant slots only break ties."""
        weight = 0.001 if self.constant else _RECORD_DISCOUNT if self.in_record else 1
        return self.mean_chars * (1 - self.link_share) * weight


def record_slots(wrapper: Term, optional: bool = False) -> Iterator[Term]:
    """Yield the text terms inside optional, repeated containers, such as reader comments."""
    for child in wrapper.children:
        is_optional = optional or child.optional
        if is_optional and child.repeated and _tag(child) not in _PROSE_TAGS:
            yield from child.texts()
        else:
            yield from record_slots(child, is_optional)


def main_slots(layout: Term, slots: Sequence[SlotStats]) -> list[int]:
    """Return the indices into ``slots`` of the layout's text terms that belong to the article."""
    scorer = _ContentScorer(slots)
    content = scorer.without_furniture(layout, scorer.prose(layout), in_article=False)
    if not content.children:
        return []
    path = scorer.path_to_article(content)
    selected_slots = list(
        scorer.authored(scorer.without_trailing_records(path[-1]), plain=True)
    )
    if not _headline_slots(path[-1]):
        # The headline often appears just before the element that contains the body.
        body_start = next(path[-1].texts()).sources[0]
        headlines = [
            i
            for i in _headline_slots(content)
            if i < body_start and not slots[i].constant
        ]
        selected_slots = headlines[-1:] + selected_slots
    return selected_slots


def _tag(term: Term) -> str:
    return term.label.partition(".")[0]


def _name_tokens(term: Term) -> set[str]:
    return set(term.label.split(".")[1:])


def _descendants(term: Term) -> Iterator[Term]:
    for child in term.children:
        yield child
        yield from _descendants(child)


def _headline_slots(term: Term) -> list[int]:
    headlines = (child for child in _descendants(term) if _tag(child) == "h1")
    return [text.sources[0] for headline in headlines for text in headline.texts()]


def _is_article(term: Term) -> bool:
    return _tag(term) == "article"


def _is_container(term: Term) -> bool:
    return _tag(term) not in _PROSE_TAGS or _tag(term) in ("section", "td")


@dataclass(frozen=True)
class _ContentScorer:
    slots: Sequence[SlotStats]

    def prose(self, term: Term) -> float:
        return sum(self.slots[text.sources[0]].prose() for text in term.texts())

    def without_furniture(
        self, term: Term, page_score: float, in_article: bool
    ) -> Term:
        """Return a copy of ``term`` without elements marked as boilerplate, such as menus and ads."""
        in_article |= _tag(term) in ("article", "main")
        pruned_children = [
            self.without_furniture(child, page_score, in_article)
            for child in term.children
            if not self._is_furniture(child, page_score, in_article)
        ]
        non_empty = [
            child for child in pruned_children if child.children or child.label == TEXT
        ]
        return Term(term.label, non_empty, term.optional, term.repeated, term.sources)

    def _is_furniture(self, term: Term, page_score: float, in_article: bool) -> bool:
        markers = boilerplate_markers(term.label)
        if not markers:
            return False
        headlines = [i for i in _headline_slots(term) if not self.slots[i].constant]
        if markers == {"header"} and headlines:
            return not (
                in_article or _name_tokens(term) & {"article", "entry", "post", "story"}
            )
        # Avoid dropping the article because of a page-wide form or a class like "has-sidebar".
        tags = {_tag(term), *map(_tag, _descendants(term))}
        is_large = self.prose(term) > page_score / 2
        return not ("main" in tags or headlines and (is_large or "article" in tags))

    def without_trailing_records(self, article: Term) -> Term:
        """Drop trailing containers that follow the article's paragraphs and hold no article text."""
        children = list(article.children)
        while (
            _is_container(children[-1])
            and not children[-1].repeated
            and not self._has_own(children[-1])
        ):
            if not any(
                _tag(node) == "p" for node in _descendants(Term("", children[:-1]))
            ):
                break
            children.pop()
        return Term(article.label, children)

    def _has_own(self, term: Term) -> bool:
        """Return whether ``term`` contains text other than headings, records and template text."""
        if term.label == TEXT:
            return self.prose(term) >= 1 and not self.slots[term.sources[0]].in_record
        return _tag(term) not in _HEADING_TAGS and any(
            map(self._has_own, term.children)
        )

    def path_to_article(self, root: Term) -> list[Term]:
        """Return the path from ``root`` to the top-scoring container, expanded to the full article."""
        slot_order = [text.sources[0] for text in root.texts()]
        headlines = {i for i in _headline_slots(root) if self.slots[i].prose() >= 1}
        start_slots = headlines | {
            after for before, after in pairwise(slot_order) if before in headlines
        }
        _, path = max(
            self._candidates([root], 1.0, start_slots),
            key=lambda candidate: candidate[0],
        )
        for depth in reversed(range(len(path))):
            if _is_article(path[depth]):
                return path[: depth + 1]
        # A repeated section, or one of several same-label siblings, is only part of the article.
        while len(path) > 1 and (
            path[-1].repeated
            or not _is_container(path[-1])
            or self._has_twin(*path[-2:])
        ):
            path = path[:-1]
        return path

    def _has_twin(self, parent: Term, term: Term) -> bool:
        siblings = (child for child in parent.children if child is not term)
        has_specific_label = term.label not in ("div", "td")
        return has_specific_label and any(
            sibling.label == term.label for sibling in siblings
        )

    def _candidates(
        self, path: list[Term], multiplier: float, start_slots: set[int]
    ) -> Iterator[tuple[float, list[Term]]]:
        """Yield ``(score, path)`` per container, boosting those starting at or just after a headline."""
        term = path[-1]
        if term.repeated and _tag(term) != "section" and term.label != GROUP:
            multiplier *= _RECORD_DISCOUNT
        if _tag(term) in {"article", "main"} - set(map(_tag, path[:-1])):
            multiplier *= _HINT_BONUS
        if _is_container(term):
            bonus = _HINT_BONUS if next(term.texts()).sources[0] in start_slots else 1
            yield multiplier * bonus * self._own_prose(term), path
        for child in term.children:
            yield from self._candidates([*path, child], multiplier, start_slots)

    def _own_prose(self, term: Term) -> float:
        """Return the prose score of ``term``, excluding nested containers."""
        if term.label == TEXT:
            return self.prose(term)
        return sum(
            self._own_prose(child)
            for child in term.children
            if not _is_container(child)
        )

    def authored(self, term: Term, plain: bool) -> Iterator[int]:
        """Yield the article's slot indices, excluding link lists and constant template text."""
        for child in term.children:
            if child.label != TEXT:
                yield from self.authored(child, plain and child.label in _PROSE_TAGS)
                continue
            slot = self.slots[child.sources[0]]
            is_link_list = slot.link_share > _MAX_LINK_DENSITY and not (
                plain and term.label == "p"
            )
            if _tag(term) in _HEADING_TAGS or not (
                is_link_list or slot.constant and not plain
            ):
                yield child.sources[0]
