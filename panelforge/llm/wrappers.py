"""Wrapper induction: infer union-free regular expressions that describe a site's page template.

Each page starts as a wrapper that matches only that page. Aligning two wrappers produces one that
matches the pages of both: mismatched text becomes a slot, and a subsequence found on only one side
is marked repeated if it matches its neighbour, and optional otherwise (Crescenzi, Mecca and
Merialdo, 2001). Alignment follows tag nesting, so an expression is a tree of terms.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

from panelforge.llm.html_tokens import OPEN, TEXT, Token

PAGE, GROUP, BLOCK = "#page", "#group", "#text"

_MAX_PERIOD = 4
_MAX_ALIGNMENT_CELLS = 40_000
# Without a class these are generic layout tags, so a few siblings on one page do not imply a list.
_LAYOUT_TAGS = frozenset(("div", "section", "table", "tr", "td"))
_MAX_LAYOUT_PARTS = 12


class Term(NamedTuple):
    """A wrapper node (element, repeated group of elements or text block) and its statistics.

    ``literal`` is the text's checksum if it is identical in every occurrence so far; a text block
    without one is a slot. During page matching, ``blocks`` holds the IDs of the page's text blocks
    matched by this term, as nested pairs; it is truthy for their ancestors.
    """

    label: str
    children: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    literal: int | None = None
    chars: int = 0
    link_chars: int = 0
    blocks: int | tuple | None = None


def build_page_wrapper(tokens: Iterable[Token], texts: list[str] | None = None) -> Term:
    """Build one page's wrapper. If given, ``texts`` collects its text blocks, with IDs from 1."""
    label_stack, children_stack = [PAGE], [[]]
    for kind, value, link_chars in tokens:
        if kind == TEXT:
            if texts is not None:
                texts.append(value)
            literal = crc32(value.encode())
            block_id = texts and len(texts)
            children_stack[-1].append(
                Term(
                    BLOCK,
                    (),
                    False,
                    False,
                    1,
                    literal,
                    len(value),
                    link_chars,
                    block_id,
                )
            )
        elif kind == OPEN:
            label_stack.append(value)
            children_stack.append([])
        else:
            label = label_stack.pop()
            children = children_stack.pop()
            if children:
                children_stack[-1].append(
                    _make_parent_term(label, _collapse_page_repeats(children))
                )
    return _make_parent_term(PAGE, _collapse_page_repeats(children_stack[0]))


def generalize(a: Term, b: Term, same_pages: bool = False) -> Term:
    """Merge two terms with the same label into one that matches everything either matches."""
    return Term(
        a.label,
        (
            _generalize_sequences(a.children, b.children, same_pages)
            if a.label != BLOCK
            else ()
        ),
        a.optional or b.optional,
        a.repeated or b.repeated,
        max(a.pages, b.pages) if same_pages else a.pages + b.pages,
        a.literal if a.literal == b.literal else None,
        a.chars + b.chars,
        a.link_chars + b.link_chars,
        (a.blocks, b.blocks) if a.blocks and b.blocks else a.blocks or b.blocks,
    )


def walk(term: Term) -> Iterator[Term]:
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.children


def to_json(wrapper: Term) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    def parse_term(fields: list) -> Term:
        return Term(fields[0], tuple(map(parse_term, fields[1])), *fields[2:])

    return parse_term(json.loads(text))


def spell(term: Term) -> str:
    """The expression for people to read, such as ``<ul>(<li>#slot</li>)+</ul>(<p>#fixed</p>)?``."""
    pattern = "".join(map(spell, term.children))
    if term.label == BLOCK:
        pattern = "#slot" if term.literal is None else "#fixed"
    elif term.label not in (PAGE, GROUP):
        pattern = f"<{term.label}>{pattern}</{term.label}>"
    quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
    return f"({pattern}){quantifier}" if quantifier else pattern


def _make_parent_term(label: str, children: Sequence[Term]) -> Term:
    pages, chars, link_chars, blocks = 1, 0, 0, None
    for child in children:
        pages = max(pages, child.pages)
        blocks = blocks or child.blocks
        chars = chars + child.chars
        link_chars = link_chars + child.link_chars
    return Term(
        label,
        tuple(children),
        False,
        label == GROUP,
        pages,
        None,
        chars,
        link_chars,
        blocks,
    )


def _generalize_sequences(
    a: Sequence[Term], b: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    labels = [term.label for term in a]
    if labels == [term.label for term in b] and len(set(labels)) == len(labels):
        return tuple([generalize(x, y, same_pages) for x, y in zip(a, b)])

    def has_mismatch(first: Sequence[Term], second: Sequence[Term]) -> bool:
        return all(term.optional for term in first) or all(
            term.optional for term in second
        )

    merged = [
        generalize(x, y, same_pages) if x and y else (x or y)._replace(optional=True)
        for x, y in _align(a, b)
    ]
    return _collapse_repeats(merged, has_mismatch, same_pages)


def _align(
    a: Sequence[Term], b: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences, preserving order and maximising total similarity.

    Long sequences with too many same-label pairs are split in half and aligned recursively.
    """
    if len(a) * len(b) > _MAX_ALIGNMENT_CELLS:
        label_counts = Counter(term.label for term in b)
        n_pairs = sum(label_counts[term.label] for term in a)
        if n_pairs <= _MAX_ALIGNMENT_CELLS + len(a) + len(b):
            yield from _align_sparse(a, b)
        else:
            yield from _align(a[: len(a) // 2], b[: len(b) // 2])
            yield from _align(a[len(a) // 2 :], b[len(b) // 2 :])
        return
    a_signatures = list(map(_structure_signature, a))
    b_signatures = list(map(_structure_signature, b))
    scores = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if a[i].label == b[j].label:
                match_score = (
                    _jaccard_similarity(a_signatures[i], b_signatures[j])
                    + _size_ratio(a[i], b[j]) / 2
                )
                scores[i][j] = max(scores[i][j], scores[i + 1][j + 1] + match_score)
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and scores[i][j] == scores[i + 1][j]:
            yield a[i], None
            i += 1
        elif scores[i][j] == scores[i][j + 1]:
            yield None, b[j]
            j += 1
        else:
            yield a[i], b[j]
            i, j = i + 1, j + 1


def _align_sparse(
    a: Sequence[Term], b: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Find the optimal alignment of two long sequences, scoring only same-label pairs."""
    indices_by_label = defaultdict(list)
    for j, term in enumerate(b):
        indices_by_label[term.label].append(j)
    b_signatures = {
        j: _structure_signature(b[j])
        for label in {term.label for term in a}
        for j in indices_by_label[label]
    }
    # Track the best chain of matches ending at each index of ``b``; scores increase with the index.
    end_indices, scores, chains = [-1], [0.0], [None]
    for i, term in enumerate(a):
        signature = _structure_signature(term) if indices_by_label[term.label] else None
        for j in reversed(indices_by_label[term.label]):
            insert_at = bisect_left(end_indices, j)
            score = (
                scores[insert_at - 1]
                + _jaccard_similarity(signature, b_signatures[j])
                + _size_ratio(term, b[j]) / 2
            )
            if score > scores[bisect_right(end_indices, j) - 1]:
                dominated = slice(insert_at, bisect_right(scores, score))
                chain = (i, j, chains[insert_at - 1])
                end_indices[dominated], scores[dominated], chains[dominated] = (
                    [j],
                    [score],
                    [chain],
                )

    pairs, chain = [], (len(a), len(b), chains[-1])
    while chain:
        *pair, chain = chain
        pairs.append(pair)
    a_start = b_start = 0
    for i, j in reversed(pairs):
        yield from ((term, None) for term in a[a_start:i])
        yield from ((None, term) for term in b[b_start:j])
        if i < len(a):
            yield a[i], b[j]
        a_start, b_start = i + 1, j + 1


def _structure_signature(term: Term) -> set:
    """Return a term's child and grandchild labels, plus a flag for being mostly link text."""
    grandchild_paths = {
        (child.label, grandchild.label)
        for child in term.children
        for grandchild in child.children
    }
    return (
        grandchild_paths
        | {child.label for child in term.children}
        | {2 * term.link_chars > term.chars}
    )


def _jaccard_similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def _size_ratio(a: Term, b: Term) -> float:
    smaller, larger = sorted((a.chars / a.pages, b.chars / b.pages))
    return smaller / larger


def _collapse_page_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    def is_list(first: Sequence[Term], _: Sequence[Term]) -> bool:
        return len(terms) > _MAX_LAYOUT_PARTS or first[0].label not in _LAYOUT_TAGS

    return _collapse_repeats(terms, is_list, True) if len(terms) > 1 else tuple(terms)


def _collapse_repeats(
    terms: Sequence[Term], may_repeat: Callable, same_pages: bool
) -> tuple[Term, ...]:
    """Collapse adjacent similar subsequences into a single repeated term."""
    collapsed: list[Term] = []
    seen_labels = set()
    for term in terms:
        collapsed.append(term)
        if term.label in seen_labels or term.label == GROUP or GROUP in seen_labels:
            while _collapse_trailing_repeat(collapsed, may_repeat, same_pages):
                pass
        seen_labels.add(term.label)
    return tuple(collapsed)


def _collapse_trailing_repeat(
    terms: list[Term], may_repeat: Callable, same_pages: bool
) -> bool:
    for period in range(1, min(_MAX_PERIOD, len(terms) - 1) + 1):
        first = terms[-2 * period : -period]
        second = terms[-period:]
        if _are_similar(first, second) and may_repeat(first, second):
            terms[-2 * period :] = [
                generalize(
                    _make_repeated_term(first), _make_repeated_term(second), True
                )
            ]
            return True
        # Merge a preceding or following occurrence of a group's body into the group.
        for group, body in (
            (terms[-period - 1], second),
            (terms[-1], terms[-period - 1 : -1]),
        ):
            if group.label == GROUP and _are_similar(group.children, body):
                terms[-period - 1 :] = [
                    generalize(group, _make_parent_term(GROUP, body), same_pages)
                ]
                return True
    return False


def _make_repeated_term(terms: Sequence[Term]) -> Term:
    if len(terms) > 1:
        return _make_parent_term(GROUP, terms)
    return terms[0] if terms[0].repeated else terms[0]._replace(repeated=True)


def _are_similar(first: Sequence[Term], second: Sequence[Term]) -> bool:
    if len(first) != len(second):
        return False
    for a, b in zip(first, second):
        if a.label != b.label:
            return False
        if (
            a.label not in ("p", "li", BLOCK)
            and _jaccard_similarity(_structure_signature(a), _structure_signature(b))
            <= 0.6
        ):
            return False
    return True
