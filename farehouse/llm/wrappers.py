"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi et al., 2001).

A wrapper is initialised from the tokens of one page and generalised with each additional page.
Text mismatches turn a literal into a slot, tandem repeats become a repeated group, and tokens
present on only one side become optional. Wrappers are merged with each other in the same way, so
each task can infer one from the pages in its partition.

Unclosed tags can nest a page to any depth, so all tree traversals are iterative.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from farehouse.llm.page_tokens import TEXT, Token

_MAX_GROUP_LENGTH = 4
# Above this size a wrapper's rarest terms are pruned; their content is then classified per page.
MAX_TERMS = 2000


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node (a block of child terms, or a text) with statistics over `pages` pages."""

    label: str
    role: str
    children: list[Term]
    # Checksum of this node's texts if they were identical on every page, or None for a slot.
    literal: int | None = None
    optional: bool = False
    # Length of the repeated group that starts at this term.
    group: int = 0
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    # Used only while parsing a page: this node's texts, and the matching term in the host's wrapper.
    texts: list[Token] = field(default_factory=list)
    known: Term | None = None
    # Used only while folding repeats: whether every text in this subtree is mostly link text.
    all_links: bool = True

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.children))

    def __str__(self) -> str:
        """Render the expression, for example `<ul>(<li>SLOT</>)+</>?`."""
        rendered = {}
        for term in reversed(list(self.walk())):
            rendered[term] = term._expression(
                [rendered.pop(child) for child in term.children]
            )
        return rendered[self]

    def _expression(self, child_exprs: list[str]) -> str:
        parts, group_ends = [], []
        for i, child in enumerate(self.children):
            if child.group:
                group_ends.append(min(i + child.group, len(self.children)) - 1)
            parts.append(
                "(" * bool(child.group) + child_exprs[i] + ")+" * group_ends.count(i)
            )
        text = "SLOT" if self.literal is None else "LITERAL"
        body = text if self.label == TEXT else f"<{self.label}>{''.join(parts)}</>"
        return body + "?" * self.optional


def build_page_wrapper(page: Token) -> Term:
    """Build the wrapper for a single page, folding tandem repeats of its tokens into groups."""
    tokens, terms = [page], {}
    for token in tokens:
        tokens += token.children
    for token in reversed(tokens):
        term = terms[id(token)] = _fold_tandem_repeats(
            token, [terms[id(child)] for child in token.children]
        )
        term.all_links = _has_only_links(term)
    return terms[id(page)]


def _fold_tandem_repeats(token: Token, children: list[Term]) -> Term:
    if token.label == TEXT:
        checksum = zlib.crc32(token.text.encode())
        char_counts = len(token.text), token.link_chars
        return Term(TEXT, token.role, [], checksum, False, 0, 1, *char_counts, [token])
    terms, signatures = [], []
    for child in children:
        terms.append(child)
        signatures.append(_structure_signature(child))
        for size in range(1, min(_MAX_GROUP_LENGTH, len(signatures) // 2) + 1):
            if signatures[-size:] == signatures[-2 * size : -size]:
                for original, repeat in zip(terms[-2 * size : -size], terms[-size:]):
                    _resolve_mismatches(original, repeat, same_page=True)
                del terms[-size:], signatures[-size:]
                terms[-size].group = max(terms[-size].group, size)
                break
    return Term(token.label, token.role, terms)


def absorb(wrapper: Term | None, other: Term) -> Term:
    """Merge `other` into `wrapper` so it accepts the pages of both. Do not reuse `other` after."""
    if wrapper is None or _resolve_mismatches(wrapper, other, same_page=False):
        wrapper = wrapper or other
        terms = list(wrapper.walk())
        most_frequent = set(sorted(terms, key=lambda term: -term.pages)[:MAX_TERMS])
        for term in terms:
            term.children, term.texts = [
                child for child in term.children if child in most_frequent
            ], []
    return wrapper


def match_wrapper(page: Term, wrapper: Term) -> None:
    """Align a page with a wrapper, setting `known` on each page term that has a match."""
    pairs = [(wrapper, page)]
    for wrapper_term, page_term in pairs:
        if wrapper_term and page_term:
            page_term.known = wrapper_term
            if page_term.children:
                pairs += _align_terms(wrapper_term.children, page_term.children)


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper as a flat pre-order list of terms, each with its child count."""

    def serialise_term(term: Term) -> list:
        counts = term.pages, term.chars, term.link_chars
        structure = term.literal, term.optional, term.group
        return [term.label, term.role, len(term.children), *structure, *counts]

    return json.dumps(
        [serialise_term(term) for term in wrapper.walk()], separators=(",", ":")
    )


def from_json(text: str) -> Term:
    stack = []
    for label, role, num_children, *rest in reversed(json.loads(text)):
        stack.append(
            Term(label, role, [stack.pop() for _ in range(num_children)], *rest)
        )
    return stack.pop()


def _has_only_links(term: Term) -> bool:
    if term.label == TEXT:
        return term.link_chars * 2 > term.chars
    return all(child.all_links for child in term.children)


def _structure_signature(term: Term) -> str:
    """Return the key used to detect repeated siblings. Generic containers are keyed by content."""
    if term.label not in ("div", "section", "td"):
        return term.label
    return f"{term.label} {term.all_links} {[child.label for child in term.children]}"


def _resolve_mismatches(term: Term, other: Term, same_page: bool) -> bool:
    """Merge `other` into a `term` with the same label, and return whether any nodes were added."""
    has_new_terms, pairs = False, [(term, other)]
    for target, source in pairs:
        _merge_term_stats(target, source, same_page)
        if not (target.children or source.children):
            continue
        children = []
        for target_child, source_child in _align_terms(
            target.children, source.children
        ):
            children.append(target_child or source_child)
            if target_child and source_child:
                pairs.append((target_child, source_child))
            else:
                children[-1].optional = True
                has_new_terms |= not target_child
        target.children = children
    if same_page:
        for target, _ in reversed(pairs):
            target.all_links = _has_only_links(target)
    return has_new_terms


def _merge_term_stats(term: Term, other: Term, same_page: bool) -> None:
    term.optional |= other.optional
    term.group = max(term.group, other.group)
    term.chars += other.chars
    term.link_chars += other.link_chars
    if not same_page:
        term.pages += other.pages
        term.literal = term.literal if term.literal == other.literal else None
    elif term.label == TEXT:
        term.texts += other.texts
        term.literal += other.literal


def _align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences by label, preserving order. Unmatched terms are paired with None."""
    pairs, right_idx = [], 0
    for term in left:
        is_match = right_idx < len(right) and right[right_idx].label == term.label
        pairs.append((term, right[right_idx] if is_match else None))
        right_idx += is_match
    if right_idx == len(right):
        return pairs
    pairs = []
    labels = ([term.label for term in terms] for terms in (left, right))
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *labels
    ).get_opcodes():
        left_terms, right_terms = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            pairs += zip(left_terms, right_terms)
        else:
            pairs += [(term, None) for term in left_terms] + [
                (None, term) for term in right_terms
            ]
    return pairs
