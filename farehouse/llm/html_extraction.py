"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each task builds one partial wrapper per host from the pages it reads. These are merged in two
stages to handle skew, so a host with a third of all pages is never collected in a single task.
Each page is then parsed with its host's wrapper. The wrapper identifies which texts are site
boilerplate, which slots contain links, and where the prose usually is, even if this page's article
is only one line long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import split_batches
from farehouse.llm.corpus import hash_bucket, stored
from farehouse.llm.page_tokens import ARTICLE, CLUTTER, HEADER, MAIN, TEXT, parse_page
from farehouse.llm.wrappers import (
    Term,
    absorb,
    from_json,
    match_wrapper,
    to_json,
    build_page_wrapper,
)

_WRAPPER_SCHEMA = "host string, wrapper string"
_HOST_BATCH_SIZE = 1000
_MERGE_GROUPS = 16
# Minimum number and fraction of a host's pages on which a text must repeat to be boilerplate.
_FURNITURE_PAGES, _FURNITURE_SHARE = 3, 0.2
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Blocks that appear inside an article but never contain a whole one.
_CONTENT_TAGS = _HEADING_TAGS | {
    TEXT,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
_ARTICLE_INDICATOR_TAGS = frozenset(("article", "h1", "main", "p"))

# Maps a term to the `_ARTICLE_INDICATOR_TAGS` found in its subtree and the size of that subtree.
_SubtreeStats = dict[Term, tuple[frozenset[str], int]]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer `host, wrapper` from all `url, html` rows; deserialise with `wrappers.from_json`."""
    partial_wrappers = pages.select(_host_column(), _html_or_empty()).mapInArrow(
        _infer_partial_wrappers, _WRAPPER_SCHEMA
    )
    return (
        partial_wrappers.withColumn("part", hash_bucket(_MERGE_GROUPS, "wrapper"))
        .groupBy("host", "part")
        .applyInArrow(_merge_host_wrappers, _WRAPPER_SCHEMA)
        .groupBy("host")
        .applyInArrow(_merge_host_wrappers, _WRAPPER_SCHEMA)
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id, url, text` for each input row of `page_id, url, html`.

    The text is the article's blocks in page order, joined by one space, without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments. It is empty for a page that
    is null, empty or has no article. Pages without a parseable URL count as one host, duplicate
    rows are preserved, and other columns are ignored. `wrappers` may come from an earlier crawl;
    anything they do not cover falls back to single-page heuristics.
    """
    wrappers = wrappers or stored(infer_wrappers(pages))
    rows = pages.select("page_id", "url", _host_column(), _html_or_empty()).join(
        wrappers, "host", "left"
    )
    return rows.mapInArrow(
        _extract_text_batches, rows.selectExpr("page_id", "url", "url AS text").schema
    )


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text of one page, using its host's wrapper if provided."""
    page = build_page_wrapper(parse_page(html))
    if wrapper:
        match_wrapper(page, wrapper)
    boilerplate = _find_boilerplate(page)
    weights = _compute_content_weights(page, boilerplate)
    article = _find_article_block(page, weights)
    slots = list(_iter_content(article, weights))
    if any(_resolve_term(slot).literal is None for slot, _ in slots):
        # Keep the title and plain paragraphs of a marked article even if they repeat across pages.
        protected_tags = ("h1", "p") if article.role == ARTICLE else ()
        protected_slots = {
            slot
            for term in article.walk()
            if term.label in protected_tags
            for slot in term.children
        }
        slots = [
            (slot, tag)
            for slot, tag in slots
            if slot in protected_slots or slot not in boilerplate
        ]
    texts = {text.number: text.text for slot, _ in slots for text in slot.texts}
    if texts and all(tag != "h1" for _, tag in slots):
        texts |= _find_headline(weights, min(texts))
    return " ".join(texts[position] for position in sorted(texts))


def _host_column() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z]+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return F.coalesce(hostname, F.lit("")).alias("host")


def _html_or_empty() -> Column:
    return F.coalesce("html", F.lit("")).alias("html")


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flush_wrappers() -> pa.RecordBatch:
        rows = {
            "host": list(wrappers),
            "wrapper": [to_json(wrapper) for wrapper in wrappers.values()],
        }
        wrappers.clear()
        return pa.record_batch(rows)

    wrappers: dict[str, Term] = {}
    for batch in split_batches(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrappers[host] = absorb(
                wrappers.get(host), build_page_wrapper(parse_page(html))
            )
            if len(wrappers) > _HOST_BATCH_SIZE:
                yield flush_wrappers()
    if wrappers:
        yield flush_wrappers()


def _merge_host_wrappers(rows: pa.Table) -> pa.Table:
    merged = reduce(absorb, map(from_json, sorted(rows["wrapper"].to_pylist())))
    return pa.table({"host": rows["host"][:1], "wrapper": [to_json(merged)]})


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        encoded = batch["wrapper"].dictionary_encode()
        wrappers = dict(enumerate(map(from_json, encoded.dictionary.to_pylist())))
        pages = zip(batch["html"].to_pylist(), encoded.indices.to_pylist())
        texts = pa.array(
            [extract_page_text(html, wrappers.get(index)) for html, index in pages]
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _resolve_term(term: Term) -> Term:
    return term.known or term


def _get_tag(term: Term) -> str:
    return term.label.partition(" ")[0]


def _find_boilerplate(page: Term) -> set[Term]:
    """Return the text terms that match a wrapper literal seen on enough of the host's pages."""
    min_pages = max(_FURNITURE_PAGES, _FURNITURE_SHARE * _resolve_term(page).pages)
    matched = (
        term for term in page.walk() if term.known and term.known.literal is not None
    )
    return {term for term in matched if term.known.pages >= min_pages}


def _wraps_article(block: Term, subtree_stats: _SubtreeStats) -> bool:
    """Check whether a block classified as clutter, such as a form, contains the main content."""
    if (
        _get_tag(block) not in ("div", "form", "main", "article")
        or "comment" in block.label
    ):
        return False
    if block not in subtree_stats:
        for term in reversed(list(block.walk())):
            child_stats = [subtree_stats[child] for child in term.children]
            tags = (_ARTICLE_INDICATOR_TAGS & {_get_tag(term)}).union(
                *(child_tags for child_tags, _ in child_stats)
            )
            subtree_stats[term] = tags, 1 + sum(size for _, size in child_stats)
    tags, size = subtree_stats[block]
    return "main" in tags or {"h1", "p"} <= tags and ("article" in tags or size > 12)


def _compute_content_weights(page: Term, boilerplate: set[Term]) -> dict[Term, float]:
    """Weight each term by its subtree's average prose length for the host, omitting clutter."""
    terms, subtree_stats, weights = [page], {}, {}
    for term in terms:
        for child in term.children:
            if child.role != CLUTTER or _wraps_article(child, subtree_stats):
                terms.append(child)
    for term in reversed(terms):
        resolved = _resolve_term(term)
        if term.label == TEXT:
            weight = (resolved.chars - resolved.link_chars) / resolved.pages
            weight *= 0.01 if term in boilerplate else 1
        else:
            weight = sum(weights.get(child, 0.0) for child in term.children)
            # Repeated containers with several fields are records, such as teasers or user comments.
            if (
                resolved.group
                and len(term.children) > 1
                and _get_tag(term) in ("article", "div", "li")
            ):
                weight *= 0.1
        weights[term] = weight
    return weights


def _find_article_block(page: Term, weights: dict[Term, float]) -> Term:
    """Return the marked article unless it is a teaser, or else the block with most of the prose."""
    block = page
    for role in (MAIN, ARTICLE):
        candidates = [
            term for term in block.walk() if term.role == role and term in weights
        ]
        best = max(candidates, key=weights.get, default=None)
        if best and (weights[best] >= 0.2 * weights[block] or _has_headline(best)):
            block = best
    while block.role != ARTICLE:
        containers = [
            term
            for term in block.children
            if term in weights and _get_tag(term) not in _CONTENT_TAGS
        ]
        best = max(containers, key=weights.get, default=None)
        paragraph_weight = sum(
            weights.get(child, 0) for child in block.children if _get_tag(child) == "p"
        )
        if (
            not best
            or weights[best] <= 0.55 * weights[block]
            or paragraph_weight > 0.15 * weights[block]
        ):
            break
        block = best
    return block


def _has_headline(block: Term) -> bool:
    return any(_get_tag(term) == "h1" for term in block.walk())


def _iter_content(
    block: Term, weights: dict[Term, float]
) -> Iterator[tuple[Term, str]]:
    """Yield each text term under `block` with its parent tag, skipping clutter and link lists."""
    queue = [(block, False)]
    for parent, in_header in queue:
        tag = _get_tag(parent)
        for child in parent.children:
            if child.label == TEXT:
                resolved = _resolve_term(child)
                is_prose = tag == "p" or resolved.link_chars <= 0.7 * resolved.chars
                if tag in _HEADING_TAGS or is_prose and not in_header:
                    yield child, tag
            elif child.role == HEADER:
                if parent.label != "page":
                    queue.append((child, True))
            elif child in weights:
                queue.append((child, in_header))


def _find_headline(weights: dict[Term, float], body_start: int) -> dict[int, str]:
    """Find the last `h1` text before the article body that varies from page to page."""
    slots = (
        slot for term in weights if _get_tag(term) == "h1" for slot in term.children
    )
    texts = [
        text
        for slot in slots
        if _resolve_term(slot).literal is None
        for text in slot.texts
    ]
    return dict(
        sorted((text.number, text.text) for text in texts if text.number < body_start)[
            -1:
        ]
    )
