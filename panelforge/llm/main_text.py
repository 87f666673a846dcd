"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Every page contributes to its host's wrapper: each task aligns the pages in its partition, and only
the partial wrappers are shuffled and merged. Each page is then matched against the final wrapper,
which separates template text from variable text and locates the site's main content.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit, pmod, xxhash64

from panelforge.llm import urls
from panelforge.llm.arrays import slice_batches
from panelforge.llm.html_tokens import BOILERPLATE_PREFIX, tokenize_html
from panelforge.llm.wrappers import (
    BLOCK,
    GROUP,
    Term,
    from_json,
    generalize,
    build_page_wrapper,
    spell,
    to_json,
    walk,
)
from panelforge.operators.joins import join_skewed_groups
from panelforge.sources.scratch import materialize

# A child element must exceed this share of its parent's prose to count as the main content.
MIN_PROSE_RATIO = 0.6
# A list or container in the article is treated as a menu if its link density exceeds this.
MAX_LINK_DENSITY = 0.8

_HOSTS_PER_TASK = 500
_SALT_BUCKETS = 64
_WRAPPER_SCHEMA = "host string, n_pages long, wrapper string, expression string"
_CONTAINERS = frozenset("article center div form main section table td tr".split())
_PROSE_TAGS = frozenset((BLOCK, *"blockquote h1 h2 h3 h4 h5 h6 p pre".split()))

Batches = Iterator[pa.RecordBatch]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``n_pages``, the inferred ``wrapper`` and its ``expression`` for each ``host``.

    A wrapper keeps every term of every page, so it grows with the variety of the host's markup.
    """
    df = pages.select(urls.host(col("url")).alias("host"), col("html").cast("binary"))
    wrappers = df.mapInArrow(_learn, _WRAPPER_SCHEMA)
    # A large host has a partial wrapper from every task, so merge on a salted key first.
    for keys in (["host", pmod(xxhash64("wrapper"), lit(_SALT_BUCKETS))], ["host"]):
        shuffled = wrappers.select("host", "wrapper").repartition(*keys)
        wrappers = shuffled.sortWithinPartitions("host", "wrapper").mapInArrow(
            _merge_wrapper_batches, _WRAPPER_SCHEMA
        )
    return materialize(wrappers, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every row.

    Text blocks are joined with newlines in document order. The output excludes scripts, styles,
    elements marked up as a menu, header, footer, sidebar, notice, ad, form or comment, everything
    outside the host's main content region, and containers inside it that hold only template text
    or mostly links. Pass ``wrappers`` to reuse those of an earlier crawl instead of inferring them.

    A null or empty page yields empty text. Malformed markup is repaired, invalid UTF-8 is replaced
    with U+FFFD, and pages are never truncated. Pages without a URL are grouped as one host, and a
    page from an unknown host is extracted without a host wrapper. Duplicate rows and rows without
    an id are each processed. When regions score equally, none is preferred. Empty input yields
    empty output, and other columns are ignored.
    """
    df = pages.select(
        "page_id",
        "url",
        urls.host(col("url")).alias("host"),
        col("html").cast("binary"),
    )
    if wrappers is None:
        host_wrappers = infer_wrappers(pages).drop("expression")
    else:
        hosts = df.groupBy("host").agg(count("*").alias("n_pages"))
        host_wrappers = materialize(
            hosts.join(wrappers.select("host", "wrapper"), "host", "left"), "hosts"
        )
    schema = pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    extracted = join_skewed_groups(df, host_wrappers, ["host"], "n_pages").mapInArrow(
        _extract_text_batches, schema
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the main text of one page, using its host's wrapper if provided."""
    texts: list[str] = []
    page = build_page_wrapper(tokenize_html(html), texts)
    region = _find_main_region(generalize(page, wrapper) if wrapper else page)
    stack = [
        term.blocks
        for term in _iter_article_texts(region, not _is_template_text(region))
    ]
    block_ids = []
    while stack:
        blocks = stack.pop()
        if isinstance(blocks, tuple):
            stack += blocks
        else:
            block_ids.append(blocks)
    return "\n".join([texts[block_id - 1] for block_id in sorted(block_ids)])


def _tag(term: Term) -> str:
    return term.label.partition(".")[0].removeprefix(BOILERPLATE_PREFIX)


def _iter_page_children(term: Term) -> Iterator[Term]:
    """Yield the child elements and text blocks present on the current page, flattening groups."""
    for child in term.children:
        if child.blocks and child.label == GROUP:
            yield from (
                member._replace(repeated=True) for member in _iter_page_children(child)
            )
        elif child.blocks:
            yield child


def _get_content_children(term: Term) -> list[Term]:
    """Return the non-boilerplate children. A container enclosing the article is always included."""

    def encloses_article(child: Term) -> bool:
        if _tag(child) not in _CONTAINERS:
            return False
        tags = {_tag(node) for node in walk(child) if node.blocks}
        return "main" in tags or ("h1" in tags and 2 * child.chars > term.chars)

    return [
        child
        for child in _iter_page_children(term)
        if not child.label.startswith(BOILERPLATE_PREFIX) or encloses_article(child)
    ]


def _is_template_text(term: Term) -> bool:
    """Return whether each text block is identical on this page and at least two wrapper pages."""
    texts = (node for node in walk(term) if node.label == BLOCK and node.blocks)
    return all(text.literal is not None and text.pages > 2 for text in texts)


def _prose_score(term: Term) -> float:
    """Count non-link, non-boilerplate characters across all pages, down-weighting template text."""
    if term.label == BLOCK:
        return (term.chars - term.link_chars) * (0.01 if _is_template_text(term) else 1)
    return sum(map(_prose_score, _get_content_children(term)))


def _has_article_tag(term: Term) -> bool:
    return _tag(term) in ("article", "main") or any(
        map(_has_article_tag, _get_content_children(term))
    )


def _find_main_region(term: Term) -> Term:
    """Descend to the element that is marked up as the article or holds most of the prose."""
    while _tag(term) != "article":
        children = _get_content_children(term)
        if len(children) == 1 and _tag(children[0]) in _CONTAINERS:
            term = children[0]
            continue
        scored = [(_prose_score(child) / child.pages, child) for child in children]
        total = sum(score for score, _ in scored)
        tagged = [
            (score, child)
            for score, child in scored
            if score >= total / 10 and _has_article_tag(child)
        ]
        score, best = max(tagged or scored, key=itemgetter(0), default=(0, term))
        has_own_prose = any(
            _tag(child) in _PROSE_TAGS and not _is_template_text(child)
            for child in children
        )
        is_main_region = has_own_prose or term.repeated or _tag(best) not in _CONTAINERS
        if not tagged and (is_main_region or score <= MIN_PROSE_RATIO * total):
            break
        term = best
    return term


def _iter_article_texts(term: Term, has_variable_text: bool) -> Iterator[Term]:
    """Yield the article's text blocks. Drop template containers only if other text varies."""
    children = _get_content_children(term)
    for child in children:
        if child.label == BLOCK:
            yield child
            continue
        is_container = "." in child.label or child.label in ("div", "section")
        is_menu_candidate = (is_container or child.label in ("ul", "ol")) and _tag(
            child
        ) not in _PROSE_TAGS
        is_menu = (
            is_menu_candidate and child.link_chars > MAX_LINK_DENSITY * child.chars
        )
        if not is_menu and not (
            is_container and has_variable_text and _is_template_text(child)
        ):
            yield from _iter_article_texts(child, has_variable_text)
    if _tag(term) == "article":
        # Keep the article's title even when it is inside a boilerplate header.
        for header in _iter_page_children(term):
            if "header" in header.label and header not in children:
                for title in (node for node in walk(header) if _tag(node) == "h1"):
                    yield from _iter_article_texts(title, has_variable_text)


def _decode_html(batch: pa.RecordBatch) -> list[str]:
    return [
        (html or b"").decode(errors="replace") for html in batch["html"].to_pylist()
    ]


def _wrappers_to_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": list(wrappers),
            "n_pages": [wrapper.pages for wrapper in wrappers.values()],
            "wrapper": [to_json(wrapper) for wrapper in wrappers.values()],
            "expression": [spell(wrapper) for wrapper in wrappers.values()],
        }
    )


def _learn(batches: Batches) -> Batches:
    wrappers: dict[str, Term] = {}
    for batch in slice_batches(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), _decode_html(batch)):
            page = build_page_wrapper(tokenize_html(html))
            wrappers[host] = (
                generalize(wrappers[host], page) if host in wrappers else page
            )
        if len(wrappers) >= _HOSTS_PER_TASK:
            yield _wrappers_to_batch(wrappers)
            wrappers = {}
    if wrappers:
        yield _wrappers_to_batch(wrappers)


def _merge_wrapper_batches(batches: Batches) -> Batches:
    def merge_wrappers(group: Iterator[tuple[str, str]]) -> Term:
        wrapper = from_json(next(group)[1])
        for _, wrapper_json in group:
            wrapper = generalize(wrapper, from_json(wrapper_json))
        return wrapper

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged = (
        (host, merge_wrappers(group)) for host, group in groupby(rows, itemgetter(0))
    )
    for chunk in batched(merged, _HOSTS_PER_TASK):
        yield _wrappers_to_batch(dict(chunk))


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        serialized = batch["wrapper"].to_pylist()
        wrappers = {
            json_str: from_json(json_str) for json_str in set(serialized) if json_str
        }
        texts = list(map(main_text, _decode_html(batch), map(wrappers.get, serialized)))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
