"""Tests for wrapper induction and main text extraction from HTML pages."""

from functools import reduce
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelforge.llm.html_tokens import tokenize_html
from panelforge.llm.main_text import extract_main_text, infer_wrappers, main_text
from panelforge.llm.wrappers import generalize, build_page_wrapper, spell, walk
from tests.llm.corpus import sort_rows, generate_text, table

# All pages in this module, including the malformed ones, are synthetic test data.
SCHEMA = "page_id long, url string, html string"


def induce_wrapper(pages):
    return reduce(
        generalize, (build_page_wrapper(tokenize_html(page)) for page in pages)
    )


def make_article(n):
    return [
        generate_text(n, 5),
        *(generate_text(100 * n + k, 40) for k in range(1 + n % 4)),
    ]


def make_body_html(n):
    title, *paragraphs = make_article(n)
    return f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)


def make_links_html(n):
    return (
        "<ul>"
        + "".join(f'<li><a href="/{k}">{generate_text(n + k, 2)}</a>' for k in range(3))
        + "</ul>"
    )


def semantic(n):
    return (
        f"<html><head><title>t</title><script>if (a<b) x='</p>'</script><body><header>Site</header>"
        f"<nav>{make_links_html(n)}</nav><main><article>{make_body_html(n)}<div class='adSlot'>{generate_text(-n, 9)}</div>"
        f"</article><section id=comments><article><p>{generate_text(-n, 300)}</article></section></main>"
        f"<aside>{generate_text(-n, 30)}</aside><form><p>Sign up<input></form><footer>© {n}</footer>"
    )


def meaningless_classes(n):
    notice = "<div class=k>We use cookies on this site.</div>" * (n % 2)
    return (
        f"{notice}<div class=q><div class=w>{make_links_html(n)}</div><div class=e>{make_body_html(n)}"
        f"<div class=r>Tell a friend about this page</div>{make_links_html(n)}</div>"
        f"<div class=t><p>{generate_text(-n, 200 if n == 4 else 8)}</p></div></div>"
        f"<div class=z>{generate_text(999, 400)}</div>"
    )


def bare_divs(n):
    banner = f"<div>{generate_text(-n, 6)}</div>" * (n % 3 == 0)
    return f"{banner}<div>{make_links_html(n)}</div><div>{make_body_html(n)}</div><div><p>{generate_text(999, 150)}</p></div>"


def table_in_form(n):
    return (
        f"<form><div class=has-sidebar><table><tr><td>{make_links_html(n)}<td>{make_body_html(n)}"
        f"<tr><td>Printed on day {n}</table></div></form>"
    )


def make_widgets_html(count):
    """Build divs with unique classes so that adjacent ones are not merged into a repetition."""
    names = map("".join, islice(product("bcdfghjklm", repeat=3), count))
    return "".join(f"<div class=x{name}><a href=/>{name}</a></div>" for name in names)


LAYOUTS = [semantic, meaningless_classes, bare_divs, table_in_form]


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x", "<h1>b</h1><p>x"], "<h1>#slot</h1><p>#fixed</p>"),
        (["<h1>a</h1><h2>b</h2>", "<h1>a</h1>"], "<h1>#fixed</h1>(<h2>#fixed</h2>)?"),
        (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<ul>(<li>#slot</li>)+</ul>"),
        (["<div>a</div>", "<div>a</div><div>b</div>"], "(<div>#slot</div>)*"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>c<dt>a<dd>d"],
            "((<dt>#fixed</dt>)?(<dd>#slot</dd>)?)*",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(pages, expression):
    assert (
        spell(induce_wrapper(pages)) == spell(induce_wrapper(pages[::-1])) == expression
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    wrapper = induce_wrapper(map(layout, range(1, 13)))
    for n in range(1, 16):
        assert main_text(layout(n), wrapper) == "\n".join(make_article(n))


def test_ambiguous_layout_requires_induced_wrapper():
    assert main_text(meaningless_classes(4)) != "\n".join(make_article(4))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a <b>bo</b>ld &amp;amp; &#233;&nbsp;\n x<br>y<p>1 < 2",
            "a bold &amp; é x\ny\n1 < 2",
        ),
        (
            "<P title='a>b'>x<!-- <p>no --><STYLE>p{}</style >y<button>no</button>z</P>",
            "xyz",
        ),
        (
            "<article><header><h1>T</h1>By me</header><p hidden>no<p>yes<a href='",
            "T\nyes",
        ),
        ("just text</div></p><script>never closed", "just text"),
        ("<div>" * 5000 + "<nav>no</nav>deep", "deep"),
    ],
    ids=["inline", "skipped", "header", "stray", "deep"],
)
def test_parses_html_leniently(html, text):
    assert main_text(html) == text


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("p h2 h3 pre li blockquote".split())), min_size=1)
)
def test_preserves_all_article_blocks_in_order(tag_sequences):
    pages = [
        "<article>" + "".join(f"<{tag}>{i}</{tag}>" for i, tag in enumerate(tags))
        for tags in tag_sequences
    ]
    full = induce_wrapper(pages)
    truncated = full._replace(
        children=tuple(c._replace(children=()) for c in full.children)
    )
    for wrapper in (full, truncated, induce_wrapper(pages[:1])):
        for page, tags in zip(pages, tag_sequences, strict=True):
            assert main_text(page, wrapper) == "\n".join(map(str, range(len(tags))))


def test_aligns_long_sibling_sequences_after_insertion():
    wrapper = induce_wrapper(
        [
            make_widgets_html(700),
            "<h2>a</h2><h3>b</h3><pre>c</pre>" + make_widgets_html(700),
        ]
    )
    assert [term.label for term in walk(wrapper) if term.optional] == [
        "pre",
        "h3",
        "h2",
    ]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_learns_large_templates_and_multiple_layouts_per_host(spark, n_partitions):
    page_ids = range(1, 13)
    rows = [
        (n, "http://large.example", meaningless_classes(n) + make_widgets_html(700))
        for n in page_ids
    ]
    rows += [
        (n, "http://two.example", semantic(n) + make_widgets_html(295))
        for n in range(13, 40)
    ]
    rows += [(n, "http://two.example", meaningless_classes(n)) for n in page_ids]
    extracted = extract_main_text(table(spark, rows, SCHEMA).repartition(n_partitions))
    expected = sort_rows((n, url, "\n".join(make_article(n))) for n, url, _ in rows)
    assert sort_rows(extracted.drop("n_chars").collect()) == expected


def test_handles_multiple_hosts_edge_cases_and_precomputed_wrappers(spark):
    cases = [
        (
            n,
            f"https://{layout.__name__}.example/{n}",
            layout(n),
            "\n".join(make_article(n)),
        )
        for layout in LAYOUTS
        for n in range(1, 13)
    ]
    cases += [
        (20, "http://copies.example", semantic(1), "\n".join(make_article(1)))
    ] * 4
    cases += [
        (None, None, "<p>é🙂", "é🙂"),
        (21, None, None, ""),
        (22, "http://blank.example", "", ""),
    ]
    cases += [(23, "long.example", "<p>line" * 20_000, "\n".join(["line"] * 20_000))]
    pages = table(spark, [case[:3] for case in cases], SCHEMA)
    pages = pages.withColumns({"host": lit(1), "text": lit(2), "wrapper": lit(3)})
    expected = sort_rows((n, url, text, len(text)) for n, url, _, text in cases)
    assert sort_rows(extract_main_text(pages).collect()) == expected
    precomputed_wrappers = infer_wrappers(pages.filter("page_id < 10"))
    assert (
        sort_rows(extract_main_text(pages, precomputed_wrappers).collect()) == expected
    )


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []
