"""Test wrapper induction and HTML text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import random
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.html_extraction import extract_page_text
from farehouse.llm.page_tokens import parse_page
from farehouse.llm.wrappers import (
    MAX_TERMS,
    absorb,
    from_json,
    to_json,
    build_page_wrapper,
)
from tests.builders import make_df
from tests.llm.corpora import random_words

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "host": "int",
    "text": "int",
}

LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{links}</nav><main><article><header><h1>"
    "{title}</h1><p>By {noise}</p></header>{body}<aside>{noise}</aside><footer>{noise}</footer>"
    "</article><section id=comments>{comments}</section></main><footer>{noise}</footer>",
    "named boxes": '<div class="cookie-bar">{noise}</div><div class="page has-sidebar"><div '
    'class="post post-{number}"><h1>{title}</h1>{body}<div class="adSlot">{noise}</div></div><div '
    'id="sidebar">{long}</div></div><form><label>{noise}</label><input></form>',
    "bare boxes": "<div>{links}</div><div><h1>{title}</h1>{body}<div>Thank you for reading, and do "
    "tell your friends.</div></div><div>{comments}</div><div>{terms}</div>",
    "meaningless names": "<div class=q>{terms}</div><h1 class=t>{title}</h1><div class=w><div "
    "class=x>{body}</div><div class=y>{noise}{links}</div></div><div class=z>{comments}</div>",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{terms}</table>",
    "page in a form": "<form><nav>{links}</nav><article><h1>{title}</h1>{body}</article></form>",
}


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str]]:
    """Generate `(html, expected article text)` pairs for a site with the given layout."""
    rng = random.Random(layout)

    def random_text(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    pages = []
    for page_index in range(count):
        title, paragraphs = random_text(5), [
            random_text(rng.randint(3, 90)) for _ in range(rng.randint(1, 6))
        ]
        comments = (
            f"<div><h4>{random_text(1)}</h4><p>{random_text(30)}</p></div>"
            for _ in range(page_index % 5)
        )
        html = LAYOUTS[layout].format(
            number=page_index,
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            links="<ul>"
            + "".join(f"<li><a href=/>{random_text(2)}</a>" for _ in range(5))
            + "</ul>",
            comments="".join(comments),
            noise=random_text(12),
            long=random_text(500),
            terms="All rights are reserved, and these terms are long. " * 40,
        )
        pages.append(
            (f"<html><body>{html}</body></html>", " ".join([title, *paragraphs]))
        )
    return pages


def infer_wrapper(*pages: str):
    return reduce(
        absorb, (build_page_wrapper(parse_page(html)) for html in pages), None
    )


def test_wrapper_generalizes_mismatches_to_slots_optionals_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Books</h1><p>Ann<dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>New</h2><p>Ben<dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h</dl>",
    )
    expected = "<page><h1>LITERAL</><h2>LITERAL</>?<p>SLOT</><dl>(<dt>SLOT</><dd>SLOT</>)+</></>"
    assert str(wrapper) == str(from_json(to_json(wrapper))) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_page_of_site(layout):
    pages = generate_site_pages(layout, 25)
    wrapper = infer_wrapper(*(html for html, _ in pages))
    assert [extract_page_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;&#x1F600; x < y", "a &lt; b! é😀 x < y"),
        ("<P> un<B>broken</b>\n\t word<br>next<p>last ", "unbroken word next last"),
        ('<script>var t="</p><p>no";</script><!-- <p>no --><p title="a>b">yes', "yes"),
        (
            "<article><p>a<span class=ad>no<span>no</span></span> b<p hidden>no</article>",
            "a b",
        ),
        (
            "<article><p><a href=/>a link</a><ul><li>one<li>two</ul>end",
            "a link one two end",
        ),
        ("<title>no</title><nav>no</nav><footer>no</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("no markup", "no markup"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_malformed_html_without_wrapper(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("depth", [150, 3000])
@pytest.mark.parametrize("box", ["<div>", "<table><tr><td>", "<main>", "<form>"])
def test_removes_boilerplate_at_any_nesting_depth(box, depth):
    def make_page(topic: str) -> str:
        return box * depth + (
            f"<nav>menu</nav><article><h1>On {topic}</h1><p>All about {topic}.<div class=ad>buy</div>"
            "<footer>share</footer></article><div id=comments>first</div><footer>legal</footer>"
        )

    wrapper = from_json(to_json(infer_wrapper(make_page("owls"), make_page("bats"))))
    assert str(wrapper).startswith(f"<page>{box}")
    assert (
        extract_page_text(make_page("cats"))
        == extract_page_text(make_page("cats"), wrapper)
        == "On cats All about cats."
    )


def test_article_in_duplicate_pages_is_not_boilerplate():
    [(html, text)] = generate_site_pages("semantic", 1)
    assert extract_page_text(html, infer_wrapper(*[html] * 5)) == text


def test_content_unique_to_duplicated_article_is_not_boilerplate():
    pages = [html for html, _ in generate_site_pages("semantic", 40)]
    page_with_quote = pages[0].replace(
        "<aside>", "<blockquote>a rare quotation</blockquote><aside>"
    )
    assert extract_page_text(
        page_with_quote, infer_wrapper(*pages, *[page_with_quote] * 4)
    ).endswith(" a rare quotation")


def test_wrapper_size_is_capped_without_losing_text():
    class_names = [
        f"{a}{b}{c}q"
        for a in "bcdfghjklmnp"
        for b in "bcdfghjklmnp"
        for c in "bcdfghjklmnp"
    ]
    html = "<article>" + "".join(f"<p class={name}>{name}" for name in class_names)
    wrapper = infer_wrapper(html)
    assert len(list(wrapper.walk())) == MAX_TERMS
    assert extract_page_text(html, wrapper) == " ".join(class_names)


@given(
    st.lists(
        st.sampled_from(
            [*"<> =\"'&apx", "</", "<!--", "div", "li", "article", "script"]
        )
    )
)
def test_extraction_does_not_raise_on_arbitrary_markup(fragments):
    html = "".join(fragments)
    assert isinstance(
        extract_page_text(html, infer_wrapper(html, "<div><p>x</div>")), str
    )
