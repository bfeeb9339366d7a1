"""Tests for wrapper-based main text extraction. All sites and pages are synthetic."""

import html
import re
from random import Random

import pytest

from freehold.llm import queries
from freehold.llm.dom import parse_html
from freehold.llm.wrappers import extract_main_text, extract_with_wrapper
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, with_colliding_columns
from tests.rows import values

# The first layout uses semantic markup. In the others, boilerplate can only be detected by comparing pages.
LAYOUTS = {
    "marked": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{noise}</div><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div></article>
        <section id="comments">{comments}</section></main><aside>{noise}</aside><form>{noise}<button>Go</button></form>
        <footer>{noise}</footer>""",
    "bare": """<div>{menu}</div>{optional}<div><div><h1>{title}</h1>{body}<div>Tell a friend</div></div>
        <div><h3>Elsewhere</h3><p>{noise}</p></div></div><div><p>{legal}</p></div>""",
    "obscure": """<div class="q">{menu}</div><div class="w"><h1>{title}</h1><div class="e">{body}
        <p>Sign up for our letter.</p></div><div class="r">{comments}</div></div><div class="t">{legal}</div>""",
    "inline replies": """<div>{menu}</div><div><h1>{title}</h1>{body}<div>{comments}</div></div><p>{legal}</p>""",
    "parts": """<div>{menu}</div><div><h1>{title}</h1><div>{first}</div><div>Read on</div><div>{rest}</div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{legal}</table>""",
    "wrapped": """<form><div class="page-sidebar"><div>{menu}</div><div><h1>{title}</h1>{body}</div></div></form>""",
}


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str]]:
    """Return ``count`` pairs of HTML and expected main text for the given layout."""
    rng, pages = Random(count), []
    legal_text = random_text(rng, 300)
    for _ in range(count):
        title, paragraphs = random_text(rng, 4), [
            random_text(rng, 60) for _ in range(rng.randint(2, 9))
        ]
        comment_template = f'<div class="y"><div class="u">{random_text(rng, 2)}</div><p>{{}}</p></div>'
        source = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{text}" for text in paragraphs) + "</p>",
            first="".join(f"<p>{text}" for text in paragraphs[: len(paragraphs) // 2]),
            rest="".join(f"<p>{text}" for text in paragraphs[len(paragraphs) // 2 :]),
            menu="".join(
                f'<a href="/{word}">{word}</a> ' for word in random_text(rng, 8).split()
            ),
            comments="".join(
                comment_template.format(random_text(rng, 50))
                for _ in range(rng.randint(0, 12))
            ),
            optional=rng.choice(["", f"<div>{random_text(rng, 12)}</div>"]),
            noise=random_text(rng, 25),
            legal=legal_text,
        )
        pages.append((source, "\n\n".join([title, *paragraphs])))
    return pages


def extract_main_texts(*sources: str) -> list[str]:
    return extract_with_wrapper([parse_html(source) for source in sources])


@pytest.mark.parametrize("count", [6, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_only_article_text(layout, count):
    sources, expected_texts = zip(*generate_site_pages(layout, count), strict=True)
    assert extract_main_texts(*sources) == list(expected_texts)


def test_detecting_non_semantic_boilerplate_requires_two_pages():
    (first_source, expected_text), (second_source, _) = generate_site_pages("bare", 2)
    assert "Tell a friend" in extract_main_texts(first_source)[0]
    assert extract_main_texts(first_source, second_source)[0] == expected_text


def test_duplicate_and_near_duplicate_pages_keep_article_text():
    ((source, text),) = generate_site_pages("marked", 1)
    assert extract_main_texts(*[source] * 9) == [text] * 9
    edits = [f"edit{i} " for i in range(9)]
    near_duplicates = [source.replace("<p>", f"<p>{edit}", 1) for edit in edits]
    assert extract_main_texts(*near_duplicates) == [
        text.replace("\n\n", f"\n\n{edit}", 1) for edit in edits
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "just &lt;text&gt; &amp;amp; &#x1F600;&#233;&nbsp;&copy 1 < 2",
            "just <text> &amp; 😀é © 1 < 2",
        ),
        (
            "<P title='a > b'> in<b>line</B>\n\t<a href=x/>link</a><br>end<p>next</i></div>",
            "inline link end\n\nnext",
        ),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>c --><p>seen<!-- open',
            "seen",
        ),
        (
            "<p>a<span hidden>b</span><svg><text>c</text></svg><p style='display: none'>d<p>e<script>f",
            "a\n\ne",
        ),
        (
            "<div>a<ul><li>b<li>c<ol><li>d</ol></ul>e<pre>f\n  g</pre></div>",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf g",
        ),
        (
            "<main><h1>a</h1><section><p>b</section><section><p>c c c</section></main>",
            "a\n\nb\n\nc c c",
        ),
        (
            '<h2 id="related-work">a</h2><pre>b <span class="comment"># c</span></pre>',
            "a\n\nb # c",
        ),
        ("<div>" * 5000 + "deep <p>er", "deep\n\ner"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert extract_main_texts(source) == [text]


def test_returns_one_row_per_page_across_hosts_and_edge_cases(spark, as_if_large):
    urls = {
        "bare": "https://user@Bare.example:80/{}",
        "obscure": "//obscure.example?{}",
        "marked": "no host {}",
    }
    rows = [
        (page_id, url.format(page_id), *page)
        for layout, url in urls.items()
        for page_id, page in enumerate(generate_site_pages(layout, 70))
    ]
    long_page = "<article>" + "<p>many words" * 30_000, "\n\n".join(
        ["many words"] * 30_000
    )
    rows += [
        rows[0],
        (None, None, None, ""),
        (1, None, "", ""),
        (2, "http://long.example", *long_page),
    ]
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id bigint, url string, html string"
    )
    result = extract_main_text(with_colliding_columns(pages_df), cohort_pages=30)
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in rows])


def test_page_texts_match_article_blocks_in_sample_data(spark, data_dir):
    expected = []
    for source in values(queries.read(spark, data_dir, "pages"), "html", by="page_id"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", source)[1]),
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((text, len(text)))
    assert (
        values(queries.page_texts(spark, data_dir), "text", "n_chars", by="page_id")
        == expected
    )
