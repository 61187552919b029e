"""Tests for HTML wrapper induction and article extraction on synthetic sites."""

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.llm import jobs
from keelbook.llm.article_slots import article_blocks
from keelbook.llm.html_extraction import extract_main_text, extract_host, infer_wrappers
from keelbook.llm.markup import Block, get_tag, tokens
from keelbook.llm.wrappers import (
    TEXT,
    descendants,
    to_regex,
    from_json,
    merged,
    read_page,
)
from tests.llm.corpora import documents, generate_text, read_sample_rows, write_table
from tests.support import assert_same_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"

# Site layouts using semantic tags, descriptive classes, opaque classes, or none of these.
SITE_TEMPLATES = {
    "tags.example": """<header><h1>The site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{noise}</aside><footer>{noise}</footer></article>
        <section id="comments">{comments}</section></main><form><p>{noise}</p></form>""",
    "classes.example": """<form><div class="page has-sidebar"><div id="menu">{menu}</div>
        <div class="cookie-notice">{noise}</div><div class="post post-{n}"><h1>{title}</h1>
        <div class="text">{body}<div class="ad">{noise}</div></div></div>
        <div class="comments">{comments}</div></div></form>""",
    "opaque.example": """<div class="qa">{menu}</div><div class="qb"><div class="qc">
        <h1>{title}</h1>{body}<div class="qd">Please tell your friends about us.</div>
        <h3>Read on</h3>{menu}<div class="qe">{comments}</div></div>
        <div class="qf"><p>{noise}</p></div></div><div class="qg"><p>{terms}</p></div>""",
    "bare.example": """<table><tr><td><p>{noise}</p><td><h1>{title}</h1><div>{body}</div>
        <div><p>{noise}</p></div><td><p>{terms}</p></table>""",
}


def generate_page(rng, n, host):
    """Return a page row and its article blocks. Some articles are shorter than a single comment."""
    title = generate_text(rng, 4)
    paragraphs = [
        generate_text(rng, rng.choice([2, 40, 90])) for _ in range(rng.randint(1, 6))
    ]
    tags = [
        "p",
        *rng.choices(["p", "p", "p", "h2", "blockquote"], k=len(paragraphs) - 1),
    ]
    comment_template = "<div><h4>{}</h4><p>{}</p></div>"
    html = SITE_TEMPLATES[host].format(
        n=n,
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(5))
        + "</ul>",
        comments="".join(
            comment_template.format(generate_text(rng, 1), generate_text(rng, 30))
            for _ in range(n % 9)
        ),
        noise=generate_text(rng, 12),
        terms="These terms never change. " * 80,
    )
    return (n, f"https://{host}/{n}", html), [title, *paragraphs]


def generate_pages(seed, n):
    rng = random.Random(seed)
    pages = [
        generate_page(rng, page_id, host)
        for page_id, host in enumerate([*SITE_TEMPLATES] * n)
    ]
    return [row for row, _ in pages], [(row[0], blocks) for row, blocks in pages]


def extract_single_page(html):
    page, texts = read_page(html)
    return [texts[index] for index in article_blocks(page)]


def induce_wrapper(*pages):
    return reduce(merged, (read_page(html)[0] for html in pages))


def find_match_ends(nodes, stream, starts):
    """Return the tag stream positions where a match of sibling `nodes` from `starts` can end."""

    def match_node(node, positions):
        positions = {
            n + 1 for n in positions if stream[n : n + 1] == [get_tag(node.label)]
        }
        if node.label == TEXT or not positions:
            return positions
        child_ends = find_match_ends(node.children, stream, positions)
        return {n + 1 for n in child_ends if stream[n : n + 1] == [None]}

    def match_repeats(step, positions, is_repeated):
        reached = frontier = step(positions)
        while is_repeated and (frontier := step(frontier) - reached):
            reached = reached | frontier
        return reached

    def match_group(group, positions):
        for node in group:
            ends = match_repeats(
                lambda offsets, node=node: match_node(node, offsets),
                positions,
                node.repeated,
            )
            positions = ends | positions if node.optional else ends
        return positions

    group_starts = [n for n, node in enumerate(nodes) if not node.joined]
    for start, end in zip(group_starts, [*group_starts[1:], len(nodes)]):
        group = nodes[start:end]
        starts = match_repeats(
            lambda offsets, group=group: match_group(group, offsets),
            starts,
            len(group) > 1,
        )
    return starts


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "<h1>#</>? <p>#</>"),
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul><li>#</>*</>"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"], "(<dt>#</> <dd>#</>)+"),
        (["<h2>a</h2><p>b<p>c<h2>d</h2>"], "(<h2>#</> <p>#</>*)+"),
        (["<div>a</div><div>b</div>"] * 2, "<div/#text>#</> <div/#text>#</>"),
        (["<div>a</div><div>b</div>", "<div>c</div>"], "<div/#text>#</>+"),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, expected):
    assert to_regex(induce_wrapper(*pages)) == expected


def test_varying_text_and_duplicate_content_are_not_marked_as_template():
    def get_template_flags(*pages):
        return [
            node.is_template
            for node in descendants(induce_wrapper(*pages))
            if node.label == TEXT
        ]

    assert get_template_flags("<h2>Price</h2><p>1", "<h2>Price</h2><p>2") == [
        True,
        False,
    ]
    assert get_template_flags("<nav>a</nav><p>same", "<nav>b</nav><p>same") == [
        False,
        False,
    ]


HTML_FRAGMENTS = "text|<p>|</p>|<div>|</div>|<ul>|<li>|</ul>|<h2>|</h2>|<td>|<br>|<nav>|</nav>".split(
    "|"
)
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=3),
    st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=3),
)
def test_merged_wrapper_matches_every_input_page(left_pages, right_pages):
    wrapper = merged(induce_wrapper(*left_pages), induce_wrapper(*right_pages))
    for html in left_pages + right_pages:
        stream = [
            TEXT if isinstance(t, Block) else t and get_tag(t) for t in tokens(html)
        ]
        assert len(stream) in find_match_ends(wrapper.children, stream, {0})


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, *"<>/=\"'&# ", "<!--", "<script", "<a ", "<h1>"]
        )
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_single_page("".join(fragments))
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x26F5; &eacute;\n\t 1 < 2", ["a &lt; b ⛵ é 1 < 2"]),
        (
            "<P>un<B>bro</B>ken <a href='x>y'>link</a><br>next",
            ["unbroken link", "next"],
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><p>ke<!-- <p>no -->pt<script>x',
            ["kept"],
        ),
        ('<p>shown<p hidden>no<p style="display: none">no', ["shown"]),
        ('<pre>x <span class="comment"># code</span></pre>', ["x # code"]),
        (
            "<article><p>long enough text<table><tr><td>1<td>2</table>",
            ["long enough text", *"12"],
        ),
        ("<nav>menu</nav><div class='ad'>buy</div><footer>end</footer>", []),
        ("only text", ["only text"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>&#" + "1" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(10),
)
def test_single_page_extraction(html, expected):
    assert extract_single_page(html) == expected


@pytest.fixture(scope="module")
def wrappers(spark):
    return infer_wrappers(
        documents(spark, generate_pages(seed=1, n=12)[0], PAGE_SCHEMA)
    )


@pytest.mark.parametrize("seed", [1, 2], ids=["seen", "held out"])
def test_extracts_exact_article_blocks(spark, wrappers, seed):
    rows, expected = generate_pages(seed, n=12)
    pages = documents(spark, rows, PAGE_SCHEMA)
    result = extract_main_text(pages, wrappers)
    assert_same_rows(rows_of(result, "page_id", "blocks"), expected)
    assert_same_rows(rows_of(result.drop("blocks")), rows_of(pages))


def test_non_semantic_layouts_require_host_wrapper():
    rows, expected = generate_pages(seed=1, n=12)
    failed_hosts = {
        url.split("/")[2]
        for (_, url, html), (_, blocks) in zip(rows, expected)
        if extract_single_page(html) != blocks
    }
    assert failed_hosts >= {"opaque.example", "bare.example"}


def test_wrappers_are_independent_of_page_order(spark, wrappers):
    pages = documents(
        spark, generate_pages(seed=1, n=12)[0][::-1], PAGE_SCHEMA
    ).repartition(7)
    assert_same_rows(rows_of(infer_wrappers(pages)), rows_of(wrappers))


def test_wrapper_respects_max_nodes_when_pages_have_unique_elements(spark):
    rng = random.Random(3)
    texts = [(f"common {n}", f"own {n}") for n in range(100)]
    page_template = '<article><p>{1}</p><p class="{0}">{2}</p></article>'
    rows = [
        (
            n,
            "//a.example",
            page_template.format(generate_text(rng, 4).replace(" ", "-"), *paragraphs),
        )
        for n, paragraphs in enumerate(texts)
    ]
    pages = documents(spark, rows, PAGE_SCHEMA)
    capped_wrappers = infer_wrappers(pages, max_nodes=20)
    assert len([*descendants(from_json(capped_wrappers.first()["wrapper"]))]) <= 20
    actual = rows_of(extract_main_text(pages, capped_wrappers), "page_id", "blocks")
    assert_same_rows(actual, enumerate(map(list, texts)))


def test_extract_host_handles_url_edge_cases(spark):
    urls = [
        "HTTP://me:x@WWW.A.example:80/b?c@d",
        "a.example/b",
        "//[::1]:8/",
        "/path",
        "",
        None,
    ]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert [host for (host,) in rows_of(hosts_df)] == [
        "a.example",
        "a.example",
        "[::1]",
        "",
        "",
        "",
    ]


def test_job_handles_nulls_duplicates_ties_and_long_pages(spark, tmp_path):
    long_texts = [f"line {n} ⛵" for n in range(30_000)]
    cases = [
        ((None, None, "<p>no host"), "no host"),
        ((1, "http://a.example", None), ""),
        ((2, "http://a.example", ""), ""),
        *[((3, "http://b.example", "<article><h1>Same</h1><p>again"), "Same again")]
        * 3,
        (
            (4, "http://c.example", "<div class=a>one</div><div class=b>two</div>"),
            "one",
        ),
        ((5, "http://d.example", "<p>" + "<p>".join(long_texts)), " ".join(long_texts)),
    ]
    data_dir = write_table(
        spark, tmp_path, "pages", [row for row, _ in cases], PAGE_SCHEMA
    )
    expected = [(*row[:2], text, len(text)) for row, text in cases]
    assert_same_rows(rows_of(jobs.html_extraction(spark, data_dir)), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_table(spark, tmp_path, "pages", [], PAGE_SCHEMA)
    assert rows_of(jobs.html_extraction(spark, data_dir)) == []


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    actual = rows_of(jobs.html_extraction(spark, sample_dir), "page_id", "url", "text")
    assert_same_rows(
        actual, [(page_id, url, extract_article(html)) for page_id, url, html in pages]
    )
