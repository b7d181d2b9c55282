"""Test main text extraction. All HTML is synthetic, including the malformed cases."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterweight.llm import extract_main_text
from counterweight.llm.html_tree import ParsedPage
from tests.llm.texts import generate_text

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b> c\n\t d<br>e<p>f</p>g", "ab c d e f g"),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &x;",
            "<b> &amp; ééé 1 < 2 &x;",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ("<p title='1 > 0'>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e", "a b c d e"),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside>b<form>f</form><footer>f",
            "a b",
        ),
        (
            'a<div class="x cookie-notice">n</div><div id=comments>c</div><p hidden>h</p>b',
            "a b",
        ),
        ('<div class="shadow site-header">h</div><div class="loading">a</div>', "a"),
        (
            "<div id=cookieBar>c</div><div class=SideBar>s</div><div class=readMore>a</div>",
            "a",
        ),
        (
            "<div CLASS=GDPRNotice>n</div><div ROLE=Search>s</div><p style=DISPLAY:NONE>h<p>a",
            "a",
        ),
        (
            "out<article><header><h1>T</h1></header>a<footer>f</footer></article>out",
            "T a",
        ),
        (
            "<main>a<section class=comments><article>c</article></section></main>out",
            "a",
        ),
        ("<article>a</article>out<article>b</article>", "a b"),
        (
            "<form><h1>Title</h1><p>All is one form.<button>Go</button>",
            "Title All is one form.",
        ),
        (
            "<div class=has-sidebar><article class=tag-ads><h1>T</h1></article><nav>long menu",
            "T",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p><a>One</a> <a>two</a></p>",
            "One two",
        ),
        (
            "<div class='post has-comments noSidebar'>a<div class='has-icons comments'>c",
            "a",
        ),
        (
            "<article class='tag-social category-ads'><h2>T</h2>a</article><nav>menu",
            "T a",
        ),
        (
            "<pre><code>x <span class='token comment'># y</span></code></pre><p class=ad>z",
            "x # y",
        ),
        (
            "<article><h1>T</h1></article><article><a>Read next</a>!</article><article>a",
            "T a",
        ),
        ("<p>a</p><svg><title/><style/><text>t</text></svg><svg/><p>b</p>", "a b"),
        ("\ufeff<p>a</p><video>No player.</video><audio>No sound.</audio><p>b", "a b"),
        ("a<script>never closed", "a"),
        ("a</div></b>b<a href='never closed", "a b"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert ParsedPage(markup).article() == text


def test_deeply_nested_and_malformed_pages_parse_in_linear_time():
    assert (
        ParsedPage("<div><b>" * 50_000 + "deep" + "</i>" * 50_000).article() == "deep"
    )
    assert ParsedPage("<p>a" * 50_000).article() == " ".join("a" * 50_000)
    assert ParsedPage("x" + "<a b='" * 50_001).article() == "x"
    assert ParsedPage("&#" + "9" * 5_000 + ";").article() == "\N{REPLACEMENT CHARACTER}"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/'\"=&#; x", "<p>", "<li>", "</p>", "<tr>", "<td>", "<!--"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    text = ParsedPage("".join(fragments)).article()
    assert text == " ".join(text.split())


def make_unmarked_page(body, page_id):
    """Build a page whose template is detectable only by its repetition across pages."""
    return (
        f'<div class="c{page_id}"><div>Daily Example</div><div>Since 1901</div></div>'
        f"<div>{body}<p>Tell your friends!</p></div><table><tr><td>Imprint<td>Jobs</table>"
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_subtrees_repeated_within_a_host(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("shuffled_lookups")
    full_text = "Daily Example Since 1901 {} Tell your friends! Imprint Jobs"
    cases = []
    for page_id in range(12):
        quote = "A line that many articles quote." if page_id % 2 else ""
        markup = make_unmarked_page(
            f"<p>{generate_text(40, page_id)}</p><p>{quote}</p>", page_id
        )
        url = (
            f"https://user@BIG.example:{page_id}/x" if page_id % 3 else "//big.example"
        )
        cases.append(
            ((page_id, url, markup), f"{generate_text(40, page_id)} {quote}".strip(), 3)
        )
    cases += [cases[0], ((None, *cases[1][0][1:]), *cases[1][1:])]
    article = generate_text(40, seed=99)
    for url in (
        "http://small.example/",
        None,
        "big.example/no-scheme",
        *["//copies.example"] * 9,
    ):
        cases.append(
            (
                (50, url, make_unmarked_page(f"<p>{article}</p>", 0)),
                full_text.format(article),
                0,
            )
        )
    result = extract_main_text(
        spark.createDataFrame([row for row, *_ in cases], SCHEMA)
    )
    expected = [
        (*row[:2], text, len(text), n_templates) for row, text, n_templates in cases
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_removes_rotating_ads_but_keeps_equally_frequent_paragraphs(spark):
    def make_case(page_id):
        ad = generate_text(6, seed=1_000 + page_id % 20)
        quote = generate_text(6, seed=2_000 + page_id % 20)
        markup = f"<div>{ad}</div><div><p>{generate_text(40, page_id)}<p>{quote}</div>"
        return (
            page_id,
            "https://a.example/",
            markup,
        ), f"{generate_text(40, page_id)} {quote}"

    rows, texts = zip(*map(make_case, range(60)))
    result = extract_main_text(spark.createDataFrame(rows, SCHEMA)).select(
        "page_id", "text"
    )
    assert sorted(result.collect()) == list(enumerate(texts))


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_sidebar_from_small_section_of_large_host(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("shuffled_lookups")
    section_case = ("<div>More on gardens</div><p>A quote.</p>", "A quote. ", 4)
    cases = (
        [section_case] * 9
        + [("<div>Twice.</div>", "Twice. ", 3)] * 2
        + [("", "", 3)] * 989
    )
    rows, expected = [], []
    for page_id, (extra_html, expected_prefix, n_templates) in enumerate(cases):
        rows.append(
            (
                page_id,
                "//big.example",
                make_unmarked_page(
                    f"{extra_html}<p>{generate_text(40, page_id)}</p>", page_id
                ),
            )
        )
        expected.append(
            (page_id, expected_prefix + generate_text(40, page_id), n_templates)
        )
    rows += [rows[0], (-1, "//other.example", section_case[0])]
    expected += [expected[0], (-1, "More on gardens A quote.", 0)]
    result = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert sorted(result.select("page_id", "text", "n_templates").collect()) == sorted(
        expected
    )
