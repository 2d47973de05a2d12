"""Tests for main-text extraction on synthetic sites."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carrel.llm.html_blocks import Page
from carrel.llm.style_tree import extract_main_text, build_site_style_trees
from tests.llm.support import make_dataframe, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = (
    "Our shop is closed on public holidays, and orders placed then are sent on the following working day. "
    * 3
)


def extract_texts(
    spark, pages: list[tuple[str | None, str | None]], **options
) -> list[str]:
    pages_df = make_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a &amp;amp; &#233;",
            ["a &amp; é"],
        ),
        (
            "<p> a\n <b>b</b>c <br>d<p><i>e<ul><li>f<li>g</ul>h",
            ["a bc", "d", "e", "f", "g", "h"],
        ),
        (
            "<table><tr><td>a<td hidden>b<tr><td>c</table><p style='display: none'>d<p>e",
            ["a", "c", "e"],
        ),
        ("</div></b>a < b<![odd]> c", ["a < b c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["not text", "blocks", "implied ends", "broken", "deep"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text() for block in Page(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/ x\0",
                "<p>",
                "<li",
                "</a>",
                "<a href>",
                "<![",
                "<!--",
                "&#9999999;",
                "<nav>",
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_input_parses_into_valid_blocks(fragments):
    assert all(
        block.text() and 0 <= block.link_share() <= 1
        for block in Page("".join(fragments)).blocks
    )


def make_shop_pages() -> tuple[list[tuple[str, str]], list[str]]:
    rng, pages, articles = Random(0), [], []
    for page_id in range(30):
        lines = [
            random_text(rng, 5),
            *(random_text(rng, 60) for _ in range(rng.randint(1, 4))),
            "Thanks for reading.",
        ]
        body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
        links = "".join(
            f"<li><a href=/{link_index}>{random_text(rng, 9)}</a>"
            for link_index in range(5)
        )
        sections = (f"<ul>{links}</ul>", NOTICE, body, f"Served in {page_id} ms")
        pages.append(
            (
                f"https://Shop.example:8080/{page_id}",
                "".join(f"<div>{section}</div>" for section in sections),
            )
        )
        articles.append("\n".join(lines))
    return pages, articles


def test_style_tree_detects_template_without_markup_hints(spark):
    pages, articles = make_shop_pages()
    # Templates are per site: on another site, the same text in the same position is main content.
    pages += [("http://other.example/1", f"<div></div><div>{NOTICE}</div>")]
    pages += [
        (f"http://other.example/{page_id}", f"<div></div><div>{page_id} news</div>")
        for page_id in range(2, 5)
    ]
    assert extract_texts(spark, pages) == [
        *articles,
        NOTICE.strip(),
        "2 news",
        "3 news",
        "4 news",
    ]


@pytest.mark.parametrize("length", [2, 300])
def test_removes_template_and_keeps_content_in_small_section_of_large_host(
    spark, either_join, length
):
    rng, (pages, articles) = Random(3), make_shop_pages()
    posts = [random_text(rng, length) for _ in range(3000)]
    captions = [random_text(rng, 3) for _ in range(4)]
    pages += [("//shop.example/blog", f"<section>{post}</section>") for post in posts]
    pages += [
        ("//shop.example/photos", f"<figure>{caption}</figure>") for caption in captions
    ]
    pages += [("//shop.example/about", "<center>About us</center>")] * 3
    assert extract_texts(spark, pages) == [
        *articles,
        *posts,
        *captions,
        *["About us"] * 3,
    ]


def test_markup_hints_handle_single_pages_and_varying_comments(spark):
    def make_html(page_id: int) -> str:
        return f"""<body class="has-sidebar"><form><header><h1>Site</h1></header><div id="cookie-notice">We bake.</div>
        <article class="tag-social"><header><h1>Title {page_id}</h1></header><p>Body <a href=/>{page_id}</a>.
        <span class="ad">Buy!</span><p class="share">Share<p>End<section id="comments"><article>Nice {page_id}</article>
        </section></article><div>Loose {page_id}</div><aside>More</aside><button>Go</button></form><footer>Legal"""

    pages = [
        ("https://lone.example/", make_html(0)),
        (None, make_html(1)),
        ("no url", make_html(2)),
    ]
    pages += [
        (f"https://blog.example/{page_id}", make_html(page_id))
        for page_id in range(3, 20)
    ]
    assert extract_texts(spark, pages) == [
        f"Title {page_id}\nBody {page_id}.\nEnd" for page_id in range(20)
    ]


def test_keeps_content_with_boilerplate_like_class_names(spark):
    wrapper_html = "<div class=content-sidebar><article>Story</article><div class=sidebar>More</div></div>"
    header_html = "<div id=siteHeader>Site</div><header class=entry-header><h1>Title</h1></header><p>Story"
    assert extract_texts(spark, [(None, wrapper_html), (None, header_html)]) == [
        "Story",
        "Title\nStory",
    ]


def test_keeps_short_list_within_body_text(spark):
    rng = Random(2)
    articles = [
        [random_text(rng, word_count) for word_count in (300, 1, 80)] for _ in range(5)
    ]
    pages = [
        (
            "//a.example/",
            "<div><p>{}<ul><li>{}</ul><ol><li>{}</ol></div>".format(*lines),
        )
        for lines in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in articles]


def test_removes_block_repeated_in_every_article(spark):
    pages = [
        (f"//a.example/{n}", f"<article><p>Story {n}</p><div>{NOTICE}</div></article>")
        for n in range(40)
    ]
    assert extract_texts(spark, pages) == [f"Story {n}" for n in range(40)]


def test_handles_duplicate_null_empty_and_very_long_pages(spark):
    long_page_lines = [f"Line {i}" for i in range(50_000)]
    pages = [("https://copies.example/", "<div>Same</div><div>Page</div>")] * 9
    pages += [
        ("https://a.example/", None),
        ("https://a.example/", ""),
        ("https://b.example/", "<p>".join(long_page_lines)),
    ]
    assert extract_texts(spark, pages) == ["Same\nPage"] * 9 + [
        "",
        "",
        "\n".join(long_page_lines),
    ]
    assert extract_texts(spark, []) == []


def test_style_tree_includes_every_node_shared_by_two_pages(spark):
    rng = Random(1)
    class_names = [random_text(rng, 1, "abcdefghijklmnop") for _ in range(300)]
    pages = [
        (
            n,
            "https://hot.example/",
            f"<div><div class={class_names[n // 2]}>Story {n}</div></div>",
        )
        for n in range(600)
    ]
    assert build_site_style_trees(
        make_dataframe(spark, pages, PAGES_SCHEMA)
    ).count() == 2 + len(set(class_names))
    assert extract_texts(spark, [page[1:] for page in pages], use_markup=False) == [
        f"Story {n}" for n in range(600)
    ]
