"""Test main-text extraction on synthetic pages and the sample dataset."""

import html
import random
import re

import pytest

from axlewatch.llm.main_text import STOP_WORDS, extract_main_text, main_text
from axlewatch.llm.queries import page_texts
from axlewatch.queries.inputs import table
from tests.llm.corpus import to_sorted_tuples, pages

PROSE = " ".join(
    ["The train was late, and it is not clear to the crew what the cause was."] * 4
)
MEDIUM_PARAGRAPH = (
    "The second engine of the morning was kept in the yard for an hour or so that day."
)
KEYWORDS = "cheap tickets rail travel offers deals discount booking timetable fares europe sale"
NAV_LINKS_HTML = '<div><a href="/a">Home</a> | <a href="/b">About the railway</a></div>'


def make_paragraphs_html(*texts: str) -> str:
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [NAV_LINKS_HTML, PROSE, "Short.", PROSE, NAV_LINKS_HTML],
            [PROSE, "Short.", PROSE],
        ),
        ([NAV_LINKS_HTML, "Short.", KEYWORDS, PROSE], [PROSE]),
        ([PROSE, "Short.", NAV_LINKS_HTML], [PROSE]),
        (
            [PROSE, "Short.", MEDIUM_PARAGRAPH, NAV_LINKS_HTML],
            [PROSE, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([PROSE, NAV_LINKS_HTML, MEDIUM_PARAGRAPH, NAV_LINKS_HTML], [PROSE]),
        (
            [NAV_LINKS_HTML, "<h2>Title</h2>", PROSE, "<h2>More</h2>", NAV_LINKS_HTML],
            ["Title", PROSE],
        ),
        ([NAV_LINKS_HTML, MEDIUM_PARAGRAPH], [MEDIUM_PARAGRAPH]),
        ([PROSE, f'<div class="cookieNotice">{PROSE}</div>'], [PROSE]),
    ],
)
def test_classifies_blocks_by_density_and_neighbours_without_article_markup(
    blocks, kept
):
    assert main_text(make_paragraphs_html(*blocks)).split("\n") == kept


def test_extracts_full_article_without_boilerplate():
    page = f"""<title>Tab</title><body class="sidebar-left"><header>{PROSE}</header>
        <div class="has-sidebar"><article><header><h1><a href=/>Title</a></h1>By Staff</header>
        <p>One &amp;\n\t two&#33;<br>Th<b>re</b>e <span class=ad>Buy</span>
        <p class=ad>Buy<p>{KEYWORDS}
        <script>"</p>"</script><style>p{{}}</style><!-- x --><div hidden>No</div>{NAV_LINKS_HTML}
        <ul><li>First<li>Second</ul><form>Name <input></form><aside>{PROSE}</aside>
        <section id="comments"><article>{PROSE}</article></section><p>End.</article>
        <div>{PROSE}</div></div><footer>{PROSE}"""
    expected = ["Title", "One & two! Three", KEYWORDS, "First", "Second", "End."]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "name",
    [
        'class="post"',
        'class="x entry-content"',
        'itemprop="articleBody"',
        'role="article"',
    ],
)
def test_detects_article_container_by_attribute_and_includes_preceding_title(name):
    body = make_paragraphs_html(PROSE, KEYWORDS, "End.")
    page = make_paragraphs_html(
        NAV_LINKS_HTML, "<h1>Title</h1>", f"<div {name}>{body}</div>", MEDIUM_PARAGRAPH
    )
    assert main_text(page).split("\n") == ["Title", PROSE, KEYWORDS, "End."]


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (
            f"<main><article><h1>Title</h1>Text.</article><p>{PROSE}</main>",
            ["Title", "Text."],
        ),
        (
            f"<main><header><h1>Title</h1>By Staff</header>Text.</main>{PROSE}",
            ["Title", "Text."],
        ),
        (
            f"<h1>Title</h1><p>{PROSE}{NAV_LINKS_HTML}<article>Read next.</article>",
            ["Title", PROSE],
        ),
        (f'<div class="post-date">May</div>{NAV_LINKS_HTML}<p>{PROSE}', [PROSE]),
        (
            f'<p>{PROSE}<div id="comments"><div class="post">{MEDIUM_PARAGRAPH}</div></div>',
            [PROSE],
        ),
    ],
)
def test_distinguishes_article_from_surrounding_content_and_teasers(page, kept):
    assert main_text(page).split("\n") == kept


def test_keeps_short_lines_in_same_container_as_prose():
    page = f"{NAV_LINKS_HTML}<div><p>First.<p>{PROSE}<ul><li>Last.</ul></div><div>Imprint</div>{NAV_LINKS_HTML}"
    assert main_text(page).split("\n") == ["First.", PROSE, "Last."]


@pytest.mark.parametrize(
    "heading", ["3 Comments", "replies", "Kommentare (12)", "Leave a Reply"]
)
def test_detects_reader_comments_by_heading(heading):
    section = f"<h2>{heading}</h2><h3>Kim</h3><p>{PROSE}"
    page = f"<p>{PROSE}{section}<h2>Sequel</h2><p>{PROSE}"
    assert main_text(page).split("\n") == [PROSE, "Sequel", PROSE]
    assert main_text(f"<article>{page}").split("\n") == [PROSE, "Sequel", PROSE]
    assert (
        main_text(f"<article>Text.</article><h2>{heading}</h2><article>{PROSE}")
        == "Text."
    )


@pytest.mark.parametrize("title", ["", "Title"])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<article class="post comments-open">',
        '<div class="page header-fixed"><article>',
        '<div class="sidebar-right"><div class="menu-closed"><article>',
        '<div class="sidebar-right">',
        "<form>",
    ],
)
def test_keeps_main_content_inside_boilerplate_like_wrappers(wrapper, title):
    boilerplate = (
        f'<div class="sidebar-left">{PROSE}</div><div id="comments">{PROSE * 99}</div>'
    )
    page = f"{NAV_LINKS_HTML}{wrapper}<h1>{title}</h1>{make_paragraphs_html(PROSE, 'Short.', PROSE)}{boilerplate}"
    assert main_text(page).split("\n") == [
        *filter(None, [title]),
        PROSE,
        "Short.",
        PROSE,
    ]


@pytest.mark.parametrize(
    "name", ["cookie-notice", "comment-list", "comments-holder", "sidebar"]
)
def test_boilerplate_only_page_returns_empty_text(name):
    assert (
        main_text(
            f'{NAV_LINKS_HTML}<div class="{name}"><article>{PROSE}</article></div>'
        )
        == ""
    )


@pytest.mark.parametrize(
    "sentence",
    [
        "Поезд опоздал, и бригада до сих пор не знает, в чём была причина задержки.",
        "Pociąg się spóźnił, a załoga nadal nie wie, jaka była przyczyna opóźnienia.",
        "列车晚点了，乘务组至今仍不知道晚点的原因是什么。" * 3,
    ],
)
def test_classifies_prose_in_other_languages_by_length_and_links(sentence):
    text = " ".join([sentence] * 4)
    assert (
        main_text(
            make_paragraphs_html(
                NAV_LINKS_HTML, "2024", NAV_LINKS_HTML, text, text, NAV_LINKS_HTML
            )
        ).split("\n")
        == [text] * 2
    )


def test_keeps_article_sections_and_linked_paragraphs():
    body = make_paragraphs_html("<p><a href=/a>One</a>", "and", "<p><a href=/b>Two</a>")
    section = f'<section id="related-work"><h2>Related work</h2><p>{MEDIUM_PARAGRAPH}</section>'
    teasers = f'<div class="related-posts"><p>{MEDIUM_PARAGRAPH}</div><div class="share-this">Share</div>'
    expected = ["One", "and", "Two", "Related work", MEDIUM_PARAGRAPH]
    assert main_text(f"<article>{body}{section}{teasers}").split("\n") == expected


def run_two_pass_reference(blocks: list[tuple[str, bool]]) -> list[str]:
    """Return the blocks kept by a minimal two-pass classifier; each must be all link or link-free."""

    def classify_block(text: str, is_link: bool) -> str:
        density = sum(word in STOP_WORDS for word in text.lower().split()) / len(
            text.split()
        )
        if is_link or len(text) < 70:
            return "b" if is_link else "s"
        return (
            "b" if density < 0.1 else "g" if density >= 0.2 and len(text) > 200 else "n"
        )

    labels = "b" + "".join(classify_block(*block) for block in blocks) + "b"
    content_blocks = []
    for index, (text, _) in enumerate(blocks, 1):
        sides = labels[:index][::-1], labels[index + 1 :]
        nearest_decided, nearest_non_short = (
            {side.lstrip(skipped)[0] for side in sides} for skipped in ("sn", "s")
        )
        keep_by_label = {
            "g": True,
            "n": "g" in nearest_decided,
            "s": "g" in nearest_decided and "b" not in nearest_non_short,
        }
        content_blocks += [text] * keep_by_label.get(labels[index], False)
    return content_blocks


def test_random_pages_without_article_markup_match_two_pass_reference():
    rng = random.Random(0)
    text_blocks = [
        (text, False)
        for text in (PROSE, MEDIUM_PARAGRAPH, KEYWORDS, "Short.", "Brief.")
    ]
    for _ in range(2_000):
        blocks = [(PROSE, False)] * 2 + rng.choices(
            [*text_blocks, (MEDIUM_PARAGRAPH, True)], k=8
        )
        rng.shuffle(blocks)
        page = "".join(
            f"<p><a {'href=/' * is_link}>{text}</a>" for text, is_link in blocks
        )
        assert main_text(page).split("\n") == run_two_pass_reference(blocks)


def test_highlighted_code_keeps_its_comments():
    page = '<article><pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    assert main_text(page) == "x = 1 # one"


def test_extracts_article_from_page_wrapped_in_form():
    assert main_text(f"<form>Search<article>Text.</article>{PROSE}</form>") == "Text."


@pytest.mark.parametrize(
    "end", ["<di", "</p", '<a href="/x', "<a href='/x", "<!-- x", "<script>x"]
)
def test_ignores_truncated_markup(end):
    assert main_text(f"<article>Text. {end}") == "Text."


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>only a menu</nav></div></p>"),
        (None, "u", "<article><![odd]>cut <i>sho"),
        (None, "u", "<article><![odd]>cut <i>sho"),
        (4, "u", "<main>" + "<div><b>x" * 20_000),
    ]
    texts = ["", "", "", "cut sho", "cut sho", "\n".join("x" * 20_000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert to_sorted_tuples(extract_main_text(pages(spark, rows))) == to_sorted_tuples(
        expected
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, fleet_dir):
    html_by_page_id = dict(
        table(spark, fleet_dir, "pages").select("page_id", "html").collect()
    )
    results = page_texts(spark, fleet_dir).collect()
    assert len(results) == len(html_by_page_id)
    for row in results:
        article = (
            html_by_page_id[row.page_id]
            .partition("<article>")[2]
            .partition("</article>")[0]
        )
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("<p>|</h1>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n".join(filter(None, lines))
        assert row.n_chars == len(row.text)
