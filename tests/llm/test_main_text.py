"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from ordermill.llm.html_blocks import split_blocks
from ordermill.llm.main_text import BlockRules, Label, extract_main_text, resolve_labels
from ordermill.llm.queries import page_articles
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.llm.corpora import write_table

PAGES_SCHEMA = "page_id long, url string, html string"

LONG_PARAGRAPH = " ".join(
    ["The mill by the river was built in a year of floods, and it is still there."] * 3
)
OTHER_PARAGRAPH = " ".join(
    ["I think that this is the best of the stories on the site, and I read all."] * 3
)
KEYWORDS = " ".join(["mill river flour wheat grain stone wheel water"] * 6)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News of the day</a></ul>'
ARTICLE_HTML = f"<h1>The mill</h1><p>{LONG_PARAGRAPH}<p>It turns.<h2>Later</h2><p>{LONG_PARAGRAPH}<ul><li>Rye<li>Oats</ul>"
ARTICLE_BLOCKS = [
    "The mill",
    LONG_PARAGRAPH,
    "It turns.",
    "Later",
    LONG_PARAGRAPH,
    "Rye",
    "Oats",
]

extract = BlockRules().extract


def test_blocks_are_classified_by_features_then_resolved_by_neighbours():
    parts = [
        MENU_HTML,
        "Menu note",
        MENU_HTML,
        LONG_PARAGRAPH,
        "Short",
        KEYWORDS,
        LONG_PARAGRAPH,
        MENU_HTML,
        "Imprint",
    ]
    blocks = split_blocks("".join(f"<div>{part}</div>" for part in parts))
    initial_labels = BlockRules().classify(blocks)
    label_codes = {Label.CONTENT: "C", Label.BOILERPLATE: "B", Label.UNDECIDED: "?"}
    assert "".join(map(label_codes.get, initial_labels)) == "BB?BBC??CBB?"
    assert (
        "".join(map(label_codes.get, resolve_labels(blocks, initial_labels)))
        == "BBBBBCCCCBBB"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{menu}</header><main>{story}</main><footer>{other}</footer>",
        "<article>{story}<div class='shareBar'>Share</div><aside>{other}</aside></article>{other}",
        "<article>{story}<h3>Read on</h3>{menu}</article><div id=comments><article>{other}",
        "<div class=cookie-notice>{other}</div><div class='page has-sidebar'>{story}</div>",
        "<div>{menu}</div><div>{story}</div><div><h3>2 replies</h3><p>{other}</div><div>© Mill",
        "<body>{menu}<div>Buy it now</div>{story}{menu}<div>© Mill</div>",
        "<table><tr><td>{menu}<td>{story}<td>Advertise here<tr><td>© Mill</table>",
        "<main><article>{story}</article><div class=k2><p>{other}</div></main>",
        "<div class=k1>{story}</div>"
        + "<div class=k2><b>Someone</b><p>{other}</div>" * 30,
        "<article><a href=/>More</a><p>A teaser</article><div>{story}</div>",
        "<article>{story}<section><article><p>{other}</article></section></article>",
        "<form><nav>{menu}</nav><div>{story}</div></form>",
        "<main>{story}<form><p>{other}<textarea>{other}</textarea></form><p hidden>{other}</main>",
        "<div role=main>{story}<script>'</p>{other}'</script><style>p{{}}</style><!-- {other} -->",
    ],
)
def test_extracts_article_from_varied_layouts(layout):
    assert (
        extract(
            layout.format(menu=MENU_HTML, story=ARTICLE_HTML, other=OTHER_PARAGRAPH)
        ).split("\n\n")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><section><h1>Title</h1><p>{long}</section><section><p>{long}</section></div>",
        "<div><div class=k1><h2>Title</h2><p>{long}</div><div class=k1><p>{long}</div></div>",
        "<div><div><h1>Title</h1></div><div><p>{long}<p>{long}</div></div>",
        "<div><h1>Title</h1><div class=entry-content><p>{long}<p>{long}</div></div>",
        "<div><div class=post-header><h1>Title</h1></div><div class=postBody><p>{long}<p>{long}"
        "</div></div>",
        "<div><h1>Site</h1><a href=/>Home</a></div><div><h2>Title</h2><p>{long}<p>{long}</div>",
        "<div><h2>Title</h2><blockquote><p>{long}</blockquote><ul><li>{long}</ul></div>",
        "<div><h1>Title</h1>{long}<br><br>{long}</div><div>Advertise here</div>",
        "<div><h1>Title</h1><div>{long}</div><div>{long}</div></div>",
    ],
)
def test_extracts_multipart_article_and_excludes_unmarked_comment(layout):
    page = f"<body>{MENU_HTML}{layout.format(long=LONG_PARAGRAPH)}<div><div><p>{OTHER_PARAGRAPH}"
    assert extract(page).split("\n\n") == ["Title", LONG_PARAGRAPH, LONG_PARAGRAPH]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{story}</div><div><h3>Comments</h3><div>{comment}</div></div>",
        "<div>{story}</div><div><h2>12 Kommentare</h2><h4>Someone</h4>{comment}</div>",
        "<article>{story}<h2>Comments (1)</h2>{comment}</article>",
        "<body>{story}<h3>Leave a Reply</h3>{comment}",
    ],
)
def test_excludes_comments_under_a_heading_regardless_of_length(layout):
    page = layout.format(story=ARTICLE_HTML, comment=f"<p>{OTHER_PARAGRAPH}" * 40)
    assert extract(page).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{story}<section><h3>Comments</h3><p>{long}</section></article>",
        "<div>{story}<h3>Comments</h3><p>{long}</div>",
        "<div>{story}<section><h2>Comments</h2><p>{long}</section></div>",
    ],
)
def test_keeps_article_section_titled_comments(layout):
    page = layout.format(story=ARTICLE_HTML, long=LONG_PARAGRAPH)
    assert extract(page).split("\n\n") == [*ARTICLE_BLOCKS, "Comments", LONG_PARAGRAPH]


def test_comment_count_below_headline_does_not_truncate_article():
    page = f"{MENU_HTML}<article><h1>Title</h1><p>By someone<h4>3 comments</h4><p>{LONG_PARAGRAPH}</article>"
    assert extract(page).endswith(LONG_PARAGRAPH)


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p> a \n\t<b>b</b>c&nbsp;d<br>e </p>", "a bc d e"),
        ("<p>a<br> <br>b", "a\n\nb"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F6D2; 1 < 2 AT&T",
            "<p> &amp; é🛒 1 < 2 AT&T",
        ),
        (
            "<header><h1><a href=/>Title</a></h1><p>By someone</header><p>Text",
            "Title\n\nText",
        ),
        ("<p>One<div class=ad>Buy</div><p>Two", "One\n\nTwo"),
        (
            "<p>See <a href=/>the mill by the river</a> too",
            "See the mill by the river too",
        ),
        ("<p>a</i></div><![odd]>b<a href='cut off", "a\n\nb"),
        ("<div>Only this</div>", "Only this"),
        (
            f"<p>First{MENU_HTML}<p>{LONG_PARAGRAPH}<div><p>See also{MENU_HTML}</div>",
            f"First\n\n{LONG_PARAGRAPH}",
        ),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(inside, text):
    assert extract(f"<article>{inside}") == text


def test_handles_malformed_and_deeply_nested_html():
    rng = random.Random(5)
    fragments = "< > </ <! <![ <? --> <p> </p> <td> <a <h1> <article> &# &#x110000; = ' x \0".split()
    for _ in range(3000):
        assert isinstance(extract("".join(rng.choices(fragments, k=12))), str)
    assert extract("<div><b>" * 20_000 + LONG_PARAGRAPH) == LONG_PARAGRAPH
    assert (
        extract(f"<p>{LONG_PARAGRAPH}&#{'9' * 5000};")
        == LONG_PARAGRAPH + "\N{REPLACEMENT CHARACTER}"
    )


def test_returns_text_for_every_edge_case_row(spark, tmp_path):
    long_text = "\n\n".join([LONG_PARAGRAPH] * 5000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", MENU_HTML),
        *[(3, "u", f"<p>{LONG_PARAGRAPH}" * 5000)] * 2,
    ]
    assert collect_sorted_rows(
        page_articles(spark, write_table(tmp_path, "pages", pages, PAGES_SCHEMA))
    ) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", long_text, len(long_text))] * 2,
        (None, "u", "", 0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        page_articles(spark, write_table(tmp_path, "pages", [], PAGES_SCHEMA)).collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, larger_shop):
    def extract_expected_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = fetch_sql_rows(
        larger_shop, "SELECT page_id, html FROM pages ORDER BY page_id"
    )
    actual_df = page_articles(spark, larger_shop).select("page_id", "text")
    assert collect_sorted_rows(actual_df) == [
        (page_id, extract_expected_article(page)) for page_id, page in pages
    ]


def test_replaces_invalid_utf8_bytes(spark):
    page_df = spark.range(1).select(F.lit(b"<p>caf\xe9").cast("string").alias("html"))
    assert (
        page_df.select(extract_main_text(spark)).first()[0]
        == "caf\N{REPLACEMENT CHARACTER}"
    )
