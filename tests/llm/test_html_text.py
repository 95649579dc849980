"""Tests for HTML main text extraction. All inline pages are synthetic."""

import html
import random
import re

from tests.llm.support import sort_rows, read_sample_rows, with_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.html_text import extract_main_text
from tillroll.operators.frames import local_frame

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after a long winter. " * 5 + "Boats came."
)
SECOND_PARAGRAPH = (
    "Fishers expect a good season, and the market is ready for it. " * 4 + "So far."
)
BOILERPLATE = "Other words that are no part of the story, although they read like it."
BODY = f"<h1>News</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"News\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}\nEnd."
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 5 + "</ul>"

LAYOUTS = {
    "elements": (
        f"<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article>{BODY}"
        f"<footer>{BOILERPLATE}</footer></article></main><aside>{BOILERPLATE * 20}</aside><form>{BOILERPLATE}</form>"
    ),
    "class names": (
        f"<body class='has-sidebar'><div id=header>{BOILERPLATE}</div><div class='cookieBanner'>{BOILERPLATE}"
        f"</div><div class='post tag-social'>{BODY}</div><div id='comments'>"
        f"<article><p>{BOILERPLATE * 30}</article></div>"
    ),
    "no hints": (
        f"<div>{LINKS}</div><div>{BOILERPLATE}</div><div>{BODY}</div>"
        f"<div><p>{BOILERPLATE}<p>{BOILERPLATE}</div><div>{BOILERPLATE}</div>"
    ),
    "table": f"<table><tr><td>{LINKS}{BOILERPLATE}<td>{BODY}<td><p>{BOILERPLATE}<p>More</table>{BOILERPLATE}",
    "flat": f"{LINKS}{BODY}{LINKS}",
    "a form around everything": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "title apart, a div per block": (
        f"<div><h1>News</h1><div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div class=ad-slot>{BOILERPLATE}</div>"
        f"<div>{SECOND_PARAGRAPH}</div><div>End.</div></div></div><div>{BOILERPLATE}</div>"
    ),
    "interrupted": (
        f"<article><header><h1><a href=/>News</a></h1></header><section><p>{FIRST_PARAGRAPH}<p>Yes.</section>"
        f"{LINKS}<p hidden>{BOILERPLATE}<section>{SECOND_PARAGRAPH}<span class=sponsored>{BOILERPLATE}</span><br>End."
    ),
    "sections of unequal length": (
        f"<div><h1>News</h1><section><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</section>"
        f"<section><div class=share>{BOILERPLATE}</div>End.</section></div><section><p>{BOILERPLATE}<p>More"
    ),
    "title before the article, in a wrapper named after its sidebar": (
        f"<div class=sidebar-right><h1>News</h1><article>{BODY.partition('</h1>')[2]}</article>"
        f"<aside>{BOILERPLATE * 40}</aside></div>"
    ),
    "unnamed comments that outweigh the story": (
        f"<main><article>{BODY}</article><div><article><p>{BOILERPLATE * 40}</article></div></main>"
    ),
    "a story's header without an article element": (
        f"<header><h1>Site</h1></header><div><header class=entry-header><h1>News</h1></header>"
        f"{BODY.partition('</h1>')[2]}</div>"
    ),
    "notices in place of media": f"<article>{BODY}<video><source src=a>{BOILERPLATE}</video></article>",
    "teasers": f"<article>{BODY}</article><article><h2>Next</h2><p>{BOILERPLATE}</p></article>",
    "scripts": f"<title>T</title><script>a='</p>{BOILERPLATE}'</script><!-- <p>{BOILERPLATE} -->{BODY}<style>p",
}


def extract_texts(spark, pages):
    extracted_df = extract_main_text(
        local_frame(spark, enumerate(pages), "number int, html string")
    )
    return [text for _, text in sorted(extracted_df.select("number", "text").collect())]


def test_removes_boilerplate_from_all_layouts(spark):
    actual = dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE)


def test_handles_entities_inline_markup_and_whitespace(spark):
    page = '<P title="a>b">1 &lt;b&gt; &amp;amp;&#233;&nbsp;\n un<B>bro</B>ken 2 < 3 <a>link</a>.'
    assert extract_texts(spark, [page]) == ["1 <b> &amp;é unbroken 2 < 3 link."]


def test_parses_large_malformed_html_in_one_pass(spark):
    fragments = ["<div>x", "<b>", "</i>", "<a href='", "<!--", "<", "<svg ", "9"]
    pages = [
        f"<p>{FIRST_PARAGRAPH}</p>&#{fragment * 100_000}" for fragment in fragments
    ]
    assert all(text.startswith(FIRST_PARAGRAPH) for text in extract_texts(spark, pages))


def test_fuzzed_html_produces_trimmed_lines(spark):
    rng = random.Random(14)
    fragments = re.findall(r"<[^>]*>|[^<]{1,40}", "".join(LAYOUTS.values()))
    fuzzed_pages = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)
    ]
    for text in filter(None, extract_texts(spark, fuzzed_pages)):
        assert all(line and line == " ".join(line.split()) for line in text.split("\n"))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "page_id", "url", "html", table="pages"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_handles_edge_case_rows(spark):
    tied_page = (
        f"<div><p>{FIRST_PARAGRAPH}<p>a</div><div><p>{FIRST_PARAGRAPH}<p>b</div>"
    )
    rows = [
        (None, ""),
        ("", ""),
        (f"<nav>{BOILERPLATE}</nav>", ""),
        ("Hi", "Hi"),
        ("Hi", "Hi"),
    ]
    rows += [
        (BODY * 3000, "\n".join([ARTICLE] * 3000)),
        (tied_page, f"{FIRST_PARAGRAPH}\na\n{FIRST_PARAGRAPH}\nb"),
    ]
    pages_df = with_conflicting_columns(
        local_frame(spark, rows, "html string, expected string")
    )
    actual = extract_main_text(pages_df.selectExpr("*", "'old' AS text")).collect()
    assert len(actual) == len(rows) and all(row.text == row.expected for row in actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []
