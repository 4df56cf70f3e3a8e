import time

import pytest

from tidewater.llm.main_text import extract_main_text, text_blocks


def test_what_a_site_repeats_in_its_articles_is_left_out(spark):
    """All pages are made up."""
    page = "<body><article><h1>Title {0}</h1><p>Story {0}</p><div class='x1'>Read our app</div></article></body>"
    rows = [(i, "https://a.example/p", page.format(i)) for i in range(8)]
    # Whole copies of one article, and copies whose pages differ outside of it.
    rows += [(i, "https://b.example/p", page.format("b")) for i in range(10, 18)]
    rows += [(i, "https://c.example/p", f"<div>{i}</div><main><p>One story</p></main>") for i in range(20, 28)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{i: f"Title {i}\n\nStory {i}" for i in range(8)},
        **{i: "Title b\n\nStory b\n\nRead our app" for i in range(10, 18)}, **{i: "One story" for i in range(20, 28)}}


@pytest.mark.parametrize("page", [
    "<p>Start</p>" + "<a href=" + "\"'" * 5_000 + " x",
    "<p>Start</p>" + "<b " * 100_000,
    "<p>Start</p>" + "<b '\"" * 50_000 + ">",
    "<p>Start</p>" + "<div>deep " * 50_000,
    "<p>Start</p>" + "<div>" * 20_000 + "</p></i>" * 50_000 + "end",
    "<p>Start</p>" + "<a '>' x=\"><a \"" * 30_000,
    "<p>Start</p>" + "<!-" * 100_000 + "<title>" * 50_000,
])
def test_damaged_pages_take_time_in_proportion(page):
    """Unclosed tags and quotes, deep nesting and stray closing tags; all made up."""
    began = time.process_time()
    blocks = text_blocks(page)
    assert blocks[0][2].startswith("Start") and time.process_time() - began < 3


def test_quotes_hide_the_end_of_a_tag():
    found = [text for _, _, text in text_blocks("<p title='a > b'>One</p><p title=\"x>Two</p><P>1 < 2 &amp; 3</P><!-- > no --><p>Three")]
    assert found == ["One", "Two", "1 < 2 & 3", "Three"]
