"""Test HTML parsing and diff-based boilerplate removal. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.html_extraction import longest_common_subsequence, extract_main_text
from fleetwake.llm.html_lines import extract_page_lines
from tests.comparing import assert_same_rows, collect_rows

HTML_CASES = {
    "<p>a &amp;lt; b&nbsp;&#233;\n <b>c</b>d<p>next<br>line": "a &lt; b é cd\nnext\nline",
    "<script>x='</p>'</script><!-- <p>no --><P title='a>b'>1 < 2<style>p{}": "1 < 2",
    "<nav><p>menu</nav><div class='adSlot'>buy</div><p>text<div id=comments><p>first!</div><footer>end": "text",
    "<div>notice</div><article><header><h1>Title</h1><p>by someone</header><p>body</article>": "Title\nbody",
    "<form><h1>Title</h1><p>All is in a form.</form><form><p>Search</form>": "Title\nAll is in a form.",
    "<div class='has-sidebar'><p>A longer story.</p><article>teaser</article></div>": "A longer story.\nteaser",
    "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><p>text <span class=ad>buy</span>on<p hidden>no": "text on",
    "<div>Offer</div><div><div><h1>T</h1></div><p>Most of the text<p>End</div><p>First!": (
        "Offer\nT\nMost of the text\nEnd\nFirst!"
    ),
    "<article><div><h1>T</h1><p>Most of it all</div><p>End</article><article>Next</article>": "T\nMost of it all\nEnd",
    "</div></p><svg><text>icon</text></svg><div>stray <i/>ends<a href='": "stray ends",
}


@pytest.mark.parametrize("html", HTML_CASES)
def test_html_is_parsed_leniently(html):
    assert "\n".join(line.text for line in extract_page_lines(html)) == HTML_CASES[html]


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not (i and j):
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))


def test_page_diff_removes_unmarked_boilerplate_in_every_chunk(awkward):
    def render_page(section, story):
        return f"<div>Welcome to {section}</div><div>Story {story}</div><div>End {story}</div><div>Imprint</div>"

    cases = [
        (
            f"https://Busy.example/{section}/{story}?x=1#top",
            render_page(section, story),
            f"Story {story}\nEnd {story}",
        )
        for section, first_story in (("news", 100), ("shop", 200))
        for story in range(first_story, first_story + 30)
    ]
    cases += [
        *(
            (
                f"http://busy.example:80/news/100/{copy}",
                render_page("news", 100),
                "Story 100\nEnd 100",
            )
            for copy in range(30)
        ),
        (
            "https://alone.example/",
            render_page("news", 1),
            "Welcome to news\nStory 1\nEnd 1\nImprint",
        ),
        (
            "https://blog.example/1",
            "<article><p>One<p>Quoted</p><div>Tell a friend</div>",
            "One\nQuoted",
        ),
        (
            "https://blog.example/2",
            "<article><p>Two<p>Quoted</p><div>Tell a friend</div>",
            "Two\nQuoted",
        ),
        ("https://busy.example/news/none", None, ""),
        (None, "<p>No address 🛰", "No address 🛰"),
        ("not a url", f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("", "<div>deep" * 20_000, "\n".join(["deep"] * 20_000)),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages = awkward.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    result_df = extract_main_text(
        pages.selectExpr("*", "1 AS page", "2 AS shared"), chunk_pages=4
    ).drop("n_shared_lines")
    assert_same_rows(
        collect_rows(result_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


@pytest.mark.parametrize("area", ["<main>", "<div class=content>", "<div>"])
def test_short_sibling_of_titled_section_is_preserved(area):
    html = f"{area}<section><h1>T</h1><p>{'a' * 60}</p></section><section><p>{'b' * 40}</p></section>"
    assert [line.text for line in extract_page_lines(html)] == ["T", "a" * 60, "b" * 40]


def test_all_articles_in_main_element_are_preserved():
    html = "<main><article><h1>T</h1><p>Most of it all</article><article><p>Part two</article></main>"
    assert [line.text for line in extract_page_lines(html)] == [
        "T",
        "Most of it all",
        "Part two",
    ]


def test_unmarked_siblings_are_removed_only_if_shared_across_pages(spark):
    render_page = "<div>Offer</div><div><h1>T{0}</h1><p>By far the most of the text of {0}</div><p>End {0}<p>First!".format
    rows = [
        (page_id, f"https://blog.example/{page_id}", render_page(page_id))
        for page_id in range(3)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected = [
        (
            page_id,
            f"T{page_id}\nBy far the most of the text of {page_id}\nEnd {page_id}",
        )
        for page_id in range(3)
    ]
    assert_same_rows(collect_rows(result_df.select("page_id", "text")), expected)
