"""Tests for main text extraction on synthetic page layouts, some deliberately malformed."""

import html
import re
import time
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refillbook.llm.main_text import (
    DensityThreshold,
    extract_main_text,
    extract_page_text,
    split_at_gaps,
    window_sums,
)
from refillbook.llm.queries import page_texts
from tests.helpers import to_multiset, make_df, fetch_sql_rows
from tests.llm.corpus import prose, with_conflicting_columns

BLOCKS = ["Title", prose(1, 60), "Short.", prose(2, 40), prose(3, 50), "The end."]
PARAGRAPHS = "\n".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
PLAIN_DIVS = "".join(f"<div>{block}</div>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
NOTE = prose(4, 20)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{prose(n, 25)}</p></div>" for n in range(8)
)
HTML_FRAGMENTS = "< > </ <! = ' p td li div nav main h1 form script & x <h2> </h2> <td> comments".split()

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id=comments><article>{prose(5, 900)}</article></section></main>
        <aside>{prose(6, 500)}</aside><form><label>Mail</label></form><footer>{NOTE}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice">{prose(7, 300)}</div>
        <div class="post tag-ads">{BODY}<div class='share-box'>{NOTE}</div></div>
        <div class="comment_list">{COMMENTS_HTML}</div><div style="display: none">{NOTE}</div>""",
    "nameless": f"""<div class=a1>{LINKS}</div><div class=b2>{NOTE}</div><div class=c3>{BODY}</div>
        <div class=d4>{COMMENTS_HTML}</div><div class=e5><h3>More</h3>{LINKS}</div><div>{NOTE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{NOTE}{LINKS}<tr><td>{NOTE}</table>",
    "title apart": f"<div>{NOTE}</div>"
    + BODY.replace("</h1>", "</h1><div class=entry>"),
    "form around all": f"<form><div id=menu>{NOTE}</div><div>{BODY}</div></form>",
    "header of the article": f"<article><header>{BODY}</header><footer>{NOTE}</footer></article>",
    "lesser title in a header": f"""<header><h1>Site</h1></header><article><header><h2>Title</h2>
        </header>{PARAGRAPHS}</article><div id=comments><article><header><h4>reader</h4></header>
        {NOTE}</article></div>""",
    "form around an article": f"<form>{LINKS}<article><h2>Title</h2>{PARAGRAPHS}</article></form>",
    "wrapper named for its sidebar": f"""<div class=content-sidebar-wrap><div>{BODY}</div>
        <div class=sidebar>{prose(6, 500)}</div></div>""",
    "site name in the sidebar": f"""<div class=sidebar><h1>Site</h1><p>{prose(6, 90)}</div>
        <div>{BODY}</div>""",
    "comments known by their heading": f"""<div>{BODY}</div>
        <div><h3>2 Comments</h3><div>{prose(5, 400)}</div><div>{prose(6, 300)}</div></div>""",
    "comments inside the article": f"<article>{BODY}<h3>Comments (8)</h3>{COMMENTS_HTML}</article>",
    "only teasers are articles": f"""<div>{BODY}</div><div><article><h3><a href=/a>More</a></h3>
        <p>{NOTE}</article><article><a href=/b>{NOTE}</a></article></div>""",
    "teaser in the main element": f"<main>{BODY}<div class=recent-post>{NOTE}</div></main>",
    "menus inside the main element": f"<main><div>{LINKS}</div>{BODY}<div>{LINKS}</div></main>",
    "wrapper that sounds like a header": f"<div class=sticky-header><div>{PLAIN_DIVS}</div></div>",
    "wrapper that sounds like a sidebar": f"<div class='container right-sidebar'>{PLAIN_DIVS}</div>",
    "the only text is in a sidebar": f"<div id=sidebar>{PLAIN_DIVS}</div><div>© 2020</div>",
    "comments open": f"<article class='post comments-open'><h2>Title</h2>{PARAGRAPHS}</article>",
    "longer notice": f"<div>{BODY}</div><div class=legal>{prose(8, 1500)}</div>",
    "longer notice first": f"<div class=legal><p>{prose(8, 900)}<p>{NOTE}</div><div>{BODY}</div>",
    "longer comments in another language": f"""<div>{BODY}</div>
        <div id=kommentare><h2>Kommentare</h2><p>{prose(8, 700)}<p>{prose(9, 700)}</div>""",
    "title known from the page's": f"""<title>Title | Site</title><h1>Site</h1><div>{LINKS}</div>
        <div><h3>Title</h3>{PARAGRAPHS}</div><div class=legal>{prose(8, 1500)}</div>""",
    "short first and last sections": "<div><section><h1>{}</h1></section>"
    "<section><div><p>{}<p>{}<p>{}<p>{}</div></section><section>{}</section></div>".format(
        *BLOCKS
    ),
    "subsections": "<section><h1>{}</h1><p>{}<section><p>{}</section><section><p>{}<section><p>{}"
    "</section></section><section><p>{}</section></section><div>{}</div>".format(
        *BLOCKS, NOTE
    ),
    "a wrapper for each paragraph": "<div><h1>Title</h1>"
    + "".join(f"<div><div><p>{block}</div></div>" for block in BLOCKS[1:])
    + f"</div><div><div><p>{NOTE}</div></div>",
    "long lead apart": "<div><h1>{}</h1><p>{}</div><div><p>{}<p>{}<p>{}<p>{} {}</div>".format(
        *BLOCKS, f"</div><div>{prose(8, 900)}"
    ),
    "site name above the menu": f"""<div><h1>Site</h1><p>Our motto</div><div>{LINKS}</div>
        <div><h2>Title</h2>{PARAGRAPHS}</div>""",
    "parts that are all called post": f"""<div class=post-title><h1>Title</h1></div>
        <div class=post-text>{PARAGRAPHS}</div><div class=post-comments>{prose(8, 900)}</div>""",
    "sections in the body": "<h1>{}</h1><section><p>{}<p>{}</section><section><p>{}<p>{}</section>"
    "<section><p>{}</section><div>{}</div>".format(*BLOCKS, prose(8, 400)),
}
# These layouts have boilerplate inside the article's element, so no text density gap separates it.
NAME_DEPENDENT_LAYOUTS = {"classes", "teaser in the main element"}


def obfuscate_attributes(markup):
    counter = count()
    attribute_pattern = r"""(class|id)=("[^"]*"|'[^']*'|[^ >]*)"""
    return re.sub(
        attribute_pattern, lambda match: f"{match[1]}=n{next(counter)}", markup
    )


def article_of(markup):
    article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", article)
    ]
    return "\n".join(filter(None, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - NAME_DEPENDENT_LAYOUTS))
def test_text_density_finds_article_without_class_or_id_hints(layout):
    assert (
        extract_page_text(obfuscate_attributes(LAYOUTS[layout])).split("\n") == BLOCKS
    )


def test_extracts_sample_articles_without_semantic_tags_or_attributes(medium_dir):
    pages = [
        markup for (markup,) in fetch_sql_rows(medium_dir, "SELECT html FROM pages")
    ]
    pages = [markup for markup in pages if len(article_of(markup)) > 300]
    div_pages = [
        re.sub(r"<(/?)(article|aside|footer|header|nav)\b", r"<\1div", page)
        for page in pages
    ]
    assert len(pages) > 100
    assert [
        extract_page_text(obfuscate_attributes(page)) for page in div_pages
    ] == list(map(article_of, pages))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 9, 80])), st.integers(1, 4))
def test_window_sums_and_gap_splits_match_brute_force(lengths, window):
    ends = range(1, len(lengths) + window)
    sums = [sum(lengths[max(end - window, 0) : end]) for end in ends]
    groups = []
    for index in filter(lengths.__getitem__, range(len(lengths))):
        if not groups or index - groups[-1][-1] > window:
            groups.append([])
        groups[-1].append(index)
    assert window_sums(lengths, window) == sums
    assert split_at_gaps(lengths, window) == [
        (
            range(indices[0], indices[-1] + 1),
            max(sums[indices[0] : indices[-1] + window]),
        )
        for indices in groups
    ]


def test_section_with_same_layout_is_included_only_above_density_threshold():
    def make_page(num_words):
        return f"<div class=x>{BODY}</div><div>{LINKS}</div><div class=x><p>{prose(9, num_words)}</div>"

    assert extract_page_text(make_page(90)).split("\n") == [*BLOCKS, prose(9, 90)]
    assert extract_page_text(make_page(10)).split("\n") == BLOCKS
    assert extract_page_text(make_page(10), DensityThreshold(share=0.01)).split(
        "\n"
    ) == [*BLOCKS, prose(9, 10)]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t<i>b</i>c&nbsp;&amp;lt; &#x3042;&eacute; 1 < 2",
            "a bc &lt; あé 1 < 2",
        ),
        ("<P><b>one<BR/>two<p title='a>b'>three</B></div>", "one\ntwo\nthree"),
        (
            "<title>no</title><script>'</p><p>no'</script><style>no</style><!-- <p>no -->yes",
            "yes",
        ),
        (
            "<article><p>a</p><div class=ad><p>no</div><div><div>b</div></div></article>",
            "a\nb",
        ),
        (
            "<article><p class=advert>no<p><a href=/x/>only a link</a></article>",
            "only a link",
        ),
        ("<svg/><p>yes<svg><text>no</text></svg><script>never closed", "yes"),
        ("&#" + "9" * 5000 + ";&#000000000065;", "\ufffdA"),
        (
            "<header><h1>Site</h1></header><div class=cookie-notice>We use cookies.</div>",
            "",
        ),
        (
            f"<div><h1>T</h1><p>By me</div><div><p>{NOTE}<p>b</div>",
            f"T\nBy me\n{NOTE}\nb",
        ),
        ("<form><h1>T</h1><p>Short.<label>no</label></form>", "T\nShort."),
        ("<nav>no</nav><footer>no</footer>", ""),
        (
            "<h1>A title of some length</h1><article>Hi</article>",
            "A title of some length\nHi",
        ),
    ],
)
def test_markup_is_stripped(markup, text):
    assert extract_page_text(markup) == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<section id=side-effects><h2>Risks</h2><p>Few.</section>", "Risks\nFew."),
        ("<section id=binary-search><p>Halve it.</section>", "Halve it."),
        (
            "<div class=related-work><h2>Others</h2><p>They tried.</div>",
            "Others\nThey tried.",
        ),
        (
            "<section id=navigation><h2>Navigation</h2><p>North.</section>",
            "Navigation\nNorth.",
        ),
        (
            "<p>Take <span class=search-hit>no</span> <b id=ad>more</b>.",
            "Take no more.",
        ),
        (
            "<ul class=side-effects><li>Rash</ul><div class='alert alert-info'>Stop",
            "Rash\nStop",
        ),
        (f"<div class=share-tools><h2>Tell others</h2>{LINKS}</div><p>b", "b"),
        (
            "<div class=market-share><h2>Market</h2><p>It grew.</div>",
            "Market\nIt grew.",
        ),
        ("<h2 id=social-history>Social history</h2>", "Social history"),
        ("<h2><span id=Side_effects>Side effects</span></h2>", "Side effects"),
        ("<h2 class=section-header>Method</h2>", "Method"),
        ("<section><header><h2>Method</h2></header>b</section>", "Method\nb"),
        ("<table><tr class=header><th>Year<tr><td>1999</table>", "Year\n1999"),
        (
            "<h2>Comments on the method</h2><p>Comments",
            "Comments on the method\nComments",
        ),
        ("<div><h4>Advertisement</h4><p>no</div><p>b", "b"),
        ("<h4>Advertisement</h4><div class=ad>no</div><p>b", "b"),
        ("<h3>3 replies</h3><p>no<h4>no</h4><h2>Method</h2>", "Method"),
    ],
)
def test_distinguishes_boilerplate_from_similarly_named_content(markup, text):
    assert (
        extract_page_text(f"<article><p>first</p>{markup}<p>last</article>")
        == f"first\n{text}\nlast"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b><div></b>",
        "<a x='",
        "<!--",
        "<",
        "</p>",
        "<li>x",
        "<h2>1 reply</h2>",
    ],
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start < 5


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_whitespace_is_normalised_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line
    )


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_page = f"<article>{BODY * 3000}</article>"
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, long_page)]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text"
    )
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "text")
    ) == to_multiset(
        [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, "\n".join(BLOCKS * 3000))]
    )


def test_page_texts_match_sample_articles(spark, medium_dir):
    expected = []
    for page_id, url, markup in fetch_sql_rows(medium_dir, "FROM pages"):
        text = article_of(markup)
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, medium_dir)) == to_multiset(expected)
