"""Main text of small pages made up for the tests."""

from __future__ import annotations

from linebatch.llm.text_density import extract_text, main_text

BODY = " ".join(["This is a sentence of the story that people came to read."] * 4)


def test_article_without_what_surrounds_it():
    page = f"""<html><head><title>t</title><style>p {{}}</style></head><body><nav><a href=x>Home</a> <a href=y>News</a></nav>
    <div class="content"><h1>Head &amp; line</h1><p>{BODY}</p><!-- note --><p>Two<br>lines &#233; <b>bold</b>er.</p>
    <script>var p = "<p>no</p>";</script></div><div class="sidebar"><p>{BODY}</p></div>
    <div id="comments"><p>First! {BODY}</p></div><footer>Imprint</footer></body></html>"""
    assert main_text(page) == f"Head & line {BODY} Two lines é bolder."


def test_densest_subtree_without_labels():
    links = "".join(f"<li><a href=/{i}>A link to somewhere {i}</a></li>" for i in range(20))
    page = f"<body><div><ul>{links}</ul></div><div><p>{BODY}</p><p>{BODY}</p></div><div><ul>{links}</ul></div></body>"
    assert main_text(page) == f"{BODY} {BODY}"


def test_odd_pages(spark):
    deep = "<div>" * 3000 + BODY + "</div>" * 3000
    pages = [(1, None, "u"), (2, "", "u"), (3, "just text", None), (4, "<p>open <i>tags", "u"), (5, "<<>&&nbsp;;", "u"), (6, deep, "u"),
             (7, "<script>only()", "u"), (8, "<p>" + "long " * 200_000, "u"), (8, "</p></div>", "u")]
    got = extract_text(spark.createDataFrame(pages, "page_id bigint, html string, text string")).collect()
    texts = {r.page_id: r.text for r in got if r.page_id != 8}
    assert len(got) == len(pages)
    assert [texts[i] for i in (1, 2, 3, 4, 6, 7)] == ["", "", "just text", "open tags", BODY, ""]
    assert max(len(r.text) for r in got) == 5 * 200_000 - 1


def test_labels_and_forms_around_the_story():
    story = f"<p>{BODY}</p><p>{BODY}</p>"
    side = f'<div class="widget"><p>{BODY}</p></div>'
    for opened, closed in (('<article class="post comments-open tag-search">', "</article>"), ('<div class="content has-sidebar">', "</div>"),
                           ('<div class="widget">', "</div>"), ('<form action="/page.aspx"><select><option>Pick</select>', "</form>")):
        assert main_text(f"<body>{opened}{story}{closed}</body>") == f"{BODY} {BODY}", opened
        assert main_text(f"<body><nav><a href=x>Home</a></nav>{opened}{story}{closed}{side}</body>") == f"{BODY} {BODY}", opened


def test_density_sets_the_extent_where_tags_name_an_article():
    story = f"<p>{BODY}</p><p>{BODY}</p>"
    assert main_text(f"<body><article><h2>One</h2>{story}</article><article><h2>Two</h2>{story}</article></body>") == (
        f"One {BODY} {BODY} Two {BODY} {BODY}")
    links = "<ul><li><a href=/1>More one</a></li><li><a href=/2>More two</a></li></ul>"
    menu = f"<nav><ul>{'<li><a href=/>Home</a></li>' * 9}</ul></nav>"
    assert main_text(f"<body>{menu}<main><div>{story}</div><div>{links}</div></main></body>") == f"{BODY} {BODY}"
    assert main_text(f"<body>{menu}<article><h1>Head</h1><p><b>{BODY}</b> {BODY}</p><p>End.</p></article></body>") == f"Head {BODY} {BODY} End."


def test_forms_and_compound_names_inside_the_story():
    story = f"<h1>Head</h1><p>{BODY}</p>"
    for beside in ('<form><label>Your email address</label><input name="e"><p>We never share it.</p></form>',
                   f'<div class="comment-list"><p>First! {BODY[:80]}</p></div>', '<div id="comment-17"><p>I was there too.</p></div>',
                   '<div class="ad-slot"><p>Buy two, pay one.</p></div>', '<section class="article__related"><p>Read this next.</p></section>',
                   '<div class="cookie_notice"><p>We use cookies.</p></div>'):
        assert main_text(f"<body><article>{story}{beside}<p>{BODY}</p></article></body>") == f"Head {BODY} {BODY}", beside
    for kept in ("has-sidebar", "comments-open", "no-ads", "search-off", "lead-text"):
        assert main_text(f'<body><article>{story}<div class="{kept}"><p>A short part.</p></div></article></body>') == f"Head {BODY} A short part.", kept
