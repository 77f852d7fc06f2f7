"""Main text of made-up pages."""

import tracemalloc

from pyspark.sql import functions as F

from lienlens.llm.main_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies here.</div>
<div class="ad">Buy this now</div><article><h1>Head &amp; line</h1><p>First   paragraph with
some <b>bold</b> words, long enough to count.<p>Short.</p><div class="ad-box">Advert</div><p>A third &eacute; paragraph<br>ends here.</p>
<section id="comments"><p>Great read, thanks for this long comment on it!</p></section></article>
<aside>Side</aside><form>Mail <input></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_furniture():
    assert extract_text(PAGE) == ("Head & line\n\nFirst paragraph with some bold words, long enough to count.\n\nShort.\n\n"
                                  "A third é paragraph ends here.")


def test_frame_named_like_furniture():
    body = "".join(f"<p>{k} {'long text ' * 30}</p>" for k in range(3))
    text = "\n\n".join(f"{k} {'long text ' * 30}".strip() for k in range(3))
    comments = '<section id="comments"><article><p>I liked to read this.</p></article></section>'
    side = '<div class="sidebar"><p>Other things to read on this site</p></div>'
    for frame in ("content has-sidebar", "page with-comments"):
        for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
            page = f'<body><div class="{frame}">{side}{inner}{comments}</div><p>All rights reserved.</p></body>'
            assert extract_text(page).startswith(text), page
            assert "read" not in extract_text(page), page
    assert extract_text(f'<article><div class="share-box">{body}</div></article>') == text
    assert extract_text('<div class="has-sidebar"><article><p>Short.</p></article></div>') == "Short."
    for page in ('<div class="ad">Buy this now</div><article></article>', '<article><div class="ad">Buy this now</div></article>'):
        assert extract_text(page) == ""


def test_whole_article_around_its_dense_part():
    def paragraphs(n, length):
        return [f"{k} {'x' * length}" for k in range(n)]

    def html(texts):
        return "".join(f"<p>{text}</p>" for text in texts)

    long, short = paragraphs(5, 1500), paragraphs(5, 200)
    menu = "<div><ul>" + "".join(f'<li><a href="/{k}">Another page</a></li>' for k in range(9)) + "</ul></div>"
    titled, parts = f"<h1>Title</h1><div>{html(long)}</div>", f"<section>{html(long)}</section><section>{html(short)}</section>"
    for page, texts in ((titled, ["Title", *long]), (parts, long + short)):
        for tag in ("article", "main", "div"):
            assert extract_text(f"<body>{menu}<{tag}>{page}</{tag}>{menu}</body>") == "\n\n".join(texts), (tag, page)
    inside = f"<main><h1>Title</h1><article>{html(long)}</article>{menu}</main>"
    beside = f"<body><h1>Title</h1>{menu}<article>{html(long)}</article><p>All rights reserved.</p></body>"
    assert extract_text(beside) == extract_text(inside) == "\n\n".join(["Title", *long])


BODY = [f"{k} {'long text ' * 30}".strip() for k in range(4)]
ARTICLE = "<article>" + "".join(f"<p>{text}</p>" for text in BODY) + "</article>"


def test_end_tags_left_out():
    for page in (f"<html><head><title>T</title><body>{ARTICLE}</body></html>", f"<head><meta charset=utf-8><style>p{{}}</style>{ARTICLE}",
                 f"<body><svg/>{ARTICLE}</body>", f"<body><svg><path/><g></g></svg>{ARTICLE}</body>"):
        assert extract_text(page) == "\n\n".join(BODY), page
    assert extract_text("<head><title>T</title>Text of a page") == "Text of a page"
    cells = "".join(f"<tr><td>{text}<td>{text}" for text in BODY)
    assert extract_text(f"<body><table>{cells}</table></body>").split() == " ".join(f"{text} {text}" for text in BODY).split()


def test_form_around_the_page_or_beside_the_text():
    search = '<label>Search</label><input name="q"><select><option>All</option></select>'
    assert extract_text(f"<body><form>{search}{ARTICLE}</form></body>") == "\n\n".join(BODY)
    assert extract_text(f"<body><form>{search} Write to us</form>{ARTICLE}</body>") == "\n\n".join(BODY)


def test_comments_longer_than_the_text():
    comments = "".join(f'<div class="comment"><p>{k} I liked to read this very much.</p></div>' for k in range(30))
    text = "<p>First short paragraph.</p><p>Second short paragraph.</p>"
    for name in ('id="comments"', 'class="comment-list"', 'class="replies"'):
        page = f"<body><div>{text}</div><div {name}>{comments}</div></body>"
        assert extract_text(page) == "First short paragraph.\n\nSecond short paragraph.", name


def test_paragraph_of_an_article_with_a_word_of_furniture_in_its_name():
    page = ARTICLE.replace("<p>3", '<p class="search-results-note">3').replace("<p>2", '<p class="cookie-notice">2')
    assert extract_text(page) == "\n\n".join([*BODY[:2], BODY[3]])


def test_memory_grows_with_the_page():
    peaks = []
    for cells in (2_000, 8_000):
        page = "<table><tr>" + "<td>cell<div>x" * cells
        tracemalloc.start()
        assert extract_text(page).count("cell") == cells
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 6 * peaks[0]


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain text", "<p>cut off <b>page", "<nav>only a menu</nav>", "</div></p><p>x", "<b>" * 50_000 + "deep",
             PAGE[:PAGE.index("Short.") + 6]]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "k int, html string").select("k", main_text(F.col("html")))
    found = [r[1] for r in sorted(rows.collect())]
    assert found[:8] == ["", "", "", "plain text", "cut off page", "", "x", "deep"] and found[8].endswith("\n\nShort.")
