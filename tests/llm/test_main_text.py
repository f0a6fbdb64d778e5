import time

import pytest

from panelscope.llm.main_text import main_text, with_main_text

ARTICLE = """
<article class="post"><header><h1>A  title &amp; more</h1></header>
<p>First &quot;paragraph&quot; of some&nbsp;length<br>with a <b>bold</b> <a href="/x">link</a>.
<div class="ad">Buy now</div><p>Ok.</p>
<aside>See also</aside><ul><li>One item</li><li>Two</li></ul>
<form><label>Mail</label><input><button>Send</button></form>
<section id="comments"><p>Nice article!</p></section><p>Last.</article>
"""
TEXT = 'A title & more\nFirst "paragraph" of some length with a bold link.\nOk.\nOne item\nTwo\nLast.'


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var t = "</p><article>";</script>
    <style>p{{}}</style></head><body class="has-sidebar"><header><h2>Site</h2></header><nav><a href="/">Home</a></nav>
    <!-- <p>hidden</p> -->{ARTICLE}<div class="cookie-notice">We use cookies</div><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == TEXT


def test_unmarked_page_keeps_text_between_surge_and_dive():
    long = "A sentence that goes on for a good while, as prose tends to do. " * 3
    page = f"""<body><div><a href="/">Home</a> <a href="/a">About us and all that</a></div>
    <div id="header">Site name</div><div><h1>Title</h1><p>{long}</p><p>Short.</p><p>{long}</p></div>
    <div class="sidebar"><p>{long}</p></div><div class="footer">End</div></body>"""
    assert main_text(page).split("\n")[-4:] == ["Title", long.strip(), "Short.", long.strip()]
    assert "Site name" not in main_text(page) and "End" not in main_text(page)


def test_dropped_region_beside_the_body_text_cuts_nothing_off():
    long = "A sentence that goes on for a good while, as prose tends to do. " * 3
    body = f"""<h1>Title</h1><div class="ad">Buy now</div><p>{long}</p><div class="share">Share</div><p>The end.</p>"""
    text = f"Title\n{long.strip()}\nThe end."
    assert main_text(body) == main_text(body.replace("<p>", "<div>").replace("</p>", "</div>")) == text
    assert main_text(f"<body><div>Site</div><div class='menu'>Menu</div><div>{body}</div></body>") == text


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="elementor-widget-container">',
        '<div class="main-content sidebar-right"><div class="inner widget">',
        '<div id="search-results-article">',
        '<form method="post" action="./page.aspx">',
    ],
)
def test_wrappers_do_not_go_by_their_name(wrapper):
    long = "A sentence that goes on for a good while, as prose tends to do. " * 3
    beside = f"""<nav>{long}</nav><div class="comments"><p>{long * 9}</p></div><div class="sidebar"><p>{long}</p></div>"""
    text = f"Title\n{long.strip()}\nThe end."
    body = f"<h1>Title</h1><p>{long}</p><p>The end.</p>"
    assert main_text(f"<body>{wrapper}{body}{beside}") == text
    assert main_text(f"<body>{beside}<article>{wrapper}{body}</article></body>") == text


@pytest.mark.parametrize("part", ["<a ", "<!", '<a "', "<svg ", "<div>", "</b>", "<div class='widget'>x "])
def test_a_megabyte_of_broken_markup_takes_little_time(part):
    start = time.process_time()
    main_text(part * (10**6 // len(part)))
    assert time.process_time() - start < 5


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("just text", "just text"),
        ("<article><p>a < b & c</article>", "a < b & c"),
        ("<article><p>open <i>end", "open end"),
        ("<article><script>never closed", ""),
        ("<article>" + "<div>" * 3000 + "deep", "deep"),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_whole_column(spark):
    rows = [(1, "u", "<p>x</p>"), (1, "u", "<p>x</p>"), (None, None, None), (2**60 + 1, "v", "<p>" + "long text " * 99_999)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.page_id, len(r.text)) for r in with_main_text(df).collect()}
    assert got == {(1, 1), (None, 0), (2**60 + 1, 999_989)}
    assert with_main_text(df.limit(0)).count() == 0
