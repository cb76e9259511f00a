"""Main text of small pages made up for the test."""

from __future__ import annotations

import time

import pytest

from voltwatch.llm.html_text import extracted, main_text

LONG = "The river rose in the night and by the morning it was over the road, so that nobody could go to the town or to the farm."
MORE = "They said that the bridge had been there for a hundred years and that it was not the first time it had to be closed."
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9))


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("a < b &amp; c &lt;i&gt; &copy", "a < b & c <i> ©"),
    (f"<article><h1>Flood</h1><p>{LONG}</p><p>Yes.</p></article>", f"Flood\n\n{LONG}\n\nYes."),
    (f"<header>The Daily</header><nav><ul>{LINKS}</ul></nav><article><p><b>{LONG}<br><p>x\n\t y&nbsp;z</article><footer>{MORE}</footer>",
     f"{LONG}\n\nx y z"),
    (f"<div id=top><ul>{LINKS}</ul></div><div><h2>Flood</h2><p>{LONG}</p><p>{MORE}</p></div><div><ul>{LINKS}</ul></div>",
     f"Flood\n\n{LONG}\n\n{MORE}"),
    (f"<body class='has-sidebar'><main><p>{LONG}</p><div class='ad'>{MORE}</div><p>End</p></main><div class='user-comments'>"
     f"<article><p>{MORE}</p></article></div>", f"{LONG}\n\nEnd"),
    (f"<div class='sidebar-layout'><p>{LONG}</p><p>{MORE}</p></div>", f"{LONG}\n\n{MORE}"),
    (f"<script>var x = '<p>{LONG}</p>';</script><style>p</style><!-- <p>no</p> --><p>{LONG}</p><form><p>{MORE}</p></form>", LONG),
    (f"<div class=ad>{LONG}<article><p>Short.</p></article>", "Short."),
    (f"<article><p>{LONG}</p><p>%%% ### qwrt zxcv bnmp %%% ### qwrt zxcv bnmp %%% ### qwrt zxcv bnmp</p><p>{MORE}",
     f"{LONG}\n\n%%% ### qwrt zxcv bnmp %%% ### qwrt zxcv bnmp %%% ### qwrt zxcv bnmp\n\n{MORE}"),
    (f"<title>Flood</title><p>{LONG}</p><p>cut <a href='x", f"{LONG}\n\ncut"),
    ("<nav>a</nav><div class='ad'>Buy</div><article><h1></h1></article><footer>b</footer>", ""),
])
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<div>", "</div>", "<a", "<", "&", "<!--", "<p title='", "<script>", "<p>x ", "<a href=\"x\">y"])
def test_time_follows_length_whatever_the_markup(piece):
    start = time.process_time()
    main_text(piece * 200_000)
    assert time.process_time() - start < 20


def test_column_of_pages(spark):
    rows = [(1, f"<article>{LONG}</article>", "x"), (2, None, "x"), (2, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [r[0] for r in pages.select(extracted(pages.html)).collect()] == [LONG, "", ""]
    assert pages.limit(0).select(extracted(pages.html)).count() == 0
