"""Main text on common page layouts; all pages are made up for the tests."""

import time

import pytest

from marketlens.llm.page_text import main_text

FIRST = "The river rose by two metres in the night and reached the old mill before the morning came."
SECOND = "People from the village carried sand to the bank, and the bridge stayed open for the whole day."
TEXT = f"<p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
FOOTER = "<footer>Imprint and contact of the paper</footer>"


@pytest.mark.parametrize("page", [
    f"<form id=aspnetForm>{MENU}<article>{TEXT}</article>{FOOTER}</form>",
    f"<form action=/>{MENU}{TEXT}{FOOTER}</form>",
    f'{MENU}<div class="has-sidebar"><article>{TEXT}</article><div class=sidebar>Weather for the weekend</div></div>',
    f'{MENU}<div class="sidebar-layout">{TEXT}</div>{FOOTER}',
    f'{MENU}<article class="post no-comments">{TEXT}</article>{FOOTER}',
    f'<main><div class="elementor-widget"><p>{FIRST}</p></div><div class="elementor-widget"><p>{SECOND}</p></div></main>{FOOTER}',
    f'{MENU}<div data-role="header"><article>{TEXT}</article></div>{FOOTER}',
    f'<svg width="1"/><article>{TEXT}</article>{FOOTER}',
    f'<article>{TEXT}</article><section class=comments><article>{"I never liked that mill. " * 40}</article></section>',
    f'<article>{TEXT}</article><aside class=related><article>Two boats were lost last year</article></aside>',
    f'<div class="cookie-notice">We use cookies to count visits</div>{MENU}<article>{TEXT}</article>',
])
def test_whole_article_and_nothing_else(page):
    assert main_text(f"<html><head><title>Flood</title></head><body>{page}</body></html>") == f"{FIRST}\n{SECOND}"


def test_links_in_lists_of_an_article_stay():
    items = ["Level of the river", "Map", "History of the mill", "Photos"]
    links = "".join(f"<li><a href=/{k}>{t}</a></li>" for k, t in enumerate(items))
    assert main_text(f"{MENU}<article>{TEXT}<ul>{links}</ul></article>{FOOTER}") == "\n".join([FIRST, SECOND, *items])


def test_neighbours_decide_on_pages_without_marks():
    links = "".join(f"<div><a href=/{k}>Topic {k}</a></div>" for k in range(5))
    page = f"<div>{links}</div><div>{FIRST}</div><div>Next day</div><div>{SECOND}</div><div>{links}</div>"
    assert main_text(page) == f"{FIRST}\nNext day\n{SECOND}"


def test_large_malformed_pages_take_little_time():
    start = time.monotonic()
    for piece in ("<div class=ad>", "<svg", "<p>word", "<a href='", "</div><b>x", "<!--"):
        main_text(piece * 20_000)
    assert time.monotonic() - start < 60
