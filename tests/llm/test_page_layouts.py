"""Main text where class names mention furniture, and where only the texts tell what they are."""

from __future__ import annotations

import pytest

from shelfwise.llm import html_text

TREE = html_text.fit_tree()
LONG = "The path follows the river for an hour before it turns up to the old wall and the gate that nobody has closed for years."


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "header-fixed", "with-comments nav-open", "home sidebar-left"])
def test_classes_of_the_page_say_nothing_about_its_text(name):
    html = f"<html class='{name}'><body class='{name}'><nav class='menu'><a href='/'>Home</a></nav><main class='{name}'><h1>River walk</h1><p>{LONG}</p></main></body></html>"
    assert html_text.main_text(html, TREE) == f"River walk\n\n{LONG}"


def test_names_of_furniture_and_names_that_mention_it():
    for name in ("sidebar", "site-header", "siteHeader", "cookie-notice", "ad-slot", "nav-main", "sidebar-left", "comments-area", "post ads"):
        assert html_text.names_furniture(f' id="x1" class="{name}"'), name
    for name in ("has-sidebar", "no-ads", "header-fixed", "content", "shadow", "download", "navy", "with-footer", "adverb-list"):
        assert not html_text.names_furniture(f"class='{name}'"), name


def test_tree_asks_for_words_and_for_a_neighbour():
    asked = set()

    def walk(node):
        if isinstance(node, tuple):
            asked.add(html_text.MEASURES[node[0]])
            walk(node[2])
            walk(node[3])

    walk(TREE)
    assert "words" in asked and asked & {"words_before", "words_after", "link_density_before", "link_density_after"}


def test_short_lines_count_among_long_ones_but_not_on_their_own():
    """A short line right before long text is taken for its heading."""
    html = f"<div>Walkers' guide</div><div>Edition of spring</div><div><h2>To the wall</h2><p>{LONG}</p><p>Turn left.</p><p>{LONG}</p></div><div>Printed in town</div><div>Price one coin</div>"
    assert html_text.main_text(html, TREE) == f"To the wall\n\n{LONG}\n\nTurn left.\n\n{LONG}"


def test_blocks_equal_a_plain_reading():
    """Against a reader built on the standard parser, on simple well-formed pages."""
    from html.parser import HTMLParser

    class Plain(HTMLParser):
        def __init__(self):
            super().__init__()
            self.texts, self.now = [], ""

        def cut(self, tag):
            if tag not in html_text.INLINE:
                self.texts, self.now = [*self.texts, " ".join(self.now.split())], ""

        def handle_starttag(self, tag, attrs):
            self.cut(tag)

        def handle_endtag(self, tag):
            self.cut(tag)

        def handle_data(self, data):
            self.now += data

    for html, _ in html_text.EXAMPLES:
        plain = Plain()
        plain.feed(html)
        plain.cut("body")
        assert [b.text for b in html_text.blocks(html)] == [t for t in plain.texts if t]
