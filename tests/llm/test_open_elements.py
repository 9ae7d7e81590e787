"""Elements without an end tag do not swallow the page."""

from __future__ import annotations

import pytest

from shelfwise.llm import html_text


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<head><title>T</title>", "<body><svg/>", "<body><math />", "<body><select>"])
def test_text_after_an_open_element_stays(start):
    found = html_text.blocks(f"<html>{start}<p>First line of text.</p><svg><text>no</text></svg><p>Second.</p><script>var a = 1")
    assert [b.text for b in found] == ["First line of text.", "Second."]
