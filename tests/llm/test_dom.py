"""Test HTML parsing on deeply nested synthetic pages."""

from __future__ import annotations

import pytest

from tillbook.llm.dom import MAX_DEPTH, parse_page

DEPTHS = [0, MAX_DEPTH - 2, MAX_DEPTH, 3000]


@pytest.mark.parametrize("depth", DEPTHS)
def test_excludes_boilerplate_and_hidden_text_at_any_depth(depth):
    inner_html = (
        "<p>one</p><nav><ul><li>no</ul></nav><aside>no</aside><div class='ad'><div>no</div>no</div>two"
        "<section id='comments'><p>no</section><div hidden><div>no</div>no</div><p style='display: none'>no</p>three"
    )
    assert [
        block.text
        for block in parse_page("<article>" + "<div>" * depth + inner_html).blocks
    ] == ["one", "two", "three"]


@pytest.mark.parametrize("depth", DEPTHS)
def test_detects_main_content_at_any_depth(depth):
    inner_html = "<div class='with-sidebar'><main><article><div><p>yes</div></article></main><aside>no</aside></div>"
    (block,) = parse_page("<div>" * depth + inner_html).blocks
    assert block.text == "yes" and {"main", "article"} <= {
        node.tag for node in block.path
    }
    assert len(block.path) <= MAX_DEPTH + 4
