"""Chat records with further fields, and pages with unclosed or invisible elements."""

from __future__ import annotations

import json
import time

import pytest

from engagelens.llm import chat_format, html_text


@pytest.mark.parametrize("record, want", [
    # Chat turns made up for the test.
    ({"id": 7, "messages": [{"role": "user", "content": "q", "name": "Kim"}, {"role": "assistant", "content": "a"}],
      "meta": {"source": "x"}}, [("user", "q"), ("assistant", "a")]),
    ({"prompt": "q", "completion": None, "text_id": "t"}, [("user", "q"), ("assistant", "")]),
    ({"messages": [{"role": "user", "content": "q"}, {"content": 5}]}, [("user", "q"), ("", "5")]),
    ({"role": [], "text": "q", "score": 1.5}, [("", "q")]),
    ({"messages": ["plain", {"role": "user", "content": "q"}]}, None),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "q"}]}]}, None),
    ({"messages[].role": "user", "messages[].content": "q"}, None),
    ({"messages": [], "id": 1}, None),
    ({"id": 1}, None),
    (None, None),
])
def test_only_fields_with_turns_make_the_layout(record, want):
    layout = chat_format.fingerprint(chat_format.carrying(chat_format.field_paths(json.loads(json.dumps(record)))))
    assert (layout in chat_format.MAPPINGS) == (want is not None)
    if want is not None:
        assert chat_format.turns_of(record, chat_format.MAPPINGS[layout]) == want


def test_unclosed_tags_take_time_in_proportion():
    start = time.process_time()
    assert html_text.render("<pre>" + "<b>x" * 100_000) == "x" * 100_000
    assert html_text.render("<ul><li>" + "<span>y</i>" * 100_000) == "- " + "y" * 100_000
    assert time.process_time() - start < 30


@pytest.mark.parametrize("page, want", [
    ("<div style='visibility: hidden'>no<p style='visibility:visible'>yes</p>no</div>", "yes"),
    ("<div style='display:none'>no<p style='visibility:visible'>no</p></div>after", "after"),
    ("<ol><li>a<li style='visibility:hidden'>no<li>c</ol>", "1. a\n3. c"),
])
def test_visibility(page, want):
    assert html_text.render(page) == want
