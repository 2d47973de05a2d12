"""Tests for the HTML tokenizer: standard library parity on well-formed pages, and synthetic adversarial input."""

import time
from html.parser import HTMLParser

import pandas as pd
import pytest

from carrel.llm.html_blocks import Page
from carrel.llm.html_tags import END, START, TEXT, tokenize_html


class RecordingParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.events = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append((START, tag, {name: value or "" for name, value in attrs}))

    def handle_endtag(self, tag):
        self.events.append((END, tag, None))

    def handle_data(self, data):
        if not self.cdata_elem:
            self.events.append((TEXT, data, None))


def block_texts(html: str) -> list[str]:
    return [block.text() for block in Page(html).blocks]


def test_matches_stdlib_parser_on_well_formed_pages(small):
    edge_case_html = (
        """<!DOCTYPE html><?xml v?><DIV Class = 'a b' hidden title="1 > 0">x &amp; &#x41;&eacute<br/><path d="m"/>"""
        """<a href=/to/>y</A ><!-- <p> --><script>if (a<b) write("</p>")</SCRIPT>z"""
    )
    for html in [edge_case_html, *pd.read_parquet(f"{small}/pages.parquet")["html"]]:
        assert list(tokenize_html(html)) == RecordingParser(html).events


def test_treats_unescaped_special_characters_as_text():
    assert block_texts("<p>1 < 2 <3 & 4 > 3 <") == ["1 < 2 <3 & 4 > 3 <"]


def test_decodes_character_references_of_any_length():
    zeros, ones = "0" * 5000, "1" * 5000
    assert block_texts(f"<p title='&#{ones};'>&#{zeros}65; &#{ones}; &#{zeros};") == [
        "A � �"
    ]


@pytest.mark.parametrize(
    "opener",
    [
        "<a ",
        "<a b='",
        "<a b= ",
        "<!--",
        "</",
        "<![",
        "<?",
        "<script>",
        "<script></script",
    ],
)
def test_parses_unclosed_markup_in_linear_time(opener):
    start_time = time.process_time()
    assert block_texts("<p>Story</p>" + opener * 200_000) == ["Story"]
    assert time.process_time() - start_time < 10
