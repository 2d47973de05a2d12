"""Linear-time HTML tokenizer.

Web crawls contain truncated or malicious pages on which the standard library's parser takes quadratic time. Here, as
in a browser, an unclosed tag, comment or script consumes the rest of the page, so no input is scanned twice.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )  # a comment
        | [!?/] [^>]*+ >?  # a declaration, an instruction or a broken end tag
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""", re.ASCII
)
# Matches the self-closing slash in <path/> or <path d="..."/>, but not the trailing slash of an unquoted URL.
CLOSING_SLASH_PATTERN = re.compile(r"""[\s"']?/""")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}
# Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str] | None]]:
    """Yield (TEXT, decoded text, None), (START, tag, attributes) and (END, tag, None) tokens in document order.

    Tag and attribute names are lowercased. Comments and the contents of scripts and styles are skipped.
    """
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if position < match.start():
            yield TEXT, _decode_entities(html[position : match.start()]), None
        (slash, tag, raw_attributes), position = match.groups(""), match.end()
        tag = tag.lower()
        if slash:
            yield END, tag, None
        elif tag:
            yield START, tag, {
                name.lower(): value.strip("\"'")
                for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if CLOSING_SLASH_PATTERN.fullmatch(raw_attributes[-2:]):
                yield END, tag, None
            elif tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    if position < len(html):
        yield TEXT, _decode_entities(html[position:]), None


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
