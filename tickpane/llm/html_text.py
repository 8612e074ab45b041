"""Extract the visible text, title, metadata and links from HTML in a single pass, tolerating malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that do not start a new line.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Maps each element that links to another resource to its URL attribute.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}

# End of input can terminate any construct, which avoids costly backtracking and keeps matching linear.
_TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>script|style|title|template)(?=[\s/>])(?P<raw_attributes>{_TAG_BODY_PATTERN})>?
              (?P<content>.*?)(?:</(?P=raw)\b[^>]*>?|\Z)
            | (?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_TAG_BODY_PATTERN})>?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


@dataclass
class Page:
    """A parsed HTML page. ``text`` holds the title followed by one line per block, with whitespace collapsed."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse an HTML page, excluding scripts, styles, templates and comments from its text."""
    page, lines, position = Page(), [[]], 0
    link, link_text = None, []
    for match in _MARKUP_PATTERN.finditer(html):
        if text := html[position : match.start()]:
            lines[-1].append(text)
            link_text.append(text)
        position = match.end()
        raw_tag, raw_attributes, content, closing, tag, attributes = match.groups("")
        tag = (tag or raw_tag).lower()
        if tag and tag not in INLINE_ELEMENTS and not raw_tag and lines[-1]:
            lines.append([])
        if closing:
            if tag == "a" and link:
                link["text"], link = _normalize_text("".join(link_text)), None
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or raw_attributes).get(
                LINK_ATTRIBUTES[tag]
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    link, link_text = page.links[-1], []
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content)
    lines[-1].append(html[position:])
    page.text = "\n".join(
        filter(None, [page.title, *(_normalize_text("".join(line)) for line in lines)])
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
        attributes.setdefault(name.lower(), _safe_unescape("".join(value_groups)))
    return attributes


def _normalize_text(source: str) -> str:
    return " ".join(_safe_unescape(source).split())


def _safe_unescape(source: str) -> str:
    try:
        return unescape(source)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return source
