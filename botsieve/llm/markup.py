"""Convert HTML to lines of text, with blank lines marking layout boundaries.

Pages are often served without line breaks, so lines are split on tags, not on source newlines.
"""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Matches a comment, a non-text element, a declaration, or a tag with its attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^<>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <[!?][^>]*+>?
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by their effect on layout.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    """address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    summary tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = set(
    "aside center details dialog div fieldset form menu section table".split()
)
_REGION_TAGS = set("article body footer header html main nav".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _REGION_TAGS

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_NAME = re.compile(
    r"""(?<!\S)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?
    (?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie
    |copyright|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination
    |popup|promo|related|replies|reply|share|sidebar|signup|social|sponsor|sponsored|subscribe
    |toolbar|topbar)s?(?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAME = re.compile(r"(?<!\S)(?:(?:site|page|top)[-_]?)?header(?!\S)")


class Line(NamedTuple):
    """A block of text and the ``length`` it contributes to the line length distribution.

    ``main`` is true if the text is inside the page's main element but not inside an article.
    """

    text: str = ""
    length: int = 0
    main: bool = False


class _Region(IntEnum):
    """Page regions, ordered by how strongly they indicate main content."""

    BODY = 0
    MAIN = 1
    ARTICLE = 2


class _Element(NamedTuple):
    name: str = ""
    furniture: bool = False
    region: _Region = _Region.BODY
    in_link: bool = False


def strip_markup(html: str, wide_gap: int) -> list[Line]:
    """Extract the page's text lines, dropping scripts, styles and elements marked as boilerplate.

    A container boundary adds one blank line, plus one more if it contains paragraphs. A page region
    boundary adds ``wide_gap`` blank lines, and boundaries inside an article add none. Links outside
    an article count as zero length, as does text outside the main content if the page marks it.
    """
    page, position = _PageState(wide_gap), 0
    for match in _MARKUP.finditer(html):
        page.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower())
    page.add_text(html[position:])
    return page.finish()


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    return bool(
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
        or _BOILERPLATE_NAME.search(names)
        or (_HEADER_NAME.search(names) and not in_article)
    )


class _PageState:
    """Parser state: the lines extracted so far and the stack of open elements."""

    def __init__(self, wide_gap: int):
        self._wide_gap = wide_gap
        self._lines: list[tuple[Line, _Region]] = []
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._articles = 0
        self._headline_in_article = False
        self._parts: list[str] = []
        self._length = 0
        self._gap = 0
        self._paragraph_in_gap = False

    def add_text(self, raw_text: str) -> None:
        parent = self._stack[-1]
        if raw_text and not parent.furniture:
            text = unescape(_OVERLONG_NUMERIC_ENTITY.sub("\ufffd", raw_text))
            self._parts.append(text)
            if parent.region == _Region.ARTICLE or not parent.in_link:
                self._length += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        is_headline = tag == "h1" and self._stack[-1].name == "article"
        if (
            self._stack[-1].furniture
            and (tag == "main" or is_headline)
            and not self._open["aside"]
        ):
            # The parent of the main content is a wrapper or an unclosed tag, not boilerplate.
            self._stack[-1] = self._stack[-1]._replace(furniture=False)
        _, boilerplate, region, in_link = self._stack[-1]
        boilerplate = boilerplate or _is_boilerplate(
            tag, attributes, region == _Region.ARTICLE
        )
        if tag in ("main", "article"):
            region = max(region, _Region[tag.upper()])
        if not boilerplate:
            self._leave_gap(tag)
            self._articles += tag == "article"
            self._headline_in_article |= tag == "h1" and region == _Region.ARTICLE
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._stack.append(_Element(tag, boilerplate, region, in_link))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and any unclosed elements nested in it."""
        if tag in _BLOCK_TAGS:
            self._end_line()
        closed = _Element()
        while self._open[tag] and closed.name != tag:
            closed = self._stack.pop()
            self._open[closed.name] -= 1
        if not closed.furniture:
            self._leave_gap(tag)

    def finish(self) -> list[Line]:
        """Return all lines, zeroing the length of those outside the content region.

        Multiple articles with no headline may just be teasers, so no lengths are zeroed then.
        """
        self._end_line()
        content = max(
            (region for line, region in self._lines if line.length),
            default=_Region.BODY,
        )
        if self._articles > 1 and not self._headline_in_article:
            content = _Region.BODY
        return [
            line if region >= content else Line(line.text)
            for line, region in self._lines
        ]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            if self._gap:
                self._lines += [(Line(), _Region.BODY)] * (
                    self._gap + self._paragraph_in_gap
                )
            region = self._stack[-1].region
            length = min(self._length, len(text))
            self._lines.append((Line(text, length, region == _Region.MAIN), region))
            self._gap, self._paragraph_in_gap = 0, False
        self._parts, self._length = [], 0

    def _leave_gap(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS:
            self._paragraph_in_gap = True
        elif tag in _BLOCK_TAGS and self._stack[-1].region != _Region.ARTICLE:
            self._gap += self._wide_gap if tag in _REGION_TAGS else 1
