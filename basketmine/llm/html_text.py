"""The visible text of web pages, laid out as a reader sees it.

Tags are balanced first: elements that HTML closes by implication (paragraphs,
list items, table cells) are closed where a browser would.  Hidden elements are
left out.  Blocks start on their own lines, list items get a bullet or number,
and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag whose quotes do not pair up ends at its first ">".
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)>|<[!?/][^>]*>", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Content of these is text up to their own end tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
INVISIBLE = {"script", "style", "title", "head", "template", "noscript", "iframe", "noembed", "noframes", "object", "svg", "datalist", "audio", "video", "canvas"}
# Blocks with an empty line around them, and those that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "option", "section", "select", "summary", "tr", "tbody", "thead", "tfoot"}
# A start tag closes an open element of these kinds, unless one of the barriers lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"})),
    "body": ({"head"}, set()),
}
# Any other start tag ends an open head, and so does text.
HEAD_CONTENT = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_CELL_WALL = {"td", "th", "table", "body", "html"}


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    if "hidden" in values:
        return True
    # The last declaration counts, important ones before others.
    style = _SHOWN.findall(_COMMENT.sub("", unescape(values.get("style", ""))))
    shown = {name.lower(): value.lower() for name, value, _ in sorted(style, key=lambda s: bool(s[2]))}
    return shown.get("display") == "none" or shown.get("visibility") == "hidden"


def _balanced(page: str) -> Iterator[tuple[str, str, str]]:
    """("open" | "close" | "text", tag, attributes or text), every open element closed in order."""
    stack: list[str] = []
    opened: Counter[str] = Counter()  # elements in the stack by name, to search it only for what it holds
    at = 0
    last_end = page.rfind(">")

    def close_through(kinds: set[str], walls: set[str]) -> list[str]:
        if not any(opened[kind] for kind in kinds):
            return []
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth] in kinds:
                closed = stack[depth:][::-1]
                del stack[depth:]
                opened.subtract(closed)
                return closed
            if stack[depth] in walls:
                break
        return []

    def text(part: str) -> Iterator[tuple[str, str, str]]:
        if stack and stack[-1] == "head" and _SPACE.sub("", unescape(part)):
            opened["head"] -= 1
            yield "close", stack.pop(), ""
        yield "text", "", part

    while at < len(page):
        # No tag ends beyond the last ">"; only a comment may go on to the end of the page.
        tag = _TAG.search(page, at) if at <= last_end or "<!--" in page[at:] else None
        if tag is None:
            break
        if tag.start() > at:
            yield from text(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            walls = set() if name in ("table", "body", "html") else {"table"} if name in ("td", "th", "tr", "tbody", "thead", "tfoot") else _CELL_WALL
            for closed in close_through({name}, walls - {name}):
                yield "close", closed, ""
            if name == "br":
                yield "open", "br", ""
            continue
        if stack and stack[-1] == "head" and name not in HEAD_CONTENT:
            opened["head"] -= 1
            yield "close", stack.pop(), ""
        if name in BLOCKS:
            for closed in close_through({"p"}, _CELL_WALL):
                yield "close", closed, ""
        for closed in close_through(*CLOSES.get(name, (set(), set()))):
            yield "close", closed, ""
        yield "open", name, tag[3]
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]|\Z", re.I).search(page, at)
            yield "text", "", page[at : end.start()]
            yield "close", name, ""
            at = page.find(">", end.start()) + 1 or len(page)
            continue
        stack.append(name)
        opened[name] += 1
    if at < len(page):
        yield from text(page[at:])
    for name in reversed(stack):
        yield "close", name, ""


class _Flow:
    """Lines of text; breaks asked for in a row count once."""

    def __init__(self):
        self.parts: list[str] = []
        self.line: list[str] = []
        self.breaks = 0

    def end_line(self, breaks: int = 1) -> None:
        text = "".join(self.line).rstrip(" ")
        if text.strip(" "):
            if self.parts:
                self.parts.append("\n" * max(1, self.breaks))
            self.parts.append(text)
            self.breaks = 0
            self.line = []
        elif self.line and not self.line[0].strip(" "):
            self.line = []
        self.breaks = max(self.breaks, breaks)

    def add(self, text: str) -> None:
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def text(self) -> str:
        self.end_line()
        return "".join(self.parts)


def _aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines whose columns line up."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths[i : i + 1] = [max(len(cell), *widths[i : i + 1], 0)]
    return ["  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows]


def visible_text(page: str | None) -> str:
    """The text a reader of the page sees.  A null or empty page has none."""
    flow, outer, lists, tables = _Flow(), [], [], []
    hidden = preformatted = 0
    for kind, name, rest in _balanced(page or ""):
        if kind == "text":
            if hidden:
                continue
            text = unescape(rest) if "&" in rest else rest
            if preformatted:
                first, *lines = text.split("\n")
                flow.line.append(first)
                for line in lines:
                    flow.end_line()
                    flow.line.append(line)
            else:
                flow.add(_SPACE.sub(" ", text))
        elif kind == "open":
            if hidden or name in INVISIBLE or (rest and _is_hidden(rest)):
                hidden += name not in VOID
            elif name == "br":
                flow.end_line()
            elif name == "table":
                flow.end_line(2)
                tables.append([])
            elif name in ("td", "th") and tables:
                tables[-1] = tables[-1] or [[]]
                outer.append(flow)
                flow = _Flow()
            elif name == "tr" and tables:
                tables[-1].append([])
            elif name in BLOCKS:
                nested = name in ("ul", "ol") and lists
                flow.end_line(2 if name in SPACED and not nested else 1)
                if name in ("ul", "ol"):
                    lists.append(0 if name == "ol" else None)
                elif name == "li":
                    mark = "- "
                    if lists and lists[-1] is not None:
                        lists[-1] += 1
                        mark = f"{lists[-1]}. "
                    flow.line = ["  " * (len(lists) - 1) + mark]
                elif name == "pre":
                    preformatted += 1
        elif hidden:
            hidden -= 1
        elif name == "table" and tables:
            # Text between the cells stands before the table, as in browsers.
            flow.end_line()
            for line in _aligned([row for row in tables.pop() if any(row)]):
                flow.line = [line]
                flow.end_line()
            flow.end_line(2)
        elif name in ("td", "th") and outer:
            cell, flow = flow.text(), outer.pop()
            tables[-1][-1].append(_SPACE.sub(" ", cell))
        elif name in BLOCKS and not (name == "tr" and tables):
            nested = name in ("ul", "ol") and len(lists) > 1
            flow.end_line(2 if name in SPACED and not nested else 1)
            if name in ("ul", "ol") and lists:
                lists.pop()
            elif name == "pre":
                preformatted -= 1
    return flow.text()


def _visible_texts(pages: pd.Series) -> pd.Series:
    return pages.map(visible_text)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with its visible text in column ``text`` (empty for null pages); all other columns stay."""
    return pages.withColumn(text, F.pandas_udf(_visible_texts, "string")(F.coalesce(html, F.lit(""))))
