"""Visible text of web pages, laid out as a browser would show it.

A tree is built from the tags, with the end tags that HTML lets authors leave out put
back in. Elements that a browser doesn't show are skipped; the rest is written in
reading order: blocks on lines of their own, paragraphs with a blank line between them,
list items marked and indented, and table cells aligned in columns.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>|[^<]++|<""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)

#: Elements without content, elements whose content is not markup, and elements never shown.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "textarea", "title"}
UNSEEN = set("script style head title template noscript datalist object iframe audio video canvas defs desc metadata symbol annotation annotation-xml".split())
#: Elements on lines of their own, and those with a blank line around them.
BLOCKS = set("address article aside body center dd details dialog div dt fieldset figcaption figure footer form header html legend li main nav search section summary".split())
SPACED = set("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split())
#: What stands in a row; authors also put forms around cells.
CELLS = {"td", "th", "form"}
#: What a start tag closes by itself, and the elements it doesn't look beyond.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
} | {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
#: Elements nested deeper than this become siblings, as in browsers.
MOST_DEPTH = 200


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def seen(self) -> bool:
        a = self.attributes
        return not (self.tag in UNSEEN or "hidden" in a or a.get("type", "").lower() == "hidden" or HIDDEN_STYLE.search(a.get("style", "")))


def parse(html: str) -> Element:
    """The tree of a page. Unknown tags are kept as inline elements, stray end tags are ignored."""
    root = Element("html", {})
    path, at = [root], 0

    def close(tags: set[str], within: set[str], innermost: bool = False) -> None:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in within:
                return
            if path[depth].tag in tags:
                del path[depth:]
                if innermost:
                    return

    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        if token[2] is None:
            if html[token.start()] != "<" or token[0] == "<":
                path[-1].children.append(unescape(token[0]))
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, set() if tag == "table" else {"table"}, innermost=True)
            continue
        if tag == "html":
            continue
        if tag in BLOCKS or tag in SPACED:
            close({"p"}, {"td", "th", "table", "button"})
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        element = Element(tag, {k.lower(): unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(token[3])} if token[3].strip(" /\n\t") else {})
        path[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
            element.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif token[3].endswith("/") and any(x.tag in ("svg", "math") for x in path):
            continue
        elif tag not in VOID and len(path) < MOST_DEPTH:
            path.append(element)
    return root


class Layout:
    """Lines of text, with the breaks that wait for the next visible character."""

    def __init__(self):
        self.lines, self.line, self.breaks, self.space = [], [], 0, False

    def write(self, text: str, kept: bool = False) -> None:
        if kept:
            for n, line in enumerate(text.split("\n")):
                if n:
                    self.lines.append("".join(self.line).rstrip())
                    self.line = []
                self._append(line) if line else None
            return
        words = text.split()
        if words:
            if (self.space or text[0].isspace()) and self.line:
                self.line.append(" ")
            self._append(" ".join(words))
        self.space = text[-1:].isspace() or (self.space and not words)

    def _append(self, text: str) -> None:
        if self.breaks:
            self.lines += [""] * (self.breaks - 1 if self.lines else 0)
            self.breaks = 0
        self.line.append(text)
        self.space = False

    def end_line(self, breaks: int = 1) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.breaks, self.space = max(self.breaks, breaks), False

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Lines that are laid out already, behind a mark on the first one."""
        for n, line in enumerate(lines):
            self._append(((rest if n else first) + line) if line or not n else "")
            self.end_line()


def _lines(element: Element, kept: bool = False) -> list[str]:
    layout = Layout()
    _flow(element, layout, kept)
    layout.end_line()
    return layout.lines


def _table(element: Element, layout: Layout) -> None:
    """Rows of cells, each column as wide as its widest line; captions stand above, and before them what is in no cell."""
    rows: list[list[list[str]]] = []
    loose, above = Element("span", {}), []
    waiting = element.children[::-1]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            loose.children.append(part)
        elif not part.seen():
            continue
        elif part.tag in ("thead", "tbody", "tfoot"):
            waiting += part.children[::-1]
        elif part.tag == "tr":
            rows.append([_lines(c) for c in part.children if isinstance(c, Element) and c.tag in CELLS and c.seen()])
            loose.children += [c for c in part.children if isinstance(c, str) or c.tag not in CELLS]
        else:
            (above if part.tag in CELLS or part.tag == "caption" else loose.children).append(part)
    _flow(loose, layout, False)
    layout.end_line(2)
    for part in above:
        layout.block(_lines(part))
    widths = [max((len(line) for cell in column for line in cell), default=0) for column in zip_longest(*rows, fillvalue=[])]
    for row in rows:
        for line in zip_longest(*row, fillvalue=""):
            layout.block(["  ".join(text.ljust(width) for text, width in zip(line, widths)).rstrip()])


def _options(element: Element) -> list[Element]:
    inner = [c for c in element.children if isinstance(c, Element) and c.seen()]
    return [x for c in inner for x in ([c] if c.tag == "option" else _options(c))]


def _select(element: Element, layout: Layout) -> None:
    """The chosen option of a menu, the first one if none is; all options of a list."""
    options = _options(element)
    if "multiple" not in element.attributes and element.attributes.get("size", "1") in ("", "0", "1"):
        options = [x for x in options if "selected" in x.attributes][-1:] or options[:1]
    for n, option in enumerate(options):
        layout.end_line() if n else None
        _flow(option, layout, False)


def _flow(element: Element, layout: Layout, kept: bool) -> None:
    """Write what an element shows."""
    number = int(element.attributes["start"]) if element.attributes.get("start", "").isdecimal() else 1
    for child in element.children:
        if isinstance(child, str):
            layout.write(child, kept)
            continue
        if not child.seen():
            continue
        tag, breaks = child.tag, 2 if child.tag in SPACED else 1 if child.tag in BLOCKS or child.tag == "text" else 0
        if tag == "br":
            layout.end_line(min(layout.breaks + 1, 2) if not layout.line else 1)
            continue
        if breaks:
            layout.end_line(breaks if tag not in ("ul", "ol", "menu") or element.tag != "li" else 1)
        if tag == "table":
            _table(child, layout)
        elif tag == "select":
            _select(child, layout)
        elif tag == "li":
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            layout.block(_lines(child, kept), mark, " " * len(mark))
        elif tag in ("blockquote", "dd"):
            layout.block(_lines(child, kept), "  ", "  ")
        else:
            _flow(child, layout, kept or tag == "pre")
        if breaks:
            layout.end_line(breaks if tag not in ("ul", "ol", "menu") or element.tag != "li" else 1)


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty page."""
    return "\n".join(_lines(parse(html or "")))


def extract_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Add the visible text of ``html`` to ``pages``. Whole pages are read; null gives an empty text."""

    @F.pandas_udf("string")
    def rendered(sources: pd.Series) -> pd.Series:
        return pd.Series([visible_text(x) for x in sources], dtype=object)

    return pages.withColumn(to, rendered(F.col(html)))
