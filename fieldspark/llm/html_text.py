"""Render web pages as the text a reader sees.

Markup is read into open elements with the end tags that HTML implies. Each element that lays out its
own content (the page, a list item, a table cell, a quote) fills a box of lines, and a closed box is
placed in the box around it: list items with their mark and indent, cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content a browser does not show, those of drawings and formulas last.
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "audio", "video",
          "canvas", "annotation", "annotation-xml", "clippath", "defs", "desc", "marker", "mask", "metadata", "mphantom",
          "pattern", "symbol"}
# Elements that can stand in the head. Any other start tag ends an open head, as does text.
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Block elements: with a blank line around them, and with a line of their own.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr",
          "article", "section"}
LINED = {"address", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
         "footer", "form", "header", "html", "legend", "li", "main", "menu", "nav", "option", "search", "select",
         "summary", "tr"}
# Parts of a drawing with a line of their own.
LABELS = {"text", "foreignobject"}
# A start tag ends these open elements, unless one of the third set stands between.
IMPLIED = [
    (SPACED | LINED - {"option"}, {"p"}, {"td", "th", "caption", "button", "table", "foreignobject"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"td", "th"}, {"td", "th"}, {"table"}),
    ({"tr", "tbody", "thead", "tfoot"}, {"td", "th", "tr"}, {"table"}),
]
BOXED = {"li", "td", "th", "blockquote", "dd"}
WIDEST = 60  # a column is no wider than this; a longer cell pushes what follows it to the right
FARTHEST = 1000  # columns are aligned up to this place in a line
# Elements open at once, as in browsers: one that goes deeper ends the element it stands in.
DEEPEST = 512
INDENTED = 30  # boxes within boxes; what goes deeper has lines of its own but no further indent
NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
UNFINISHED = re.compile(r"<[/!?a-zA-Z]")


def whole_number(value: str | None, otherwise: int) -> int:
    return int(value) if re.fullmatch(r"\s*-?[0-9]{1,9}\s*", value or "") else otherwise


class Cell(NamedTuple):
    """A table cell's lines and how many columns and rows it takes."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


class Element(NamedTuple):
    """An open element: whether it has a place in the layout, whether its own text is seen, and whether it has a box."""

    tag: str
    displayed: bool
    visible: bool
    boxed: bool


class Box:
    """Lines of laid-out text, with the line that is being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.open_space = True  # the line is empty or ends with a space
        self.gap = False
        self.span = (1, 1)  # columns and rows, if it is a table cell

    def write(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(always=True)
                self._add(line)
            return
        words = text.split()
        if not self.open_space and (not words or text[0].isspace()):
            self.line.append(" ")
            self.open_space = True
        if words:
            self._add(" ".join(words))
            if text[-1].isspace():
                self.line.append(" ")
                self.open_space = True

    def _add(self, text: str) -> None:
        if text:
            self.line.append(text)
            self.open_space = False

    def end_line(self, gap: bool = False, always: bool = False) -> None:
        line = "".join(self.line).rstrip()
        if line or always:
            self.place([line])
        self.line, self.open_space = [], True
        self.gap = self.gap or gap

    def place(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class Page(HTMLParser):
    """Reads a page; `rendered` gives its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.boxes = [Box()]
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = {}  # where elements of a name stand in `open`
        self.lists: list[int | None] = []  # next number of each open list; None for bullets
        self.tables: list[list[list[Cell]]] = []

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._close(self.open.pop())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.open or self.open[-1].displayed and self.open[-1].visible:
            self.boxes[-1].write(data, bool(self.places.get("pre") or self.places.get("textarea")))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        for starts, ends, between in IMPLIED:
            if tag in starts and any(self.places.get(e) for e in ends):
                self._end(ends, between)
        given = dict(attrs)
        style = given.get("style") or ""
        if self.places.get("svg"):  # there, attributes can say the same
            style += f";display:{given.get('display') or ''};visibility:{given.get('visibility') or ''}"
        around = self.open[-1] if self.open else Element("", True, True, False)
        displayed = around.displayed and tag not in UNSEEN and "hidden" not in given and not NOT_DISPLAYED.search(style)
        said = VISIBILITY.findall(style)
        visible = said[-1].lower() == "visible" if said else around.visible
        if displayed and tag == "br" and visible:
            self.boxes[-1].end_line(always=True)
        elif displayed and tag in SPACED | LINED | LABELS:
            self.boxes[-1].end_line(gap=tag in SPACED and not (tag in {"ul", "ol"} and self.lists))
        if tag in VOID:
            return
        if len(self.open) >= DEEPEST:
            self._close(self.open.pop())
        boxed = displayed and tag in BOXED and len(self.boxes) <= INDENTED
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Element(tag, displayed, visible, boxed))
        if not displayed:
            return
        if tag in {"ul", "ol", "menu"}:
            self.lists.append(whole_number(given.get("start"), 1) if tag == "ol" else None)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        if boxed:
            self.boxes.append(Box())
            if tag in {"td", "th"}:
                columns, rows = (whole_number(given.get(name), 1) for name in ("colspan", "rowspan"))
                self.boxes[-1].span = (min(max(columns, 1), 1000), 65534 if rows == 0 else max(rows, 1))
        elif tag in BOXED:
            self.boxes[-1].end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (self.places.get("svg") or self.places.get("math")):  # elsewhere the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.places.get(tag):
            self._end({tag}, {"table"} - {tag} if tag not in {"html", "body"} else set())

    def _end(self, names: set[str], between: set[str]) -> None:
        """End the innermost element of these names and what is open in it; with several names, all of them."""
        limit = max((self.places[name][-1] for name in between if self.places.get(name)), default=-1)
        found = [at for name in names for at in self.places.get(name, ()) if at > limit]
        while found and len(self.open) > (found[-1] if len(names) == 1 else min(found)):
            self._close(self.open.pop())

    def _close(self, element: Element) -> None:
        tag = element.tag
        self.places[tag].pop()
        if not element.displayed:
            return
        lines, span = [], (1, 1)
        if element.boxed:
            box = self.boxes.pop()
            box.end_line()
            lines, span = box.lines, box.span
        around = self.boxes[-1]
        if tag in BOXED and not element.boxed:
            around.end_line()
        elif tag in {"td", "th"} and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(Cell(lines, *span))
        elif tag in BOXED:
            mark = ""
            if tag == "li":
                number = self.lists[-1] if self.lists else None
                mark = "- " if number is None else f"{number}. "
                if number is not None:
                    self.lists[-1] = number + 1
            indent = "> " if tag == "blockquote" else " " * (len(mark) or 4 * (tag == "dd"))
            if lines:
                around.place([(mark or indent) + lines[0], *[(indent + x).rstrip() for x in lines[1:]]])
        elif tag in {"ul", "ol", "menu"}:
            around.end_line()
            self.lists.pop()
        elif tag == "table":
            around.end_line()
            if rows := table_lines(self.tables.pop()):
                around.place(rows)
        if tag in SPACED | LINED | LABELS:
            around.end_line(gap=tag in SPACED and not (tag in {"ul", "ol"} and self.lists))

    def rendered(self) -> str:
        if UNFINISHED.match(self.rawdata):  # a tag or comment that the page's end cuts off is not shown
            self.rawdata = ""
        self.close()
        while self.open:
            self._close(self.open.pop())
        self.boxes[0].end_line()
        return "\n".join(self.boxes[0].lines).strip("\n")


def cell_columns(rows: list[list[Cell]]) -> list[list[int]]:
    """The column in which each cell starts: the next one that no cell before it or above it takes."""
    from_above: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    starts = []
    for number, row in enumerate(rows):
        taken = sorted(span for span in from_above if span[2] > number)
        from_above, column, at, own = taken.copy(), 0, 0, []
        for cell in row:
            while at < len(taken) and taken[at][0] <= column:
                column = max(column, taken[at][1])
                at += 1
            own.append(column)
            if cell.rows > 1 and column < FARTHEST:
                from_above.append((column, column + cell.columns, number + cell.rows))
            column += cell.columns
        starts.append(own)
    return starts


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """The rows' cells side by side, each column as wide as its widest line up to `WIDEST`.

    A cell over several columns widens the last of them if it needs more room than they have.
    """
    starts = cell_columns(rows)
    used = sorted({column for own in starts for column in own})
    widths = [0] * len(used)
    wide = []
    for row, own in zip(rows, starts):
        for cell, column in zip(row, own):
            first, end = bisect_left(used, column), bisect_left(used, column + cell.columns)
            needed = min(WIDEST, max(map(len, cell.lines), default=0))
            if end - first > 1:
                wide.append((first, end, needed))
            else:
                widths[first] = max(widths[first], needed)
    for first, end, needed in wide:
        widths[end - 1] += max(0, needed - sum(widths[first:end]) - 2 * (end - first - 1))
    places = dict(zip(used, accumulate((width + 2 for width in widths), initial=0)))
    lines = []
    for row, own in zip(rows, starts):
        for n in range(max((len(cell.lines) for cell in row), default=0)):
            line, length = [], 0
            for cell, column in zip(row, own):
                if n < len(cell.lines) and cell.lines[n]:
                    gap = max(min(places[column], FARTHEST) - length, 2 if length else 0)
                    line += [" " * gap, cell.lines[n]]
                    length += gap + len(cell.lines[n])
            lines.append("".join(line).rstrip())
    return lines


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null page."""
    page = Page()
    page.feed(html or "")
    return page.rendered()


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the visible text of each page as `text_column`, in place of a column of that name.

    Null and empty pages give an empty text. Repeated rows are rendered each.
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn(text_column, texts(F.col(html_column)))
