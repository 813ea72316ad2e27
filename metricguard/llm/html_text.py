"""The text that a reader of an HTML page sees, laid out as plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metricguard.llm.common import prepare, read, slices

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INVISIBLE = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas",
             "audio", "video", "datalist"}
#: Any other tag ends an open head, as does text.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "script", "style", "template", "noscript", "noframes"}
#: Block elements, those with a blank line around them first.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "aside", "header", "footer", "main", "address",
                   "li", "dt", "dd", "form", "fieldset", "details", "summary", "figcaption", "tr", "td", "th",
                   "thead", "tbody", "tfoot", "caption", "center", "option", "optgroup", "textarea"}
#: An opening tag ends these open elements, as far up as the next of the elements named last.
IMPLIED = {
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "body": ({"head", "title"}, {"html"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "p"}, {"table"})),
    **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "td", "th", "tr", "thead", "tbody", "tfoot", "html", "body",
                              "option", "optgroup", "textarea"},
                    ({"p"}, {"td", "th", "li", "div", "table", "button"})),
}
_HIDING = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_SPACES = re.compile(r"[ \t\n\r\f]+")


#: Text of a table cell, and the columns and rows it takes.
Cell = tuple[str, int, int]


class Element:
    """An open element; block elements gather the text inside them."""

    __slots__ = ("tag", "hidden", "box", "parts", "line", "rows", "number", "spans")

    def __init__(self, tag: str, hidden: bool, box: Element | None, number: int = 0):
        self.tag, self.hidden, self.box, self.number = tag, hidden, box or self, number
        self.parts: list[tuple[bool, str]] = []  # finished blocks: whether spaced, text
        self.line: list[str] = []
        self.rows: list[list[Cell]] = []  # of a table, or the cells of a row
        self.spans = (1, 1)

    def end_line(self) -> None:
        text = "".join(self.line)
        self.line = []
        if self.tag not in ("pre", "textarea"):
            text = "\n".join(_SPACES.sub(" ", part).strip(" ") for part in text.split("\v"))
        if text.strip():
            self.parts.append((False, text.strip("\n")))

    def text(self) -> str:
        self.end_line()
        out: list[str] = []
        for i, (spaced, part) in enumerate(self.parts):
            if i:
                out.append("\n\n" if spaced or self.parts[i - 1][0] else "\n")
            out.append(part)
        return "\n".join(filter(None, ["".join(out), aligned(self.rows)]))


def aligned(rows: list[list[Cell]]) -> str:
    """Cells in columns, a line of text below the other where a cell has several.

    Cells that span columns or rows keep the others in their places."""
    covered: dict[int, int] = {}  # by column, rows that a cell from above or from this row still takes
    placed: list[list[tuple[int, int, list[str]]]] = []
    widths: dict[int, int] = {}  # of columns in which a cell begins
    for row in rows:
        column, cells = 0, []
        for text, across, down in row:
            while column in covered:
                column += 1
            lines = text.split("\n")
            cells.append((column, across, lines))
            widths[column] = max(widths.get(column, 0), max(map(len, lines)) if across == 1 else 0)
            covered.update(dict.fromkeys(range(column, column + across), down))
            column += across
        placed.append(cells)
        covered = {column: left - 1 for column, left in covered.items() if left > 1}
    for column, across, lines in [cell for cells in placed for cell in cells if cell[1] > 1]:
        under = [c for c in range(column, column + across) if c in widths]
        lacking = max(map(len, lines)) - sum(widths[c] + 2 for c in under) + 2
        widths[under[-1]] += max(lacking, 0)
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += min(widths[column], 80) + 2
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if i < len(lines) and lines[i]:
                    line = (line.ljust(starts[column] - 2) + "  " if starts[column] else line) + lines[i]
            out.append(line.rstrip())
    return "\n".join(out)


def _span(value: str | None, most: int) -> int:
    """Columns or rows that a cell says it takes; 1 if it doesn't say so properly."""
    number = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(max(int(number[1]), 1), most) if number else 1


def indented(text: str, width: int) -> str:
    return "\n".join(" " * width + line if line else line for line in text.split("\n"))


class Renderer(HTMLParser):
    """Builds the tree of open elements and lays out each one when it ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", False, None)
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "textarea":  # tags in it are text
            self.handle_data(self.get_starttag_text() or "")
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        ends, within = IMPLIED.get(tag, ((), ()))
        for place in range(len(self.open) - 1, 0, -1) if ends else ():
            if self.open[place].tag in within:
                break
            if self.open[place].tag in ends:
                self._close(place)
        top = self.open[-1]
        if tag == "br" and not top.hidden:
            top.box.line.append("\v")
        elif tag == "hr" and not top.hidden:
            top.box.end_line()
            top.box.parts.append((True, "---"))
        elif tag == "img" and not top.hidden:
            top.box.line.append(dict(attrs).get("alt") or "")
        if tag in VOID or tag == "html":
            return
        values = dict(attrs)
        hidden = top.hidden or tag in INVISIBLE or "hidden" in values or bool(_HIDING.search(values.get("style") or ""))
        if tag not in BLOCKS or hidden:
            self.open.append(Element(tag, hidden, top.box))
            return
        top.box.end_line()
        if tag == "li":
            top.box.number += 1
        self.open.append(Element(tag, False, None))
        if tag in ("td", "th"):  # the largest spans that HTML allows
            self.open[-1].spans = _span(values.get("colspan"), 1000), _span(values.get("rowspan"), 65534)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The slash means nothing in HTML, but ends drawings and formulas.
        if tag in ("svg", "math") and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == "textarea" != tag:
            self.handle_data(f"</{tag}>")
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self._close(place)
                return
            if self.open[place].tag == "table":
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self.open[-1].hidden:
            self.open[-1].box.line.append(data)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            element = self.open.pop()
            if element.box is element:
                self._lay_out(element, self.open[-1].box)

    def _lay_out(self, element: Element, parent: Element) -> None:
        tag = element.tag
        if tag in ("td", "th") and parent.tag == "tr":
            parent.rows.append([(element.text(), *element.spans)])
            return
        if tag == "tr" and element.rows:
            # Text beside the cells comes before the table, as in browsers.
            element.end_line()
            parent.parts += element.parts
            parent.rows.append([cell for cells in element.rows for cell in cells])
            return
        if tag in ("thead", "tbody", "tfoot") and parent.tag == "table":
            element.end_line()
            parent.rows += element.rows
            parent.parts += element.parts
            return
        text = element.text()
        if not text:
            return
        if tag == "li":
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            text = mark + indented(text, len(mark)).lstrip(" ")
        elif tag in ("dd", "blockquote"):
            text = indented(text, 2)
        parent.parts.append((tag in SPACED, text))

    def result(self) -> str:
        self.close()
        self._close(1)
        return self.root.text()


def visible_text(html: str | None) -> str:
    renderer = Renderer()
    renderer.feed(html or "")
    return renderer.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every page.

    The text holds all that is visible: paragraphs with blank lines between them,
    marked and numbered lists, tables in columns, preformatted text as it is.
    Scripts, styles, the head and hidden elements are left out.  Missing end tags
    are implied as in browsers.  Null and empty pages have an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [visible_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    prepare(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(extract, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read(spark, tables_dir, "pages"))
