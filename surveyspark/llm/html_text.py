"""The visible text of HTML pages, laid out as a browser would show it.

One pass over the tags keeps the stack of open elements, with the start and end tags that
HTML lets authors leave out. Text goes to the innermost box (the page or a table cell), which
knows how much space is due before it; a finished table becomes lines with aligned cells.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

WIDEST_PADDING = 40  # cells are aligned up to this width, longer ones stick out
_MARKUP = re.compile(r"""<!--(?:>|.*?(?:-->|\Z))|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">]|["'])*+)(?:>|\Z)""", re.S)
_MAY_HIDE = re.compile("hidden|style", re.I)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
_SPAN = re.compile(r"""\b(col|row)span\s*=\s*["']?\s*(\d{1,5})""", re.I)
_START = re.compile(r"""\bstart\s*=\s*["']?\s*(-?\d{1,9})""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
INVISIBLE = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas", "svg"}
# Line breaks before and after an element.
SPACING = {
    **dict.fromkeys(["p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "fieldset", "hr"], 2),
    **dict.fromkeys(["address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dt", "figcaption", "footer", "form",
                     "header", "hgroup", "legend", "li", "main", "menu", "nav", "option", "search", "section", "summary", "tr"], 1)}
CELLS, ROWS, SECTIONS = {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot"}
# A start tag ends these open elements, unless one of the others lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
        **dict.fromkeys(["option", "optgroup"], ({"option"}, {"select"})), **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table"})),
        "tr": (ROWS | {"caption"}, {"table"}), **dict.fromkeys(SECTIONS, (ROWS | SECTIONS | {"caption"}, {"table"})), "body": ({"head"}, set())}


class _Box:
    """Text in the making, with the line breaks due before what comes next."""

    def __init__(self):
        self.parts, self.due, self.space, self.mark = [], 0, False, ""

    def break_line(self, lines: int) -> None:
        self.due, self.space = max(self.due, lines), False

    def add(self, text: str, keep: bool = False, indent: str = "") -> None:
        if not keep:
            lead, text = text[:1] in " \t\n\r\f" and text[:1] != "", _SPACE.sub(" ", text)
            self.space |= lead
            if not (text := text.strip(" ")) :
                return
        if self.parts and self.due:
            self.parts.append("\n" * self.due)
        if self.due or not self.parts:
            self.parts.append(indent + self.mark)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", f"\n{indent}") if keep else text)
        self.due, self.space, self.mark = 0, False, ""

    def text(self) -> str:
        return "".join(self.parts)


def _hides(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    own: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        own.setdefault(name.lower(), "".join(value))
    rules = sorted(unescape(own.get("style", "")).lower().split(";"), key=lambda x: "!important" in x)
    style = {name.strip(): value.replace("!important", "").strip() for name, _, value in (x.partition(":") for x in rules)}
    return "hidden" in own or style.get("display") == "none" or style.get("visibility") in ("hidden", "collapse")


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    widths: dict[int, int] = {}
    placed, reserved = [], {}  # reserved: the row at which a column is free again
    for number, row in enumerate(rows):
        at, cells = 0, []
        for text, span, height in row:
            while reserved.get(at, 0) > number:
                at += 1
            if height != 1:  # 0 reaches to the table's end
                reserved.update(dict.fromkeys(range(at, at + span), number + height if height else len(rows)))
            lines = text.split("\n")
            cells.append((at, at + span, lines))
            if span == 1:
                widths[at] = max([widths.get(at, 0), *(len(x) for x in lines if len(x) <= WIDEST_PADDING)])
            at += span
        placed.append(cells)
    columns = sorted(widths)
    starts = [0, *accumulate(widths[c] + 2 for c in columns)]
    start_of = lambda column: starts[bisect_left(columns, column)]
    out = []
    for cells in placed:
        for k in range(max((len(lines) for *_, lines in cells), default=0)):
            line, shift = "", 0  # shift: how far longer cells have moved the rest of the line
            for at, end, lines in cells:
                if k < len(lines) and lines[k]:
                    line = line.ljust(start_of(at) + shift) + lines[k]
                    shift = max(shift, len(line) + 2 - start_of(end))
            out.append(line.rstrip())
    return "\n".join(x for x in out if x)


def visible_text(html: str) -> str:
    """All text that a page shows, in lines; entities are resolved, markup may be broken."""
    boxes, tables = [_Box()], []  # tables: rows of (text, colspan, rowspan)
    stack: list[tuple[str, bool, bool]] = []  # tag, hides, keeps white space
    is_open, lists = Counter(), []
    scopes = [("", Counter())]  # what is open in the page, then in each open table and cell
    hidden = kept = 0

    def close(tag: str) -> None:
        nonlocal hidden, kept
        while stack:
            name, hides, keeps = stack.pop()
            is_open[name] -= 1
            if name == scopes[-1][0]:
                scopes.pop()
            scopes[-1][1][name] -= 1
            hidden, kept = hidden - hides, kept - keeps
            if name in ("ul", "ol"):
                lists.pop()
            if name in CELLS and len(boxes) > 1:
                cell = boxes.pop().text()
                tables[-1][-1][-1] = (cell, *tables[-1][-1][-1][1:])
            elif name == "table":
                if text := _aligned(tables.pop()):
                    boxes[-1].break_line(2)
                    boxes[-1].add(text, keep=True)
            boxes[-1].break_line(SPACING.get(name, 0)) if name in SPACING else None
            if name == tag:
                return

    def can_end(tag: str) -> bool:
        """End tags reach no further than the cell or table that they stand in."""
        if tag == "table":
            return is_open[tag] > 0
        in_cell = scopes[-1][0] in CELLS and tag in CELLS | ROWS | SECTIONS
        return scopes[-2 if in_cell else -1][1][tag] > 0

    def end_open(tags: set[str], within: set[str]) -> None:
        if any(is_open[x] > 0 for x in tags):
            found = next((name for name, *_ in reversed(stack) if name in tags or name in within), None)
            while found in tags:
                close(found)
                found = next((name for name, *_ in reversed(stack) if name in tags or name in within), None) if any(is_open[x] > 0 for x in tags) else None

    def show(text: str) -> None:
        if text and not hidden:
            boxes[-1].add(unescape(text), bool(kept), "  " * (len(lists) - 1))

    def start(tag: str, attributes: str) -> None:
        nonlocal hidden, kept
        if tag in ENDS:
            end_open(*ENDS[tag])
        elif tag in SPACING and is_open["p"] > 0:
            end_open({"p"}, {"table", "button"} | CELLS)
        if tag in CELLS | ROWS | SECTIONS and not tables:
            return  # such tags count in tables only
        if tag in CELLS and not (stack and stack[-1][0] == "tr"):
            start("tr", "")
        if tag in SPACING:
            boxes[-1].break_line(SPACING[tag])
        if tag in VOID:
            if tag == "br":
                boxes[-1].due, boxes[-1].space = min(boxes[-1].due + 1, 2), False
            return
        hides = tag in INVISIBLE or bool(attributes and _MAY_HIDE.search(attributes) and _hides(attributes))
        keeps = tag in ("pre", "textarea", "xmp")
        stack.append((tag, hides, keeps))
        is_open[tag] += 1
        scopes[-1][1][tag] += 1
        if tag == "table" or tag in CELLS:
            scopes.append((tag, Counter()))
        hidden, kept = hidden + hides, kept + keeps
        if tag in ("ul", "ol"):
            first = _START.search(attributes)
            lists.append([tag, int(first[1]) if first else 1])
        elif tag == "li" and not hidden:
            boxes[-1].mark = "- "
            if lists and lists[-1][0] == "ol":
                boxes[-1].mark = f"{lists[-1][1]}. "
                lists[-1][1] += 1
        elif tag == "table":
            tables.append([])
        elif tag == "tr":
            tables[-1].append([])
        elif tag in CELLS:
            spans = {kind.lower(): int(n) for kind, n in reversed(_SPAN.findall(attributes))} if attributes else {}
            tables[-1][-1].append(("", min(max(1, spans.get("col", 1)), 1000), spans.get("row", 1)))
            boxes.append(_Box())

    at = 0
    while match := _MARKUP.search(html, at):
        show(html[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if can_end(tag):
                close(tag)
            continue
        start(tag, match[3])
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I).search(html, at)
            show(html[at:end.start()])
            at = end.start()
    show(html[at:])
    while stack:
        close(stack[-1][0])
    return boxes[0].text()


def render_pages(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``out_col``, the page's visible text, in place of ``html_col``.

    A null page stays null, an empty one or one without visible text gives an empty text.
    """
    kept = [x for x in pages.columns if x not in (html_col, out_col)]
    schema = pages.select(*kept, F.lit("").cast("string").alias(out_col)).schema
    schema[out_col].nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else visible_text(x) for x in batch.column(html_col).to_pylist()]
            yield pa.record_batch([*(batch.column(x) for x in kept), pa.array(texts, pa.string())], names=[*kept, out_col])

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's id, address and visible text."""
    return render_pages(spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html"))
