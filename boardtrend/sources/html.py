"""Table rows of stored page captures, read the way a browser renders them.

This is the library's only Python-worker stage.  ``parse_page`` walks one
page with the standard library's ``html.parser`` and applies the parts of
the HTML tree-construction rules that decide which rows and cells a browser
shows: omitted ``</td>``/``</tr>`` are implied, rows outside
``thead``/``tbody``/``tfoot`` get an implied ``tbody``, a new section closes
the previous one, truncated documents end where they stop, and the rendered
text of a cell drops tags, scripts, styles and comments, decodes character
references, turns ``<br>`` into a line break and collapses other whitespace
runs (NBSP included) into one space.

``parse_batches`` runs ``parse_page`` over Arrow record batches for
``DataFrame.mapInArrow``: one output row per page with the page's rows as a
nested array, which Spark then explodes on the JVM side.  Each page is
bounded in size, and a task holds the rows of a few pages only, however many
pages Spark hands it at once.

The module imports nothing from the rest of the package, so it can be
shipped to Python workers by value.
"""

from __future__ import annotations

import codecs
import re
from html.parser import HTMLParser

import pyarrow as pa

_PARTIAL_TAG = re.compile(r"</?[A-Za-z!]")
# Tags without attributes, most of a board; none of them changes how the text behind it is read.
_PLAIN_START = re.compile(r"<(t[dhr]|table|tbody|thead|tfoot|br|div|span|p|b|strong|em|h[1-6])>")
_PLAIN_END = re.compile(r"</(t[dhr]|table|tbody|thead|tfoot|div|span|p|b|strong|em|h[1-6])>")
_COMMENT = re.compile(rb"<!--.*?(-->|$)", re.S)
_CHARSET = re.compile(rb"""<meta\b[^>]*?\bcharset\s*=\s*["']?\s*([\w:.-]+)""", re.I)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr", "keygen"}
# Start tags that close an open paragraph, per the HTML parsing rules.
_CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div",
             "dl", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr",
             "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul",
             *_HEADINGS}
_SECTIONS = ("thead", "tbody", "tfoot")
PAGES_AT_ONCE = 16
_BR = None  # marker for a line break inside collected text


def render_text(parts: list) -> str:
    """Rendered text of collected pieces: ``<br>`` breaks lines, spaces collapse."""
    if len(parts) == 1 and parts[0] is not _BR:
        return " ".join(parts[0].split())
    lines, current = [], []
    for p in parts:
        if p is _BR:
            lines.append("".join(current))
            current = []
        else:
            current.append(p)
    lines.append("".join(current))
    return "\n".join(" ".join(line.split()) for line in lines).strip()


def _span(attrs: list, name: str, least: int, most: int) -> int:
    """A cell's declared span; 1 where the value is no number or too small."""
    if not attrs:
        return 1
    digits = re.match(r"\s*\+?([0-9]+)", dict(reversed(attrs)).get(name) or "")
    value = int(digits[1]) if digits else 1
    return min(value, most) if value >= least else 1


class _Table:
    __slots__ = ("idx", "node", "section", "group", "row", "cell", "rows_seen")

    def __init__(self, idx: int, node: int):
        self.idx = idx
        self.node = node
        self.section = None
        self.group = 0  # number of the section
        self.row = None
        self.cell = None
        self.rows_seen = 0


class PageParser(HTMLParser):
    """Collects table rows, header-cell counts and the heading-anchored table."""

    def __init__(self, phrase: str | None = None):
        super().__init__(convert_charrefs=True)
        self.phrase = phrase
        self.rows: list[dict] = []
        self.header_count = 0
        self.heading_found = False
        self.heading_table: int | None = None
        self._tables_seen = 0
        self._open: list[list] = []          # open elements: [tag, node_id]
        self._next_node = 1
        self._tables: list[_Table] = []       # open tables, innermost last
        self._skip = 0                        # inside script/style
        self._heading_parts: list | None = None
        self._heading_node = None
        self._anchor_parent = None            # parent of the first matching h2

    # -- element stack -------------------------------------------------
    def _parent(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _push(self, tag: str) -> int:
        node = self._next_node
        self._next_node += 1
        self._open.append([tag, node])
        return node

    def _pop_to_node(self, node: int) -> None:
        while self._open:
            tag, n = self._open.pop()
            if tag in _HEADINGS and n == self._heading_node:
                self._finish_heading()
            if n == node:
                return

    def _find(self, tags, boundary=("table", "td", "th", "html")) -> int | None:
        for tag, node in reversed(self._open):
            if tag in tags:
                return node
            if tag in boundary:
                return None
        return None

    # -- text ----------------------------------------------------------
    def _add_text(self, piece) -> None:
        for t in self._tables:
            if t.cell is not None:
                t.cell["parts"].append(piece)
        if self._heading_parts is not None:
            self._heading_parts.append(piece)

    def handle_data(self, data: str) -> None:
        if self._skip:
            return
        self._add_text(data)

    # -- headings ------------------------------------------------------
    def _finish_heading(self) -> None:
        if self._heading_parts is None:
            return
        text = render_text(self._heading_parts)
        self._heading_parts = None
        node = self._heading_node
        self._heading_node = None
        if (self.phrase is not None and not self.heading_found and self.phrase in text):
            self.heading_found = True
            self._anchor_parent = self._heading_parent.get(node)

    # -- table helpers -------------------------------------------------
    def _close_cell(self, t: _Table) -> None:
        if t.cell is None:
            return
        cell = t.cell
        t.cell = None
        cell["text"] = render_text(cell["parts"])
        self._pop_to_node(cell["node"])

    def _close_row(self, t: _Table) -> None:
        self._close_cell(t)
        t.row = None

    def _start_row(self, t: _Table) -> None:
        self._close_row(t)
        if t.section is None:
            t.section = "tbody"
            t.group += 1
        row = {"table_idx": t.idx, "section": t.section, "table_row": t.rows_seen, "cells": [],
               "group": (t.idx, t.group), "own": []}
        t.rows_seen += 1
        t.row = row
        self.rows.append(row)

    def _close_table(self) -> None:
        t = self._tables.pop()
        self._close_row(t)
        self._pop_to_node(t.node)

    def _in_table_body(self) -> _Table | None:
        """The innermost open table when no cell of it is open."""
        if self._tables and self._tables[-1].cell is None:
            return self._tables[-1]
        return None

    # -- tags ----------------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("script", "style"):
            self._skip += 1
            return
        if tag == "br":
            if not self._skip:
                self._add_text(_BR)
            return
        if tag in _VOID:
            return
        t = self._tables[-1] if self._tables else None
        if tag == "table":
            if self._in_table_body() is not None:
                self._close_table()
            elif tag in _CLOSES_P:
                p = self._find(("p",))
                if p is not None:
                    self._pop_to_node(p)
            parent = self._parent()
            node = self._push("table")
            self._tables.append(_Table(self._tables_seen, node))
            if (self.heading_table is None and self._anchor_parent is not None
                    and parent == self._anchor_parent):
                self.heading_table = self._tables_seen
            self._tables_seen += 1
            return
        if t is not None and tag in _SECTIONS:
            self._close_row(t)
            t.section = tag
            t.group += 1
            return
        if t is not None and tag == "tr":
            self._start_row(t)
            return
        if t is not None and tag in ("td", "th"):
            if t.row is None:
                self._start_row(t)
            else:
                self._close_cell(t)
            if tag == "th" and any(outer.section == "thead" for outer in self._tables):
                self.header_count += 1
            t.cell = {"text": "", "parts": [], "node": self._push(tag)}
            t.row["own"].append((t.cell, _span(attrs, "rowspan", 0, 65534), _span(attrs, "colspan", 1, 1000)))
            if tag == "td":
                for outer in self._tables:  # a cell also lies in the rows around its table
                    if outer.row is not None:
                        outer.row["cells"].append(t.cell)
            return
        if tag in ("td", "th", "tr", *_SECTIONS):
            return  # stray table markup outside any table is ignored
        if tag == "body":
            head = self._find(("head",), boundary=())
            if head is not None:
                self._pop_to_node(head)
            if self._find(("body",), boundary=()) is not None:
                return
        if tag in _CLOSES_P:
            p = self._find(("p",))
            if p is not None:
                self._pop_to_node(p)
        if tag in _HEADINGS:
            open_h = self._find(_HEADINGS)
            if open_h is not None and self._open and self._open[-1][1] == open_h:
                self._pop_to_node(open_h)
        parent = self._parent()
        node = self._push(tag)
        if tag == "h2" and self._heading_parts is None:
            self._heading_parts = []
            self._heading_node = node
            self._heading_parent[node] = parent

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in ("br", "script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style"):
            self._skip = max(0, self._skip - 1)
            return
        if tag == "br":
            if not self._skip:
                self._add_text(_BR)
            return
        t = self._tables[-1] if self._tables else None
        if tag == "table":
            if t is not None:
                self._close_table()
            return
        if t is not None and tag in ("td", "th"):
            self._close_cell(t)
            return
        if t is not None and tag == "tr":
            self._close_row(t)
            return
        if t is not None and tag in _SECTIONS:
            self._close_row(t)
            t.section = None
            return
        if tag in _HEADINGS:
            node = self._find(_HEADINGS)
            if node is not None:
                self._pop_to_node(node)
            return
        node = self._find((tag,))
        if node is not None:
            self._pop_to_node(node)

    def finish(self) -> "PageParser":
        # A tag cut off by the end of a truncated document is dropped, as a
        # browser does, instead of being read as text.
        raw = self.rawdata
        cut = raw.rfind("<")
        if cut >= 0 and ">" not in raw[cut:] and _PARTIAL_TAG.match(raw, cut):
            self.rawdata = raw[:cut]
        self.close()
        while self._tables:
            self._close_table()
        self._finish_heading()
        for row in self.rows:
            row["cells"] = [cell["text"] for cell in row["cells"]]
        return self

    def parse_starttag(self, i: int) -> int:
        """Read a start tag; one without attributes needs no search for them."""
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], [])
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        """Read an end tag, with the same short way outside scripts and styles."""
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...`` as the comment that a browser takes it for."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip counting lines, as nothing asks for a tag's line."""
        return j

    def reset(self) -> None:
        super().reset()
        self._heading_parent: dict = {}


def declared_charset(page: bytes) -> re.Match | None:
    """Where a page's first bytes name its charset in a ``meta`` tag; comments don't count."""
    head = _COMMENT.sub(lambda comment: b" " * len(comment[0]), page[:1024])
    return _CHARSET.search(head)


def decode_page(page: bytes) -> str:
    """A stored page's text in the charset that it declares, else in UTF-8."""
    found = declared_charset(page)
    try:
        charset = codecs.lookup(found[1].decode()).name if found else "utf-8"
    except LookupError:
        charset = "utf-8"
    # Browsers read pages labelled EUC-KR in the larger set of the same bytes.
    return page.decode("cp949" if charset == "euc_kr" else charset, "replace")


def parse_page(html: str | bytes | None, phrase: str | None = None) -> PageParser:
    """Parse one page; malformed markup is read as a browser reads it."""
    p = PageParser(phrase)
    p.feed(decode_page(html) if isinstance(html, bytes) else html or "")
    return p.finish()


def fill_grid(rows: list[dict]) -> list[list[str]]:
    """Texts of every row by column, with cells repeated in all rows and columns that they span.

    A cell stands in the first column that no cell from above covers.  Spans end
    with their section, and one of 0 rows reaches to that end.
    """
    above: dict[tuple, dict[int, tuple[str, int]]] = {}
    grid = []
    for row in rows:
        line = above.get(row["group"], {})
        below = {column: (text, left - 1) for column, (text, left) in line.items() if left != 1}
        texts = {column: text for column, (text, _) in line.items()}
        column = 0
        for cell, down, across in row["own"]:
            while column in texts:
                column += 1
            for _ in range(across):
                texts[column] = cell["text"]
                if down != 1:
                    below[column] = (cell["text"], down - 1)
                column += 1
        above[row["group"]] = below
        grid.append([texts.get(c, "") for c in range(max(texts, default=-1) + 1)])
    return grid


ROW_TYPE = pa.struct([
    ("table_idx", pa.int32()),
    ("section", pa.string()),
    ("table_row", pa.int32()),
    ("body_idx", pa.int32()),
    ("cells", pa.list_(pa.string())),
])
PARSE_FIELDS = [
    ("rows", pa.list_(ROW_TYPE)),
    ("header_count", pa.int32()),
    ("heading_found", pa.bool_()),
    ("heading_table", pa.int32()),
]
PARSE_DDL = (
    "rows array<struct<table_idx:int,section:string,table_row:int,body_idx:int,cells:array<string>>>, "
    "header_count int, heading_found boolean, heading_table int"
)


def _page_rows(p: PageParser) -> list[dict]:
    out, body = [], 0
    for r in p.rows:
        idx = None
        if r["section"] == "tbody":
            idx = body
            body += 1
        out.append({"table_idx": r["table_idx"], "section": r["section"], "table_row": r["table_row"],
                    "body_idx": idx, "cells": r["cells"]})
    return out


def few_pages(batches):
    """The batches in slices of a few pages, since parsed rows take many times the memory of their HTML."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_batches(batches, html_column: str = "html", phrase_column: str = "heading_phrase"):
    """``mapInArrow`` body: replace the HTML column by the parsed page."""
    for batch in few_pages(batches):
        names = batch.schema.names
        htmls = batch.column(names.index(html_column)).to_pylist()
        phrases = (batch.column(names.index(phrase_column)).to_pylist()
                   if phrase_column in names else [None] * len(htmls))
        parsed = [parse_page(h, ph) for h, ph in zip(htmls, phrases)]
        keep = [(n, batch.column(i)) for i, n in enumerate(names) if n not in (html_column, phrase_column)]
        arrays = [a for _, a in keep] + [
            pa.array([_page_rows(p) for p in parsed], type=PARSE_FIELDS[0][1]),
            pa.array([p.header_count for p in parsed], type=pa.int32()),
            pa.array([p.heading_found for p in parsed], type=pa.bool_()),
            pa.array([p.heading_table for p in parsed], type=pa.int32()),
        ]
        fields = [n for n, _ in keep] + [n for n, _ in PARSE_FIELDS]
        yield pa.RecordBatch.from_arrays(arrays, names=fields)


GRID_FIELDS = {"row_idx": pa.int32(), "cells": pa.list_(pa.string()), "grid": pa.list_(pa.string())}
GRID_DDL = "row_idx int, cells array<string>, grid array<string>"


def parse_grids(batches, html_column: str = "html"):
    """``mapInArrow`` body: one row per table-body row, with its own cells and its texts by column."""
    for batch in few_pages(batches):
        pages = batch.column(batch.schema.names.index(html_column)).to_pylist()
        source, values = [], {name: [] for name in GRID_FIELDS}
        for number, html in enumerate(pages):
            rows = parse_page(html).rows
            body = [(row["cells"], texts) for row, texts in zip(rows, fill_grid(rows), strict=True) if row["section"] == "tbody"]
            source += [number] * len(body)
            for name, found in zip(GRID_FIELDS, (range(len(body)), *zip(*body, strict=True)) if body else ([],) * 3, strict=True):
                values[name] += found
        kept = batch.drop_columns([html_column]).take(pa.array(source, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *[pa.array(found, GRID_FIELDS[name]) for name, found in values.items()]], [*kept.schema.names, *GRID_FIELDS])
